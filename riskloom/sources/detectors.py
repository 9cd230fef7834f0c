"""Readers for linear detectors published as two small tables instead of as model packages."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.models.detector import Detector
from riskloom.models.logistic import LinearModel
from riskloom.operators.categories import InlineCodes
from riskloom.operators.features import CARD_FEATURES
from riskloom.operators.preprocessing import Preprocessor, Scaling
from riskloom.runtime import collect_bounded
from riskloom.schema import CATEGORICAL_COLUMNS
from riskloom.settings import require_choice
from riskloom.sources.tables import read_table

MAX_DETECTORS, MAX_TERMS = 1_000, 100_000


def read_detectors(spark: SparkSession, data_dir: str) -> dict[str, Detector]:
    """Read the detectors from the ``detectors`` and ``detector_terms`` tables, keyed by name."""
    return build_linear_detectors(
        read_table(spark, data_dir, "detectors"),
        read_table(spark, data_dir, "detector_terms"),
    )


def read_detector(spark: SparkSession, data_dir: str, name: str) -> Detector:
    detectors = read_detectors(spark, data_dir)
    require_choice("detector", name, detectors)
    return detectors[name]


def build_linear_detectors(
    detectors_df: DataFrame, terms_df: DataFrame
) -> dict[str, Detector]:
    """Build linear detectors in which each term adds ``weight * (x - center) / spread`` to the ``intercept``.

    A missing ``x`` is imputed with ``center`` and a spread of 0 is treated as 1. For a term with ``levels``,
    ``x`` is the index of the row's category in ``levels``, or -1 if it is not found.
    """
    all_terms = sorted(
        collect_bounded(terms_df, MAX_TERMS, "detector terms"),
        key=lambda term: term.feature,
    )
    return {
        row.detector: _build_linear_detector(
            row, [term for term in all_terms if term.detector == row.detector]
        )
        for row in collect_bounded(detectors_df, MAX_DETECTORS, "detectors")
    }


def _build_linear_detector(row: Row, terms: list[Row]) -> Detector:
    numeric_terms = [term for term in terms if term.levels is None]
    categorical_terms = [term for term in terms if term.levels is not None]
    preprocessor = Preprocessor(
        [
            Scaling(term.feature, 0, term.center, term.center, term.spread or 1.0)
            for term in numeric_terms
        ],
        InlineCodes({term.feature: term.levels for term in categorical_terms}),
    )
    # Categorical terms without levels cannot be encoded, and label and batch_no are not features: zero their weights.
    numeric_weights = [
        (
            0.0
            if term.feature in (*CATEGORICAL_COLUMNS, "label", "batch_no")
            else term.weight
        )
        for term in numeric_terms
    ]
    # Category codes are not scaled, so fold their center and spread into the intercept and weights.
    categorical_weights = [
        term.weight / (term.spread or 1.0) for term in categorical_terms
    ]
    intercept = row.intercept - sum(
        weight * term.center
        for weight, term in zip(categorical_weights, categorical_terms, strict=True)
    )
    feature_mode = (
        "card" if any(term.feature in CARD_FEATURES for term in terms) else "none"
    )
    model = LinearModel(np.array(numeric_weights + categorical_weights), intercept)
    return Detector(row.detector, preprocessor, model, row.threshold, feature_mode)
