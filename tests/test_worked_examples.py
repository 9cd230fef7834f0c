"""Tests for metrics, calibration and detector decisions against hand-computed examples."""

import math
import re
from fractions import Fraction

import numpy as np
import pytest

from riskloom.models.boosting import BoostedTrees
from riskloom.models.detector import Detector
from riskloom.models.logistic import LinearModel
from riskloom.operators.calibration import calibrated, fit_isotonic
from riskloom.operators.categories import InlineCodes
from riskloom.operators.metrics import (
    compute_metrics_at_threshold,
    compute_ranking_metrics,
    compute_recall_at_fpr,
)
from riskloom.operators.preprocessing import Preprocessor, Scaling
from riskloom.operators.score_curve import build_score_curve
from riskloom.runtime import create_small_dataframe
from tests.building import make_scores_df

MODEL_KEYS = ["model"]
# The log-odds are -1 + 2 * (score - 10) / 5 - 3 * features.
SCALINGS = [Scaling("score", 0, 10.0, 10.0, 5.0), Scaling("features", 0, 0.0, 0.0, 1.0)]
PREPROCESSOR = Preprocessor(SCALINGS, InlineCodes({}))
LINEAR_MODEL = LinearModel(np.array([2.0, -3.0]), -1.0)
INPUT_SCHEMA = "row_id bigint, score double, features double"


@pytest.fixture
def six(spark):
    """Return scores for three fraudulent and three legitimate transactions, with one of each tied at 0.6."""
    return make_scores_df(
        spark,
        [0.9, 0.8, 0.6, 0.6, 0.3, 0.1],
        [1, 1, 0, 1, 0, 0],
        [100, 50, 1, 20, 1, 1],
    )


def assert_table(df, expected) -> None:
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_brier_score_clips_scores(spark, six):
    squared_errors = [0.01, 0.04, 0.36, 0.16, 0.09, 0.01]
    assert compute_ranking_metrics(
        build_score_curve(six)
    ).first().brier == pytest.approx(sum(squared_errors) / 6)
    assert (
        compute_ranking_metrics(
            build_score_curve(make_scores_df(spark, [7, -2], [1, 1]))
        )
        .first()
        .brier
        == 0.5
    )


@pytest.mark.parametrize(
    ("threshold", "mcc", "balanced"),
    [(0.85, 3 / math.sqrt(45), 2 / 3), (0.6, 6 / math.sqrt(72), 5 / 6), (0, 0, 0.5)],
)
def test_matthews_correlation_and_balanced_accuracy(six, threshold, mcc, balanced):
    assert_table(
        compute_metrics_at_threshold(six, threshold).select("mcc", "balanced_accuracy"),
        [(mcc, balanced)],
    )


@pytest.mark.parametrize(
    ("tolerated", "recall"), [(Fraction(1, 4), 2 / 3), (Fraction(1, 3), 1)]
)
def test_recall_at_false_positive_rate(six, tolerated, recall):
    assert compute_recall_at_fpr(
        build_score_curve(six), MODEL_KEYS, tolerated
    ).first().recall_at_fpr == pytest.approx(recall)


def test_isotonic_calibration_pools_and_interpolates(spark):
    mappings = fit_isotonic(
        build_score_curve(make_scores_df(spark, [1, 2, 3, 4], [0, 1, 0, 1]), MODEL_KEYS)
    )
    calibrated_df = calibrated(
        make_scores_df(spark, [-5, 1.5, 2.5, 3.5, 4, 9], [0] * 6), mappings
    )
    expected = [(-5, 0), (1.5, 0.25), (2.5, 0.5), (3.5, 0.75), (4, 1), (9, 1)]
    assert_table(calibrated_df.select("score", "calibrated_score"), expected)


def test_detector_assigns_risk_bands_and_preserves_conflicting_input_columns(spark):
    input_df = create_small_dataframe(
        spark, [(1, 12.5, 0.0), (2, 10.0, 0.0), (3, 10.0, 0.1)], INPUT_SCHEMA
    )
    decisions_df = Detector("linear", PREPROCESSOR, LINEAR_MODEL, 0.5, "none").decide(
        input_df, with_margin=True
    )
    assert_table(
        decisions_df.select(
            "row_id",
            "score",
            "features",
            "margin",
            "risk_score",
            "is_alert",
            "risk_band",
        ),
        [
            (1, 12.5, 0, 0, 0.5, 1, "high"),
            (2, 10, 0, -1, 0.2689414, 0, "medium"),
            (3, 10, 0.1, -1.3, 0.2141650, 0, "low"),
        ],
    )


def test_score_and_margin_share_one_udf_evaluation(spark, capsys):
    stump = BoostedTrees(
        0.0, np.array([[0]]), np.array([[0.0]]), np.array([[-50.0, 50.0]])
    )
    input_df = create_small_dataframe(spark, [(1, 11.0, 0.0)], INPUT_SCHEMA)
    decisions_df = Detector("stump", PREPROCESSOR, stump, 0.5, "none").decide(
        input_df, with_margin=True
    )
    decisions_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"\) ArrowEvalPython", plan)) == plan.count("on_vectors(") == 1
    )
    assert_table(decisions_df.select("risk_score", "margin"), [(1, 50)])
