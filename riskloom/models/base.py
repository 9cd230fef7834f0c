"""Base classes for fitted models."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, fields, replace
from fractions import Fraction
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame

from riskloom.functions.risk import log_odds, sigmoid
from riskloom.functions.sql import with_sql_columns
from riskloom.functions.vectors import map_vectors
from riskloom.operators.quantiles import compute_quantiles
from riskloom.runtime import materialize
from riskloom.sources.store import Store


class Model(ABC):
    """A fitted model over ``features`` vectors. Default serialization expects numeric or array dataclass fields."""

    @abstractmethod
    def score(self, vectors: DataFrame) -> DataFrame:
        """Add ``score``: the fraud probability or, for a novelty model, an anomaly score where higher is riskier."""

    def log_odds(self, vectors: DataFrame) -> DataFrame:
        """Add ``score`` as the log-odds of fraud."""
        return with_sql_columns(self.score(vectors), score=log_odds("score"))

    def score_with_margin(self, vectors: DataFrame) -> DataFrame:
        """Add ``score`` and its log-odds, ``margin``, in a single inference pass."""
        return with_sql_columns(self.score(vectors), margin=log_odds("score"))

    def save(self, store: Store) -> dict:
        """Write any large artifacts to ``store`` and return the record that ``load`` uses to restore the model."""
        return {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }

    @classmethod
    def load(cls, record: dict, store: Store) -> Self:
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in record.items()
            }
        )


class LogOddsModel(Model):
    """A model whose raw output is log-odds, which preserves the ranking of rows whose probabilities round to 1."""

    @abstractmethod
    def log_odds(self, vectors: DataFrame) -> DataFrame:
        """Add ``score`` as the log-odds of fraud."""

    def score(self, vectors: DataFrame) -> DataFrame:
        return with_sql_columns(self.log_odds(vectors), score=sigmoid("score"))

    def score_with_margin(self, vectors: DataFrame) -> DataFrame:
        return with_sql_columns(
            self.log_odds(vectors), margin="score", score=sigmoid("score")
        )


class LeafProbabilityModel(Model):
    """A forest of deep trees whose raw output is the fraud probability."""

    @abstractmethod
    def leaf_paths(self) -> DataFrame:
        """Return the decision path to each leaf containing fraud rows, with its score contribution as ``share``."""


@dataclass(frozen=True, kw_only=True)
class NoveltyModel(Model):
    """A model trained only on legitimate rows. Its score is the raw anomaly score minus ``cutoff``."""

    cutoff: float = 0.0
    run_rows = 1

    @abstractmethod
    def oddness(self, points: np.ndarray) -> np.ndarray:
        """Return each point's raw anomaly score. Higher means less similar to the legitimate rows."""

    def score(self, vectors: DataFrame) -> DataFrame:
        return vectors.withColumn("score", self._oddness_column() - self.cutoff)

    def flag(self, vectors: DataFrame) -> DataFrame:
        """Add ``score`` and ``is_anomaly``."""
        return with_sql_columns(self.score(vectors), is_anomaly="int(score > 0)")

    def calibrated(
        self, legitimate_df: DataFrame, false_positive_rate: Fraction
    ) -> Self:
        """Return a copy with ``cutoff`` calibrated to give ``false_positive_rate`` on ``legitimate_df``."""
        scores_df = materialize(
            legitimate_df.select(self._oddness_column().alias("oddness"))
        )
        (cutoff,) = compute_quantiles(
            scores_df, ["oddness"], [1 - false_positive_rate]
        )["oddness"]
        return replace(self, cutoff=cutoff)

    def _oddness_column(self) -> Column:
        return map_vectors(self.oddness, run_rows=self.run_rows)


class TooLittleDataError(ValueError):
    """Raised when the training data is insufficient to fit a model, for example when a class is missing."""
