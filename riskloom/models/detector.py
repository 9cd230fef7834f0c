"""A detector bundles the preprocessor, model and threshold needed to score raw transactions."""

from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from riskloom import __version__
from riskloom.functions.risk import decision_columns
from riskloom.functions.sql import with_sql_columns, quoted
from riskloom.models.base import Model
from riskloom.models.catalog import load_model, save_model
from riskloom.operators.features import add_features
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.scoring_features import add_features_from_history
from riskloom.sources.store import Store


@dataclass(frozen=True)
class Detector:
    """A scoring pipeline. ``feature_mode`` names the history features used in training: 'card', 'global' or 'none'."""

    name: str
    preprocessor: Preprocessor
    model: Model
    threshold: float
    feature_mode: str
    metadata: dict = field(default_factory=dict)
    version: str = __version__

    def describe(self) -> dict:
        return {
            "model": self.name,
            "version": self.version,
            "threshold": self.threshold,
        }

    def score(self, df: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Add feature columns, ``risk_score``, ``is_alert`` and ``risk_band`` to the transactions in ``df``."""
        return self.decide(self.add_features(df, history))

    def add_features(
        self, df: DataFrame, history: DataFrame | None = None
    ) -> DataFrame:
        """Add the features this detector needs. If they are time-based, rows without a timestamp are dropped."""
        if self.feature_mode == "none":
            return df
        if self.feature_mode == "global":
            df = df.withColumnRenamed("card_id", "_unused_card")
        elif "card_id" not in df.columns:
            df = with_sql_columns(df, card_id="bigint(NULL)")
        features_df = (
            add_features(df)
            if history is None
            else add_features_from_history(history, df)
        )
        return features_df.withColumnRenamed("_unused_card", "card_id")

    def decide(self, features_df: DataFrame, with_margin: bool = False) -> DataFrame:
        """Score rows with precomputed features in a single inference pass, preserving the input columns.

        ``margin`` is the log-odds, which preserves the ranking of rows whose probabilities round to 1.
        """
        # Nest the input in a struct so columns such as "score" or "features" cannot collide with the model's.
        nested_df = with_sql_columns(
            features_df, _input=f"struct({', '.join(map(quoted, features_df.columns))})"
        )
        vectors = self.preprocessor.vectorize(nested_df).select("_input", "features")
        scored_df = self.model.score_with_margin(vectors).selectExpr(
            "_input.*", "struct(score, margin) AS _output"
        )
        decisions_df = with_sql_columns(
            scored_df,
            risk_score="_output.score",
            **decision_columns(self.threshold, "_output.score"),
        )
        return (
            with_sql_columns(decisions_df, margin="_output.margin")
            if with_margin
            else decisions_df
        ).drop("_output")

    def save(self, store: Store, name: str = "detector") -> None:
        """Save the detector as a bundle of only JSON and Parquet files, atomically replacing any previous version."""
        with store.new_bundle(name) as bundle:
            record = {
                "name": self.name,
                "threshold": self.threshold,
                "feature_mode": self.feature_mode,
                "metadata": self.metadata,
                "version": self.version,
                "model": save_model(self.model, bundle),
            }
            self.preprocessor.save(bundle)
            bundle.write_record("detector", record)

    @classmethod
    def load(cls, store: Store, name: str = "detector") -> Self:
        bundle = store.bundle(name)
        record = bundle.read_record("detector")
        components = {
            "model": load_model(record["model"], bundle),
            "preprocessor": Preprocessor.load(bundle),
        }
        return cls(**record | components)
