"""Class rebalancing for training sets, and the nearest-neighbour searches used for oversampling."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import text
from riskloom.operators import balancing
from riskloom.operators.cleaning import filter_labelled
from riskloom.operators.neighbours import NEAR_ENOUGH, find_nearest_neighbours
from riskloom.operators.preprocessing import Preprocessor
from riskloom.runtime import run_concurrently, materialize, union_all
from riskloom.schema import SIGNALS, feature_columns
from riskloom.settings import BALANCE_STRATEGIES
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table


def undersample_legitimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraudulent card transactions and an equal-sized random sample of legitimate ones."""
    labelled_df = filter_labelled(read_table(spark, data_dir, "card_transactions"))
    return balancing.undersample(
        labelled_df.select("row_id", "label", "card_id", "amount")
    )


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest fraud neighbours of each fraud in ``untimed_transactions``, excluding itself."""
    return find_nearest_neighbours(
        _load_untimed_points(spark, data_dir).filter("label = 1")
    )


def approx_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest fraud neighbours per card fraud, searching only nearby signal vectors."""
    features_df = _vectorize_rows(
        filter_labelled(read_table(spark, data_dir, "card_transactions")), SIGNALS, []
    )
    return find_nearest_neighbours(
        materialize(features_df.filter("label = 1")), reach=NEAR_ENOUGH
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return synthetic frauds interpolated between neighbouring frauds (SMOTE) and write the balanced dataset."""
    features_df = _load_untimed_points(spark, data_dir)
    return _write_balanced(
        features_df, balancing.smote(features_df), Store.at(spark, output_dir)
    )


def adasyn_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return synthetic frauds concentrated where the classes overlap (ADASYN) and write the balanced dataset."""
    features_df = _load_untimed_points(spark, data_dir)
    return _write_balanced(
        features_df, balancing.adasyn(features_df), Store.at(spark, output_dir)
    )


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each rebalancing strategy to ``untimed_transactions`` and report class counts before and after."""
    features_df = _load_untimed_points(spark, data_dir)
    segments = balancing.build_fraud_segments(
        features_df.filter("label = 1").drop("label")
    )
    tasks = {
        strategy: partial(balancing.rebalance, features_df, strategy, segments=segments)
        for strategy in BALANCE_STRATEGIES
    }
    balanced_by_strategy = run_concurrently(spark, tasks)
    return union_all(
        balancing.compare_class_counts(features_df, balanced_df).selectExpr(
            f"{text(strategy)} AS strategy", "*"
        )
        for strategy, balanced_df in balanced_by_strategy.items()
    )


def _vectorize_rows(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    return (
        Preprocessor.fit(df, numeric_cols, categorical_cols)
        .unscaled()
        .vectorize(df)
        .select("row_id", "label", "features")
    )


def _load_untimed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = filter_labelled(read_table(spark, data_dir, "untimed_transactions"))
    return materialize(_vectorize_rows(labelled_df, *feature_columns(labelled_df)))


def _write_balanced(
    features_df: DataFrame, synthetic_df: DataFrame, store: Store
) -> DataFrame:
    synthetic_df = materialize(synthetic_df)
    store.write("balanced_set", balancing.append_synthetic(features_df, synthetic_df))
    return synthetic_df
