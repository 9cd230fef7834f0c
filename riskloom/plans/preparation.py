"""Training data preparation: splits, cross-validation folds, the training table and feature vectors."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import with_sql_columns
from riskloom.operators import splits
from riskloom.operators.categories import InlineCodes, fit_codes
from riskloom.operators.cleaning import deduplicate, filter_labelled
from riskloom.operators.features import add_features, feature_mode, filter_timestamped
from riskloom.operators.preprocessing import (
    Preprocessor,
    fit_scalings,
    scale_by_whole_table,
    build_scaling_table,
)
from riskloom.operators.validation import Acceptance, validate
from riskloom.runtime import run_concurrently, materialize, materialize_columns
from riskloom.schema import CATEGORICAL_COLUMNS, feature_columns
from riskloom.settings import RunSettings
from riskloom.sources.store import Store
from riskloom.sources.tables import read_source, read_table


def build_training_table(
    raw_df: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Filter and deduplicate ``raw_df``, then add the features its schema supports and a ``split`` column.

    Without a time or amount column, history features are skipped and the split is stratified regardless of settings.
    """
    split_sizes = (settings.test_size, settings.val_size)
    if feature_mode(raw_df.columns) == "none":
        return splits.split_stratified(
            materialize(deduplicate(filter_labelled(raw_df))),
            *split_sizes,
            settings.seed,
        )
    cleaned_df = materialize_columns(
        deduplicate(filter_timestamped(filter_labelled(raw_df)))
    )
    if settings.split_mode == "stratified":
        return splits.split_stratified(
            materialize(add_features(cleaned_df)), *split_sizes, settings.seed
        )
    tasks = {
        "rows": partial(add_features, cleaned_df),
        "split": partial(splits.split_by_time, cleaned_df, *split_sizes),
    }
    results = run_concurrently(raw_df.sparkSession, tasks)
    return results["rows"].withColumn("split", results["split"])


def write_training_table(
    raw_df: DataFrame,
    validation_result: Acceptance,
    store: Store,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write the training table (partitioned by split), feature list and quarantined rows for validated data."""
    missing_time_sql = (
        "false" if validation_result.feature_mode == "none" else "time_s IS NULL"
    )
    flagged_df = with_sql_columns(
        raw_df,
        reason=f"CASE WHEN label IS NULL THEN 'no_label' WHEN {missing_time_sql} THEN 'no_time' END",
    )
    tasks = {
        "table": lambda: store.write(
            "training_table",
            build_training_table(raw_df, settings),
            partition_by=["split"],
        ),
        "quarantine": lambda: store.write(
            "quarantine", flagged_df.filter("reason IS NOT NULL")
        ),
    }
    training_df = run_concurrently(raw_df.sparkSession, tasks)["table"]
    numeric_cols, categorical_cols = feature_columns(training_df)
    store.write_record(
        "feature_list",
        {
            "features": numeric_cols + categorical_cols,
            "validation": asdict(validation_result),
        },
    )
    return training_df


def filter_train_split(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def vectorize_table(df: DataFrame) -> tuple[Preprocessor, DataFrame]:
    """Fit a preprocessor on the train split and return it along with the full vectorized table."""
    preprocessor = Preprocessor.fit(filter_train_split(df), *feature_columns(df))
    return preprocessor, preprocessor.vectorize(df)


def build_card_training_table(
    spark: SparkSession, data_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Build the training table for card transactions and materialize it for reuse."""
    return materialize_columns(
        build_training_table(read_table(spark, data_dir, "card_transactions")),
        partition_by,
    )


def prepare_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean the card transactions, add point-in-time features, split by time and write the result."""
    raw_df = read_source(spark, data_dir, "card_transactions")
    return write_training_table(raw_df, validate(raw_df), Store.at(spark, output_dir))


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build fixed-order feature vectors, with imputation, scaling and encoding fitted on the train split only."""
    preprocessor, vectors_df = vectorize_table(
        build_card_training_table(spark, data_dir)
    )
    preprocessor.save(Store.at(spark, output_dir))
    return vectors_df.select("row_id", "split", "label", "features")


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save imputation values and robust scaling on the training period of ``anon_transactions``."""
    df = filter_timestamped(read_table(spark, data_dir, "anon_transactions"))
    numeric_cols, _ = feature_columns(df)
    scalings = fit_scalings(
        df.filter(splits.split_by_time(df) == "train"), numeric_cols, least_spread=0.0
    )
    Preprocessor(scalings, InlineCodes({})).save(Store.at(spark, output_dir))
    return build_scaling_table(spark, scalings)


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a category and channel encoder on the card history, save it, and apply it to new transactions."""
    encoder = fit_codes(
        read_table(spark, data_dir, "card_transactions"), CATEGORICAL_COLUMNS
    )
    Preprocessor([], encoder).save(Store.at(spark, output_dir))
    encoded_df = encoder.encode(
        read_table(spark, data_dir, "new_transactions"), "_code"
    )
    return encoded_df.select("row_id", "category_code", "channel_code")


def scale_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust and standard scaling to amount and distance using full-table statistics, for exploration."""
    cards_df = read_table(spark, data_dir, "card_transactions").select(
        "row_id", "amount", "distance_km"
    )
    return scale_by_whole_table(
        cards_df, {"amount": "amount", "distance_km": "distance"}
    ).drop("amount", "distance_km")


def temporal_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number timestamped card transactions by time and write sorted train, validation and test splits."""
    df = splits.number_and_split_by_time(
        filter_timestamped(read_table(spark, data_dir, "card_transactions"))
    )
    sorted_df = df.sortWithinPartitions("split", "seq_no")
    stored_df = Store.at(spark, output_dir).write(
        "splits", sorted_df, partition_by=["split"]
    )
    return stored_df.select("row_id", "seq_no", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign labelled card transactions to splits with exact sizes and equal fraud rates."""
    return splits.split_stratified(
        filter_labelled(read_table(spark, data_dir, "card_transactions")).select(
            "row_id", "label"
        )
    )


def expanding_window_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise four temporal folds before the test period, each training on all rows before its validation block."""
    df = filter_timestamped(
        filter_labelled(read_table(spark, data_dir, "card_transactions"))
    )
    return splits.summarise_expanding_folds(
        splits.assign_expanding_folds(df, test_size=RunSettings.test_size)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled ``untimed_transactions`` rows to five random folds with equal sizes and fraud counts."""
    df = filter_labelled(read_table(spark, data_dir, "untimed_transactions"))
    return splits.assign_stratified_folds(df.select("row_id", "label"))


def split_summary_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fraud rate of each temporal split, and the class weights used for training."""
    cleaned_df = deduplicate(
        filter_timestamped(
            filter_labelled(read_table(spark, data_dir, "card_transactions"))
        )
    )
    df = materialize(cleaned_df.select("row_id", "time_s", "label"))
    return splits.summarise_splits(df.withColumn("split", splits.split_by_time(df)))
