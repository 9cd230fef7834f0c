"""Profiling and cleaning of labelled transactions."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import text
from riskloom.operators import profiling
from riskloom.operators.cleaning import clean, cleaning_report, fill_with_medians
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.density import amount_densities
from riskloom.operators.quantiles import QUARTILES, compute_quantiles
from riskloom.operators.sketches import daily_sketches, estimate_percentiles
from riskloom.runtime import run_concurrently, materialize, union_all
from riskloom.schema import (
    LABELLED_SOURCES,
    MEASURES,
    CATEGORICAL_COLUMNS,
    numeric_columns,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_source, read_table

SUMMARY_COLUMNS = [
    "n_rows",
    "n_columns",
    "n_missing",
    "n_duplicates",
    "n_outliers",
    "n_frauds",
    "n_unlabelled",
    "fraud_pct",
]

log = logging.getLogger(__name__)


def write_profile(df: DataFrame, store: Store) -> DataFrame:
    """Write every profiling table that the schema of ``df`` supports, and return a one-row summary."""
    numeric_cols = numeric_columns(df)
    segment_cols = [name for name in CATEGORICAL_COLUMNS if name in df.columns]
    quartiles = compute_quantiles(df, numeric_cols, QUARTILES)
    tables = {
        "overview": profiling.quality_overview(df),
        "descriptive_stats": profiling.describe(df, quartiles),
        "class_balance": profiling.label_shares(df),
        "missing_values": profiling.count_missing(df),
        "outliers": profiling.count_outliers(
            df, {name: quartiles[name] for name in numeric_cols if name != "label"}
        ),
        "correlations": pairwise_correlations(df, numeric_cols),
    }
    if "time_s" in df.columns:
        tables["fraud_rate_by_hour"] = profiling.hourly_fraud_rates(df)
    if segment_cols:
        tables["fraud_rate_by_segment"] = profiling.segment_fraud_rates(
            df, segment_cols
        )
    if "amount" in df.columns:
        tables["amount_density"] = amount_densities(df)
    stored_tables = store.write_all(**tables)
    n_outliers = stored_tables["outliers"].select(F.sum("n_outliers")).scalar()
    return (
        stored_tables["overview"]
        .withColumn("n_outliers", n_outliers)
        .select(*SUMMARY_COLUMNS)
    )


def profile_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each labelled source's profile to its own directory and return one summary row per source."""
    store = Store.at(spark, output_dir)

    def profile_source(name: str) -> DataFrame:
        summary_df = write_profile(
            read_source(spark, data_dir, name), store.child(name)
        )
        return summary_df.selectExpr(f"{text(name)} AS source_table", "*")

    return union_all(
        run_concurrently(
            spark, {name: partial(profile_source, name) for name in LABELLED_SOURCES}
        ).values()
    )


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per numeric card column."""
    cards_df = _read_card_transactions(spark, data_dir)
    return profiling.describe(
        cards_df, compute_quantiles(cards_df, numeric_columns(cards_df), QUARTILES)
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each card column that has any."""
    return profiling.count_missing(_read_card_transactions(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the IQR fences of each numeric card column."""
    cards_df = _read_card_transactions(spark, data_dir)
    return profiling.count_outliers(
        cards_df,
        compute_quantiles(
            cards_df, numeric_columns(cards_df, ("row_id", "label")), QUARTILES
        ),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of legitimate and fraudulent card transactions."""
    return profiling.label_shares(_read_card_transactions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric card columns."""
    cards_df = _read_card_transactions(spark, data_dir)
    return pairwise_correlations(cards_df, numeric_columns(cards_df))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day, along with the overall rate."""
    return profiling.hourly_fraud_rates(_read_card_transactions(spark, data_dir))


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by channel and by merchant category, along with the overall rate."""
    return profiling.segment_fraud_rates(
        _read_card_transactions(spark, data_dir), CATEGORICAL_COLUMNS
    )


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of transaction amounts per class, up to the 99th percentile."""
    return amount_densities(_read_card_transactions(spark, data_dir))


def approx_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily quantile sketches and use them to estimate daily and overall percentiles of every measure."""
    sketches_df = daily_sketches(_read_card_transactions(spark, data_dir), MEASURES)
    return estimate_percentiles(
        Store.at(spark, output_dir).write("daily_sketches", sketches_df)
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop duplicate and unlabelled card transactions, write the result, and report how many of each were dropped."""
    cards_df = _read_card_transactions(spark, data_dir)
    store = Store.at(spark, output_dir)
    cleaned_df = store.write("transactions", clean(cards_df))
    report = cleaning_report(cards_df, cleaned_df)
    store.write_record("cleaning_report", report)
    log.info(
        "dropped %(n_repeated)d repeated and %(n_unlabelled)d unlabelled rows; kept %(n_kept)d",
        report,
    )
    return cleaned_df


def clean_and_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``anon_transactions`` and impute missing numeric values with column medians, for exploration."""
    cleaned_df = materialize(clean(read_table(spark, data_dir, "anon_transactions")))
    return fill_with_medians(
        cleaned_df, numeric_columns(cleaned_df, ("row_id", "label"))
    )


def _read_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")
