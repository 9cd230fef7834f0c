"""Point-in-time transaction features and incremental feature store updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import velocity_table
from riskloom.operators.amount_fill import approximate_fills, fill_amounts
from riskloom.operators.card_state import StoredCardState, summarise_cards
from riskloom.operators.features import (
    CARD_FEATURES,
    GLOBAL_FEATURES,
    HISTORY_COLUMNS,
    add_features,
    audit_leakage,
    filter_timestamped,
)
from riskloom.operators.history import SPENDING_FEATURES, VELOCITY_FEATURES
from riskloom.schema import BEFORE_DELIVERIES, TIME_ORDER
from riskloom.sources.store import Store
from riskloom.sources.tables import delivery_numbers, read_table


def causal_amount_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card transaction's amount, imputing nulls with the exact median of all earlier amounts."""
    imputed_df, _ = fill_amounts(
        filter_timestamped(_read_history_columns(spark, data_dir)), TIME_ORDER
    )
    return imputed_df.selectExpr(
        "row_id", "amount IS NULL AS was_missing", "filled_amount"
    )


def approx_causal_amount_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing amount, estimate the median of all earlier amounts using quantile sketches."""
    return approximate_fills(
        filter_timestamped(_read_history_columns(spark, data_dir)), TIME_ORDER
    ).drop("time_s")


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's transaction count and total amount over the 1h and 24h before each transaction."""
    return add_features(_read_history_columns(spark, data_dir).drop("category")).select(
        "row_id", *VELOCITY_FEATURES
    )


def card_spending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over each card's full history: time since last transaction, mean amount, new-category flag."""
    return add_features(_read_history_columns(spark, data_dir)).select(
        "row_id", *SPENDING_FEATURES
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all thirteen point-in-time features for every timestamped card transaction."""
    return add_features(_read_history_columns(spark, data_dir)).select(
        "row_id", *CARD_FEATURES
    )


def global_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the source without card IDs, using all earlier transactions as history."""
    return add_features(
        _read_history_columns(spark, data_dir, "anon_transactions")
    ).select("row_id", *GLOBAL_FEATURES)


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for temporal leakage by recomputing features on the earlier half of the data and counting changes."""
    return audit_leakage(_read_history_columns(spark, data_dir))


def upsert_card_state(
    history: DataFrame, batches_df: DataFrame, store: Store
) -> DataFrame:
    """Upsert all batches into the stored card state and return a summary per card.

    Changes are stored by batch number, so a rerun skips batches that were already applied and
    resumes from the first unapplied one.
    """
    batches = {BEFORE_DELIVERIES: history}
    batches |= {
        batch_no: batches_df.filter(F.col("batch_no") == batch_no)
        for batch_no in delivery_numbers(batches_df)
    }
    state = StoredCardState(store, dict(history.dtypes)["card_id"])
    applied_batches = state.applied()
    for batch_no, batch_df in batches.items():
        if batch_no in applied_batches:
            continue
        if applied_batches and batch_no < applied_batches[-1]:
            raise ValueError(
                f"delivery {batch_no} comes after delivery {applied_batches[-1]} has been applied"
            )
        state.upsert(batch_no, state.of_cards_in(batch_df, before=batch_no), batch_df)
    return summarise_cards(state.read())


def card_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a per-card feature store from history, upsert each batch, and return one row per card."""
    history, batches_df = (
        read_table(spark, data_dir, name)
        for name in ("card_transactions", "new_transactions")
    )
    return upsert_card_state(history, batches_df, Store.at(spark, output_dir))


def feature_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and late-arriving transactions into a stored velocity table, and return the inserts and updates."""
    table = velocity_table.VelocityTable(Store.at(spark, output_dir))
    table.load(read_table(spark, data_dir, "card_transactions"))
    changes_df = table.merge(read_table(spark, data_dir, "new_transactions"))
    return changes_df.select("change_type", "row_id", *velocity_table.VALUE_COLUMNS)


def _read_history_columns(
    spark: SparkSession, data_dir: str, table_name: str = "card_transactions"
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return df.select(*(name for name in HISTORY_COLUMNS if name in df.columns))
