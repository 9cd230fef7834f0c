"""Point-in-time features: each value depends only on the current and earlier transactions."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.clock import CLOCK_FEATURES
from riskloom.functions.sql import array, with_sql_columns, quoted, text
from riskloom.operators.amount_fill import fill_amounts, fill_amounts_within
from riskloom.operators.history import (
    SPENDING_FEATURES,
    VELOCITY_FEATURES,
    add_history_features,
    add_history_features_within,
)
from riskloom.operators.ordering import Cuts
from riskloom.schema import TIME_ORDER

ROW_LEVEL_FEATURES = {**CLOCK_FEATURES, "log_amount": "log1p(filled_amount)"}
CARD_FEATURES = [*ROW_LEVEL_FEATURES, *VELOCITY_FEATURES, *SPENDING_FEATURES]
GLOBAL_FEATURES = [name for name in CARD_FEATURES if name != "is_new_category"]
HISTORY_COLUMNS = ("row_id", "time_s", "card_id", "category", "amount")
LEAK_TOLERANCE = 1e-6


def feature_mode(columns: Collection[str]) -> str:
    """Return the feature mode the columns support: ``card``, ``global`` (no ``card_id``) or ``none``."""
    if "time_s" not in columns or "amount" not in columns:
        return "none"
    return "card" if "card_id" in columns else "global"


def filter_timestamped(frame: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp."""
    return frame.filter("time_s IS NOT NULL")


def add_features(frame: DataFrame) -> DataFrame:
    """Return the timestamped rows with features, computed per card if ``card_id`` exists and globally otherwise.

    ``frame`` is read several times, so it should be a scan or materialized.
    """
    require_time_and_amount(frame, "input")
    filled, n_rows = fill_amounts(filter_timestamped(frame), TIME_ORDER)
    return finalise_features(
        add_history_features(filled, TIME_ORDER, n_rows), frame.columns
    )


def add_features_within(
    frame: DataFrame, group_key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the timestamped rows with card features computed within each small group, such as one request."""
    filled = fill_amounts_within(filter_timestamped(frame), group_key, order_by)
    return finalise_features(
        add_history_features_within(filled, group_key, order_by), frame.columns
    )


def audit_leakage(frame: DataFrame) -> DataFrame:
    """Count, per feature, the values in the earlier half of the rows that change when the later half is removed."""
    timestamped_df = filter_timestamped(frame).select(
        *(name for name in HISTORY_COLUMNS if name in frame.columns)
    )
    n_rows = timestamped_df.count()
    first_half = add_features(
        timestamped_df.filter(
            Cuts.at(timestamped_df, TIME_ORDER, n_rows, [n_rows // 2]).index() == 0
        )
    )
    audit_exprs = [
        f"""struct(
            {text(name)} AS feature,
            count(*) AS n_compared,
            count_if(coalesce(
                abs(past.{name} - whole.{name}) > {LEAK_TOLERANCE} * greatest(1, abs(whole.{name})),
                (past.{name} IS NULL) != (whole.{name} IS NULL))) AS n_changed,
            coalesce(sum(abs(double(past.{name}))), 0) AS abs_total)"""
        for name in CARD_FEATURES
        if name in first_half.columns
    ]
    joined = first_half.alias("past").join(
        add_features(timestamped_df).alias("whole").hint("merge"), "row_id"
    )
    return joined.selectExpr(f"{array(audit_exprs)} AS findings").selectExpr(
        "inline(findings)"
    )


def require_time_and_amount(frame: DataFrame, table_name: str) -> None:
    """Raise ``ValueError`` if the ``time_s`` or ``amount`` column is missing."""
    missing_columns = [
        name for name in ("time_s", "amount") if name not in frame.columns
    ]
    if missing_columns:
        raise ValueError(
            f"the {table_name} lacks the column {' and '.join(missing_columns)}"
        )


def finalise_features(history_df: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Add row-level features and select the input columns followed by the features in standard order.

    Row-level features are added last to keep them out of the shuffle.
    """
    features_df = with_sql_columns(history_df, **ROW_LEVEL_FEATURES)
    return features_df.selectExpr(
        *map(quoted, input_columns),
        *(name for name in CARD_FEATURES if name in features_df.columns),
    )
