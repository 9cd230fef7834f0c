"""Per-card history features: prior counts and sums, time since the last transaction and first-seen categories.

A lookback aggregate is the difference of two running totals, one at the row and one at the window
start, so the cost per row is independent of the window's row count. Regular cards need one shuffle
and plain window functions. A hot card too large for one task, or a source without cards, is
range-partitioned into slices instead: each row emits a marker at the start of each of its windows, the
markers pick up the running totals there, and one aggregation groups them back by source row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.clock import DAY, HOUR
from riskloom.functions.money import from_micros, to_micros
from riskloom.functions.sql import (
    array,
    with_sql_columns,
    quote_columns,
    double_literal,
    quoted,
    summarise,
)
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.skew import find_hot_keys
from riskloom.runtime import materialize, union_all

WINDOWS = {"1h": HOUR, "24h": DAY}
MAX_WINDOW_SECONDS = max(WINDOWS.values())
# The default time gap for a card's first transaction, and the lower bound on the mean when used as a divisor.
NO_PREVIOUS_SECONDS = 30 * DAY
MIN_MEAN_AMOUNT = 1e-6

VELOCITY_FEATURES = [
    f"prior_{measure}_{window}" for measure in ("cnt", "sum") for window in WINDOWS
]
SPENDING_FEATURES = [
    "secs_since_prev",
    "hist_mean_amount",
    "amount_vs_hist_mean",
    "is_new_category",
]

_MEAN_AMOUNT_EXPR = (
    f"if(_n_before = 0, filled_amount, {from_micros('_micros_before')} / _n_before)"
)
_FEATURE_EXPRS = {
    **{f"prior_cnt_{window}": f"_n_before - _n_until_{window}" for window in WINDOWS},
    **{
        f"prior_sum_{window}": from_micros(f"_micros_before - _micros_until_{window}")
        for window in WINDOWS
    },
    "secs_since_prev": f"coalesce(time_s - _time_previous, {NO_PREVIOUS_SECONDS})",
    "hist_mean_amount": _MEAN_AMOUNT_EXPR,
    "amount_vs_hist_mean": f"filled_amount / greatest({_MEAN_AMOUNT_EXPR}, {double_literal(MIN_MEAN_AMOUNT)})",
}
_NEW_CATEGORY_EXPRS = {
    "is_new_category": "int(category IS NOT NULL AND _opens_category)"
}
# Transactions with a null card_id have no history and use these defaults; unlisted features default to 0.
_NO_CARD_EXPRS = {"hist_mean_amount": "1", "amount_vs_hist_mean": "filled_amount"}


def add_history_features(
    df: DataFrame, order_by: Sequence[str], n_rows: int, weight: str = "1L"
) -> DataFrame:
    """Add velocity and spending features, per card if ``card_id`` exists and globally otherwise.

    ``df`` must have ``filled_amount`` and at most ``n_rows`` rows; ``order_by`` must be a unique sort key starting
    with ``time_s``. A pre-aggregated row represents ``weight`` transactions, with their total in ``filled_amount``.
    """
    measures_df = _add_measures(df, weight)
    if "card_id" not in df.columns:
        return _derive_features(
            _compute_totals_by_slice(measures_df, [], order_by), df.columns
        )
    hot_cards = find_hot_keys(df.filter("card_id IS NOT NULL"), "card_id", n_rows)
    if hot_cards is None:
        return _derive_features(
            _compute_totals_by_window(measures_df, ["card_id"], order_by), df.columns
        )
    regular_totals = _compute_totals_by_window(
        measures_df.join(hot_cards, "card_id", "left_anti"), ["card_id"], order_by
    )
    hot_totals = _compute_totals_by_slice(
        measures_df.join(hot_cards, "card_id", "left_semi"), ["card_id"], order_by
    )
    return _derive_features(regular_totals.unionByName(hot_totals), df.columns)


def add_history_features_within(
    df: DataFrame, group_key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add per-card history features independently within each group. Groups must be small, such as requests."""
    return _derive_features(
        _compute_totals_by_window(
            _add_measures(df, "1L"), [group_key, "card_id"], order_by
        ),
        df.columns,
    )


def _add_measures(df: DataFrame, weight: str) -> DataFrame:
    return with_sql_columns(df, _n=weight, _micros=to_micros("filled_amount"))


def _tracks_categories(columns: Sequence[str]) -> bool:
    return "card_id" in columns and "category" in columns


def _derive_features(totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    feature_exprs = _FEATURE_EXPRS | (
        _NEW_CATEGORY_EXPRS if _tracks_categories(columns) else {}
    )
    if "card_id" in columns:
        feature_exprs = {
            name: f"if(card_id IS NULL, {_NO_CARD_EXPRS.get(name, 0)}, {sql})"
            for name, sql in feature_exprs.items()
        }
    return totals.selectExpr(
        *map(quoted, columns),
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
    )


def _compute_totals_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Salt rows with a null card_id to avoid one skewed partition; they do not depend on other rows.
    df = with_sql_columns(
        df, _scatter=f"if(card_id IS NULL, xxhash64({quote_columns(order_by)}), 0)"
    )
    partition_by = quote_columns([*keys, "_scatter"])
    ascending_spec = f"PARTITION BY {partition_by} ORDER BY {quote_columns(order_by)}"
    over_preceding = (
        f"OVER ({ascending_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    df = with_sql_columns(
        df,
        _n_before=f"coalesce(sum(_n) {over_preceding}, 0)",
        _micros_before=f"coalesce(sum(_micros) {over_preceding}, 0)",
        _time_previous=f"lag(time_s) OVER ({ascending_spec})",
    )
    # In descending time order, the rows at or after the window start form an expanding frame. Spark updates
    # such a frame incrementally, whereas it would recompute a sliding frame for every row.
    descending_spec = f"PARTITION BY {partition_by} ORDER BY time_s DESC"
    window_start_exprs = {}
    for window, seconds in WINDOWS.items():
        over_since_start = f"OVER ({descending_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds} FOLLOWING)"
        window_start_exprs[f"_n_until_{window}"] = f"min(_n_before) {over_since_start}"
        window_start_exprs[f"_micros_until_{window}"] = (
            f"min_by(_micros_before, _n_before) {over_since_start}"
        )
    df = with_sql_columns(df, **window_start_exprs)
    if _tracks_categories(df.columns):
        category_spec = (
            f"PARTITION BY {partition_by}, category ORDER BY {quote_columns(order_by)}"
        )
        df = with_sql_columns(
            df, _opens_category=f"row_number() OVER ({category_spec}) = 1"
        )
    return df.drop("_scatter")


def _compute_totals_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    df = materialize(df)
    offsets = [0, *(-seconds for seconds in WINDOWS.values())]
    events = df.selectExpr(
        *keys,
        *order_by,
        "_n",
        "_micros",
        f"explode({array(map(str, offsets))}) AS _shift",
    )
    # Markers sort before transactions with the same timestamp, which makes the window start inclusive.
    totals = add_running_totals(
        with_sql_columns(events, _at="time_s + _shift"),
        keys,
        ["_at", "_shift", *order_by[1:]],
        sums={name: f"if(_shift = 0, {name}, 0)" for name in ("_n", "_micros")},
        previous={"_time": "if(_shift = 0, time_s, NULL)"},
        n_rows=df.count() * len(offsets),
    )
    current_row_columns = ("_n_before", "_micros_before", "_time_previous")
    agg_exprs = {
        name: f"max(if(_shift = 0, {name}, NULL))" for name in current_row_columns
    }
    for window, seconds in WINDOWS.items():
        for name in ("_n", "_micros"):
            agg_exprs[f"{name}_until_{window}"] = (
                f"max(if(_shift = {-seconds}, {name}_before, NULL))"
            )
    if _tracks_categories(df.columns):
        first_per_category = summarise(
            df, [*keys, "category"], opener=f"min(struct({quote_columns(order_by)}))"
        )
        totals = union_all([totals, first_per_category.select("opener.*")])
        agg_exprs["_opens_category"] = "max(_shift IS NULL)"
    return df.join(
        summarise(totals, order_by, **agg_exprs).hint("merge"), list(order_by)
    )
