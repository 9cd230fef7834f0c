"""Features for new transactions, computed against a history exactly as if both were one table.

Features need only the count and amount of older transactions. A large history is therefore compacted to
one weighted row per card and category before sorting, except for the day before the card's new rows.
``compact_history`` does this ahead of time, for jobs that repeatedly score against the same long history.
"""

from pyspark.sql import DataFrame

from riskloom.functions.money import sum_amounts
from riskloom.functions.sql import with_sql_columns, double_literal, summarise
from riskloom.operators.amount_fill import fill_amounts
from riskloom.operators.features import (
    HISTORY_COLUMNS,
    finalise_features,
    require_time_and_amount,
    filter_timestamped,
)
from riskloom.operators.history import MAX_WINDOW_SECONDS, add_history_features
from riskloom.operators.ordering import fits_one_task
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize, union_all
from riskloom.schema import AFTER_DELIVERIES, BEFORE_DELIVERIES

_ORDER = ("time_s", "_arrival", "row_id")
_IS_NEW = f"_arrival = {AFTER_DELIVERIES}"
# In compacted history, a row is either an amount with its count in ``_copies``, for the running median, or an
# aggregate of ``_folded`` transactions with their ``_total``. These columns are null in all other rows.
_COMPACTION_COLUMNS = ("_copies", "_folded", "_total")


def add_features_from_history(history: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the timestamped rows of ``new_df`` with their features.

    On timestamp ties, history sorts first, ordered by ``batch_no`` if present. If only one side
    has string card IDs, both are compared as strings.
    """
    require_time_and_amount(new_df, "input")
    if {dict(df.dtypes).get("card_id") for df in (history, new_df)} == {
        "string",
        "bigint",
    }:
        history, new_df = (
            with_sql_columns(df, card_id="string(card_id)") for df in (history, new_df)
        )
    past_df = _to_history_rows(history).drop(
        *(name for name in HISTORY_COLUMNS if name not in new_df.columns)
    )
    combined_df, n_rows = _impute_amounts(
        union_all(
            [
                with_sql_columns(
                    filter_timestamped(new_df), _arrival=str(AFTER_DELIVERIES)
                ),
                past_df,
            ]
        )
    )
    if not fits_one_task(new_df.sparkSession, n_rows):
        past_df = _select_relevant_history(
            combined_df.filter(f"NOT {_IS_NEW}"), new_df, n_rows
        )
        combined_df = materialize(union_all([combined_df.filter(_IS_NEW), past_df]))
        n_rows = combined_df.count()
    return finalise_features(
        add_history_features(combined_df, _ORDER, n_rows, weight="_folded").filter(
            _IS_NEW
        ),
        new_df.columns,
    )


def compact_history(history: DataFrame, until: float) -> DataFrame:
    """Compact the history before ``until``. The result is valid for new transactions at least a day after that."""
    past_df = _to_history_rows(history).filter(f"time_s < {double_literal(until)}")
    non_null_df = past_df.filter("amount IS NOT NULL")
    if not non_null_df.isEmpty():
        amount_counts_df = summarise(
            non_null_df,
            ["amount"],
            _copies="count(*)",
            **{name: f"min({name})" for name in _ORDER},
        )
        card_totals_df = _compact_rows(
            _impute_amounts(past_df)[0], is_kept="false"
        ).withColumnRenamed("filled_amount", "_total")
        past_df = union_all([amount_counts_df, card_totals_df])
    return past_df.withColumnRenamed("_arrival", "batch_no")


def _to_history_rows(history: DataFrame) -> DataFrame:
    require_time_and_amount(history, "history")
    columns = (
        name
        for name in (*HISTORY_COLUMNS, *_COMPACTION_COLUMNS)
        if name in history.columns
    )
    batch_no = "batch_no" if "batch_no" in history.columns else "NULL"
    return filter_timestamped(
        history.selectExpr(
            *columns, f"coalesce({batch_no}, {BEFORE_DELIVERIES}) AS _arrival"
        )
    )


def _impute_amounts(df: DataFrame) -> tuple[DataFrame, int]:
    """Return rows representing ``_folded`` transactions totalling ``filled_amount``, and an upper bound on the row count."""
    if "_folded" not in df.columns:
        return fill_amounts(with_sql_columns(df, _folded="1L"), _ORDER)
    imputed_df, _ = fill_amounts(
        df.filter("_folded IS NULL"), _ORDER, weight="coalesce(_copies, 1)"
    )
    uncompacted_df = with_sql_columns(
        imputed_df.filter("_copies IS NULL"), _folded="1L"
    )
    return (
        uncompacted_df.unionByName(
            with_sql_columns(df.filter("_folded IS NOT NULL"), filled_amount="_total")
        ),
        df.count(),
    )


def _select_relevant_history(
    past_df: DataFrame, new_df: DataFrame, n_rows: int
) -> DataFrame:
    """Select rows that precede a new row of the same card, compacting those too old for its lookback windows."""
    time_bounds = {"_earliest": "min(time_s)", "_latest": "max(time_s)"}
    if "card_id" in new_df.columns:
        past_df = join_lookup(
            past_df,
            summarise(new_df, ["card_id"], **time_bounds),
            "card_id",
            n_rows=n_rows,
        )
    else:
        earliest, latest = summarise(new_df, [], **time_bounds).first()
        past_df = with_sql_columns(
            past_df, _earliest=double_literal(earliest), _latest=double_literal(latest)
        )
    return _compact_rows(
        past_df.filter("time_s <= _latest"),
        is_kept=f"time_s >= _earliest - {MAX_WINDOW_SECONDS}",
    )


def _compact_rows(df: DataFrame, is_kept: str) -> DataFrame:
    """Aggregate to one row per card and category, leaving rows that match ``is_kept`` uncompacted."""
    row_key_exprs = {f"_own_{name}": f"if({is_kept}, {name}, NULL)" for name in _ORDER}
    return summarise(
        with_sql_columns(df, **row_key_exprs),
        [
            *(name for name in ("card_id", "category") if name in df.columns),
            *row_key_exprs,
        ],
        **{name: f"max({name})" for name in _ORDER},
        _folded="sum(_folded)",
        filled_amount=sum_amounts("filled_amount"),
    ).drop(*row_key_exprs)
