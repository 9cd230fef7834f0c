"""An incrementally maintained velocity feature table that handles late-arriving transactions.

A late transaction changes the features of subsequent transactions on the same card. A merge recomputes
only the affected cards and time ranges, then appends the new and changed rows as the table's next part.
The table is merge-on-read: the latest revision of each row is applied on top of the initial load.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_sql_columns, summarise
from riskloom.operators.features import filter_timestamped
from riskloom.operators.history import MAX_WINDOW_SECONDS, add_history_features
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize, union_all
from riskloom.sources.store import Store

HISTORY, DELIVERED = 0, 1
VALUE_COLUMNS = ["prior_cnt_1h", "prior_cnt_24h", "secs_since_prev"]
_KEY_COLUMNS = ["source", "row_id"]
_INPUT_COLUMNS = [*_KEY_COLUMNS, "time_s", "card_id"]
_SCHEMA = (
    "source int, row_id bigint, time_s double, card_id bigint,"
    " prior_cnt_1h bigint, prior_cnt_24h bigint, secs_since_prev double, change_type string, revision int"
)


@dataclass(frozen=True)
class VelocityTable:
    """Velocity features keyed by ``source`` and ``row_id``. On timestamp ties, the lower source sorts first."""

    store: Store
    name: str = "velocity"

    def load(self, history: DataFrame) -> None:
        """Run the initial load from ``history`` if the table does not exist."""
        if not self.store.parts(self.name):
            self._commit(
                0,
                with_sql_columns(
                    _compute_velocity(_select_inputs(history, HISTORY)),
                    change_type="'load'",
                ),
            )

    def read(self) -> DataFrame:
        """Return the latest revision of each row. Only revised rows are shuffled."""
        df = self.store.read_parts(self.name, _SCHEMA)
        revision_rank = (
            "row_number() OVER (PARTITION BY source, row_id ORDER BY revision DESC)"
        )
        revised_df = (
            with_sql_columns(df.filter("revision > 0"), age=revision_rank)
            .filter("age = 1")
            .drop("age")
        )
        unchanged_df = df.filter("revision = 0").join(
            revised_df, _KEY_COLUMNS, "left_anti"
        )
        return unchanged_df.unionByName(revised_df).select(
            *_INPUT_COLUMNS, *VALUE_COLUMNS
        )

    def merge(self, transactions: DataFrame, source: int = DELIVERED) -> DataFrame:
        """Insert new transactions, update the existing rows they affect, and return the inserts and updates."""
        revision = max(self.store.parts(self.name), default=-1) + 1
        existing_df = self.read()
        new_df = materialize(
            _select_inputs(transactions, source).join(
                existing_df.filter(f"source = {source}"), _KEY_COLUMNS, "left_anti"
            )
        )
        lookback_df = _get_lookback_rows(
            existing_df, summarise(new_df, ["card_id"], earliest="min(time_s)")
        )
        recomputed_df = _compute_velocity(materialize(union_all([new_df, lookback_df])))
        changed_df = recomputed_df.filter(
            f"was IS NULL OR (time_s >= earliest AND was != struct({', '.join(VALUE_COLUMNS)}))"
        )
        return self._commit(
            revision,
            with_sql_columns(
                changed_df, change_type="if(was IS NULL, 'insert', 'update')"
            ),
        )

    def _commit(self, revision: int, df: DataFrame) -> DataFrame:
        part_df = df.selectExpr(
            *_INPUT_COLUMNS, *VALUE_COLUMNS, "change_type", f"{revision} AS revision"
        )
        return self.store.append_once(self.name, revision, part_df)


def _select_inputs(transactions: DataFrame, source: int) -> DataFrame:
    return with_sql_columns(
        filter_timestamped(transactions), source=str(source)
    ).select(*_INPUT_COLUMNS)


def _compute_velocity(df: DataFrame) -> DataFrame:
    return add_history_features(
        with_sql_columns(df, filled_amount="0D"), ("time_s", *_KEY_COLUMNS), df.count()
    )


def _get_lookback_rows(existing_df: DataFrame, affected_cards: DataFrame) -> DataFrame:
    """Return the existing rows needed to recompute features for ``affected_cards``.

    Each card's range starts at the last row before the longest lookback window of its ``earliest`` new row.
    """
    n_rows = existing_df.count()
    card_history = join_lookup(existing_df, affected_cards, "card_id", n_rows=n_rows)
    last_time_before_window = (
        f"max(time_s) FILTER (WHERE time_s < earliest - {MAX_WINDOW_SECONDS})"
    )
    start_times = summarise(
        card_history,
        ["card_id", "earliest"],
        start=f"coalesce({last_time_before_window}, min(time_s))",
    )
    lookback_df = join_lookup(
        existing_df, start_times, "card_id", n_rows=n_rows
    ).filter("time_s >= start")
    return lookback_df.selectExpr(
        *_INPUT_COLUMNS, "earliest", f"struct({', '.join(VALUE_COLUMNS)}) AS was"
    )
