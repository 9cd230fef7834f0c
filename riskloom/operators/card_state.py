"""Compact per-card state for computing features incrementally, without rescanning the full history.

The state is shaped like a transaction table. A card's last 24 hours are kept as individual transactions; older
ones are aggregated into one weighted row per category. A card is never collected into a single row or task, so
even a hot key with a third of all traffic is handled safely.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.money import sum_amounts
from riskloom.functions.sql import with_sql_columns, summarise
from riskloom.operators.history import (
    MAX_WINDOW_SECONDS,
    SPENDING_FEATURES,
    VELOCITY_FEATURES,
    add_history_features,
)
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize, materialize_summary
from riskloom.schema import BEFORE_DELIVERIES
from riskloom.sources.store import Store

_STATE_FIELDS = """category string, time_s double, batch_no int, row_id bigint,
    n_rows bigint, n_amounts bigint, amount_sum double"""
STATE_SCHEMA = f"card_id bigint, {_STATE_FIELDS}"
STATE_FEATURES = [*VELOCITY_FEATURES, *SPENDING_FEATURES]


@dataclass(frozen=True)
class StoredCardState:
    """Persisted card state. A batch's partition holds only the cards it updated; a card's latest partition is current.

    Every ``snapshot_every``-th partition is a full snapshot of all cards, so readers can skip older partitions.
    """

    store: Store
    card_type: str = "bigint"
    snapshot_every: int = 32

    def applied(self) -> list[int]:
        return self.store.parts("card_state")

    def read(
        self, before: float = math.inf, cards: DataFrame | None = None
    ) -> DataFrame:
        """Read the state produced by batches numbered below ``before``, optionally filtered to ``cards``."""
        snapshots = [
            batch_no
            for batch_no in self.applied()[:: self.snapshot_every]
            if batch_no < before
        ]
        schema = f"card_id {self.card_type}, {_STATE_FIELDS}, part bigint"
        rows = self.store.read_parts(
            "card_state", schema, before, since=max(snapshots, default=-math.inf)
        )
        rows = rows if cards is None else rows.join(cards, "card_id", "left_semi")
        latest_partitions = summarise(rows, ["card_id"], last_part="max(part)")
        return (
            join_lookup(rows, latest_partitions, "card_id")
            .filter("part = last_part")
            .drop("part", "last_part")
        )

    def of_cards_in(self, transactions: DataFrame, before: int) -> DataFrame:
        """Return the prior state of only the cards that appear in ``transactions``."""
        return materialize(
            self.read(
                before,
                materialize_summary(
                    transactions.select("card_id").distinct(), broadcast=True
                ),
            )
        )

    def upsert(
        self, batch_no: int, prior_state: DataFrame, transactions: DataFrame
    ) -> None:
        """Merge batch ``batch_no`` into its cards' ``prior_state`` and write the result, unless already stored."""
        state = upsert_state(prior_state, transactions)
        n_prior_batches = sum(part < batch_no for part in self.applied())
        if n_prior_batches and n_prior_batches % self.snapshot_every == 0:
            state = state.unionByName(
                join_lookup(
                    self.read(batch_no),
                    get_last_transaction_times(prior_state),
                    "card_id",
                    "left_anti",
                )
            )
        self.store.append_once(
            "card_state", batch_no, with_sql_columns(state, part=f"{batch_no}L")
        )


def upsert_state(state: DataFrame, transactions: DataFrame) -> DataFrame:
    """Merge transactions into the state: insert new cards, update matching ones and keep the rest."""
    rows = _add_recency_flag(state.unionByName(_to_state_rows(transactions)))
    compacted = summarise(
        with_sql_columns(
            rows,
            own_batch="if(is_recent, batch_no, NULL)",
            own_row="if(is_recent, row_id, NULL)",
        ),
        ["card_id", "category", "own_batch", "own_row"],
        **{name: f"max({name})" for name in ("time_s", "batch_no", "row_id")},
        n_rows="sum(n_rows)",
        n_amounts="sum(n_amounts)",
        amount_sum=sum_amounts("amount_sum"),
    )
    return compacted.drop("own_batch", "own_row")


def get_last_transaction_times(state: DataFrame) -> DataFrame:
    """Return the time of each card's latest transaction."""
    return summarise(state, ["card_id"], last_time_s="max(time_s)")


def summarise_cards(state: DataFrame) -> DataFrame:
    """Return one row per card with its totals, categories and last 24 hours of activity."""
    return summarise(
        _add_recency_flag(state),
        ["card_id"],
        n_rows="sum(n_rows)",
        n_amounts="sum(n_amounts)",
        amount_sum=sum_amounts("amount_sum"),
        last_time_s="max(time_s)",
        categories="sort_array(collect_set(category))",
        recent_cnt="sum(if(is_recent, n_rows, 0))",
        recent_sum=sum_amounts("if(is_recent, amount_sum, 0)"),
        last_batch_no="max(batch_no)",
    )


def compute_features_from_state(state: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return ``row_id`` and history features. Transactions must have an amount and must not predate the state."""
    rows = with_sql_columns(state, is_new="false").unionByName(
        with_sql_columns(_to_state_rows(transactions), is_new="true")
    )
    rows = with_sql_columns(
        rows,
        filled_amount="amount_sum",
        _arrival=f"coalesce(batch_no, {BEFORE_DELIVERIES})",
    )
    with_features = add_history_features(
        rows, ("time_s", "_arrival", "row_id"), rows.count(), weight="n_rows"
    )
    return with_features.filter("is_new").select("row_id", *STATE_FEATURES)


def _to_state_rows(transactions: DataFrame) -> DataFrame:
    batch_no_expr = (
        "batch_no" if "batch_no" in transactions.columns else "int(NULL) AS batch_no"
    )
    return transactions.filter("card_id IS NOT NULL AND time_s IS NOT NULL").selectExpr(
        *("card_id", "category", "time_s", batch_no_expr, "row_id"),
        "1L AS n_rows",
        "bigint(amount IS NOT NULL) AS n_amounts",
        "coalesce(amount, 0) AS amount_sum",
    )


def _add_recency_flag(df: DataFrame) -> DataFrame:
    with_last_time = join_lookup(df, get_last_transaction_times(df), "card_id")
    return with_sql_columns(
        with_last_time, is_recent=f"time_s >= last_time_s - {MAX_WINDOW_SECONDS}"
    )
