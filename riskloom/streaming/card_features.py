"""Compute per-card history features for incoming deliveries.

Per-card state is stored in a table (see ``operators.card_state``) rather than in the streaming state store,
where a hot card's full day of transactions would be a single value processed by one task.
"""

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_sql_columns, summarise
from riskloom.operators.card_state import (
    StoredCardState,
    compute_features_from_state,
    get_last_transaction_times,
)
from riskloom.operators.features import HISTORY_COLUMNS
from riskloom.operators.skew import join_lookup
from riskloom.runtime import run_concurrently, materialize, union_all
from riskloom.sources.store import Store
from riskloom.streaming.runner import for_each_delivery

_FEATURES_SCHEMA = """row_id bigint, status string,
    prior_cnt_1h bigint, prior_cnt_24h bigint, prior_sum_1h double, prior_sum_24h double,
    secs_since_prev double, hist_mean_amount double, amount_vs_hist_mean double, is_new_category int"""
_STATUS_EXPR = """CASE WHEN card_id IS NULL OR time_s IS NULL OR amount IS NULL THEN 'incomplete'
    WHEN time_s < last_time_s THEN 'late' ELSE 'ok' END"""


def compute_features_on_arrival(deliveries: DataFrame, store: Store) -> None:
    """Append every row to ``features`` with its status; ``read_status_counts`` reports how many were rejected.

    Output is append-only, so a row older than its card's latest transaction is marked 'late' and has no features.
    """
    card_state = StoredCardState(store, dict(deliveries.dtypes)["card_id"])

    def process_delivery(delivery: DataFrame, batch_no: int) -> None:
        state_df = card_state.of_cards_in(delivery, before=batch_no)
        df = join_lookup(
            delivery.select("batch_no", *HISTORY_COLUMNS),
            get_last_transaction_times(state_df),
            "card_id",
            "left",
        )
        df = materialize(with_sql_columns(df, status=_STATUS_EXPR))
        accepted_df = df.filter("status = 'ok'")
        counts_df = summarise(df, ["batch_no", "status"], n_rows="count(*)")

        def write_features() -> DataFrame:
            features_df = with_sql_columns(
                compute_features_from_state(state_df, accepted_df), status="'ok'"
            )
            rejected_df = df.filter("status != 'ok'").select("row_id", "status")
            return store.append_once(
                "features", batch_no, union_all([features_df, rejected_df])
            )

        steps = {
            "features": write_features,
            "state": lambda: card_state.upsert(batch_no, state_df, accepted_df),
            "counts": lambda: store.append_once("status_counts", batch_no, counts_df),
        }
        run_concurrently(store.spark, steps)

    for_each_delivery(deliveries, store, process_delivery, ["features"])


def read_streamed_features(store: Store) -> DataFrame:
    return store.read_parts("features", _FEATURES_SCHEMA)


def read_status_counts(store: Store) -> DataFrame:
    return store.read_parts(
        "status_counts", "batch_no int, status string, n_rows bigint"
    )
