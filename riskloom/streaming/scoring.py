"""Score each incoming delivery using all prior transaction history."""

from pyspark.sql import DataFrame

from riskloom.functions.clock import DAY
from riskloom.functions.missing import nan_to_null
from riskloom.functions.sql import double_literal
from riskloom.models.detector import Detector
from riskloom.operators.features import HISTORY_COLUMNS, filter_timestamped
from riskloom.operators.history import MAX_WINDOW_SECONDS
from riskloom.operators.ordering import fits_one_task
from riskloom.operators.scoring_features import compact_history
from riskloom.runtime import run_concurrently, materialize_columns, union_all
from riskloom.sources.store import Store
from riskloom.streaming.runner import for_each_delivery

# The margin a new digest (compacted history) leaves for late rows, and its maximum lag before it is rebuilt.
DIGEST_SLACK, DIGEST_MAX_LAG = DAY // 2, 7 * DAY


def score_on_arrival(
    deliveries: DataFrame, store: Store, detector: Detector, history: DataFrame
) -> None:
    """Append each delivery to the ``scored`` and ``history`` tables; rows without a timestamp go to ``quarantine``.

    Each delivery is scored against the given history plus stored deliveries with a lower ``batch_no``. Deliveries
    already in ``scored`` are complete and are skipped. Pass ``history`` as a raw scan, without NaN conversion,
    so that the filter on old rows can be pushed down.
    """

    def process_delivery(delivery: DataFrame, batch_no: int) -> None:
        if batch_no in store.parts("scored"):
            return
        steps = {
            "history": lambda: store.append_once(
                "history", batch_no, filter_timestamped(delivery)
            ),
            "quarantine": lambda: store.append_once(
                "quarantine", batch_no, delivery.filter("time_s IS NULL")
            ),
            "earliest": lambda: delivery.selectExpr("min(time_s)").first()[0],
        }
        results = run_concurrently(store.spark, steps)
        prior_df = union_all(
            [history, store.read_parts("history", delivery.schema, before=batch_no)]
        )
        if detector.feature_mode != "none" and results["earliest"] is not None:
            prior_df = shortened_history(
                prior_df,
                results["earliest"] - MAX_WINDOW_SECONDS,
                store,
                read_once=True,
            )
        store.append_once(
            "scored",
            batch_no,
            detector.score(results["history"], nan_to_null(prior_df)),
        )

    for_each_delivery(deliveries, store, process_delivery, ["history", "quarantine"])


def read_streamed_scores(store: Store) -> DataFrame:
    return store.read_parts(
        "scored",
        "row_id bigint, batch_no int, risk_score double, is_alert int, risk_band string",
    )


def shortened_history(
    history: DataFrame, lookback_start: float, store: Store, read_once: bool = False
) -> DataFrame:
    """Replace old history with a stored, compacted digest so that each delivery scans only recent rows.

    If a late row's lookback window overlaps the digest, it is rebuilt with an earlier cutoff. Files that are not
    sorted by time cannot be pruned; set ``read_once`` to materialize the recent rows if the result is scanned often.
    """
    cutoff = (
        store.bundle("digest").read_record("span")["until"]
        if store.has("digest")
        else None
    )
    if cutoff is None and fits_one_task(store.spark, history.count()):
        return history
    if (
        cutoff is None
        or not lookback_start - DIGEST_MAX_LAG <= cutoff <= lookback_start
    ):
        cutoff = lookback_start - DIGEST_SLACK
        with store.new_bundle("digest") as bundle:
            bundle.write("rows", compact_history(nan_to_null(history), cutoff))
            bundle.write_record("span", {"until": cutoff})
    recent_df = history.filter(f"time_s >= {double_literal(cutoff)}")
    if read_once:
        required_columns = [
            name for name in (*HISTORY_COLUMNS, "batch_no") if name in recent_df.columns
        ]
        recent_df = materialize_columns(recent_df.select(required_columns))
    return union_all([store.bundle("digest").read("rows"), recent_df])
