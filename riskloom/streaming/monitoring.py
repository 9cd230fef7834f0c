"""Monitor a stream's alert rate over event time and its feature drift from the training history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.clock import DAY, HOUR
from riskloom.functions.sql import array, with_sql_columns, summarise
from riskloom.models.detector import Detector
from riskloom.operators.drift import (
    BASELINE_SCHEMA,
    drift_from_baseline,
    feature_baseline,
)
from riskloom.operators.features import filter_timestamped
from riskloom.runtime import materialize
from riskloom.sources.store import Store
from riskloom.streaming.runner import process_available, upsert

WINDOW_WIDTHS = (HOUR, DAY)
_RATES_SCHEMA = "width_s int, window_start_s bigint, n_scored bigint, n_alerts bigint, alert_pct double"
_WINDOW_KEYS = ["width_s", "window_start_s"]


def track_alert_rate(deliveries: DataFrame, store: Store, detector: Detector) -> None:
    """Update ``alert_rates`` for one-hour tumbling windows and one-day windows that slide hourly.

    There is no watermark, because late rows must always be counted. State still stays small: the stream only
    aggregates by hour, and each updated hour's delta is added to the windows that contain it.
    """
    scored_df = with_sql_columns(
        detector.decide(filter_timestamped(deliveries)),
        hour_s=f"floor(time_s / {HOUR}) * {HOUR}",
    )
    windows_expr = array(
        f"struct({width} AS width_s, hour_s - {offset} AS window_start_s)"
        for width in WINDOW_WIDTHS
        for offset in range(0, width, HOUR)
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        stored_df = read_alert_rates(store, before=batch_id).drop("alert_pct")
        hourly_df = stored_df.filter(f"width_s = {HOUR}")
        previous_df = hourly_df.selectExpr(
            "window_start_s AS hour_s", "struct(n_scored, n_alerts) AS was"
        )
        delta_exprs = (
            f"{name} - coalesce(was.{name}, 0) AS {name}"
            for name in ("n_scored", "n_alerts")
        )
        deltas_df = (
            materialize(updates_df)
            .join(previous_df, "hour_s", "left")
            .selectExpr(f"inline({windows_expr})", *delta_exprs)
        )
        merged_df = summarise(
            stored_df.unionByName(deltas_df),
            _WINDOW_KEYS,
            n_scored="sum(n_scored)",
            n_alerts="sum(n_alerts)",
        )
        store.append_once(
            "alert_rates",
            batch_id,
            with_sql_columns(merged_df, alert_pct="100 * n_alerts / n_scored"),
        )

    process_available(
        summarise(scored_df, ["hour_s"], n_scored="count(*)", n_alerts="sum(is_alert)"),
        store,
        write_batch,
        mode="update",
    )


def read_alert_rates(store: Store, before: int | None = None) -> DataFrame:
    return store.read_last_part("alert_rates", _RATES_SCHEMA, before)


def freeze_baseline(history: DataFrame, features: Sequence[str], store: Store) -> None:
    """Write the baseline bins used by ``track_drift`` if they do not already exist."""
    if not store.has("drift_baseline"):
        store.write("drift_baseline", feature_baseline(history, features))


def track_drift(deliveries: DataFrame, store: Store, features: Sequence[str]) -> None:
    """Upsert metrics per delivery and feature into ``drift``. A delivery may span multiple micro-batches."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert(
            store, "drift", batch_id, materialize(updates_df), ["batch_no", "feature"]
        )

    baseline = store.read("drift_baseline", BASELINE_SCHEMA)
    process_available(
        drift_from_baseline(deliveries, features, baseline, ["batch_no"]),
        store,
        write_batch,
        mode="update",
    )


def read_delivery_drift(store: Store) -> DataFrame:
    return store.read_last_part(
        "drift",
        "batch_no int, feature string, n_actual bigint, psi double, status string",
    )
