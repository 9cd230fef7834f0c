"""Streaming jobs over the standard tables. Each job returns its final output table.

``new_transactions`` is replayed one delivery at a time, restarting from the checkpoint between deliveries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.scoring import MAIN_DETECTOR, RAW_DETECTOR
from riskloom.schema import MEASURES
from riskloom.sources.detectors import read_detector
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, scan_table, table_path
from riskloom.streaming import card_features, ingestion, monitoring, scoring
from riskloom.streaming.runner import read_stream, replay


def stream_ingest_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the JSON request log into a typed transaction table, processing each request exactly once."""
    store = Store.at(spark, output_dir)
    # A glob pattern lets the log be streamed whether it is a single file or a directory.
    ingestion.ingest_requests(
        read_stream(spark, table_path(data_dir, "{score_requests}"), "score_requests"),
        store,
    )
    return ingestion.read_ingested_transactions(store)


def stream_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate new transactions within and across deliveries, keeping the first occurrence."""
    store = Store.at(spark, output_dir)
    replay(
        _read_new_transactions(spark, data_dir),
        store,
        ingestion.drop_repeats_on_arrival,
    )
    return ingestion.read_deduplicated_transactions(store)


def stream_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute velocity and history features incrementally. Late and incomplete rows are flagged and skipped."""
    store = Store.at(spark, output_dir)
    replay(
        _read_new_transactions(spark, data_dir),
        store,
        card_features.compute_features_on_arrival,
    )
    return card_features.read_streamed_features(store)


def stream_score_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each delivery with the main detector against the card history and all earlier deliveries."""
    store = Store.at(spark, output_dir)
    detector = read_detector(spark, data_dir, MAIN_DETECTOR)
    history_df = scan_table(spark, data_dir, "card_transactions")
    replay(
        _read_new_transactions(spark, data_dir),
        store,
        partial(scoring.score_on_arrival, detector=detector, history=history_df),
    )
    return scoring.read_streamed_scores(store)


def stream_alert_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the history-free detector's alert rate over hourly and sliding 24-hour event-time windows."""
    store = Store.at(spark, output_dir)
    detector = read_detector(spark, data_dir, RAW_DETECTOR)
    replay(
        _read_new_transactions(spark, data_dir),
        store,
        partial(monitoring.track_alert_rate, detector=detector),
    )
    return monitoring.read_alert_rates(store)


def stream_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the drift of every measure in each delivery against fixed baseline bins from the card history."""
    store = Store.at(spark, output_dir)
    monitoring.freeze_baseline(
        read_table(spark, data_dir, "card_transactions"), MEASURES, store
    )
    replay(
        _read_new_transactions(spark, data_dir),
        store,
        partial(monitoring.track_drift, features=MEASURES),
    )
    return monitoring.read_delivery_drift(store)


def _read_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_transactions")
