"""Tests that streaming output is unaffected by micro-batch boundaries and mid-run failures."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.functions.sql import with_sql_columns
from riskloom.plans import streams_sql
from riskloom.schema import MEASURES
from riskloom.sources.detectors import read_detector
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table
from riskloom.streaming import card_features, ingestion, monitoring, scoring
from riskloom.streaming.runner import LateDataError, read_deliveries, read_stream
from tests.comparing import assert_same_rows, run_sql


class FailAfterWriteStore(Store):
    """Table store that raises right after writing a part, so the micro-batch is never committed."""

    def append_once(self, name, part, df):
        super().append_once(name, part, df)
        raise ConnectionError("made-up crash")


def run_with_crash_and_restart(
    job, batches, store, read_source=read_deliveries
) -> None:
    """Run ``job`` on the first batch, then inject a failure on the second batch and restart it."""
    inbox_path = store.path("inbox")
    first_df, second_df = batches
    store.append_once("inbox", 1, first_df)
    job(read_source(store.spark, inbox_path), store)
    if read_source is read_deliveries:
        uncommitted_dir = Path(inbox_path, "2", "v00001")
        uncommitted_dir.mkdir(parents=True)
        pq.write_table(second_df.toArrow(), uncommitted_dir / "part-0.parquet")
    store.append_once("inbox", 2, second_df)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(
            read_source(store.spark, inbox_path),
            FailAfterWriteStore(store.spark, store.root),
        )
    job(read_source(store.spark, inbox_path), store)


def assert_late_rows_quarantined(job, deliveries, store) -> None:
    """Assert that new rows with a completed or null batch number are quarantined and reported once, ignoring replays."""
    replayed_df = deliveries.filter("batch_no = 2")
    late_df = with_sql_columns(replayed_df, row_id="-row_id").union(
        with_sql_columns(
            replayed_df, row_id="row_id + 1000000000000", batch_no="int(NULL)"
        )
    )
    store.append_once("inbox", 3, replayed_df.union(late_df))
    with pytest.raises(LateDataError):
        job(read_deliveries(store.spark, store.path("inbox")), store)
    job(read_deliveries(store.spark, store.path("inbox")), store)
    assert_same_rows(store.read_parts("stragglers", deliveries.schema), late_df)


@pytest.fixture
def deliveries(spark, rough_dir):
    return read_table(spark, rough_dir, "new_transactions")


@pytest.fixture
def whole_deliveries(deliveries):
    return deliveries.filter("batch_no <= 3"), deliveries.filter("batch_no > 3")


@pytest.fixture
def mixed_pieces(deliveries):
    return deliveries.filter("hash(row_id) > 0"), deliveries.filter("hash(row_id) <= 0")


def test_requests_are_ingested_exactly_once_despite_late_duplicates(
    spark, medium_dir, store
):
    requests_df = read_table(spark, medium_dir, "score_requests")
    batches = (requests_df.filter("hash(request_id) > 0"), requests_df)
    run_with_crash_and_restart(
        ingestion.ingest_requests,
        batches,
        store,
        lambda _, path: read_stream(spark, f"{path}/*/*", "score_requests"),
    )
    ingested_df = ingestion.read_ingested_transactions(store)
    assert_same_rows(
        ingested_df, run_sql(streams_sql.STREAM_INGEST_REQUESTS, medium_dir)
    )
    rejected_df = requests_df.select("request_id").subtract(
        ingested_df.select("request_id")
    )
    assert_same_rows(store.read_parts("quarantine", "request_id bigint"), rejected_df)


def test_deduplication_state_persists_across_restarts(
    whole_deliveries, rough_dir, store
):
    first_df, second_df = whole_deliveries
    duplicates_df = first_df.withColumns(
        {"batch_no": first_df.batch_no + 9, "row_id": -first_df.row_id}
    )
    run_with_crash_and_restart(
        ingestion.drop_repeats_on_arrival,
        (first_df, second_df.union(duplicates_df)),
        store,
    )
    assert_same_rows(
        ingestion.read_deduplicated_transactions(store),
        run_sql(streams_sql.STREAM_DEDUP, rough_dir),
    )


def test_card_feature_stream_recovers_after_crash(
    deliveries, whole_deliveries, rough_dir, store
):
    run_with_crash_and_restart(
        card_features.compute_features_on_arrival, whole_deliveries, store
    )
    assert_late_rows_quarantined(
        card_features.compute_features_on_arrival, deliveries, store
    )
    features_df = card_features.read_streamed_features(store)
    assert_same_rows(features_df, run_sql(streams_sql.STREAM_CARD_FEATURES, rough_dir))
    status_counts_df = (
        card_features.read_status_counts(store).groupBy("status").sum("n_rows")
    )
    assert dict(status_counts_df.collect()) == dict(
        features_df.groupBy("status").count().collect()
    )


def test_each_delivery_is_scored_and_appended_to_history_once(
    spark, deliveries, whole_deliveries, rough_dir, store
):
    detector = read_detector(spark, rough_dir, "card_main")
    history_df = read_table(spark, rough_dir, "card_transactions")
    job = partial(scoring.score_on_arrival, detector=detector, history=history_df)
    run_with_crash_and_restart(job, whole_deliveries, store)
    assert_late_rows_quarantined(job, deliveries, store)
    scores_df = scoring.read_streamed_scores(store)
    assert_same_rows(
        scores_df, run_sql(streams_sql.STREAM_SCORE_WITH_HISTORY, rough_dir)
    )
    assert_same_rows(
        store.read_parts("history", "row_id bigint"), scores_df.select("row_id")
    )


def test_multi_file_delivery_waits_for_success_marker(spark, deliveries, store):
    rows = deliveries.filter("batch_no = 1").toArrow()
    delivery_dir = Path(store.path("inbox/monday morning"))
    delivery_dir.mkdir(parents=True)

    def run_and_count_rows() -> int:
        card_features.compute_features_on_arrival(
            read_deliveries(spark, store.path("inbox")), store
        )
        return card_features.read_streamed_features(store).count()

    pq.write_table(rows[:5], delivery_dir / "first.parquet")
    assert run_and_count_rows() == 0
    pq.write_table(rows[5:], delivery_dir / "second.parquet")
    (delivery_dir / "_SUCCESS").touch()
    assert run_and_count_rows() == len(rows)
    (invalid_dir := delivery_dir.with_name("monday [late]")).mkdir()
    (invalid_dir / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="file pattern"):
        run_and_count_rows()


def test_alert_rate_tracking_handles_out_of_order_rows(
    spark, mixed_pieces, rough_dir, store
):
    detector = read_detector(spark, rough_dir, "raw_only")
    run_with_crash_and_restart(
        partial(monitoring.track_alert_rate, detector=detector), mixed_pieces, store
    )
    assert_same_rows(
        monitoring.read_alert_rates(store),
        run_sql(streams_sql.STREAM_ALERT_RATE, rough_dir),
    )


def test_drift_tracking_handles_deliveries_split_across_micro_batches(
    spark, mixed_pieces, rough_dir, store
):
    monitoring.freeze_baseline(
        read_table(spark, rough_dir, "card_transactions"), MEASURES, store
    )
    monitoring.freeze_baseline(mixed_pieces[0], MEASURES, store)
    run_with_crash_and_restart(
        partial(monitoring.track_drift, features=MEASURES), mixed_pieces, store
    )
    assert_same_rows(
        monitoring.read_delivery_drift(store),
        run_sql(streams_sql.STREAM_DRIFT, rough_dir),
    )
