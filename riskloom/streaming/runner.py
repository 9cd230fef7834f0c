"""Read files as a stream and run jobs over all available data.

Each job stores its checkpoint alongside its tables and stops once it has caught up. Calling it again, after
new files arrive or after a crash, resumes from that checkpoint. Sinks are idempotent: each numbered part is
written at most once, so a replayed micro-batch produces no duplicates.
"""

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.missing import nan_to_null
from riskloom.runtime import union_all
from riskloom.schema import BEFORE_DELIVERIES, TABLE_SCHEMAS, to_ddl
from riskloom.sources.store import Store
from riskloom.sources.tables import delivery_numbers

# Approximate micro-batch size when processing a backlog of individual files.
MAX_BYTES_PER_TRIGGER = 64 << 30
GLOB_SYNTAX = re.compile(r"[][{}*?,\\]")

log = logging.getLogger(__name__)


class LateDataError(RuntimeError):
    """Raised when rows arrive after their delivery, or a later one, has finished. They are saved to ``stragglers``."""


def read_stream(
    spark: SparkSession,
    path: str,
    table: str = "new_transactions",
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern, using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return nan_to_null(reader.parquet(str(path)))


def read_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the folders under ``inbox`` that currently have a ``_SUCCESS`` marker. Call once per job run.

    A delivery written to its own folder is therefore read atomically, and partial writes are never read.
    Folder names with glob characters are rejected because Spark can read their files more than once.
    """
    folders = Store.at(spark, inbox).complete_folders()
    if invalid_folders := [folder for folder in folders if GLOB_SYNTAX.search(folder)]:
        raise ValueError(
            f"rename the delivery folder {invalid_folders[0]!r}: its name reads as a file pattern"
        )
    # With the default maxFileAge, Spark would skip a folder whose marker was written over a week after its files.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS["new_transactions"])).option(
        "maxFileAge", "36500d"
    )
    return nan_to_null(reader.parquet(f"{inbox}/{{{','.join(folders) or '_none'}}}"))


def process_available(
    stream: DataFrame,
    store: Store,
    sink: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run, calling ``sink`` with each micro-batch and its ID.

    For a stateful stream, the sink must evaluate the entire batch even if it was already written, because
    evaluation is what commits the stream's state.
    """
    writer = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=store.path("checkpoint")).awaitTermination()


def for_each_delivery(
    stream: DataFrame,
    store: Store,
    handler: Callable[[DataFrame, int], None],
    output_tables: Sequence[str],
) -> None:
    """Call ``handler`` with each delivery and its ``batch_no``, in ascending order; see ``read_deliveries``.

    ``handler`` must append every ``row_id`` to one of ``output_tables``. A finished delivery's results are immutable,
    and its rows are skipped if redelivered. Unseen rows whose ``batch_no`` is null or at most the last finished one
    are written to ``stragglers``, and ``LateDataError`` is raised after the remaining data has been processed.
    """
    late_counts = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_nos = delivery_numbers(batch_df)
        last_finished = max(store.parts("finished"), default=BEFORE_DELIVERIES)
        late_batch_nos = [
            batch_no
            for batch_no in batch_nos
            if batch_no is None or batch_no <= last_finished
        ]
        if late_batch_nos:
            min_batch_no = min(set(late_batch_nos) - {None}, default=last_finished)
            processed_ids = union_all(
                store.read_parts(name, "row_id bigint", since=min_batch_no)
                for name in output_tables
            )
            late_df = batch_df.filter(
                f"batch_no IS NULL OR batch_no <= {last_finished}"
            ).join(processed_ids, "row_id", "left_anti")
            if not late_df.isEmpty():
                late_counts.append(
                    store.append_once(
                        "stragglers", batch_id, late_df.select(batch_df.columns)
                    ).count()
                )
                log.error("%d rows came too late for their delivery", late_counts[-1])
        for batch_no in batch_nos[len(late_batch_nos) :]:
            with store.new_bundle(f"finished/{batch_no}"):
                handler(batch_df.filter(F.col("batch_no") == batch_no), batch_no)

    process_available(stream, store, process_batch)
    if late_counts:
        raise LateDataError(
            f"{sum(late_counts)} rows came too late for their delivery; see {store.path('stragglers')}"
        )


def upsert(
    store: Store, name: str, batch_id: int, updates_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert ``updates_df`` into table ``name`` on ``keys``, writing a full snapshot for this micro-batch."""
    unchanged_df = store.read_last_part(name, updates_df.schema, before=batch_id).join(
        updates_df, keys, "left_anti"
    )
    return store.append_once(name, batch_id, updates_df.unionByName(unchanged_df))


def replay(
    deliveries: DataFrame, store: Store, job: Callable[[DataFrame, Store], None]
) -> None:
    """Replay stored deliveries through a streaming ``job``, restarting it from its checkpoint for each delivery."""
    for batch_no in delivery_numbers(deliveries):
        store.append_once(
            "inbox", batch_no, deliveries.filter(F.col("batch_no") == batch_no)
        )
        job(read_deliveries(store.spark, store.path("inbox")), store)
