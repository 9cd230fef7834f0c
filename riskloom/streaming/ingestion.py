"""Streaming ingestion jobs that parse requests into transactions and deduplicate deliveries."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.sql import summarise
from riskloom.operators.cleaning import get_dedup_columns
from riskloom.runtime import run_concurrently, materialize
from riskloom.schema import TRANSACTION_SCHEMA, TABLE_SCHEMAS, to_ddl
from riskloom.sources.requests import parse_requests, explode_request_transactions
from riskloom.sources.store import Store
from riskloom.streaming.runner import process_available


def ingest_requests(requests: DataFrame, store: Store) -> None:
    """Append each new request's transactions to ``transactions``, and rejected requests to ``quarantine``.

    Duplicates can arrive arbitrarily late, so requests are deduplicated by ID without a watermark.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_requests(batch_df, with_history=False))
        rejected_df = parsed_df.filter("status != 'ok'").selectExpr(
            "request_id", "received_at", "payload", "status AS reason"
        )
        transactions_df = explode_request_transactions(parsed_df).drop("is_new")
        steps = {
            "quarantine": lambda: store.append_once(
                "quarantine", batch_id, rejected_df
            ),
            "transactions": lambda: store.append_once(
                "transactions", batch_id, transactions_df
            ),
        }
        run_concurrently(store.spark, steps)

    process_available(
        requests.mapInArrow(
            _deduplicate_within_batches, requests.schema
        ).dropDuplicates(["request_id"]),
        store,
        write_batch,
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by request ID. This is stateless and keeps a hot key from overloading one task."""
    for batch in batches:
        yield batch.take(pc.index_in(batch["request_id"].unique(), batch["request_id"]))


def read_ingested_transactions(store: Store) -> DataFrame:
    return store.read_parts(
        "transactions", f"request_id bigint, item_no int, {to_ddl(TRANSACTION_SCHEMA)}"
    )


def drop_repeats_on_arrival(deliveries: DataFrame, store: Store) -> None:
    """Append each transaction's first occurrence to ``first_arrivals``, dropping duplicates however late they arrive.

    ``dropDuplicates`` would keep an arbitrary row. An aggregation keeps the earliest and combines duplicates
    map-side, before the shuffle. Its state also tracks the timestamps of the first and last micro-batch containing
    the row, which are stable when a micro-batch is replayed; a row is new while the two are equal.
    """
    timestamped_df = deliveries.selectExpr("*", "current_timestamp() AS _batch_time")
    deduplicated_df = summarise(
        timestamped_df,
        get_dedup_columns(deliveries),
        earliest="min(struct(batch_no, row_id))",
        is_new="min(_batch_time) = max(_batch_time)",
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        new_df = (
            updates_df.filter("is_new")
            .select("earliest.*", "*")
            .select(*deliveries.columns)
        )
        store.append_once("first_arrivals", batch_id, materialize(new_df))

    process_available(deduplicated_df, store, write_batch, mode="update")


def read_deduplicated_transactions(store: Store) -> DataFrame:
    return store.read_parts("first_arrivals", to_ddl(TABLE_SCHEMAS["new_transactions"]))
