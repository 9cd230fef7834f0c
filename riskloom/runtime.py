"""Spark execution helpers: checkpointing, size-checked collects and broadcasts, and concurrent steps."""

import math
import tempfile
import time
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 << 20
MAX_SUMMARY_ROWS = 100_000
MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")

_n_concurrent_steps = ContextVar("n_sharing", default=1)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame, partition_expr: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet so steps that read a few columns of a wide table benefit from column pruning.

    If given, the SQL expression ``partition_expr`` partitions the output, which lets filters skip whole files.
    """
    staging_dir = f"{get_shared_dir(df.sparkSession)}/riskloom-stage-{uuid.uuid4().hex}"
    writer = (
        df.withColumn("filed_by", F.expr(partition_expr)).write.partitionBy("filed_by")
        if partition_expr
        else df.write
    )
    writer.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(
        staging_dir, recursiveFileLookup=bool(partition_expr)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it has enough partitions already."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as settings, to the driver. Raise instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast join hint, or a sort-merge join hint if the measured size is too large to broadcast."""
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def materialize_summary(summary_df: DataFrame, broadcast: bool = False) -> DataFrame:
    """Materialize a summary, such as one row per model, for reuse.

    A small result is collected into a local DataFrame, with an optional ``broadcast`` hint. A large one is checkpointed.
    """
    arrow_table = summary_df.limit(MAX_SUMMARY_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_SUMMARY_ROWS:
        return materialize(summary_df)
    local_df = summary_df.sparkSession.createDataFrame(arrow_table)
    return broadcast_if_small(local_df, arrow_table.nbytes) if broadcast else local_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Converting via Arrow keeps Python workers out of the query plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type.toNullable()))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[Hashable, Callable[[], object]],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> dict:
    """Run independent steps in a thread pool so their Spark jobs share the cluster. Return results keyed by name."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def run_with_shared_cores(
    spark: SparkSession, steps: Mapping[Hashable, Callable[[], object]]
) -> dict:
    """Run steps of similar duration, such as refits, concurrently. ``get_allocated_cores`` gives each step's share."""
    n_concurrent = _n_concurrent_steps.get() * min(len(steps), MAX_CONCURRENT_STEPS)

    def run_step(step: Callable[[], Result]) -> Result:
        _n_concurrent_steps.set(n_concurrent)
        return step()

    return run_concurrently(
        spark, {name: partial(run_step, step) for name, step in steps.items()}
    )


def get_allocated_cores(spark: SparkSession) -> int:
    """Return the current step's core count: all cores, or its share if started by ``run_with_shared_cores``."""
    return math.ceil(spark.sparkContext.defaultParallelism / _n_concurrent_steps.get())


def run_timed(step: Callable[[], Result]) -> tuple[Result, float]:
    """Run a step and return its result and wall-clock seconds, including time spent waiting on concurrent steps."""
    start = time.perf_counter()
    return step(), round(time.perf_counter() - start, 3)
