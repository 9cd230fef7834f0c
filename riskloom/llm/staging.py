"""Stage intermediate tables in the shared directory so they survive executor loss."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import get_shared_dir

Stage = Callable[[DataFrame], DataFrame]
Value = TypeVar("Value")

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep Arrow batches small: sending one to Python holds several copies outside the executor's heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}
ROWS_PER_FILE = 50_000
# Rows can be several megabytes, so use small row groups and start size checks at the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1000",
}


def stored(
    frame: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet to a new ``folder``, by default under the shared directory, and read it back.

    Upstream shuffle files are cleaned up immediately instead of waiting for garbage collection.
    """
    spark = frame.sparkSession
    folder = folder or new_staging_path(spark)
    with _temporary_conf(spark, SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
        frame.write.options(**PARQUET_OPTIONS).parquet(
            folder, partitionBy=list(partition_by) or None
        )
    return spark.read.schema(frame.schema).parquet(folder)


def compact(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame of up to roughly ``n_rows`` rows to avoid the overhead of small files."""
    return df.coalesce(n_rows // ROWS_PER_FILE + 1)


def new_staging_path(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/riskloom-corpus-{uuid.uuid4().hex}"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stored`` that writes to a temporary directory, which is deleted on exit."""
    folder = new_staging_path(spark)
    try:
        with _temporary_conf(spark, SMALL_BATCH_CONF):
            yield lambda frame: stored(frame, f"{folder}/{uuid.uuid4().hex}")
    finally:
        _delete_folder(spark, folder)


@contextmanager
def staged_in_parts(
    frame: DataFrame,
) -> Iterator[tuple[DataFrame, Callable[[int], None]]]:
    """Stage ``frame`` partitioned by ``part`` until exit, yielding it with a function to delete a partition early."""
    spark = frame.sparkSession
    folder = new_staging_path(spark)
    try:
        yield stored(frame, folder, ["part"]), lambda part: _delete_folder(
            spark, f"{folder}/part={part:d}"
        )
    finally:
        _delete_folder(spark, folder)


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size with its class definitions, so executors do not need the package installed.

    The payload is compressed because every executor stores a Python broadcast as an uncompressed file.
    """
    broadcast = spark.sparkContext.broadcast(
        zstandard.compress(cloudpickle.dumps(value), 1)
    )
    return lambda: pickle.loads(zstandard.decompress(broadcast.value))


def _delete_folder(spark: SparkSession, staging_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _temporary_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
