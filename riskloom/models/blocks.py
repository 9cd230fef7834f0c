"""Distributed sums over a table of feature vectors, for models that scan it on every training iteration.

This is the only use of RDDs. Vectors are cached as one NumPy matrix per Arrow batch, so scans avoid
query planning and row conversion. A lost block is recomputed from its lineage.
"""

import gc
import math
import operator
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache, partial, reduce
from typing import Any, Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.vectors import to_matrix
from riskloom.runtime import get_shared_dir

# Maximum number of partial sums merged by one process. Above this, a tree reduction is used.
FAN_IN = 32
# Collect partial sums to the driver up to this total size, since a reduce stage would double a short scan's runtime.
MAX_FETCHED_BYTES = 256 << 10
# Lineage is serialized with every task, so checkpoint to truncate it after this many cache refreshes.
REFRESHES_PER_CHECKPOINT = 12
# Blocks are already bytes. A serialized storage level would force every scan to decompress them.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

Block = TypeVar("Block")


class BlockAggregator(NamedTuple):
    """An aggregation: ``summarise`` maps each block to an array of ``n_bytes`` and ``conclude`` finalizes their sum."""

    summarise: Callable[[Any], np.ndarray]
    n_bytes: float = math.inf
    conclude: Callable[[np.ndarray], Any] | None = None

    def concluded(self, summed: np.ndarray) -> Any:
        return self.conclude(summed) if self.conclude else summed


def to_matrix_blocks(vectors: DataFrame, *extra_exprs: str) -> RDD[np.ndarray]:
    """Return an RDD of matrices whose rows hold ``features`` followed by the results of the SQL ``extra_exprs``."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack([to_matrix(batch[0]), *batch.columns[1:]])
            yield pa.RecordBatch.from_pydict(
                {"height": [len(matrix)], "numbers": [matrix.tobytes()]}
            )

    selected_df = vectors.selectExpr(
        "features", *(f"{expr} AS extra_{i}" for i, expr in enumerate(extra_exprs))
    )
    serialized_df = selected_df.mapInArrow(
        serialize_batches, "height bigint, numbers binary"
    )
    return serialized_df.rdd.map(
        lambda block: np.frombuffer(block.numbers).reshape(block.height, -1)
    )


@contextmanager
def cached(blocks: RDD[Block]) -> Iterator[RDD[Block]]:
    """Persist the blocks in memory, spilling to disk, and unpersist them when the context exits."""
    try:
        yield blocks.persist(BLOCK_STORAGE)
    finally:
        blocks.unpersist()


def total(blocks: RDD[Block], aggregate: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Apply ``aggregate`` to each block and sum the results, which must share a shape. ``blocks`` must not be empty."""
    depth = math.ceil(math.log(blocks.getNumPartitions(), FAN_IN))
    partial_sums = blocks.map(aggregate)
    return (
        partial_sums.treeReduce(operator.add, depth)
        if depth > 1
        else partial_sums.reduce(operator.add)
    )


def sum_on_executors(
    blocks: RDD[Block], aggregate: Callable[[Block], np.ndarray] | BlockAggregator
) -> Any:
    """Like ``total``, but for large arrays: reduce in an extra stage so that only one result reaches the driver.

    The stage is skipped for a ``BlockAggregator`` whose partial sums are known to fit in ``MAX_FETCHED_BYTES``.
    """
    aggregator = _as_aggregator(aggregate)

    def sum_partition(arrays: Iterator[np.ndarray]) -> list[np.ndarray]:
        _freeze_imports_for_gc(len(sys.modules))
        first = next(arrays, None)
        return [] if first is None else [reduce(operator.add, arrays, first)]

    partial_sums = blocks.map(aggregator.summarise).mapPartitions(sum_partition)
    if aggregator.n_bytes * partial_sums.getNumPartitions() <= MAX_FETCHED_BYTES:
        return aggregator.concluded(reduce(operator.add, partial_sums.collect()))
    while (n_partitions := partial_sums.getNumPartitions()) > 1:
        partial_sums = partial_sums.repartition(
            math.ceil(n_partitions / FAN_IN)
        ).mapPartitions(sum_partition)
    (result,) = partial_sums.map(aggregator.concluded).collect()
    return result


def _as_aggregator(
    aggregate: Callable[[Block], np.ndarray] | BlockAggregator,
) -> BlockAggregator:
    return (
        aggregate
        if isinstance(aggregate, BlockAggregator)
        else BlockAggregator(aggregate)
    )


@cache
def _freeze_imports_for_gc(n_modules: int) -> None:
    """Exclude a worker's imported modules from garbage collection. Runs again only when ``n_modules`` changes.

    Workers run GC after every task, and traversing NumPy, Arrow and pandas objects takes longer than a short scan.
    """
    gc.collect()
    gc.freeze()


class EvolvingBlocks(AbstractContextManager, Generic[Block]):
    """Cached blocks that are updated between training scans, such as rows with their current margins.

    Re-caching after every update would cost more than the scan itself. Instead, each scan applies pending
    updates on the fly, and the cache is refreshed once ``refresh_every`` of them have accumulated.
    """

    def __init__(self, blocks: RDD[Block], refresh_every: int) -> None:
        self._blocks = blocks.persist(BLOCK_STORAGE)
        self._refresh_every = refresh_every
        self._n_refreshes = 0
        self._pending: list[Callable[[Block], Block]] = []

    def change(self, update: Callable[[Block], Block]) -> None:
        self._pending.append(update)

    def total(self, aggregate: Callable[[Block], np.ndarray] | BlockAggregator) -> Any:
        updated_rdd = self._blocks.map(
            partial(reduce, lambda block, update: update(block), tuple(self._pending))
        )
        if len(self._pending) < self._refresh_every:
            return sum_on_executors(updated_rdd, aggregate)
        with cached(self._blocks):
            self._blocks, self._pending = updated_rdd.persist(BLOCK_STORAGE), []
            self._n_refreshes += 1
            if self._n_refreshes % REFRESHES_PER_CHECKPOINT == 0:
                get_shared_dir(SparkSession.active())
                updated_rdd.checkpoint()
            return sum_on_executors(updated_rdd, aggregate)

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()


class LocalBlock(Generic[Block]):
    """The equivalent of ``EvolvingBlocks`` for a single block held in task memory."""

    def __init__(self, block: Block) -> None:
        self._block = block

    def change(self, update: Callable[[Block], Block]) -> None:
        self._block = update(self._block)

    def total(self, aggregate: Callable[[Block], np.ndarray] | BlockAggregator) -> Any:
        aggregator = _as_aggregator(aggregate)
        return aggregator.concluded(aggregator.summarise(self._block))
