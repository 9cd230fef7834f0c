"""Convert fixed-length ``array<double>`` columns to and from NumPy, one Arrow batch at a time."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Batch = TypeVar("Batch")


def group_batches(
    batches: Iterable[Batch], min_rows: int, count_rows: Callable[[Batch], int] = len
) -> Iterator[list[Batch]]:
    """Yield groups of consecutive batches with at least ``min_rows`` rows. The last group may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += count_rows(batch)
        if n_buffered >= min_rows:
            yield buffer
            buffer, n_buffered = [], 0
    if n_buffered:
        yield buffer


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector. The input must not be empty."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_binary_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the rows between consecutive ``bounds`` into one binary value, so they are shuffled as a single row."""
    byte_offsets = (
        np.asarray(bounds, np.int64) * values.itemsize * math.prod(values.shape[1:])
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def from_binary_cells(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary values into a single flat array of ``dtype``."""
    return np.frombuffer(b"".join(cells.to_numpy(zero_copy_only=False)), dtype)


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray],
    return_type: str = "double",
    run_rows: int = 1,
) -> Column:
    """Apply ``func`` to the ``features`` column. It must return one scalar or one vector per matrix row.

    Batches are buffered until they reach ``run_rows`` rows, to amortize per-call overhead.
    """

    @F.arrow_udf(return_type)
    def vector_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in group_batches(batches, run_rows):
            result = func(
                to_matrix(pa.concat_arrays(group) if len(group) > 1 else group[0])
            )
            yield pa.array(result) if result.ndim == 1 else from_matrix(result)

    return vector_udf("features")
