"""NumPy helpers, including packing arrays into binary values for efficient shuffles."""

import numpy as np
import pyarrow as pa
import zstandard

from riskloom.functions.vectors import to_binary_cells

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one word to each sequence."""
    mixed = hashes * ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += words
    mixed *= ODD_MULTIPLIER
    return mixed


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def batch_bounds(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the boundaries of similarly sized batches. A batch may exceed ``capacity`` by less than its last item."""
    offsets = lengths_to_offsets(sizes)
    n_batches = offsets[-1] // capacity + 1
    return run_bounds(offsets[:-1] // (offsets[-1] // n_batches + 1))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``starts[i]:starts[i] + lengths[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def compress_array(values: np.ndarray) -> list[bytes]:
    """Compress an array into one binary value. Bytes are grouped by significance to improve the compression ratio."""
    return [
        zstandard.compress(
            values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
        )
    ]


def decompress_array(
    cells: pa.Array | pa.ChunkedArray, dtype: type, indices: np.ndarray | None = None
) -> np.ndarray:
    """Decompress the first binary value, optionally selecting only the elements at ``indices``."""
    byte_planes = np.frombuffer(
        zstandard.decompress(cells[0].as_py()), np.uint8
    ).reshape(np.dtype(dtype).itemsize, -1)
    return (
        np.stack(
            byte_planes if indices is None else byte_planes.take(indices, axis=1),
            axis=1,
        )
        .view(dtype)
        .ravel()
    )


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per run of equal ``shards``, containing the ``shard`` and its packed slice of each column."""
    bounds = run_bounds(shards)
    packed_columns = {
        name: to_binary_cells(values, bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shards[bounds[:-1]].astype(np.int64), **packed_columns}
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order and the per-key sums of each column."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_bounds(keys)[:-1]
    return keys[starts], *(np.add.reduceat(values[order], starts) for values in columns)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
