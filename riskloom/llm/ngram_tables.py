"""Hash-partitioned tables of n-gram values, and the corpus chunks used to build and query them.

An n-gram key packs three bits of its last word's hash, its order in three bits, and a 58-bit hash; the leading bits
determine its shard. A table has one row per shard, with three compressed columns: the delta-encoded sorted keys, the
distinct values, and each key's index into those values. Each chunk deduplicates its n-grams before the shuffle, so
frequent words do not cause skew. Work runs in waves over key ranges, so only part of a table is shuffled at a time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.sql import with_sql_columns
from riskloom.functions.vectors import from_binary_cells, to_binary_cells
from riskloom.llm.arrays import (
    extended,
    lengths_to_offsets,
    run_bounds,
    pack_by_shard,
    compress_array,
    decompress_array,
)
from riskloom.llm.rows import KEY_TYPE, row_key, text_or_empty
from riskloom.llm.staging import Stage, staged_in_parts, staging, stored
from riskloom.llm.words import chunks, split_words
from riskloom.runtime import union_all

WORD_BITS, HASH_BITS = 3, 58
MAX_ORDER = 7
# Key of the boundary token, which ends one text and precedes the next.
BOUNDARY_HASH = np.uint64(0x4451F42D4C957F2D)
# Counts and lookup results that are non-negative integers below this value are stored in one byte.
OVERFLOW_MARKER = 255
# Maximum number of passes for joining chunks to their lookup results. A chunk ID's high bits are its partition ID.
N_PARTS = 4
PART_EXPR = f"int(shiftright(chunk, 33) % {N_PARTS})"
TOKENS_PER_TASK = 5 << 20
ROWS_FIELD = f"rows array<{KEY_TYPE}>"
CHUNK_SCHEMA = f"{ROWS_FIELD}, n_tokens bigint, lengths binary, vocabulary binary, codes binary, is_held_out boolean"
TABLE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
        "picks": pa.binary(),
    }
)
LOOKUP_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "shard": pa.int64(),
        "small": pa.binary(),
        "large": pa.binary(),
    }
)
TABLE_AND_LOOKUP_SCHEMA = pa.unify_schemas([TABLE_SCHEMA, LOOKUP_SCHEMA])

ChunkRow = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class Layout:
    """Partitioning settings, which never affect results.

    Counts and lookups run in up to ``waves`` sequential passes to limit the shuffle files on disk at any one time.
    """

    chunk_bytes: int = 6 << 20
    shard_tokens: int = 1 << 20
    waves: int = 1 << WORD_BITS


class Wave(NamedTuple):
    """The range of n-gram keys with a prefix in ``[first, end)``. The prefix depends only on the last word."""

    first: int = 0
    end: int = 1 << WORD_BITS

    def holds(self, keys: np.ndarray) -> np.ndarray:
        prefixes = keys >> np.uint64(64 - WORD_BITS)
        return (self.first <= prefixes) & (prefixes < self.end)

    def shards(self, shard_bits: int) -> str:
        shift = 64 - WORD_BITS - HASH_BITS + shard_bits
        return f"shard >= {self.first << shift} AND shard < {self.end << shift}"


class Tokens(NamedTuple):
    """The concatenated tokens of a chunk's texts, encoded as indices into its sorted word keys."""

    vocabulary: np.ndarray
    codes: np.ndarray

    def within(self, wave: Wave) -> np.ndarray:
        first, end = np.searchsorted(
            self.vocabulary >> np.uint64(64 - WORD_BITS), np.array(wave, np.uint64)
        ).tolist()
        return np.flatnonzero((first <= self.codes) & (self.codes < end))

    def ngrams(self, positions: np.ndarray, order: int) -> list[np.ndarray]:
        """Return the keys of the 1- to ``order``-grams ending at ``positions``, or 0 if too close to a text's start."""
        keys_by_order = [self.vocabulary.take(self.codes.take(positions))]
        in_bounds = True
        for size in range(2, order + 1):
            words = self.vocabulary.take(
                self.codes.take(positions - (size - 1), mode="wrap")
            )
            keys_by_order.append(
                _build_keys(
                    extended(keys_by_order[-1], words) >> np.uint64(64 - HASH_BITS),
                    keys_by_order[0],
                    size,
                )
                * in_bounds
            )
            in_bounds = in_bounds & (words != BOUNDARY_HASH)
        return keys_by_order


@dataclass(frozen=True)
class Corpus:
    """Chunks of whole documents, one per row, materialized so that lookup results still match them after a retry.

    A lookup derives new rows from the chunks and calls ``release`` for each part it completes.
    """

    chunks: DataFrame
    n_tokens: int
    layout: Layout
    release: Callable[[int], None] = lambda part: None

    @classmethod
    @contextmanager
    def of(
        cls, docs: DataFrame, layout: Layout, held_out: Column | None = None
    ) -> Iterator["Corpus"]:
        """Yield ``docs`` as a chunked corpus, valid for one lookup. ``held_out`` rows go into separate chunks."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            splits = (
                batch.filter(pc.equal(batch["is_held_out"], flag))
                for batch in batches
                for flag in (False, True)
            )
            return map(_encode_chunk, chunks(filter(len, splits), layout.chunk_bytes))

        is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
        texts_df = docs.select(row_key(docs), text_or_empty(docs), is_held_out).toDF(
            "key", "text", "is_held_out"
        )
        chunks_df = texts_df.mapInArrow(encode_batches, CHUNK_SCHEMA).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
        with staged_in_parts(chunks_df.withColumn("part", F.expr(PART_EXPR))) as (
            staged_df,
            release,
        ):
            yield replace(cls.measured(staged_df, layout), release=release)

    @classmethod
    def measured(cls, chunks_df: DataFrame, layout: Layout) -> "Corpus":
        return cls(chunks_df, chunks_df.agg(F.sum("n_tokens")).first()[0] or 0, layout)

    def shard_bits(self) -> int:
        """Return the number of hash bits needed to limit each shard to about ``shard_tokens`` keys from this corpus."""
        return (self.n_tokens // (self.layout.shard_tokens << WORD_BITS)).bit_length()

    def waves(self) -> list[Wave]:
        max_waves = max(
            1,
            min(
                self.layout.waves,
                1 << WORD_BITS,
                self.n_tokens // (2 * self.layout.shard_tokens),
            ),
        )
        width = (2 << WORD_BITS) >> max_waves.bit_length()
        return [Wave(first, first + width) for first in range(0, 1 << WORD_BITS, width)]

    def in_full_tasks(self, df: DataFrame) -> DataFrame:
        """Coalesce a table of this corpus that was written in several passes, to avoid the overhead of small tasks."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.coalesce(max(n_cores, self.n_tokens // TOKENS_PER_TASK))

    def tabulated(
        self,
        get_partial_sums: Callable[[ChunkRow, Wave], tuple[np.ndarray, ...]],
        columns: list[str],
        compute_values: Callable[..., np.ndarray],
        shard_bits: int,
    ) -> Iterator[DataFrame]:
        """Yield the table shards for each wave, applying ``compute_values`` to the per-key sums over all chunks.

        ``get_partial_sums`` returns a chunk's sorted distinct keys in a wave and its partial sums for ``columns``.
        """
        names = ["keys", *columns]

        def emit_partial_sums(
            wave: Wave, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                yield _pieces(
                    shard_bits,
                    **dict(zip(names, get_partial_sums(row, wave), strict=True)),
                )

        def aggregate_shard(
            shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            keys, *sums = _sum_batches(batches, names)
            yield from _build_shard_row(
                shard[0].as_py(), keys, compute_values(*sums)
            ).to_batches()

        for wave in self.waves():
            pieces = self.chunks.mapInArrow(
                partial(emit_partial_sums, wave), _piece_schema(*names)
            )
            yield pieces.groupBy("shard").applyInArrow(
                aggregate_shard, from_arrow_schema(TABLE_SCHEMA)
            )

    def counted_and_looked_up(
        self,
        get_counts: Callable[[ChunkRow, Wave], tuple[np.ndarray, np.ndarray]],
        path: str,
        shard_bits: int,
        get_lookup_keys: Callable[[ChunkRow, Wave], np.ndarray],
        transform: Callable[[ChunkRow, np.ndarray], dict],
        schema: str,
        stage_output: Stage,
    ) -> tuple[DataFrame, DataFrame]:
        """Sum ``get_counts`` into a table written to ``path``, and return it with its ``looked_up`` result.

        A chunk must look up exactly the keys that occur in it. The keys are then shuffled only once, because the shard
        that aggregates them also serves the lookup. Held-out chunks do not contribute to the counts.
        """

        def emit_partial_counts(
            wave: Wave, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                keys, counts = get_counts(row, wave)
                pieces = _pieces(shard_bits, keys=keys)
                packed_counts = _pack_values(
                    counts * (not row["is_held_out"][0].as_py()), pieces["keys"]
                )
                columns = [
                    *pieces.columns,
                    *packed_counts,
                    pa.repeat(row["chunk"][0], len(pieces)),
                ]
                yield pa.record_batch(
                    columns, ["shard", "keys", "small", "large", "chunk"]
                )

        spark = self.chunks.sparkSession
        shard_dfs = []
        lookup_dfs = []
        piece_schema = f"{_piece_schema('keys', 'small', 'large')}, chunk bigint"
        with staging(spark) as stage:
            for wave_index, wave in enumerate(self.waves()):
                pieces = self.chunks.mapInArrow(
                    partial(emit_partial_counts, wave), piece_schema
                ).groupBy("shard")
                with staging(spark) as stage_wave:
                    combined_df = stage_wave(
                        pieces.applyInArrow(
                            _count_and_look_up,
                            from_arrow_schema(TABLE_AND_LOOKUP_SCHEMA),
                        )
                    )
                    shard_dfs.append(
                        stored(
                            combined_df.where("chunk IS NULL").select(
                                TABLE_SCHEMA.names
                            ),
                            f"{path}/wave={wave_index}",
                        )
                    )
                    lookup_dfs.append(
                        stage(
                            combined_df.where("chunk IS NOT NULL").select(
                                LOOKUP_SCHEMA.names
                            )
                        )
                    )
            output_df = self._with_answers(
                self.in_full_tasks(union_all(lookup_dfs)),
                get_lookup_keys,
                transform,
                schema,
                stage_output,
            )
        return union_all(shard_dfs), self.in_full_tasks(output_df)

    def looked_up(
        self,
        table: DataFrame,
        shard_bits: int,
        get_lookup_keys: Callable[[ChunkRow, Wave], np.ndarray],
        transform: Callable[[ChunkRow, np.ndarray], dict],
        schema: str,
        stage_output: Stage,
    ) -> DataFrame:
        """Look up each chunk's keys, apply ``transform`` to the chunk and their values, and stage the output.

        Missing keys get the value 0. A shard's keys and values may be split across two rows of ``table``.
        """
        waves = self.waves()
        # Salt and replicate a table that is small relative to the corpus, to bound the requests per shard replica.
        n_salts = max(
            1,
            math.ceil(
                self.n_tokens / (self.layout.shard_tokens << WORD_BITS + shard_bits)
            ),
        )
        replicated_df = table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )

        def emit_requests(
            wave: Wave, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                requests = _pieces(
                    shard_bits, keys=count_keys(get_lookup_keys(row, wave))[0]
                )
                yield requests.append_column(
                    "chunk", pa.repeat(row["chunk"][0], len(requests))
                )

        def look_up_wave(wave: Wave) -> DataFrame:
            requests = self.chunks.mapInArrow(
                partial(emit_requests, wave), f"{_piece_schema('keys')}, chunk bigint"
            )
            requests = requests.withColumn(
                "lane", F.pmod(F.hash("chunk"), F.lit(n_salts))
            ).groupBy("shard", "lane")
            cogrouped = (
                replicated_df.where(wave.shards(shard_bits))
                .groupBy("shard", "lane")
                .cogroup(requests)
            )
            return cogrouped.applyInArrow(
                _look_up_in_shard, from_arrow_schema(LOOKUP_SCHEMA)
            )

        with staging(table.sparkSession) as stage:
            return self._with_answers(
                union_all([stage(look_up_wave(wave)) for wave in waves]),
                get_lookup_keys,
                transform,
                schema,
                stage_output,
            )

    def _with_answers(
        self,
        lookup_df: DataFrame,
        get_lookup_keys: Callable,
        transform: Callable,
        schema: str,
        stage_output: Stage,
    ) -> DataFrame:
        def transform_chunk(row: pa.Table, lookup_results: pa.Table) -> pa.Table:
            return pa.table(
                transform(
                    row,
                    _assemble_lookup_results(
                        get_lookup_keys(row, Wave()), lookup_results
                    ),
                )
            )

        input_dfs = [
            df if "part" in df.columns else with_sql_columns(df, part=PART_EXPR)
            for df in (self.chunks, lookup_df)
        ]
        n_passes = math.ceil(len(self.waves()) / 2)
        output_dfs = []
        for parts in (
            range(pass_index, N_PARTS, n_passes) for pass_index in range(n_passes)
        ):
            grouped_chunks, grouped_results = (
                df.where(F.col("part").isin(*parts)).groupBy("chunk")
                for df in input_dfs
            )
            output_dfs.append(
                stage_output(
                    grouped_chunks.cogroup(grouped_results).applyInArrow(
                        transform_chunk, schema
                    )
                )
            )
            for part in parts:
                self.release(part)
        return union_all(output_dfs)


def decode_tokens(row: ChunkRow) -> Tokens:
    return Tokens(
        delta_decode(row["vocabulary"]), decompress_array(row["codes"], np.int32)
    )


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct non-zero keys and their counts."""
    keys = np.sort(keys[keys > 0])
    bounds = run_bounds(keys)
    return keys[bounds[:-1]], np.diff(bounds).astype(np.float64)


def sum_by_ngram_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the per-key sums of each column."""
    keys, sort_indices = _sort_with_indices(keys)
    starts = run_bounds(keys)[:-1]
    return keys.take(starts), *(
        np.add.reduceat(values.take(sort_indices), starts) for values in columns
    )


def delta_encode(sorted_values: np.ndarray) -> list[bytes]:
    return compress_array(np.diff(sorted_values, prepend=np.uint64(0)))


def delta_decode(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return decompress_array(cells, np.uint64).cumsum()


def write_by_wave(wave_dfs: Iterator[DataFrame], path: str) -> DataFrame:
    return union_all(
        [
            stored(df, f"{path}/wave={wave_index}")
            for wave_index, df in enumerate(wave_dfs)
        ]
    )


def map_chunks(
    chunks_df: DataFrame, transform: Callable[[ChunkRow], dict], schema: str
) -> DataFrame:
    """Apply ``transform`` to each chunk and return the resulting columns."""
    return chunks_df.mapInArrow(
        lambda batches: (
            pa.record_batch(transform(row)) for row in _iter_rows(batches)
        ),
        schema,
    )


def map_shards(
    table: DataFrame, transform: Callable[[int, np.ndarray], dict], schema: str
) -> DataFrame:
    """Apply ``transform`` to each shard's ID and values and return the resulting columns."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.record_batch(
                transform(row["shard"][0].as_py(), _decode_shard_values(row))
            )

    return table.select("shard", "values", "picks").mapInArrow(
        transform_batches, schema
    )


def _piece_schema(*columns: str) -> str:
    return ", ".join(["shard bigint", *(f"{name} binary" for name in columns)])


def _pieces(shard_bits: int, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Partition sorted ``keys`` and their values into one row per shard."""
    return pack_by_shard(
        keys >> np.uint64(HASH_BITS - shard_bits), keys=keys, **columns
    )


def _sum_batches(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> tuple[np.ndarray, ...]:
    """Sum by key one batch at a time, so only the running totals stay in memory."""
    sums = (np.zeros(0, np.uint64), *(np.zeros(0) for _ in names[1:]))
    for batch in batches:
        columns = zip(sums, names, strict=True)
        sums = sum_by_ngram_key(
            *(
                np.concatenate([acc, from_binary_cells(batch[name], acc.dtype)])
                for acc, name in columns
            )
        )
    return sums


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _build_keys(hashes: np.ndarray, last_words: np.ndarray, order: int) -> np.ndarray:
    prefixes = last_words & np.uint64(2**64 - 2 ** (64 - WORD_BITS))
    return (
        prefixes | np.uint64(order << HASH_BITS) | hashes & np.uint64(2**HASH_BITS - 1)
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    NumPy's sort is three times as fast as argsort, so each key's index is packed into its lowest bits. A merge sort,
    which is fast on nearly sorted input, then reorders the few keys that differ only in those bits.
    """
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    packed = keys - keys.min()
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed <<= np.uint64(64 - int(packed.max() | 1).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    indices = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    keys = keys.take(indices)
    if (keys[1:] >= keys[:-1]).all():
        return keys, indices
    final_order = np.argsort(keys, kind="stable")
    return keys.take(final_order), indices.take(final_order)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, sort_indices = _sort_with_indices(keys)
    bounds = run_bounds(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[sort_indices] = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
    )
    return keys[bounds[:-1]], inverse


def _encode_chunk(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(texts["text"])
    hashes = words.vocabulary_hashes()
    vocabulary, inverse = _unique_with_inverse(
        np.append(_build_keys(hashes >> np.uint64(WORD_BITS), hashes, 1), BOUNDARY_HASH)
    )
    codes = np.insert(inverse[words.codes], words.offsets[1:], inverse[-1])
    return pa.record_batch(
        {
            "rows": pa.ListArray.from_arrays([0, len(texts)], texts["key"]),
            "n_tokens": [len(codes)],
            "lengths": compress_array(np.diff(words.offsets).astype(np.int64) + 1),
            "vocabulary": delta_encode(vocabulary),
            "codes": compress_array(codes),
            "is_held_out": texts["is_held_out"][:1],
        }
    )


def _decode_shard_values(shard: pa.RecordBatch | pa.Table) -> np.ndarray:
    return decompress_array(shard["values"].drop_null(), np.float64).take(
        decompress_array(shard["picks"].drop_null(), np.int32)
    )


def _build_shard_row(shard: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    if not len(keys):
        return TABLE_SCHEMA.empty_table()
    encoded = pa.array(values).dictionary_encode()
    cells = (
        delta_encode(keys),
        compress_array(encoded.dictionary.to_numpy()),
        compress_array(encoded.indices.to_numpy()),
    )
    return pa.table([[shard], *cells], schema=TABLE_SCHEMA)


def _pack_values(
    values: np.ndarray, keys: pa.Array | pa.ChunkedArray
) -> tuple[pa.Array, pa.Array]:
    """Pack the values for each ``keys`` cell into a ``small`` cell of single bytes and a ``large`` overflow cell."""
    bounds = lengths_to_offsets(pc.binary_length(keys).to_numpy() // 8)
    byte_values = values.clip(0, OVERFLOW_MARKER - 1).astype(np.uint8)
    overflow_indices = np.flatnonzero(byte_values != values)
    byte_values[overflow_indices] = OVERFLOW_MARKER
    return to_binary_cells(byte_values, bounds), to_binary_cells(
        values[overflow_indices], np.searchsorted(overflow_indices, bounds)
    )


def _unpack_values(cells: pa.Table) -> np.ndarray:
    values = from_binary_cells(cells["small"], np.uint8).astype(np.float64)
    values[values == OVERFLOW_MARKER] = from_binary_cells(cells["large"], np.float64)
    return values


def _build_lookup_results(requests: pa.Table, values: np.ndarray) -> pa.Table:
    return pa.table(
        [requests["chunk"], requests["shard"], *_pack_values(values, requests["keys"])],
        schema=LOOKUP_SCHEMA,
    )


def _count_and_look_up(pieces: pa.Table) -> pa.Table:
    keys, inverse = _unique_with_inverse(from_binary_cells(pieces["keys"], np.uint64))
    counts = np.bincount(inverse, _unpack_values(pieces))
    shard_row = _build_shard_row(
        pieces["shard"][0].as_py(), keys[counts > 0], counts[counts > 0]
    )
    return pa.concat_tables(
        [shard_row, _build_lookup_results(pieces, counts.take(inverse))],
        promote_options="default",
    )


def _look_up_in_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
    lookup_keys = from_binary_cells(requests["keys"], np.uint64)
    values = np.zeros(len(lookup_keys))
    if len(shard) and len(lookup_keys):
        keys = delta_decode(shard["keys"].drop_null())
        indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        values = np.where(
            keys[indices] == lookup_keys, _decode_shard_values(shard)[indices], 0.0
        )
    return _build_lookup_results(requests, values)


def _assemble_lookup_results(keys: np.ndarray, lookup_results: pa.Table) -> np.ndarray:
    unique_keys, inverse = _unique_with_inverse(keys)
    values = np.zeros(len(unique_keys))
    values[unique_keys > 0] = _unpack_values(lookup_results.sort_by("shard"))
    return values.take(inverse)
