"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text, with word positions starting at 0.
Posting lists never span segments, so even the most frequent word cannot produce an oversized row or group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    batch_bounds,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
)
from riskloom.llm.rows import KEY_FIELD, select_key_and_text, text_or_empty
from riskloom.llm.staging import broadcast_value, stored
from riskloom.llm.words import ALPHANUMERIC, CHUNK_BYTES, ROW_BYTES, chunks, split_words
from riskloom.runtime import union_all

# Rows with a term are posting lists; the others record each document's position within its segment.
ENTRY_SCHEMA = f"segment bigint, term string, positions array<int>, {KEY_FIELD}, start int, n_words int"
MATCH_SCHEMA = f"{KEY_FIELD}, item_id string, start bigint, end bigint"
ITEM_BLOCK_BYTES = 8 << 20
CANDIDATE_BATCH_SIZE = 1 << 20
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


class Phrases(NamedTuple):
    """Phrase ``i`` is ``terms[starts[i]:starts[i] + lengths[i]]`` and comes from ``item_ids[items[i]]``."""

    terms: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


@dataclass(frozen=True)
class PhraseIndex:
    """A positional index. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = CHUNK_BYTES
    ) -> "PhraseIndex":
        """Index every word of every row without a shuffle, writing to a new directory at ``path``."""
        return cls(stored(build_index_entries(docs, segment_bytes), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.schema(ENTRY_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``key``, ``start`` and ``n_words`` for every indexed row, even those with no words."""
        return self.entries.filter("term IS NULL").selectExpr(
            "segment AS segment", "key", "start", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Search for word windows of ``items`` (``item_id``, ``text``).

        Returns ``key``, ``item_id`` (as a string), ``start`` and ``end`` for each match.

        A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches where its
        words appear in order with at most ``slop`` intervening words in total; 0 requires the exact phrase. Spans are
        zero-based word offsets in the document, end exclusive. Overlapping spans for the same item are merged.

        Items are broadcast in blocks of about ``block_bytes``, with one index scan per block. An item with no words
        matches nothing, and duplicate document rows produce duplicate matches.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        items = items.select(
            F.col("item_id").cast("string"), text_or_empty(items).alias("text")
        ).distinct()
        n_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
        n_blocks = math.ceil(n_bytes / block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        return union_all(
            self._search_block(items.filter(block_id == i).toArrow(), window, slop)
            for i in range(n_blocks)
        )

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.entries.sparkSession
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        n_words = np.diff(words.offsets)
        n_windows = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
        starts = expand_ranges(words.offsets[:-1], n_windows)
        lengths = np.minimum(n_words, window)[item_indices]
        get_phrases = broadcast_value(
            spark,
            Phrases(
                words.codes,
                starts,
                lengths,
                item_indices,
                items["item_id"].combine_chunks(),
            ),
        )
        terms_df = spark.createDataFrame(
            pa.table(
                {"term": words.vocabulary, "code": np.arange(len(words.vocabulary))}
            )
        )
        postings_df = self.entries.join(F.broadcast(terms_df), "term").select(
            "segment", "code", "positions"
        )

        def find_matches(posting_lists: pa.Table, documents: pa.Table) -> pa.Table:
            return _search_segment(posting_lists, documents, get_phrases(), slop)

        return (
            postings_df.groupBy("segment")
            .cogroup(self.documents().groupBy("segment"))
            .applyInArrow(find_matches, MATCH_SCHEMA)
        )


def build_index_entries(docs: DataFrame, segment_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Build ``PhraseIndex`` rows. Segment IDs depend on the partition ID, so materialize the result before use."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, chunk in enumerate(
            chunks(batches, segment_bytes), TaskContext.get().partitionId() << 32
        ):
            entries = _build_inverted_index(chunk)
            yield from entries.add_column(
                0, "segment", pa.repeat(segment_id, len(entries))
            ).to_batches()

    return select_key_and_text(docs).mapInArrow(index_partition, ENTRY_SCHEMA)


def _build_inverted_index(chunk: pa.RecordBatch) -> pa.Table:
    words = split_words(chunk["text"], ALPHANUMERIC)
    postings = np.sort(
        words.codes.astype(np.int64) << POSITION_BITS | np.arange(len(words.codes))
    )
    positions = to_list_array(
        postings.astype(np.int32), lengths_to_offsets(np.bincount(words.codes))
    )
    posting_lists = {"term": words.vocabulary, "positions": positions}
    documents = {
        "key": chunk["key"],
        "start": words.offsets[:-1],
        "n_words": np.diff(words.offsets),
    }
    return pa.concat_tables(
        [pa.table(posting_lists), pa.table(documents)], promote_options="default"
    )


def _search_segment(
    posting_lists: pa.Table, documents: pa.Table, phrases: Phrases, slop: int
) -> pa.Table:
    posting_lists = posting_lists.sort_by("code")
    documents = documents.sort_by([("start", "ascending"), ("n_words", "ascending")])
    doc_starts = documents["start"].to_numpy()
    term_freqs = np.zeros(phrases.terms.max(initial=0) + 1, np.int64)
    term_freqs[posting_lists["code"].to_numpy()] = pc.list_value_length(
        posting_lists["positions"]
    ).to_numpy()
    postings = np.repeat(np.arange(len(term_freqs)) << POSITION_BITS, term_freqs)
    postings |= pc.list_flatten(posting_lists["positions"]).to_numpy()

    def get_doc_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_starts, positions, "right") - 1

    spans = np.zeros((2, 0), np.int64)
    for phrase_ids, start, end in _find_occurrences(
        postings, term_freqs, phrases, slop
    ):
        new_spans = phrases.items[phrase_ids].astype(
            np.int64
        ) << POSITION_BITS | np.stack([start, end])
        spans = _merge_intervals(
            np.hstack(
                [
                    spans,
                    new_spans[:, get_doc_indices(start) == get_doc_indices(end - 1)],
                ]
            )
        )
    start, end = spans & POSITION_MASK
    doc_indices = get_doc_indices(start)
    return pa.table(
        {
            "key": documents["key"].take(doc_indices),
            "item_id": phrases.item_ids.take(spans[0] >> POSITION_BITS),
            "start": start - doc_starts[doc_indices],
            "end": end - doc_starts[doc_indices],
        }
    )


def _find_occurrences(
    postings: np.ndarray, term_freqs: np.ndarray, phrases: Phrases, slop: int
) -> Iterator[tuple]:
    """Yield batches of (phrase ID, start, end) matches.

    Candidate starts come from the rarest term and are filtered by the remaining terms, rarest first.
    """
    list_starts = lengths_to_offsets(term_freqs)
    padded_postings = np.append(postings, np.iinfo(np.int64).max)

    def get_gap(
        phrase_ids: np.ndarray, offset: np.ndarray | int, position: np.ndarray
    ) -> np.ndarray:
        """Return the distance from ``position`` to the next occurrence of the term at ``offset`` (huge if none)."""
        search_keys = (
            phrases.terms[phrases.starts[phrase_ids] + offset].astype(np.int64)
            << POSITION_BITS
            | position
        )
        return padded_postings[np.searchsorted(postings, search_keys)] - search_keys

    cumulative_missing = lengths_to_offsets(term_freqs[phrases.terms] == 0)
    candidate_ids = np.flatnonzero(
        cumulative_missing[phrases.starts + phrases.lengths]
        == cumulative_missing[phrases.starts]
    )
    max_length = phrases.lengths.max(initial=1)
    for batch in np.array_split(
        candidate_ids, len(candidate_ids) * int(max_length) // CANDIDATE_BATCH_SIZE + 1
    ):
        offsets = np.minimum(np.arange(max_length), phrases.lengths[batch, None] - 1)
        freq_order = np.argsort(
            term_freqs[phrases.terms[phrases.starts[batch, None] + offsets]], axis=1
        )
        offsets = np.take_along_axis(offsets, freq_order, axis=1)
        rarest_terms = phrases.terms[phrases.starts[batch] + offsets[:, 0]]
        for low, high in pairwise(
            batch_bounds(term_freqs[rarest_terms] * (slop + 1), CANDIDATE_BATCH_SIZE)
        ):
            sizes = term_freqs[rarest_terms[low:high]]
            indices = np.repeat(np.arange(low, high), sizes)
            exact_starts = (
                postings[expand_ranges(list_starts[rarest_terms[low:high]], sizes)]
                & POSITION_MASK
            ) - offsets[indices, 0]
            indices = np.repeat(indices, slop + 1)
            start = (exact_starts[:, None] - np.arange(slop + 1)).ravel()
            indices = indices[start >= 0]
            start = start[start >= 0]
            for rank in range(1, max_length):
                offset = offsets[indices, rank]
                within_slop = get_gap(batch[indices], offset, start + offset) <= slop
                indices = indices[within_slop]
                start = start[within_slop]
            yield _match_in_order(batch[indices], start, phrases.lengths, slop, get_gap)


def _match_in_order(
    phrase_ids: np.ndarray,
    start: np.ndarray,
    lengths: np.ndarray,
    slop: int,
    get_gap: Callable,
) -> tuple:
    """Greedily match the terms in order from each start, and return the successful matches with their end positions."""
    end = start
    for offset in range(lengths[phrase_ids].max(initial=0)):
        has_term = offset < lengths[phrase_ids]
        end = np.where(
            has_term,
            end + get_gap(phrase_ids, offset * has_term, end).clip(max=slop + 1) + 1,
            end,
        )
        within_slop = end - start <= offset + 1 + (slop if offset else 0)
        phrase_ids = phrase_ids[within_slop]
        start = start[within_slop]
        end = end[within_slop]
    return phrase_ids, start, end


def _merge_intervals(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals, given as a row of starts and a row of ends."""
    starts, ends = np.sort(spans, axis=1)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])
