"""Span-level deduplication using sliding windows of sentences and words."""

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import expand_ranges, extended, lengths_to_offsets
from riskloom.llm.rows import KEY_FIELD, select_key_and_text, row_sort_key
from riskloom.llm.staging import Stage, staging, stored
from riskloom.llm.words import chunks
from riskloom.operators.skew import join_lookup

# Matches a newline, a full-width terminator, or a terminator and any closing quotes followed by whitespace.
# Trailing whitespace is included in the match.
SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])|["')\]»”’]*(?=\s))\s*""")
WORD = re.compile(r"(\S+)\s*")
SPACED_WORD = re.compile(r"\s*\S+\s*")
# Sentences over RUN_ON_WORDS are split after each word whose hash is divisible by CLAUSE_WORDS (about one in five).
RUN_ON_WORDS, CLAUSE_WORDS = 50, 5
# ``first`` and ``length`` are measured in words.
SPAN_SCHEMA = f"{KEY_FIELD}, span bigint, check int, first int, length int"
CLEANED_SCHEMA = f"{KEY_FIELD}, text string, n_sentences bigint, n_removed bigint, n_removed_words bigint"


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    min_words: int = 20,
    window_words: int = 51,
) -> DataFrame:
    """Remove duplicate spans from each document, keeping the first occurrence in the corpus.

    Returns ``key``, the cleaned ``text``, ``n_sentences``, ``n_removed`` (whole sentences) and ``n_removed_words``
    for each input row.

    A span is any ``span_sentences`` consecutive sentences, fewer sentences totalling at least ``min_words`` words, or
    any window of ``window_words`` words regardless of sentence boundaries. Spans are compared by a 96-bit hash,
    ignoring case and whitespace. Occurrences are ordered by id and then position, and words covered by any but the
    first are removed, even within one document. A passage that overlaps its own repeat therefore keeps only the text
    before the repeat. Merged ranges shorter than ``min_words`` words are treated as common phrases and kept.
    Retained text is not modified, so a text without duplicates is returned unchanged.

    Null texts become empty strings and null ids sort last. Rows with the same id and text are treated as one document
    and get the same result.
    """
    if span_sentences < 1:
        raise ValueError("a span needs at least one sentence")
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = zip(
                chunk["text"].to_pylist(),
                _merge_ranges(chunk["ranges"], min_words),
                strict=True,
            )
            columns = zip(
                *(_remove_ranges(text, ranges) for text, ranges in rows), strict=True
            )
            names = ["key", "text", "n_sentences", "n_removed", "n_removed_words"]
            yield pa.record_batch([chunk["key"], *map(pa.array, columns)], names=names)

    texts = select_key_and_text(docs)
    with staging(docs.sparkSession) as stage:
        sentence_duplicates = _repeated_sentences(
            texts, span_sentences, min_words, window_words, stage
        )
        duplicate_ranges = stored(
            _collect_ranges(
                sentence_duplicates.union(_repeated_windows(texts, window_words, stage))
            )
        )
    return texts.join(duplicate_ranges.hint("merge"), "key", "left").mapInArrow(
        clean_batches, CLEANED_SCHEMA
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping whitespace so they concatenate to the input. Blank text returns ``[]``.

    Run-on sentences are split further. The split points depend only on individual words, so copies of an
    unpunctuated passage are split the same way regardless of position.
    """
    indent = len(text) - len(text.lstrip())
    if indent == len(text):
        return []
    ends = [match.end() for match in SENTENCE_END.finditer(text, indent)]
    return [
        clause
        for sentence in _pieces(text, ends)
        for clause in _split_clauses(sentence)
    ]


def _pieces(text: str, ends: list[int]) -> list[str]:
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def _split_clauses(sentence: str) -> list[str]:
    if len(sentence) <= 2 * RUN_ON_WORDS or len(sentence.split()) <= RUN_ON_WORDS:
        return [sentence]
    words = WORD.finditer(sentence)
    return _pieces(
        sentence,
        [
            word.end()
            for word in words
            if zlib.crc32(word[1].lower().encode()) % CLAUSE_WORDS == 0
        ],
    )


def _sentence_spans(
    chunk: pa.RecordBatch, span_sentences: int, min_words: int, window_words: int
) -> pa.RecordBatch:
    """Hash sentence spans, skipping those whose duplicates are already caught by word windows or two shorter spans."""
    digests = []
    word_starts = []
    lengths = []
    n_spans = []
    for text in chunk["text"].to_pylist():
        sentences = [sentence.lower().split() for sentence in split_sentences(text)]
        word_offsets = [0, *accumulate(map(len, sentences))]
        hash_bytes = b"".join(
            [xxhash.xxh3_128_digest(" ".join(words)) for words in sentences]
        )
        n_prior_spans = len(word_starts)
        for length in range(1, span_sentences + 1):
            required_words = 0 if length == span_sentences else min_words
            positions = range(len(sentences) - length + 1)
            starts = [
                i
                for i in positions
                if required_words
                <= word_offsets[i + length] - word_offsets[i]
                < window_words
            ]
            if length > 1:
                subspan_bounds = zip(
                    word_offsets, word_offsets[length - 1 :], strict=False
                )
                is_span = [end - start >= min_words for start, end in subspan_bounds]
                starts = [i for i in starts if not (is_span[i] and is_span[i + 1])]
            digests += [
                xxhash.xxh3_128_digest(hash_bytes[16 * i : 16 * (i + length)])
                for i in starts
            ]
            word_starts += [word_offsets[i] for i in starts]
            lengths += [word_offsets[i + length] - word_offsets[i] for i in starts]
        n_spans.append(len(word_starts) - n_prior_spans)
    return _build_span_batch(
        chunk["key"].take(np.repeat(np.arange(len(chunk)), n_spans)),
        digests,
        word_starts,
        lengths,
    )


def _build_span_batch(
    keys: pa.Array, digests: list[bytes], starts: ArrayLike, lengths: ArrayLike
) -> pa.RecordBatch:
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return pa.record_batch(
        {
            "key": keys,
            "span": digest_halves[:, 0],
            "check": digest_halves[:, 1].astype(np.int32),
            "first": np.array(starts, np.int32),
            "length": np.array(lengths, np.int32),
        }
    )


def _word_hashes(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and each text's offset into them. Full-width terminators also end a word."""
    hashes = []
    for text in chunk["text"].to_pylist():
        words = (
            text.lower()
            .replace("。", "。 ")
            .replace("！", "！ ")
            .replace("？", "？ ")
            .split()
        )
        hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )
    return np.concatenate(hashes), lengths_to_offsets(list(map(len, hashes)))


def _word_spans(
    keys: pa.Array,
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    hash_bytes = word_hashes.tobytes()
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = [
        xxhash.xxh3_128_digest(hash_bytes[8 * start : 8 * end]) for start, end in bounds
    ]
    return _build_span_batch(
        keys.take(row_indices), digests, starts - offsets[row_indices], ends - starts
    )


def _anchor_segments(chunk: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Merge consecutive windows that share an ``anchor`` into one span.

    A window's anchor is its leftmost minimum-hash n-gram, where n is half the window length.
    """
    word_hashes, offsets = _word_hashes(chunk)
    padded = np.pad(word_hashes, (0, window_words))
    ngram_size = (window_words + 1) // 2
    ngram_hashes = reduce(
        extended, (padded[i : i - ngram_size] for i in range(ngram_size))
    )
    anchors = reduce(
        np.minimum,
        (
            ngram_hashes[i : i + len(word_hashes)]
            for i in range(window_words - ngram_size + 1)
        ),
    )
    window_starts = expand_ranges(
        offsets[:-1], (np.diff(offsets) - window_words + 1).clip(min=0)
    )
    prev, curr = window_starts[:-1], window_starts[1:]
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (
        (curr > prev + 1)
        | (anchors[curr] != anchors[prev])
        | (ngram_hashes[prev] == anchors[prev])
    )
    starts = window_starts[is_boundary[:-1]]
    ends = window_starts[is_boundary[1:]] + window_words
    segments = _word_spans(chunk["key"], word_hashes, offsets, starts, ends)
    return segments.append_column("anchor", pa.array(anchors[starts].view(np.int64)))


def _window_spans(chunk: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Hash every word window within each text's ``ranges``."""
    (word_hashes, offsets), ranges = _word_hashes(chunk), chunk["ranges"].flatten()
    range_starts = (
        np.repeat(offsets[:-1], chunk["ranges"].value_lengths().to_numpy())
        + ranges.field("first").to_numpy()
    )
    starts = expand_ranges(
        range_starts, ranges.field("length").to_numpy() - window_words + 1
    )
    return _word_spans(
        chunk["key"], word_hashes, offsets, starts, starts + window_words
    )


def _repeated_sentences(
    texts: DataFrame,
    span_sentences: int,
    min_words: int,
    window_words: int,
    stage_result: Stage,
) -> DataFrame:
    """Find sentence spans that duplicate an earlier occurrence."""

    def hash_sentence_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _sentence_spans(chunk, span_sentences, min_words, window_words)
            for chunk in chunks(batches)
        )

    with staging(texts.sparkSession) as stage:
        spans = stage(texts.mapInArrow(hash_sentence_spans, SPAN_SCHEMA))
        _, duplicates = _split_first_occurrences(
            _filter_duplicated(spans, "span", stage), stage
        )
        return stage_result(duplicates)


def _repeated_windows(
    texts: DataFrame, window_words: int, stage_result: Stage
) -> DataFrame:
    """Find word ranges that exactly cover previously seen windows, using winnowing (Schleimer et al., 2003).

    Identical windows have the same anchor at the same offset, so their segments share an anchor. If a whole segment
    is a duplicate, so are all its windows. Where different segments share an anchor, such as at the ends of a copied
    passage, their windows are compared individually.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_anchor_segments(chunk, window_words) for chunk in chunks(batches))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_window_spans(chunk, window_words) for chunk in chunks(batches))

    with staging(texts.sparkSession) as stage:
        segments = stage(
            texts.mapInArrow(build_segments, f"{SPAN_SCHEMA}, anchor bigint")
        )
        distinct_segments, duplicate_segments = _split_first_occurrences(
            _filter_duplicated(segments, "anchor", stage), stage, "anchor"
        )
        candidate_ranges = _collect_ranges(
            _filter_duplicated(distinct_segments, "anchor", stage)
        )
        windows = texts.join(candidate_ranges.hint("merge"), "key").mapInArrow(
            hash_windows, SPAN_SCHEMA
        )
        _, duplicate_windows = _split_first_occurrences(windows, stage)
        return stage_result(duplicate_segments.union(duplicate_windows))


def _filter_duplicated(df: DataFrame, hash_col: str, stage: Stage) -> DataFrame:
    """Keep rows whose ``hash_col`` value occurs more than once, aggregating only the hashes to find them."""
    duplicate_hashes = stage(
        df.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    return join_lookup(df, duplicate_hashes, hash_col, "left_semi")


def _split_first_occurrences(
    spans: DataFrame, stage: Stage, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split spans into first occurrences and later duplicates.

    Both results have ``key``, ``first`` and ``length``. First occurrences also include ``extra_cols``.
    """
    position = F.struct(row_sort_key().alias("row"), "first").alias("at")
    occurrences = stage(spans.select("span", "check", position, "length", *extra_cols))
    earliest = stage(
        occurrences.groupBy("span", "check", "length", *extra_cols).agg(
            F.min("at").alias("at")
        )
    )
    lookup = earliest.selectExpr("span", "check AS earliest_check", "at AS earliest")
    duplicates = join_lookup(occurrences, lookup, "span").filter(
        "check = earliest_check AND at != earliest"
    )
    columns = ["at.row.key", "at.first", "length"]
    return earliest.select(*columns, *extra_cols), duplicates.select(*columns)


def _collect_ranges(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("first", "length"))).alias("ranges")
    )


def _merge_ranges(ranges: pa.ListArray, min_words: int) -> Iterator[list[list[int]]]:
    """Merge each text's adjacent or overlapping ranges into ``[start, end]`` pairs, dropping any under ``min_words``."""
    starts, lengths = (column.to_numpy() for column in ranges.flatten().flatten())
    bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    for n_ranges in ranges.value_lengths().fill_null(0).to_pylist():
        merged = []
        for start, end in islice(bounds, n_ranges):
            if not merged or start > merged[-1][1]:
                merged.append([start, end])
            elif end > merged[-1][1]:
                merged[-1][1] = end
        yield [
            interval for interval in merged if interval[1] - interval[0] >= min_words
        ]


def _remove_ranges(text: str, ranges: list[list[int]]) -> tuple[str, int, int, int]:
    sentences = split_sentences(text)
    if not ranges:
        return text, len(sentences), 0, 0
    word_offsets = [0, *accumulate(map(len, map(str.split, sentences)))]
    char_offsets = [0, *accumulate(map(len, sentences))]

    def to_char_offset(word_index: int) -> int:
        i = bisect_right(word_offsets, word_index) - 1
        local_index = word_index - word_offsets[i]
        return (
            char_offsets[i + 1] - len(sentences[i].split(maxsplit=local_index)[-1])
            if local_index
            else char_offsets[i]
        )

    parts = [
        text[start:end]
        for start, end in pairwise([0, *map(to_char_offset, chain(*ranges)), len(text)])
    ]
    cleaned_text = "".join(
        [*map(_preserve_line_break, parts[::2], parts[1::2]), parts[-1]]
    )
    removed_sentence_counts = (
        max(0, bisect_right(word_offsets, end) - bisect_left(word_offsets, start) - 1)
        for start, end in ranges
    )
    return (
        cleaned_text,
        len(sentences),
        sum(removed_sentence_counts),
        sum(end - start for start, end in ranges),
    )


def _preserve_line_break(kept: str, gone: str) -> str:
    """Keep the newline if the removed text ended a partly retained line, so that two lines are not merged."""
    needs_newline = (
        kept
        and "\n" in gone[len(gone.rstrip()) :]
        and "\n" not in kept[len(kept.rstrip()) :]
    )
    return kept.rstrip() + "\n" if needs_newline else kept
