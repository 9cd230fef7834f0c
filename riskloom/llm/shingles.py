"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from riskloom.llm.arrays import extended, to_list_array, lengths_to_offsets, run_bounds
from riskloom.llm.rows import KEY_FIELD
from riskloom.llm.words import chunks, split_words


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than ``n_words`` is one shingle."""
    words = split_words(texts)
    pad_width = n_words - 1
    padded = np.insert(
        words.vocabulary_hashes()[words.codes],
        np.repeat(words.offsets[1:], pad_width),
        0,
    )
    hashes = padded[: len(padded) - pad_width]
    for offset in range(1, n_words):
        hashes = extended(hashes, padded[offset : offset + len(hashes)])
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + pad_width * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - pad_width, lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start:end].view(np.int64))
        for start, end in zip(starts, ends, strict=True)
    )
    return [values[run_bounds(values)[:-1]] for values in sorted_hashes]


def fingerprint_texts(texts: DataFrame, n_words: int) -> DataFrame:
    """Return ``key``, ``n_shingles`` and a 128-bit ``fingerprint`` of each text's shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk["text"], n_words)
            digests = list(map(xxhash.xxh3_128_digest, sets))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": digests,
                }
            )

    return texts.mapInArrow(
        fingerprint_batches, f"{KEY_FIELD}, n_shingles bigint, fingerprint binary"
    )


def with_shingles(texts: DataFrame, n_words: int) -> DataFrame:
    """Replace the ``text`` column with a ``shingles`` column holding its shingle set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk["text"], n_words)
            shingles = to_list_array(
                np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
            )
            yield chunk.drop_columns("text").append_column("shingles", shingles)

    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, shingles array<bigint>"
    )
