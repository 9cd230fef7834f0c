"""Batches of texts as arrays of words, for use inside tasks."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.arrays import batch_bounds

CHUNK_BYTES = 4 << 20
# Counting every row as this many bytes more also bounds the rows of a chunk.
ROW_BYTES = 128


def make_translation_table(separator: bytes) -> bytes:
    """A byte translation that lower-cases A-Z and turns every byte matching ``separator`` into a space."""
    return re.sub(separator, b" ", bytes(range(256)).lower())


NON_WHITESPACE = make_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
PUNCTUATION = make_translation_table(rb"[^\x21-\x2F\x3A-\x60\x7B-\x7E]")


class Words(NamedTuple):
    """Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )


def split_words(texts: pa.Array, letters: bytes = NON_WHITESPACE) -> Words:
    """The words of never-null ``texts`` under an ``alphabet``."""
    folded = [
        text.translate(letters).strip() or None
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    lists = pc.ascii_split_whitespace(pa.array(folded, pa.binary()).view(pa.string()))
    coded = lists.flatten().dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), lists.offsets.to_numpy())


def chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``n_bytes`` of ``text``, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        for start, end in pairwise(batch_bounds(sizes, n_bytes)):
            yield batch.slice(start, end - start)
