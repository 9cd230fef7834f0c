"""Convert texts to sparse feature vectors using feature hashing."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import run_bounds
from riskloom.llm.words import ALPHANUMERIC, PUNCTUATION, split_words

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# Chunks of this size fit in the CPU cache and allow a row index and a feature index to be packed into 32 bits.
FEATURE_CHUNK_BYTES = 1 << 19
LONGEST_NGRAM = 3
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and then feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


Featurizer = Callable[[pa.Array], SparseRows]


def character_ngrams(texts: pa.Array) -> SparseRows:
    """Count the character 1- to 3-grams in each lower-cased, space-padded text."""
    padding = " " * (LONGEST_NGRAM - 1)
    padded = [padding + text.lower().replace("\n", " ") for text in texts.to_pylist()]
    code_points = np.frombuffer(
        ("".join(padded) + padding).encode("utf-32-le"), np.uint32
    )
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, list(map(len, padded))
    )
    hashes = np.zeros(len(row_bits), np.uint32)
    packed_indices = []
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + len(row_bits)]
        ) * HASH_MULTIPLIER
        packed_indices.append(row_bits | hashes >> 32 - FEATURE_BITS)
    return _count_features(np.concatenate(packed_indices))


def words_and_punctuation(texts: pa.Array) -> SparseRows:
    """Count the words and punctuation sequences in each text."""
    packed_indices = []
    for char_class in (ALPHANUMERIC, PUNCTUATION):
        tokens = split_words(texts, char_class)
        features = (tokens.vocabulary_hashes() % N_FEATURES).astype(np.uint32)
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
            np.diff(tokens.offsets),
        )
        packed_indices.append(row_bits | features[tokens.codes])
    return _count_features(np.concatenate(packed_indices))


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF weights using square-root term frequency, and L2-normalise each row.

    Unlike log scaling, the square root preserves proportions, so long and short texts with similar content get
    similar vectors.
    """
    weights = np.sqrt(counts.values) * idf[counts.features]
    norms = np.sqrt(np.bincount(counts.rows, weights * weights)).astype(np.float32)
    return counts._replace(values=weights / norms[counts.rows])


def _count_features(packed_indices: np.ndarray) -> SparseRows:
    packed_indices.sort()
    bounds = run_bounds(packed_indices)
    distinct = packed_indices[bounds[:-1]].astype(np.int64)
    return SparseRows(
        distinct >> FEATURE_BITS,
        distinct & N_FEATURES - 1,
        np.diff(bounds).astype(np.float32),
    )
