"""A Katz backoff language model (Katz, 1987) with no limit on vocabulary size or number of n-grams.

Texts are tokenised on whitespace with A-Z lower-cased, and an end-of-text token is appended.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, compress_array, decompress_array
from riskloom.llm.ngram_tables import (
    CHUNK_SCHEMA,
    MAX_ORDER,
    ROWS_FIELD,
    ChunkRow,
    Corpus,
    Layout,
    Wave,
    map_chunks,
    count_keys,
    delta_decode,
    delta_encode,
    map_shards,
    write_by_wave,
    sum_by_ngram_key,
    decode_tokens,
)
from riskloom.llm.rows import KEY_FIELD
from riskloom.llm.staging import Stage, new_staging_path, staging, stored
from riskloom.runtime import create_small_dataframe, union_all

# Counts above this are considered reliable. They still get a minimal discount so that every context has backoff mass.
MAX_DISCOUNTED_COUNT = 5
MIN_DISCOUNT = 0.01
SCORE_SCHEMA = (
    f"{KEY_FIELD}, n_tokens bigint, n_known bigint, add_one_score double, score double"
)
# A chunk with the corpus-wide counts of its n-grams, stored in the smallest NumPy dtype that fits them.
COUNTED_CHUNK_SCHEMA = f"{CHUNK_SCHEMA}, chunk bigint, counts binary, count_type string"
# A chunk's partial scores, and the contexts whose backoff weights have yet to be applied to its texts.
UNWEIGHTED_SCORE_SCHEMA = f"chunk bigint, {ROWS_FIELD}, n_tokens bigint, results binary, contexts binary, texts binary"
SUMMARY_SCHEMA = "shard_bits int, n_tokens bigint, n_types bigint, unknown double, discounts array<array<double>>"


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata stored with the tables. ``discounts[order - 1][count]`` is the amount subtracted from a count.

    ``unknown`` is the probability of a single out-of-vocabulary word.
    """

    shard_bits: int
    n_tokens: int
    n_types: int
    unknown: float
    discounts: list[list[float]]

    def discounted(self, level: int, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            - np.array(self.discounts[level])[
                counts.clip(max=MAX_DISCOUNTED_COUNT + 1).astype(np.int64)
            ]
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz model stored as two sharded tables: n-gram ``counts`` and per-context log10 weights in ``backoffs``.

    Every n-gram below the highest order has a weight, so ``backoffs`` does not repeat the keys of ``counts``.
    """

    counts: DataFrame
    backoffs: DataFrame
    summary: ModelSummary

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        folder: str | None = None,
        layout: Layout = Layout(),
    ) -> "KatzModel":
        """Count n-grams up to ``order`` in all rows, including duplicates, and write the model to a new ``folder``."""
        with staging(docs.sparkSession) as stage:
            return cls._fitted(docs, None, order, folder, layout, stage)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        held_out: Column,
        order: int = 2,
        folder: str | None = None,
        layout: Layout = Layout(),
    ) -> tuple["KatzModel", DataFrame]:
        """Fit a model on the rows that are not ``held_out``, and return it with its scores for all rows.

        Tokenisation and n-gram counts are computed once and reused for both fitting and scoring.
        """
        with staging(docs.sparkSession) as stage:
            with staging(docs.sparkSession) as fit_stage:
                model, chunks = cls._fitted(
                    docs, held_out, order, folder, layout, fit_stage
                )
                score_fn = partial(_unweighted_scores, model.summary)
                partial_scores = stage(
                    map_chunks(
                        chunks,
                        lambda row: score_fn(row, _decode_counts(row)),
                        UNWEIGHTED_SCORE_SCHEMA,
                    )
                )
            return model, model._weighted(partial_scores, layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("counts", "backoffs", "summary")
        )
        counts, backoffs, summary = tables
        return cls(
            counts.drop("wave"), backoffs.drop("wave"), ModelSummary(*summary.first())
        )

    def score(self, docs: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Return ``key``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``add_one_score`` and ``score`` per row.

        ``score`` is the log10 probability of the whole text. ``add_one_score`` is the same under an add-one unigram
        baseline. A null or empty text consists of only the end token, and duplicate rows get the same result.
        A model fitted on an empty corpus scores every text as 0.
        """
        shard_bits = self.summary.shard_bits
        order = len(self.summary.discounts)
        keys_fn = partial(_ngram_keys, order)
        score_fn = partial(_unweighted_scores, self.summary)
        with staging(docs.sparkSession) as stage:
            with Corpus.of(docs, layout) as corpus:
                partial_scores = corpus.looked_up(
                    self.counts,
                    shard_bits,
                    keys_fn,
                    score_fn,
                    UNWEIGHTED_SCORE_SCHEMA,
                    stage,
                )
            return self._weighted(partial_scores, layout)

    @classmethod
    def _fitted(
        cls,
        docs: DataFrame,
        held_out: Column | None,
        order: int,
        folder: str | None,
        layout: Layout,
        stage: Stage,
    ) -> tuple["KatzModel", DataFrame]:
        """Fit and save the model, and return it with the chunks of all rows and their n-gram counts."""
        if not 2 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 2 to {MAX_ORDER}")
        spark = docs.sparkSession
        count_fn = partial(_count_chunk_ngrams, order)
        keys_fn = partial(_ngram_keys, order)
        folder = folder or new_staging_path(spark)
        with Corpus.of(docs, layout, held_out) as corpus:
            shard_bits = corpus.shard_bits()
            counts, chunks = corpus.counted_and_looked_up(
                count_fn,
                f"{folder}/counts",
                shard_bits,
                keys_fn,
                _with_counts,
                COUNTED_CHUNK_SCHEMA,
                stage,
            )
        summary = _build_summary(corpus.in_full_tasks(counts), order, shard_bits)
        train_corpus = replace(corpus, chunks=chunks.filter("NOT is_held_out"))
        waves = train_corpus.tabulated(
            partial(_context_masses, summary),
            ["freed", "covered"],
            _log_backoff_weights,
            shard_bits,
        )
        backoffs = write_by_wave(
            (shards.drop("keys") for shards in waves), f"{folder}/backoffs"
        )
        stored(
            create_small_dataframe(
                spark, [tuple(vars(summary).values())], SUMMARY_SCHEMA
            ),
            f"{folder}/summary",
        )
        return cls(counts, backoffs, summary), chunks

    def _weighted(self, partial_scores: DataFrame, layout: Layout) -> DataFrame:
        """Compute final scores by adding the backoff weights of the contexts that each text backs off from."""
        shard_bits = self.summary.shard_bits
        order = len(self.summary.discounts)
        contexts = self.counts.filter(
            f"shiftright(shard, {shard_bits}) & {MAX_ORDER} < {order}"
        ).select("shard", "keys")
        weights = union_all([contexts, self.backoffs])
        return Corpus.measured(partial_scores, layout).looked_up(
            weights,
            shard_bits,
            _context_keys,
            _apply_backoff_weights,
            SCORE_SCHEMA,
            stored,
        )


def good_turing_discounts(spectrum: list[int]) -> list[float]:
    """Return discounts for counts 0 to ``MAX_DISCOUNTED_COUNT + 1``, where ``spectrum[r]`` n-grams occur r times.

    Katz's formula needs a well-behaved frequency spectrum. It is applied up to the highest cutoff that keeps each
    discount strictly between 0 and its count. If there is none, as in tiny corpora, low counts are discounted by 0.5.
    """
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not all(spectrum[1 : cutoff + 2])
            or (cutoff + 1) * spectrum[cutoff + 1] >= spectrum[1]
        ):
            continue
        scale = 1 - (cutoff + 1) * spectrum[cutoff + 1] / spectrum[1]
        discounts = [
            (r - (r + 1) * spectrum[r + 1] / spectrum[r]) / scale
            for r in range(1, cutoff + 1)
        ]
        if all(0 < discount < r for r, discount in enumerate(discounts, 1)):
            return [
                0.0,
                *discounts,
                *[MIN_DISCOUNT] * (MAX_DISCOUNTED_COUNT + 1 - cutoff),
            ]
    return [0.0, *[0.5] * MAX_DISCOUNTED_COUNT, MIN_DISCOUNT]


def _build_summary(counts: DataFrame, order: int, shard_bits: int) -> ModelSummary:
    n_bins = MAX_DISCOUNTED_COUNT + 3

    def compute_spectrum(shard: int, values: np.ndarray) -> dict:
        bins = values.clip(max=n_bins - 1).astype(np.int64)
        return {
            "level": [(shard >> shard_bits & MAX_ORDER) - 1] * n_bins,
            "bin": np.arange(n_bins),
            "n_grams": np.bincount(bins, minlength=n_bins),
            "n_tokens": np.bincount(bins, values, n_bins).astype(np.int64),
        }

    shard_spectra = map_shards(
        counts,
        compute_spectrum,
        "level bigint, bin bigint, n_grams bigint, n_tokens bigint",
    )
    spectra = [[0] * n_bins for _ in range(order)]
    n_tokens = 0
    totals = shard_spectra.groupBy("level", "bin").agg(
        F.sum("n_grams"), F.sum("n_tokens")
    )
    for level, count, n_grams, bin_tokens in totals.collect():
        spectra[level][count] = n_grams
        n_tokens += bin_tokens if level == 0 else 0
    discounts = list(map(good_turing_discounts, spectra))
    unigram_spectrum = spectra[0]
    unseen_mass = (
        np.dot([*discounts[0], MIN_DISCOUNT], unigram_spectrum) / n_tokens
        if n_tokens
        else 1.0
    )
    # Split the mass discounted from unigrams evenly across the unseen words, whose number is estimated with Chao1.
    n_unseen = max(
        1,
        unigram_spectrum[1]
        * (unigram_spectrum[1] - 1)
        // (2 * unigram_spectrum[2] + 2),
    )
    return ModelSummary(
        shard_bits,
        n_tokens,
        sum(unigram_spectrum),
        float(unseen_mass / n_unseen),
        discounts,
    )


def _count_chunk_ngrams(
    order: int, row: ChunkRow, wave: Wave
) -> tuple[np.ndarray, np.ndarray]:
    tokens = decode_tokens(row)
    return count_keys(np.concatenate(tokens.ngrams(tokens.within(wave), order)))


def _ngram_keys(order: int, row: ChunkRow, wave: Wave) -> np.ndarray:
    """Return a chunk's lookup keys: its distinct words, then the n-gram at every token for each higher order."""
    tokens = decode_tokens(row)
    unigram_keys = tokens.vocabulary[wave.holds(tokens.vocabulary)]
    return np.concatenate(
        [unigram_keys, *tokens.ngrams(tokens.within(wave), order)[1:]]
    )


def _with_counts(row: ChunkRow, counts: np.ndarray) -> dict:
    counts = counts.astype(np.min_scalar_type(int(counts.max())))
    passthrough_columns = {
        name: row[name] for name in row.column_names if name != "part"
    }
    return passthrough_columns | {
        "counts": compress_array(counts),
        "count_type": [counts.dtype.name],
    }


def _decode_counts(row: ChunkRow, indices: np.ndarray | None = None) -> np.ndarray:
    return decompress_array(
        row["counts"], row["count_type"][0].as_py(), indices
    ).astype(np.int64)


def _context_masses(
    summary: ModelSummary, row: ChunkRow, wave: Wave
) -> tuple[np.ndarray, ...]:
    """Return, per context, the probability mass discounted from its successors and their mass at the next lower order.

    Each occurrence contributes ``1 / count`` of its n-gram's term, so every n-gram counts exactly once across chunks.
    """
    tokens = decode_tokens(row)
    order = len(summary.discounts)
    terms = []
    context_ends = tokens.within(wave)
    position_pairs = np.array([context_ends, (context_ends + 1) % len(tokens.codes)])
    higher_order_indices = (
        len(tokens.vocabulary) + level * len(tokens.codes) + position_pairs
        for level in range(order - 1)
    )
    indices = np.array([tokens.codes.take(position_pairs), *higher_order_indices])
    context_counts, counts = (
        _decode_counts(row, indices.ravel()).reshape(indices.shape).swapaxes(0, 1)
    )
    for level, keys in enumerate(tokens.ngrams(context_ends, order - 1), 1):
        valid_indices = np.flatnonzero(keys > 0)
        count = counts[level][valid_indices]
        occurrence_weight = (count > 0) / np.maximum(count, 1)
        backoff_mass = (count - summary.discounted(level, count)) / context_counts[
            level - 1
        ][valid_indices]
        lower_order_mass = summary.discounted(
            level - 1, counts[level - 1][valid_indices]
        )
        lower_order_mass /= (
            context_counts[level - 2][valid_indices] if level > 1 else summary.n_tokens
        )
        terms.append(
            (
                keys[valid_indices],
                backoff_mass * occurrence_weight,
                lower_order_mass * occurrence_weight,
            )
        )
    return sum_by_ngram_key(*map(np.concatenate, zip(*terms, strict=True)))


def _log_backoff_weights(freed: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Return the log10 weights that redistribute each context's backoff mass over the words unseen after it.

    An n-gram with no observed successors backs off with all of its probability mass.
    """
    return np.log10(
        np.where(freed > 0, freed, 1)
        / np.maximum(1 - covered, np.finfo(np.float64).eps)
    )


def _unweighted_scores(summary: ModelSummary, row: ChunkRow, found: np.ndarray) -> dict:
    """Score each token by the longest n-gram seen in training, and list the known contexts that it backs off from."""
    tokens = decode_tokens(row)
    lengths = decompress_array(row["lengths"], np.int64)
    unigram_counts, higher_order_counts = np.split(found, [len(tokens.vocabulary)])
    counts = [
        unigram_counts.take(tokens.codes),
        *higher_order_counts.reshape(-1, len(tokens.codes)),
    ]
    text_offsets = lengths_to_offsets(lengths)[:-1]
    scores = np.full(len(tokens.codes), np.log10(summary.unknown))
    unseen = np.arange(len(tokens.codes))
    backoff_contexts = []
    for level in reversed(range(len(counts))):
        is_seen = counts[level][unseen] > 0
        seen, unseen = unseen[is_seen], unseen[~is_seen]
        context_counts = counts[level - 1][seen - 1] if level else summary.n_tokens
        scores[seen] = np.log10(
            summary.discounted(level, counts[level][seen]) / context_counts
        )
        if level:
            backoff_positions = unseen[counts[level - 1][unseen - 1] > 0]
            backoff_contexts.append(
                (
                    tokens.ngrams(backoff_positions - 1, level)[-1],
                    np.searchsorted(text_offsets, backoff_positions, side="right") - 1,
                )
            )

    add_one_scores = np.log10(
        (unigram_counts + 1) / (summary.n_tokens + summary.n_types + 1)
    ).take(tokens.codes)
    text_totals = [
        np.add.reduceat(values, text_offsets, dtype=np.float64)
        for values in (counts[0] > 0, add_one_scores, scores)
    ]
    context_keys, text_indices = map(
        np.concatenate, zip(*backoff_contexts, strict=True)
    )
    sort_order = np.argsort(context_keys)
    return {
        "chunk": row["chunk"],
        "rows": row["rows"],
        "n_tokens": [len(context_keys)],
        "results": compress_array(np.concatenate([lengths, *text_totals])),
        "contexts": delta_encode(context_keys[sort_order]),
        "texts": compress_array(text_indices[sort_order]),
    }


def _context_keys(row: ChunkRow, wave: Wave) -> np.ndarray:
    keys = delta_decode(row["contexts"])
    return keys[wave.holds(keys)]


def _apply_backoff_weights(row: ChunkRow, weights: np.ndarray) -> dict:
    n_tokens, n_known, add_one_scores, scores = decompress_array(
        row["results"], np.float64
    ).reshape(4, -1)
    return {
        "key": row["rows"][0].values,
        "n_tokens": n_tokens.astype(np.int64),
        "n_known": n_known.astype(np.int64),
        "add_one_score": add_one_scores,
        "score": scores
        + np.bincount(decompress_array(row["texts"], np.int64), weights, len(scores)),
    }
