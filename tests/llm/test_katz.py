"""Tests for the Katz backoff language model against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.katz import MAX_DISCOUNTED_COUNT, KatzModel, good_turing_discounts
from riskloom.llm.ngram_tables import Layout, sum_by_ngram_key
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    tokenize_words,
)

END_TOKEN = "<end of text>"
TINY_LAYOUT = Layout(chunk_bytes=4000, shard_tokens=4000, waves=2)


def make_zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 60))
    )


def katz_probability(texts, order):
    counts, successors = Counter(), defaultdict(list)
    for text in texts:
        tokens = (END_TOKEN, *tokenize_words(text), END_TOKEN)
        counts.update(
            tokens[end - n : end]
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
    for ngram in counts:
        successors[ngram[:-1]].append(ngram[-1])
    spectra = [
        Counter(count for ngram, count in counts.items() if len(ngram) == n)
        for n in range(order + 1)
    ]
    discounts = [
        good_turing_discounts([spectrum[r] for r in range(8)]) for spectrum in spectra
    ]
    context_count = cache(
        lambda context: sum(counts[(*context, word)] for word in successors[context])
    )

    @cache
    def remaining_mass(context, observed_context):
        return 1 - sum(
            probability(context, word) for word in successors[observed_context]
        )

    def probability(context, word):
        if count := counts[(*context, word)]:
            return (
                count
                - discounts[len(context) + 1][min(count, MAX_DISCOUNTED_COUNT + 1)]
            ) / context_count(context)
        if not context:
            return remaining_mass((), ()) / max(
                1, spectra[1][1] * (spectra[1][1] - 1) // (2 * spectra[1][2] + 2)
            )
        return (
            remaining_mass(context, context)
            / remaining_mass(context[1:], context)
            * probability(context[1:], word)
        )

    return probability, {
        ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
    }


@pytest.mark.parametrize(("order", "layout"), [(2, Layout()), (4, TINY_LAYOUT)])
def test_reloaded_model_scores_match_reference(spark, tmp_path, order, layout):
    train = [*make_edge_case_rows(), *[(i, make_zipf_text(i)) for i in range(150)]]
    rows = [*train, *[(i, make_zipf_text(i)) for i in range(150, 190)]]
    KatzModel.fit(documents(spark, train), order, str(tmp_path / "model"), layout)
    scores_df = KatzModel.load(spark, str(tmp_path / "model")).score(
        documents(spark, rows), layout
    )

    probability, unigram_counts = katz_probability([text for _, text in train], order)
    expected = []
    smoothed_total = sum(unigram_counts.values()) + len(unigram_counts) + 1
    for doc_id, text in rows:
        tokens = (END_TOKEN, *tokenize_words(text), END_TOKEN)
        contexts = [
            tokens[max(0, pos - order + 1) : pos] for pos in range(1, len(tokens))
        ]
        add_one_score = sum(
            math.log10((unigram_counts.get(token, 0) + 1) / smoothed_total)
            for token in tokens[1:]
        )
        score = sum(map(math.log10, map(probability, contexts, tokens[1:])))
        expected.append(
            (
                doc_id,
                len(contexts),
                sum(token in unigram_counts for token in tokens[1:]),
                add_one_score,
                score,
            )
        )
    actual = to_sorted_tuples(
        scores_df.select("key.doc_id", "n_tokens", "n_known", "add_one_score", "score")
    )
    for row, expected_row in zip(actual, to_sorted_tuples(expected), strict=True):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_text_probabilities_sum_to_one(spark):
    """With two known words and one unseen word, texts of up to eight words cover nearly all the probability mass."""
    train = ["a"] * 40 + ["b"] * 30 + [""] * 200 + ["a b"] * 3
    texts = longest_texts = [""]
    for _ in range(8):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unseen")
        ]
        texts = texts + longest_texts
    model = KatzModel.fit(documents(spark, list(enumerate(train))), order=3)
    scores_df = model.score(
        documents(spark, list(enumerate(texts))), Layout(200_000, 20_000, 1)
    )
    assert scores_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-6
    )


def test_multi_wave_layout_preserves_scores_and_stores_keys_once(spark):
    rows = [*make_edge_case_rows(), *[(i, make_zipf_text(i)) for i in range(190)]]
    train_df = documents(spark, rows[:-40])
    docs = documents(spark, rows)
    multi_wave_layout = Layout(4000, 500, 2)
    model = KatzModel.fit(train_df, 3, layout=multi_wave_layout)
    assert "keys" not in model.backoffs.columns
    assert len({file.rsplit("/", 2)[1] for file in model.counts.inputFiles()}) == 2
    score_dfs = model.score(docs, multi_wave_layout), KatzModel.fit(train_df, 3).score(
        docs
    )
    actual, expected = (
        to_sorted_tuples(df.select("key.*", "n_tokens", "n_known", "score"))
        for df in score_dfs
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:4] == expected_row[:4] and row[4] == pytest.approx(
            expected_row[4], rel=1e-11
        )


def test_fit_and_score_scans_input_once_and_matches_separate_calls(spark, tmp_path):
    rows = [*make_edge_case_rows(), *[(i, make_zipf_text(i)) for i in range(190)]]
    rows_read = spark.sparkContext.accumulator(0)
    docs = documents(spark, rows).select("doc_id", "text")
    held_out = F.col("doc_id") % 5 == 0

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model_dir = str(tmp_path / "model")
    multi_wave_layout = Layout(4000, 500, 4)
    _, single_pass_df = KatzModel.fit_and_score(
        docs.mapInArrow(count_rows_read, docs.schema),
        held_out,
        3,
        model_dir,
        multi_wave_layout,
    )
    assert rows_read.value == len(rows)
    expected_df = KatzModel.fit(docs.filter(~held_out.eqNullSafe(True)), 3).score(docs)
    columns = ["key.*", "n_tokens", "n_known", "add_one_score", "score"]
    for scores_df in (single_pass_df, KatzModel.load(spark, model_dir).score(docs)):
        for row, expected_row in zip(
            *(to_sorted_tuples(df.select(columns)) for df in (scores_df, expected_df)),
            strict=True,
        ):
            assert row[:4] == expected_row[:4] and row[4:] == pytest.approx(
                expected_row[4:], rel=1e-11
            )


def test_sum_by_ngram_key_distinguishes_low_order_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 2**64 - 1, 2**63 + 1, 2], np.uint64)
    distinct_keys, sums = sum_by_ngram_key(keys, np.arange(6.0))
    assert (distinct_keys.tolist(), sums.tolist()) == (
        [2, 3, 2**63, 2**63 + 1, 2**64 - 1],
        [5, 1, 2, 4, 3],
    )


def test_good_turing_total_discount_equals_singleton_count():
    spectrum = [0, 1000, 300, 140, 80, 50, 35, 400]
    discounts = good_turing_discounts(spectrum)
    assert sum(
        discounts[count] * spectrum[count] for count in range(1, 6)
    ) == pytest.approx(1000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert good_turing_discounts([0, 1, 9, 0, 0, 0, 0, 0])[1:3] == [0.5, 0.5]


def test_handles_empty_input(spark):
    model = KatzModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "a b")])).drop("key").collect() == [
        (3, 0, 0.0, 0.0)
    ]
