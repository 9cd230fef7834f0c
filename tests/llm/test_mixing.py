"""Tests for mixing data to target weights, using synthetic domains with disjoint vocabularies."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm.classifier import TrainingConfig
from riskloom.llm.mixing import (
    MixSettings,
    fit_domain_model,
    fit_rate_steps,
    plan_mixture,
    with_rates,
)
from riskloom.runtime import create_small_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, make_random_text

LETTERS = {"code": "abcd", "news": "efgh"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(i, 30, letters, 2), domain)
        for i in range(60)
        for domain, letters in LETTERS.items()
    ]
    labelled_df = documents(
        spark, [*rows, (None, "code"), ("ab", None)], "text string, domain string"
    )
    return fit_domain_model(labelled_df, TrainingConfig(epochs=1))


def fit_sampling_rates(spark, token_counts, posteriors, weights, settings):
    rows = zip(
        range(len(token_counts)),
        token_counts.tolist(),
        posteriors.tolist(),
        strict=True,
    )
    posteriors_df = create_small_dataframe(
        spark, rows, "id int, n_tokens bigint, posteriors array<double>"
    ).coalesce(1)
    steps, _, _ = fit_rate_steps(posteriors_df, np.array(weights), settings)
    return (
        with_rates(posteriors_df, steps, settings.max_rate)
        .toArrow()
        .sort_by("id")["rate"]
        .to_numpy()
    )


def test_soft_assignments_meet_feasible_targets_with_bounded_rates(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.2, 0.2], 400)
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, [3, 6, 1], MixSettings(budget_share=0.5)
    )
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        [0.15, 0.3, 0.05], abs=2e-4
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_infeasible_target_is_capped_at_max_rate(spark):
    posteriors = np.eye(2)[[0] * 99 + [1]]
    rates = fit_sampling_rates(
        spark, np.full(100, 10), posteriors, [1, 1], MixSettings(max_rate=3)
    )
    assert rates == pytest.approx([500 / 990] * 99 + [3], abs=1e-3)


def test_domain_without_target_keeps_its_share(spark):
    rates = fit_sampling_rates(
        spark, np.array([10, 30, 60]), np.eye(3), [1, 1, np.nan], MixSettings()
    )
    assert rates == pytest.approx([2, 2 / 3, 1])


def test_mixture_replicates_rows_according_to_plan(spark, model):
    rows = [
        *make_edge_case_rows()[:-1],
        *[
            (i, make_random_text(i, 50, LETTERS["news" if i % 5 else "code"], 2))
            for i in range(500)
        ],
    ]
    docs = documents(spark, rows)
    mixture = plan_mixture(docs, model, {"code": 1, "news": 1, "never seen": 5})
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, rel=1e-3)
    plan = mixture.plan.collect()
    mixed_df = mixture.apply(docs)
    assert len(plan) == len(rows) and mixed_df.columns == docs.columns
    assert all(
        abs(row.copies - row.rate) < 1 and (row.n_tokens or not row.rate)
        for row in plan
    )
    sampled_code_tokens = sum(
        row.copies * row.n_tokens * row.posteriors["code"] for row in plan
    )
    assert sampled_code_tokens == pytest.approx(
        sum(row.n_tokens for row in plan) / 2, rel=0.06
    )
    planned_counts = Counter(row.key.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
    assert mixed_df.subtract(docs).isEmpty()


def test_handles_empty_input_missing_model_and_invalid_targets(spark, model):
    assert plan_mixture(documents(spark, []), model, {"code": 1}).plan.isEmpty()
    assert (
        plan_mixture(documents(spark, [(1, "ab")]), None, {"code": 1})
        .plan.first()
        .copies
        == 1
    )
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(documents(spark, []), model, {"code": -1})
