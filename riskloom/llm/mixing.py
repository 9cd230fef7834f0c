"""Resampling a corpus to target domain proportions, using soft domain assignments for each document."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.classifier import TextClassifier, TrainingConfig, fit_classifier
from riskloom.llm.rows import select_key_and_text, row_key, with_join_hint
from riskloom.llm.staging import staging, stored
from riskloom.llm.text_features import words_and_punctuation

WORD = r"\S+"
DRAW_RANGE = 1 << 52
STALL_FACTOR = 10


@dataclass(frozen=True)
class MixSettings:
    """Resampling settings. The budget is ``budget_share`` times the corpus's tokens; ``max_rate`` caps sampling rates.

    Fitting stops when every domain's error is within ``tolerance`` times the budget, when the token totals stall,
    or after ``max_steps``.
    """

    budget_share: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 60
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A sampling ``plan`` with per-row ``key``, ``n_tokens``, domain ``posteriors``, ``rate`` and integer ``copies``."""

    plan: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the ``docs`` this plan was built for, emitting each row ``copies`` times with all its columns."""
        copy_counts = with_join_hint(
            stored(self.plan.filter("copies != 1").select("key", "copies").distinct())
        )
        joined = docs.join(copy_counts, row_key(docs) == copy_counts["key"], "left")
        repeated_rows = F.array_repeat(
            F.struct(docs["*"]), F.coalesce(copy_counts["copies"], F.lit(1)).cast("int")
        )
        return joined.select(F.inline(repeated_rows))


def fit_domain_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextClassifier | None:
    """Fit a ``domain`` classifier on the words and punctuation of ``text``. Returns None if no row has both values."""
    return fit_classifier(
        labelled_docs.select("text", F.col("domain").alias("label")),
        words_and_punctuation,
        config,
    )


def plan_mixture(
    docs: DataFrame,
    model: TextClassifier | None,
    targets: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """Fit a sampling rate for each document so that expected tokens per domain follow the ``targets`` weights.

    A document contributes its word count times its posterior to each domain. The rates minimise the squared errors,
    each relative to its domain's size, so infeasible targets are matched as closely as possible. ``copies`` is the
    rate stochastically rounded using a hash of the key: it is unbiased, deterministic, and equal for duplicate rows.

    A known domain without a target keeps its share, and the others split the remainder by weight. Targets for domains
    unknown to the model are ignored. Without a model every rate is 1. A text with no words always has rate 0.
    """
    if any(not weight >= 0 for weight in targets.values()):
        raise ValueError("target weights must not be negative")
    domains = list(model.classes) if model else []
    weights = np.array([targets.get(domain, np.nan) for domain in domains], float)
    with staging(docs.sparkSession) as stage:
        doc_posteriors = stage(_domain_posteriors(docs, model))
        steps, target_tokens, expected_tokens = fit_rate_steps(
            doc_posteriors, weights, settings
        )
        uniform_draw = (
            F.pmod(F.xxhash64("key", F.lit(settings.seed)), F.lit(DRAW_RANGE))
            / DRAW_RANGE
        )
        plan = with_rates(doc_posteriors, steps, settings.max_rate).select(
            "key",
            "n_tokens",
            F.map_from_arrays(F.lit(domains).cast("array<string>"), "posteriors").alias(
                "posteriors"
            ),
            "rate",
            F.floor(F.col("rate") + uniform_draw).alias("copies"),
        )
        tokens_by_domain = [
            dict(zip(domains, tokens.tolist(), strict=True))
            for tokens in (target_tokens, expected_tokens)
        ]
        return Mixture(stored(plan), *tokens_by_domain)


def fit_rate_steps(
    doc_posteriors: DataFrame, weights: np.ndarray, settings: MixSettings
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Run accelerated projected gradient descent, one scan per step. Returns the steps and target and expected tokens.

    A document's gradient is the dot product of its posteriors and a per-domain vector. Only those vectors are stored,
    and tasks replay them, so no rate table is rewritten and no state is lost if an executor fails. With errors relative
    to domain size and documents weighted by token count, the gradient is 1-Lipschitz, so the step size is 1.
    """

    def compute_expected_tokens(steps: Sequence[np.ndarray]) -> np.ndarray:
        sum_exprs = [
            F.expr(f"coalesce(sum(rate * n_tokens * posteriors[{i}]), 0)")
            for i in range(len(weights))
        ]
        return np.array(
            with_rates(doc_posteriors, steps, settings.max_rate).agg(*sum_exprs).first()
            if sum_exprs
            else []
        )

    steps = []
    available = expected = previous = compute_expected_tokens(steps)
    budget = settings.budget_share * available.sum()
    if not available.sum():
        return steps, available, available
    has_no_target = np.isnan(weights)
    allocated = available[~has_no_target].sum() * weights / (np.nansum(weights) or 1)
    target = settings.budget_share * np.where(has_no_target, available, allocated)
    while len(steps) < settings.max_steps:
        lookahead = expected + _momentum(len(steps)) * (expected - previous)
        steps.append((lookahead - target) / np.maximum(available, 1e-9))
        previous = expected
        expected = compute_expected_tokens(steps)
        error = np.abs(expected - target)
        change = np.abs(expected - previous) + np.abs(expected - lookahead)
        if min(error.max(), STALL_FACTOR * change.max()) <= settings.tolerance * budget:
            break
    return steps, target, expected


def with_rates(
    doc_posteriors: DataFrame, steps: Sequence[np.ndarray], max_rate: float
) -> DataFrame:
    """Add each document's sampling ``rate``, computed by replaying ``steps`` from an initial rate of 1."""
    steps = tuple(steps)

    @F.arrow_udf("double")
    def compute_rates_udf(posteriors: pa.Array) -> pa.Array:
        flat_posteriors = posteriors.flatten().to_numpy()
        rates = previous = np.ones(len(posteriors))
        for step_index, step in enumerate(steps):
            lookahead = rates + _momentum(step_index) * (rates - previous)
            previous = rates
            rates = (lookahead - flat_posteriors.reshape(-1, len(step)) @ step).clip(
                0, max_rate
            )
        return pa.array(rates)

    return doc_posteriors.withColumn(
        "rate",
        F.when(F.col("n_tokens") > 0, compute_rates_udf("posteriors")).otherwise(0.0),
    )


def _momentum(step: int) -> float:
    return max(step - 1, 0) / (step + 2)


def _domain_posteriors(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    texts = select_key_and_text(docs).withColumn(
        "n_tokens", F.regexp_count("text", F.lit(WORD)).cast("bigint")
    )
    if model is None:
        return texts.drop("text").withColumn(
            "posteriors", F.array().cast("array<double>")
        )
    return model.posteriors(texts)
