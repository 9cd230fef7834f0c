"""Tests for metrics and thresholds against hand-computed values, and for non-SQL estimates against brute force."""

import csv
from pathlib import Path

import numpy as np
import pytest
from riskloom.operators.calibration import calibrated, fit_isotonic
from riskloom.operators.coarse_curve import build_coarse_score_curve
from riskloom.operators.metrics import (
    compute_metrics_at_threshold,
    compute_ranking_metrics,
    compute_top_fraction_metrics,
)
from riskloom.operators.score_curve import build_score_curve
from riskloom.operators.thresholds import choose_thresholds
from riskloom.plans.evaluation import (
    approx_model_evaluation,
    bootstrap_intervals,
    bootstrap_metric_intervals,
    calibrate_scores,
    model_comparison,
    ranking_metrics,
)
from riskloom.runtime import materialize
from riskloom.settings import DecisionRule
from tests import brute_force
from tests.building import make_scores_df


def make_noisy_scores(n: int, decimals: int):
    rng = np.random.default_rng(11)
    labels = (rng.random(n) < 0.1).astype(int)
    return (
        (rng.normal(size=n) + 2 * labels).round(decimals),
        labels,
        rng.lognormal(3, 1.5, n).round(2),
    )


def test_ranking_metrics_treat_tied_scores_as_one_threshold(spark):
    metrics = compute_ranking_metrics(
        build_score_curve(
            make_scores_df(spark, [0.9, 0.8, 0.8, 0.3, 0.2], [1, 0, 1, 0, 1])
        )
    ).first()
    assert (metrics.pr_auc, metrics.roc_auc) == pytest.approx(
        (0.75556, 0.58333), abs=1e-5
    )


def test_review_capacity_rounds_half_to_even_and_breaks_ties_by_case_order(
    spark, either_plan
):
    scores_df = make_scores_df(spark, [0.3] * 250, [0, 1, 1] + [0] * 247)
    metrics = compute_top_fraction_metrics(
        scores_df, build_score_curve(scores_df)
    ).first()
    assert (metrics.n_reviewed, metrics.frauds_found, metrics.recall_top) == (2, 1, 0.5)


@pytest.mark.parametrize(
    ("threshold", "cost", "saving"), [(2, 150, 0), (0.5, 10, 140), (0, 15, 135)]
)
def test_total_cost_is_review_cost_plus_missed_fraud_amount(
    spark, threshold, cost, saving
):
    metrics = compute_metrics_at_threshold(
        make_scores_df(spark, [1, 0, 1], [1, 0, 1], [100, 10, 50]), threshold
    ).first()
    assert (metrics.total_cost, metrics.saving) == (cost, saving)


def test_threshold_ties_and_fallbacks(spark):
    curve = build_score_curve(
        make_scores_df(spark, [0.9, 0.6, 0.4, 0.1], [1, 0, 0, 1], [20, 1, 1, 15])
    )
    cases = {
        "equal costs": (DecisionRule("cost"), 0.9),
        "alerts do not pay": (DecisionRule("cost", review_cost=20), 0.9 + 1e-9),
        "equal F1": (DecisionRule("f1"), 0.1),
        "half the frauds": (DecisionRule("recall", recall_target=0.5), 0.9),
        "impossible recall": (DecisionRule("recall", recall_target=2), 0.1),
        "fixed": (DecisionRule("default"), 0.5),
    }
    thresholds_df = choose_thresholds(
        curve, {name: rule for name, (rule, _) in cases.items()}
    )
    assert dict(thresholds_df.select("rule", "threshold").collect()) == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_metric_intervals_and_calibration_include_only_eligible_models(
    spark, rough_dir
):
    intervals = bootstrap_metric_intervals(spark, rough_dir).collect()
    assert not {"only_test", "only_legitimate", "only_frauds"} & {
        row.model for row in intervals
    }
    for row in intervals:
        is_undefined = row.metric == "brier" and row.model.startswith("novelty_")
        assert (
            row[2:] == (None, None, None) if is_undefined else row.ci_low <= row.ci_high
        )
    by_model = (
        calibrate_scores(spark, rough_dir)
        .toArrow()
        .to_pandas()
        .sort_values("score")
        .groupby("model")
    )
    assert (
        "only_test" not in by_model.groups
        and by_model.calibrated_score.is_monotonic_increasing.all()
    )


def test_isotonic_calibration_matches_least_squares_fit(spark, either_plan):
    scores, labels, _ = make_noisy_scores(3000, 1)
    df = make_scores_df(spark, scores, labels)
    levels = np.unique(scores)
    calibrated_df = calibrated(
        df, materialize(fit_isotonic(build_score_curve(df, ["model"])))
    )
    fraud_rate = {
        (a, b): labels[(a <= scores) & (scores <= b)].mean()
        for a in levels
        for b in levels[levels >= a]
    }
    expected = {
        x: max(
            min(fraud_rate[a, b] for b in levels[levels >= x])
            for a in levels[levels <= x]
        )
        for x in levels
    }
    assert dict(
        calibrated_df.select("score", "calibrated_score").collect()
    ) == pytest.approx(expected)


def test_bootstrap_intervals_require_both_classes(spark, rough_dir):
    intervals = {
        row.model: row for row in bootstrap_intervals(spark, rough_dir).collect()
    }
    assert not {"only_legitimate", "only_frauds", "never_scored"} & set(intervals)
    assert all(0 <= row.ci_low <= row.ci_high <= 1 for row in intervals.values())
    assert (
        intervals["flat_rate"].ci_low,
        intervals["flat_rate"].ci_high,
    ) == pytest.approx([intervals["flat_rate"].pr_auc] * 2)


@pytest.mark.parametrize("decimals", [0, 6])
def test_coarse_curve_stays_within_error_bounds(spark, decimals):
    scores, labels, amounts = make_noisy_scores(12_000, decimals)
    curve = build_coarse_score_curve(
        make_scores_df(spark, scores, labels, amounts), count_bins=100, amount_bins=100
    )
    metrics = compute_ranking_metrics(curve, ["model"]).first()
    selected = choose_thresholds(curve, {"cost": DecisionRule()}).first()

    def compute_cost(threshold: float) -> float:
        return (
            5 * (scores >= threshold).sum()
            + amounts[(labels == 1) & (scores < threshold)].sum()
        )

    assert curve.count() <= 403
    assert metrics.roc_auc == pytest.approx(
        brute_force.roc_auc(labels, scores), abs=0.005
    )
    assert metrics.pr_auc == pytest.approx(
        brute_force.average_precision(labels, scores), abs=0.01
    )
    assert selected.total_cost == pytest.approx(compute_cost(selected.threshold))
    assert (
        selected.total_cost
        <= min(map(compute_cost, scores[labels == 1])) + selected.baseline_loss / 100
    )


def test_default_bins_stay_within_half_percent_when_binning_is_lossy(spark):
    scores, labels, amounts = make_noisy_scores(100_000, 6)
    df = materialize(make_scores_df(spark, scores, labels, amounts))
    coarse = materialize(build_coarse_score_curve(df))
    exact = materialize(build_score_curve(df, ["model"]))
    assert coarse.where("frauds > 1").count() > 1000
    actual, expected = (
        compute_ranking_metrics(curve, ["model"]).select("pr_auc", "roc_auc").first()
        for curve in (coarse, exact)
    )
    assert actual == pytest.approx(expected, abs=0.005) and actual != expected
    actual, expected = (
        choose_thresholds(curve, {"cost": DecisionRule()}).first()
        for curve in (coarse, exact)
    )
    assert (
        0 <= actual.total_cost - expected.total_cost <= 0.005 * expected.baseline_loss
    )


def test_approximate_evaluation_is_exact_with_few_frauds(spark, rough_dir):
    both_classes_df = ranking_metrics(spark, rough_dir).where(
        "split = 'validation' AND roc_auc IS NOT NULL"
    )
    expected = {row.model: row for row in both_classes_df.collect()}
    actual = {
        row.model: row for row in approx_model_evaluation(spark, rough_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for name in ("n_cases", "n_frauds", "pr_auc", "roc_auc"):
        assert [actual[model][name] for model in expected] == pytest.approx(
            [row[name] for row in expected.values()]
        )


def test_model_comparison_is_written_in_rank_order(spark, small_dir, store):
    n_models = model_comparison(spark, small_dir, store.root).count()
    files = sorted(Path(store.location("model_comparison")).glob("*.csv"))
    ranks = [
        int(row["rank_no"])
        for path in files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert ranks == list(range(1, n_models + 1))
    assert store.read("confusion", form="csv").count() == 4 * n_models
