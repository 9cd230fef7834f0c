"""Tests for profiling steps that compute approximate statistics or write tables."""

from pathlib import Path

import numpy as np
import pytest
from riskloom.operators.sketches import daily_sketches, estimate_percentiles
from riskloom.plans.profiling import (
    amount_density,
    approx_profile,
    clean_transactions,
    write_profile,
)
from riskloom.sources.tables import read_table


def test_amount_density_approximates_gaussian_kde(spark, rough_dir):
    transactions_pdf = (
        read_table(spark, rough_dir, "card_transactions")
        .toArrow()
        .to_pandas()
        .dropna(subset="amount")
    )
    density_pdf = (
        amount_density(spark, rough_dir).toArrow().to_pandas().sort_values("point_no")
    )
    grid = np.linspace(0, transactions_pdf.amount.quantile(0.99), 200)
    assert len(density_pdf) == 400
    for label, points in density_pdf.groupby("label"):
        amounts = transactions_pdf.amount[transactions_pdf.label == label].to_numpy()
        bandwidth = amounts.std(ddof=1) * len(amounts) ** -0.2
        expected = np.exp(-(((grid[:, None] - amounts) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * (2 * np.pi) ** 0.5)
        assert points.amount_at.to_numpy() == pytest.approx(grid)
        assert points.density.to_numpy() == pytest.approx(
            expected, abs=1e-4 * expected.max()
        )


def test_sketch_rank_error_is_within_half_a_percent(spark):
    df = spark.range(60_000).selectExpr(
        "id * 4D - 100 AS time_s", "id / 9000 + exp(randn(1)) AS amount"
    )
    pdf = df.toArrow().to_pandas()
    estimates = estimate_percentiles(daily_sketches(df, ["amount"])).collect()
    assert {row.period for row in estimates} == {"-1", "0", "1", "2", "all"}
    for row in estimates:
        amounts = (
            pdf.amount
            if row.period == "all"
            else pdf.amount[pdf.time_s // 86400 == int(row.period)]
        )
        assert row.n_values == len(amounts)
        assert (amounts < row.estimate).sum() <= (row.pct / 100 + 0.005) * len(
            amounts
        ) + 1
        assert (amounts <= row.estimate).sum() >= (row.pct / 100 - 0.005) * len(
            amounts
        ) - 1


def test_writes_one_sketch_per_day_and_non_null_feature(spark, rough_dir, store):
    estimates = approx_profile(spark, rough_dir, store.root).collect()
    assert "v14" not in {row.feature for row in estimates}
    assert 5 * store.read("daily_sketches").count() == sum(
        row.period != "all" for row in estimates
    )


def test_profile_skips_tables_with_missing_input_columns(spark, small_dir, store):
    write_profile(read_table(spark, small_dir, "untimed_transactions"), store)
    written_tables = {path.name for path in Path(store.root).iterdir()}
    assert {
        "descriptive_stats",
        "correlations",
        "fraud_rate_by_segment",
    } <= written_tables
    assert not written_tables & {"fraud_rate_by_hour", "amount_density"}


def test_cleaning_report_reconciles_row_counts(spark, rough_dir, store):
    n_cleaned = clean_transactions(spark, rough_dir, store.root).count()
    report = store.read_record("cleaning_report")
    assert (
        report["n_kept"] == n_cleaned and report["n_repeated"] >= report["n_rows"] // 11
    )
    assert (
        report["n_unlabelled"]
        == read_table(spark, rough_dir, "card_transactions")
        .where("label IS NULL")
        .count()
    )
