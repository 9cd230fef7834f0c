"""Tests for sharing cores between concurrent model fits, using small synthetic data."""

from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext

from riskloom.models import blocks, boosting
from riskloom.plans.preparation import vectorize_table
from riskloom.runtime import run_with_shared_cores, create_small_dataframe


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(500) < 0.3).astype(int)
    values = rng.normal(size=500) + 2 * labels
    amounts = rng.integers(1, 200, 500) / 1
    splits = ["train"] * 400 + ["validation", "test"] * 50
    rows = zip(
        range(500),
        values.tolist(),
        amounts.tolist(),
        labels.tolist(),
        splits,
        strict=True,
    )
    return create_small_dataframe(
        spark, rows, "row_id bigint, v1 double, amount double, label int, split string"
    ).coalesce(1)


@pytest.fixture
def tasks_per_fit(monkeypatch):
    """Record the task count of each distributed boosting fit, using short fits and a default parallelism of four."""
    task_counts = []
    original_init = blocks.EvolvingBlocks.__init__

    def spy_init(self, rows, refresh_every):
        task_counts.append(rows.getNumPartitions())
        original_init(self, rows, refresh_every)

    monkeypatch.setattr(blocks.EvolvingBlocks, "__init__", spy_init)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setitem(
        boosting.BOOSTER_CONFIGS,
        "boosting",
        boosting.BoosterConfig(2, 0.3, 2, held_out_share=0.1),
    )
    return task_counts


def test_large_fit_uses_all_cores_when_run_concurrently(spark, tasks_per_fit):
    steps = {
        n_rows: partial(boosting._task_count, spark, n_rows)
        for n_rows in (900_000, 9_000_000, 30_000_000)
    }
    assert list(run_with_shared_cores(spark, steps).values()) == [2, 4, 8]
    assert boosting._task_count(spark, 900_000) == 4
