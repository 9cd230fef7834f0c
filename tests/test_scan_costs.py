"""Tests for the overhead of repeated short scans in tree models, using small synthetic data."""

import gc
from dataclasses import replace

import numpy as np
import pytest

from riskloom.models import blocks, extra_trees
from riskloom.models.boosting import BoosterConfig, fit_boosting
from tests.building import group_rows, make_points_df


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(400) < 0.2).astype(int)
    points = rng.normal(size=(400, 4)) + np.outer(labels, [1.5, -1.5, 0, 0])
    return make_points_df(spark, points, labels).coalesce(2), dict(
        enumerate(np.bincount(labels).tolist())
    )


def test_workers_exclude_imported_modules_from_garbage_collection(spark):
    def is_numpy_gc_tracked(_) -> np.ndarray:
        return np.array(int(any(obj is vars(np) for obj in gc.get_objects())))

    assert (
        blocks.sum_on_executors(
            spark.sparkContext.parallelize(range(3), 3), is_numpy_gc_tracked
        )
        == 0
    )


def test_only_large_histograms_use_two_stage_aggregation(spark, train, monkeypatch):
    df, class_counts = train
    fit_args = (
        df.withColumnRenamed("row_id", "place"),
        class_counts,
        4.0,
        BoosterConfig(2, 0.2, 3),
        1,
    )
    expected = fit_boosting(*fit_args).save(None)
    rdd_class = type(df.rdd)
    shuffles = []
    original_repartition = rdd_class.repartition
    monkeypatch.setattr(
        rdd_class,
        "repartition",
        lambda rdd, n: shuffles.append(n) or original_repartition(rdd, n),
    )
    with group_rows(spark, 200):
        assert fit_boosting(*fit_args).save(None) == expected and not shuffles
        # Each of the two tasks sends 3,136 bytes per node, so only the last level of each tree exceeds this limit.
        monkeypatch.setattr(blocks, "MAX_FETCHED_BYTES", 2 * 3136)
        assert fit_boosting(*fit_args).save(None) == expected and shuffles == [1, 1]


def test_rows_are_routed_only_to_tree_groups_too_large_to_broadcast(
    spark, train, monkeypatch
):
    df, class_counts = train
    monkeypatch.setattr(extra_trees, "TREES_PER_GROUP", 4)
    with group_rows(spark, 300):
        model = extra_trees.fit_extra_trees(df, class_counts, 2.0, 1, n_trees=5)
    expected = model.score(df).toArrow().sort_by("row_id")["score"].to_numpy()

    routed_groups = []
    original_routed_sums = extra_trees.ExtraTrees._routed_sums
    monkeypatch.setattr(
        type(model),
        "_routed_sums",
        lambda *args: routed_groups.append(args[-1]) or original_routed_sums(*args),
    )
    group_size_df = model.parts.filter("tree_group = 1").selectExpr(
        "sum(200 + length(concat(feature, cut, child, share)))"
    )
    monkeypatch.setattr(extra_trees, "MAX_BROADCAST_BYTES", group_size_df.first()[0])
    with group_rows(spark, 300):
        actual = (
            replace(model).score(df).toArrow().sort_by("row_id")["score"].to_numpy()
        )
    assert actual == pytest.approx(expected, abs=1e-12) and routed_groups == [0]
    assert replace(model).score(df.filter("row_id < 0")).collect() == []
