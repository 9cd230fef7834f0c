"""Correctness tests for the random forest used on large training sets, run on small synthetic data."""

from functools import partial

import numpy as np
import pytest

from riskloom.models import catalog, forest, random_cuts
from riskloom.models.blocks import LocalBlock
from tests import brute_force
from tests.building import group_rows, make_points_df


def test_each_tree_draws_independent_bootstrap_sample():
    ids, seeds = np.arange(100_000), np.uint64([1, 2])
    first, second = (
        np.bincount(
            random_cuts.make_bootstrap_sampler(ids, seeds)(tree), minlength=len(ids)
        )
        for tree in (0, 1)
    )
    assert np.bincount(first)[:4] / len(ids) == pytest.approx(
        np.array([1, 1, 1 / 2, 1 / 6]) / np.e, abs=0.005
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_splits_minimise_impurity_and_leaves_hold_weighted_fraud_rate():
    bins = np.random.default_rng(0).integers(8, size=(3000, 10), dtype=np.uint8)
    fraud_weight = 3.0
    bins[:, -1] = bins[:, 0] + bins[:, 1] + bins[:, -1] > 13
    sampler = random_cuts.make_bootstrap_sampler(np.arange(len(bins)), np.uint64([7]))
    block = LocalBlock(random_cuts.assign_to_roots(bins, 1, sampler))
    candidate_features = []
    ranges = np.tile(np.uint8([0, 7]), (1, 9, 1))
    root = random_cuts.FrontierNodes(
        np.uint64([7]), np.uint64([1]), block.total(random_cuts.root_sizes), ranges
    )

    def record_and_aggregate(count_fn: partial) -> np.ndarray:
        candidate_features.extend(count_fn.args[1])
        return block.total(count_fn)

    def compute_impurity(node_rows: np.ndarray, feature: int, threshold: int) -> float:
        counts = np.bincount(
            2 * (node_rows[:, feature] > threshold) + node_rows[:, -1], minlength=4
        ).reshape(2, 2)
        return (
            (counts.prod(axis=1) / (counts @ [1, fraud_weight])).sum()
            if counts.sum(axis=1).min() >= 3
            else np.inf
        )

    nodes, _ = random_cuts.grow_trees(
        root,
        fraud_weight,
        record_and_aggregate,
        block.change,
        growth=random_cuts.GrowthConfig(6, 8, is_bagged=True),
    )
    rows_and_depth = {0: (bins[sampler(0)], 1)}
    for node, (feature, threshold, children, leaf_values) in enumerate(
        zip(*nodes, strict=True)
    ):
        node_rows, depth = rows_and_depth[node]
        min_impurity = min(
            compute_impurity(node_rows, candidate, edge)
            for candidate in candidate_features[node]
            for edge in range(8)
        )
        assert (
            compute_impurity(node_rows, feature, threshold)
            == pytest.approx(min_impurity)
            and len(set(candidate_features[node])) == 3
        )
        for side in (0, 1):
            child_rows = node_rows[(node_rows[:, feature] > threshold) == side]
            if children[side] >= 0:
                rows_and_depth[children[side]] = child_rows, depth + 1
            elif len(child_rows):
                assert leaf_values[side] == pytest.approx(
                    np.average(
                        child_rows[:, -1], weights=fraud_weight ** child_rows[:, -1]
                    )
                )
    assert max(depth for _, depth in rows_and_depth.values()) == 6


def test_large_forest_scores_are_unchanged_by_repartitioning_and_reload(
    spark, store, monkeypatch
):
    rng = np.random.default_rng(9)
    labels = (rng.random(1000) < 0.1).astype(int)
    points = rng.normal(size=(1000, 4)) + np.outer(labels, [2.5, -2.5, 0, 0])
    train_df = make_points_df(spark, points[:500], labels[:500])
    test_df = make_points_df(spark, points[500:]).coalesce(1)
    monkeypatch.setattr(catalog, "MAX_SPARK_ML_ROWS", 499)
    monkeypatch.setattr(
        catalog, "fit_large_forest", partial(forest.fit_large_forest, n_trees=12)
    )

    single_task_model = catalog.fit_classifier("forest", train_df.coalesce(1))
    with group_rows(spark, 300):
        distributed_model = catalog.fit_classifier("forest", train_df.repartition(3))
    loaded_model = catalog.load_model(
        catalog.save_model(distributed_model, store), store
    )
    expected, actual = (
        model.score(test_df).toArrow().sort_by("row_id")["score"].to_numpy()
        for model in (single_task_model, loaded_model)
    )
    assert isinstance(loaded_model, forest.LargeForest) and actual == pytest.approx(
        expected, abs=1e-12
    )
    assert brute_force.roc_auc(labels[500:], actual) > 0.96
