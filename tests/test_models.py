"""Tests for each model on small synthetic data: optimality, held-out accuracy and save/load round trips."""

import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from riskloom.models import blocks, extra_trees, random_cuts, tree_table
from riskloom.models.base import TooLittleDataError
from riskloom.models.binning import bin_edges
from riskloom.models.boosting import (
    CUTS_PER_CLASS,
    LEAF_L2_PENALTY,
    MIN_LEAF_HESSIAN,
    BoosterConfig,
    fit_boosting,
)
from riskloom.models.catalog import (
    Ensemble,
    fit_classifier,
    fit_model,
    fit_novelty,
    load_model,
    save_model,
)
from riskloom.models.tree_table import find_node_indices
from riskloom.runtime import run_concurrently
from riskloom.settings import CLASSIFIERS, NOVELTY_MODELS, RunSettings
from tests import brute_force
from tests.building import group_rows, make_points_df

N_TRAIN = 500


def collect_scores(model, df) -> np.ndarray:
    return model.score(df).toArrow().sort_by("row_id")["score"].to_numpy()


@pytest.fixture(scope="module")
def data(spark):
    """Points, a copy with a few extreme outliers, and labels. Two features are shifted for frauds; one is constant."""
    rng = np.random.default_rng(9)
    labels = (rng.random(1000) < 0.1).astype(int)
    points = rng.normal(size=(1000, 5)) + np.outer(labels, [2.5, -2.5, 0, 0, 0])
    points[:, 3] = 0.1
    points_with_outliers = points.copy()
    points_with_outliers[np.flatnonzero(labels)[:3], 4] = 1e8
    return points, points_with_outliers, labels


@pytest.fixture(scope="module")
def fitted(spark, data):
    points, _, labels = data
    train_df = make_points_df(spark, points[:N_TRAIN], labels[:N_TRAIN]).coalesce(2)
    return run_concurrently(
        spark,
        {
            name: partial(fit_model, name, train_df)
            for name in (*CLASSIFIERS, *NOVELTY_MODELS)
        },
    )


@pytest.mark.parametrize("name", [*CLASSIFIERS, *NOVELTY_MODELS])
def test_models_have_high_holdout_auc_and_same_scores_after_reload(
    spark, data, fitted, store, name
):
    points, _, labels = data
    test_df = make_points_df(spark, points[N_TRAIN:]).coalesce(2)
    scores = collect_scores(fitted[name], test_df)
    assert brute_force.roc_auc(labels[N_TRAIN:], scores) > (
        0.96 if name in CLASSIFIERS else 0.88
    )
    assert name in NOVELTY_MODELS or (0 <= scores.min() and scores.max() <= 1)
    record = json.loads(json.dumps(save_model(fitted[name], store), allow_nan=False))
    assert collect_scores(load_model(record, store), test_df) == pytest.approx(
        scores, abs=1e-12
    )


@pytest.mark.parametrize("name", NOVELTY_MODELS)
def test_novelty_false_positive_rate_matches_training_fraud_rate(
    spark, data, fitted, name
):
    points, _, labels = data
    flagged = (
        collect_scores(
            fitted[name], make_points_df(spark, points[:N_TRAIN][labels[:N_TRAIN] == 0])
        )
        > 0
    )
    assert flagged.mean() == pytest.approx(labels[:N_TRAIN].mean(), abs=0.005)


def test_ensemble_score_is_weighted_mean_of_member_scores(spark, data, fitted, store):
    df = make_points_df(spark, data[0][:20]).coalesce(1)
    weights = {"logistic": 0.6, "forest": 0.3, "boosting": 0.1}
    doubled_weights = {name: 2 * weight for name, weight in weights.items()}
    ensemble = Ensemble({name: fitted[name] for name in weights}, doubled_weights)
    expected = sum(
        weight * collect_scores(fitted[name], df) for name, weight in weights.items()
    )
    assert collect_scores(
        load_model(save_model(ensemble, store), store), df
    ) == pytest.approx(expected)


@pytest.mark.parametrize("strategy", ["class_weight", "none"])
def test_logistic_regression_converges_with_extreme_outliers(spark, data, strategy):
    _, points, labels = data
    model = fit_classifier(
        "logistic",
        make_points_df(spark, points, labels),
        RunSettings(balance_strategy=strategy),
    )
    weights = 0.5 * (
        len(labels) / (2 * np.bincount(labels)[labels])
        if strategy == "class_weight"
        else 1
    )
    margins = points @ model.coefficients + model.intercept
    residuals = weights * (np.exp(-np.logaddexp(0, -margins)) - labels)
    assert [
        *(model.coefficients + residuals @ points),
        residuals.sum(),
    ] == pytest.approx(np.zeros(6), abs=1e-4)
    loss = (weights * np.logaddexp(0, (1 - 2 * labels) * margins)).sum()
    assert model.objective == pytest.approx(
        loss + model.coefficients @ model.coefficients / 2, rel=1e-12
    )


def test_boosting_leaf_values_are_newton_steps_on_all_rows(spark, data):
    _, points, labels = data
    config = BoosterConfig(max_trees=28, learning_rate=0.1, depth=3)
    df = (
        make_points_df(spark, points, labels)
        .withColumnRenamed("row_id", "place")
        .coalesce(3)
    )
    model = fit_boosting(df, dict(enumerate(np.bincount(labels))), 4.0, config, seed=1)
    assert len(model.leaves) == config.max_trees
    weights = 1 + 3.0 * labels
    margins = np.full(len(labels), model.base)
    for features, thresholds, leaf_values in zip(
        model.features, model.cuts, model.leaves, strict=True
    ):
        leaf_indices, probs = find_node_indices(
            points.T.copy(), features, thresholds
        ), 1 / (1 + np.exp(-margins))
        gradient, hessian = (
            np.bincount(leaf_indices, weights * term, 8)
            for term in (probs - labels, probs * (1 - probs))
        )
        assert leaf_values == pytest.approx(
            -0.1 * gradient / (hessian + LEAF_L2_PENALTY), abs=1e-6
        )
        margins += leaf_values[leaf_indices]


def test_boosting_splits_maximise_gain_for_current_gradients(spark, data):
    points, _, labels = data
    df = make_points_df(spark, points, labels).withColumnRenamed("row_id", "place")
    model = fit_boosting(
        df,
        dict(enumerate(np.bincount(labels))),
        4.0,
        BoosterConfig(8, 0.5, depth=3),
        seed=1,
    )
    edges = bin_edges(df, CUTS_PER_CLASS)
    weights = 1 + 3.0 * labels
    margins = np.full(len(labels), model.base)

    def compute_gain(in_node, goes_right, probs) -> float:
        node_weights = (
            np.array([in_node & goes_right, in_node & ~goes_right, in_node]) * weights
        )
        gradients = node_weights @ (probs - labels)
        hessians = node_weights @ (probs * (1 - probs))
        return (
            gradients**2 / (hessians + LEAF_L2_PENALTY) @ [1, 1, -1]
            if hessians.min() >= MIN_LEAF_HESSIAN
            else 0
        )

    for features, thresholds, leaf_values in zip(
        model.features, model.cuts, model.leaves, strict=True
    ):
        probs, node_masks = 1 / (1 + np.exp(-margins)), [np.ones(len(labels), bool)]
        for in_node, feature, threshold in zip(
            node_masks, features, thresholds, strict=False
        ):
            best_gain = max(
                compute_gain(in_node, points[:, i] > edge, probs)
                for i in range(5)
                for edge in edges[i]
            )
            assert compute_gain(
                in_node, points[:, feature] > threshold, probs
            ) == pytest.approx(best_gain, abs=1e-4)
            node_masks += [
                in_node & (points[:, feature] <= threshold),
                in_node & (points[:, feature] > threshold),
            ]
        margins += leaf_values @ node_masks[7:]


def test_distributed_boosting_matches_single_task_fit(spark, data, monkeypatch):
    monkeypatch.setattr(blocks, "REFRESHES_PER_CHECKPOINT", 2)
    points, _, labels = data
    df = (
        make_points_df(spark, points, labels)
        .withColumnRenamed("row_id", "place")
        .coalesce(3)
    )
    config = BoosterConfig(
        6, 0.2, 3, row_share=0.8, feature_share=0.8, held_out_share=0.1
    )
    fit = partial(
        fit_boosting, df, dict(enumerate(np.bincount(labels))), 4.0, config, 1
    )
    single_task_model = fit()
    with group_rows(spark, 100):
        assert fit().save(None) == single_task_model.save(None)


def test_bin_edges_are_class_quantiles_regardless_of_partitioning(spark, data):
    points = data[0][:, :2] + [0, 1e6]
    labels = data[2]
    edges = bin_edges(make_points_df(spark, points, labels).coalesce(1), 10)
    assert (
        bin_edges(make_points_df(spark, points, labels).repartition(7), 10) == edges
    ).all()
    for label, feature in np.ndindex(2, 2):
        cdf = (points[labels == label, feature, None] <= edges[feature]).mean(axis=0)
        assert all(
            ((level <= cdf) & (cdf <= level + 0.065)).any()
            for level in np.arange(0.05, 1, 0.1)
        )


def test_extra_trees_scores_are_unchanged_with_small_tasks_and_no_broadcast(
    spark, data, store, monkeypatch
):
    points, labels = data[0][:, 2:], data[2]
    df = make_points_df(spark, points, labels).coalesce(2)
    fit = partial(
        extra_trees.fit_extra_trees,
        df,
        dict(enumerate(np.bincount(labels))),
        1.0,
        1,
        n_trees=3,
    )
    expected = collect_scores(fit(), df)
    # If every leaf value is the exact fraud rate of its rows, the scores sum to the fraud count.
    assert expected.sum() == pytest.approx(labels.sum()) and len(set(expected)) > 10

    monkeypatch.setattr(extra_trees, "TREES_PER_GROUP", 2)
    monkeypatch.setattr(random_cuts, "NODES_PER_COUNT", 3)
    with group_rows(spark, 150):
        model = load_model(save_model(fit(), store), store)
        assert model.n_groups == 2 and model.parts.count() > 6
        assert collect_scores(replace(model), df) == pytest.approx(expected, abs=1e-12)
    monkeypatch.setattr(extra_trees, "MAX_BROADCAST_BYTES", 0)
    with group_rows(spark, 30):
        assert collect_scores(model, df) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("max_depth", [20, 30])
def test_trees_grow_until_min_leaf_size_or_max_depth(monkeypatch, max_depth):
    monkeypatch.setattr(random_cuts, "MAX_DEPTH", max_depth)
    bins = np.random.default_rng(0).integers(255, size=(20_000, 10), dtype=np.uint8)
    bins[:, -1] %= 2
    class_counts = np.bincount(bins[:, -1])[None]
    ranges = np.tile(np.uint8([0, 254]), (1, 9, 1))
    block = blocks.LocalBlock(random_cuts.assign_to_roots(bins, 1))
    root = random_cuts.FrontierNodes(
        np.uint64([7]), np.uint64([1]), class_counts, ranges
    )
    nodes, _ = random_cuts.grow_trees(root, 1.0, block.total, block.change)
    depth = np.ones(len(nodes.cut), int)
    for node, children in enumerate(nodes.child):
        depth[children[children >= 0]] = depth[node] + 1
    ((_, leaves),) = random_cuts.traverse_trees(nodes, 1, bins)
    leaf_sizes = np.unique(leaves, return_counts=True)[1]
    assert (
        20 <= depth.max() <= max_depth and leaf_sizes.min() == random_cuts.MIN_LEAF_ROWS
    )
    assert np.median(leaf_sizes) < 2 * random_cuts.MIN_LEAF_ROWS


def test_boosting_stops_early_on_noise(spark, data):
    points, _, labels = data
    df = (
        make_points_df(spark, points[:, 2:], labels)
        .withColumnRenamed("row_id", "place")
        .coalesce(1)
    )
    config = replace(BoosterConfig(300, 0.3, 4, held_out_share=0.3), patience=5)
    assert (
        len(
            fit_boosting(
                df, dict(enumerate(np.bincount(labels))), 1.0, config, seed=1
            ).leaves
        )
        < 20
    )


def test_mahalanobis_uses_pseudo_inverse_for_singular_covariance(spark, data):
    points = np.column_stack([data[0], 100 * data[0][:, 0] - data[0][:, 1]])
    model = fit_novelty(
        "novelty_distance", make_points_df(spark, points, np.zeros(1000))
    )
    test_points = np.random.default_rng(0).normal(size=(5, 6))
    offsets = test_points - points.mean(axis=0)
    expected = np.einsum(
        "ij,jk,ik->i", offsets, np.linalg.pinv(np.cov(points.T), rcond=1e-12), offsets
    )
    assert model.oddness(test_points) == pytest.approx(expected, rel=1e-8)


def test_mahalanobis_is_scale_invariant(spark, data):
    points = data[0][:, :3]
    scales = np.array([1e9, 1, 1e-9])
    unscaled_model = fit_novelty(
        "novelty_distance", make_points_df(spark, points, np.zeros(1000))
    )
    scaled_model = fit_novelty(
        "novelty_distance", make_points_df(spark, points * scales, np.zeros(1000))
    )
    assert scaled_model.oddness(points * scales) == pytest.approx(
        unscaled_model.oddness(points)
    )


def test_classifier_requires_both_classes(spark, data):
    with pytest.raises(TooLittleDataError):
        fit_classifier("logistic", make_points_df(spark, data[0][:9], np.zeros(9)))


def test_tree_aggregation_sums_many_partitions(spark, data, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    matrices = blocks.to_matrix_blocks(
        make_points_df(spark, data[0][:9]).repartition(12)
    )
    assert blocks.total(matrices, lambda block: block.sum(axis=0)) == pytest.approx(
        data[0][:9].sum(axis=0)
    )


def test_boosting_scans_once_per_level_and_once_for_final_loss(
    spark, data, monkeypatch
):
    points, _, labels = data
    df = make_points_df(spark, points, labels).withColumnRenamed("row_id", "place")
    scans = []
    original_total = blocks.EvolvingBlocks.total
    monkeypatch.setattr(
        blocks.EvolvingBlocks,
        "total",
        lambda self, fn: scans.append(fn) or original_total(self, fn),
    )
    with group_rows(spark, 900):
        fit_boosting(
            df,
            dict(enumerate(np.bincount(labels))),
            4.0,
            BoosterConfig(2, 0.2, 3, held_out_share=0.1),
            1,
        )
    assert len(scans) == 2 * 3 + 1


def test_paired_feature_histograms_produce_same_trees(spark, data, monkeypatch):
    points, _, labels = data
    df = make_points_df(spark, points, labels).withColumnRenamed("row_id", "place")
    fit = partial(
        fit_boosting,
        df,
        dict(enumerate(np.bincount(labels))),
        4.0,
        BoosterConfig(5, 0.2, 3, row_share=0.8),
        1,
    )
    unpaired_model = fit()
    monkeypatch.setattr("riskloom.models.boosting.MIN_PAIRED_ROWS", 0)
    assert fit().save(None) == unpaired_model.save(None)


def test_boosting_does_not_materialize_sorted_training_data(
    spark, data, fitted, monkeypatch
):
    monkeypatch.setattr(
        "riskloom.models.catalog.materialize",
        lambda df: pytest.fail("the rows were stored"),
    )
    points, _, labels = data
    train_df = make_points_df(spark, points[:N_TRAIN], labels[:N_TRAIN]).orderBy(
        "label", "features"
    )
    assert fit_classifier("subsampled_boosting", train_df).save(None) == fitted[
        "subsampled_boosting"
    ].save(None)


def test_scan_collects_single_sum_regardless_of_task_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 6)
    rdd = spark.sparkContext.parallelize([np.ones(3)] * 5, 8)
    collected = []
    original_collect = type(rdd).collect
    monkeypatch.setattr(
        type(rdd),
        "collect",
        lambda self: collected.append(original_collect(self)) or collected[-1],
    )
    with blocks.EvolvingBlocks(rdd, refresh_every=1) as iterative_blocks:
        assert iterative_blocks.total(np.negative).tolist() == [-5] * 3
    assert list(map(len, collected)) == [1]


def test_large_node_fast_path_builds_same_tree_with_fewer_lookups(monkeypatch):
    bins = np.random.default_rng(0).integers(255, size=(50_000, 10), dtype=np.uint8)
    bins[:, -1] = (bins[:, -1] == 0) & (bins[:, 0] > 100)
    class_counts = np.bincount(bins[:, -1])[None]
    ranges = np.tile(np.uint8([0, 254]), (1, 9, 1))
    root = random_cuts.FrontierNodes(
        np.uint64([7]), np.uint64([1]), class_counts, ranges
    )
    lookups = []
    original_sides = random_cuts._sides
    monkeypatch.setattr(
        random_cuts,
        "_sides",
        lambda *args: lookups.append(len(args[-1])) or original_sides(*args),
    )

    def grow_and_score_tree() -> tuple[list, int]:
        lookups.clear()
        block = blocks.LocalBlock(random_cuts.assign_to_roots(bins, 1))
        nodes, _ = random_cuts.grow_trees(root, 400.0, block.total, block.change)
        return [
            array.tolist()
            for array in (*nodes, random_cuts.sum_leaf_scores(nodes, 1, bins))
        ], sum(lookups)

    actual, n_lookups = grow_and_score_tree()
    monkeypatch.setattr(random_cuts, "CROWD_ROWS", len(bins) + 1)
    expected, n_baseline_lookups = grow_and_score_tree()
    assert actual == expected and n_lookups < n_baseline_lookups / 2


def test_extra_trees_input_scan_count_is_independent_of_group_count(
    spark, data, monkeypatch
):
    points, _, labels = data
    source_df = make_points_df(spark, points, labels).coalesce(1)
    n_scans = spark.sparkContext.accumulator(0)
    df = source_df.mapInArrow(
        lambda batches: n_scans.add(1) or batches, source_df.schema
    )
    monkeypatch.setattr(extra_trees, "TREES_PER_GROUP", 1)
    with group_rows(spark, 999):
        model = extra_trees.fit_extra_trees(
            df, dict(enumerate(np.bincount(labels))), 1.0, 1, n_trees=2
        )
    assert model.n_groups == 2 and n_scans.value <= 3


@pytest.mark.parametrize("depth", [1, 8, 9])
def test_scoring_shallow_trees_takes_one_lookup_per_tree(monkeypatch, depth):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 4)).round(1)
    leaves = rng.normal(size=(6, 2**depth))
    points[:3, 0] = np.inf, -np.inf, np.nan
    features = rng.integers(4, size=(6, 2**depth - 1))
    thresholds = np.where(
        rng.random(features.shape) < 0.3,
        tree_table.NO_SPLIT_THRESHOLD,
        rng.normal(size=features.shape).round(1),
    )
    expected = sum(
        leaves[tree][
            find_node_indices(points.T.copy(), features[tree], thresholds[tree])
        ]
        for tree in range(6)
    )
    lookups = []
    monkeypatch.setattr(
        tree_table,
        "pick",
        lambda values, indices: lookups.append(indices) or values.take(indices),
    )
    assert (
        tree_table.sum_leaf_values(points, features, thresholds, leaves) == expected
    ).all() and len(lookups) == 6
