"""Tests for nearest-neighbour search against brute force, and for each class balancing strategy."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.operators.balancing import adasyn, rebalance, smote, undersample
from riskloom.operators.neighbours import NEAR_ENOUGH, find_nearest_neighbours
from riskloom.operators.splits import count_classes
from riskloom.plans.balancing import (
    adasyn_oversample,
    approx_fraud_neighbours,
    smote_oversample,
    undersample_legitimate,
)
from tests import brute_force
from tests.building import group_rows, make_points_df
from tests.comparing import assert_same_rows

N_FRAUDS = 25


def to_neighbour_lists(neighbours_df) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        neighbours[row.row_id].append(row.neighbour_row_id)
    return neighbours


@pytest.fixture(scope="module")
def cloud(spark):
    """Points from two overlapping classes, with fraud rows first. The last feature is a small integer."""
    rng = np.random.default_rng(5)
    points = np.column_stack([rng.normal(size=(600, 2)), rng.integers(0, 4, 600)])
    points[:N_FRAUDS, 0] += 3
    return points, make_points_df(spark, points, np.arange(600) < N_FRAUDS)


def test_exact_neighbours_match_brute_force_with_ties_and_duplicates(
    spark, either_plan
):
    rng = np.random.default_rng(2)
    points = rng.integers(0, 9, (1500, 4)) / 10
    points[rng.random(1500) < 1 / 3] = points[0]
    is_query = rng.random(1500) < 0.3
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, points, is_query), queries="label = 1", box_points=8
    )
    assert to_neighbour_lists(neighbours_df) == {
        i: brute_force.nearest(points, i, 5) for i in np.flatnonzero(is_query)
    }


@pytest.mark.parametrize(
    ("n_points", "expected"), [(0, {}), (1, {}), (3, {0: [1, 2], 1: [0, 2], 2: [1, 0]})]
)
def test_small_inputs_return_fewer_than_k_neighbours(spark, n_points, expected):
    assert (
        to_neighbour_lists(
            find_nearest_neighbours(
                make_points_df(spark, np.arange(float(n_points))[:, None])
            )
        )
        == expected
    )


def test_approximate_neighbours_have_high_recall(spark):
    points = np.random.default_rng(4).normal(size=(4000, 14))
    df = make_points_df(spark, points)
    actual = to_neighbour_lists(
        find_nearest_neighbours(
            df, queries="row_id < 300", reach=NEAR_ENOUGH, box_points=64
        )
    )
    assert all(len(set(actual[i]) - {i}) == 5 for i in range(300))
    assert (
        sum(
            len(set(actual[i]) & set(brute_force.nearest(points, i, 5)))
            for i in range(300)
        )
        >= 0.93 * 1500
    )


def test_each_fraud_has_five_neighbours_ranked_by_distance(spark, rough_dir):
    neighbours = approx_fraud_neighbours(spark, rough_dir).toArrow().to_pandas()
    assert set(neighbours.neighbour_row_id) <= set(neighbours.row_id)
    by_distance = neighbours.sort_values(["row_id", "distance", "neighbour_row_id"])
    assert by_distance.rank_no.tolist() == [1, 2, 3, 4, 5] * neighbours.row_id.nunique()


def test_smote_balances_classes_by_interpolating_fraud_neighbours(cloud, either_plan):
    points, df = cloud
    rows = sorted(smote(df).collect())
    assert [row.synth_no for row in rows] == list(range(1, 551))
    for row in rows:
        assert row.neighbour_row_id in brute_force.nearest(
            points[:N_FRAUDS], row.base_row_id, 5
        )
        base = points[row.base_row_id]
        interpolated = base + row.gap * (points[row.neighbour_row_id] - base)
        assert row.features == pytest.approx(
            [*interpolated[:2], interpolated[2].round()]
        )
    assert np.mean([row.gap for row in rows]) == pytest.approx(0.5, abs=0.05)
    assert len({row.base_row_id for row in rows}) == N_FRAUDS


def test_adasyn_with_duplicate_frauds_is_independent_of_execution_plan(spark, cloud):
    points = np.vstack([cloud[0], np.tile(cloud[0][0], (150, 1))])
    df = make_points_df(spark, points, [i < N_FRAUDS or i >= 600 for i in range(750)])
    expected_df = adasyn(df)
    with group_rows(spark, 100):
        assert_same_rows(adasyn(df), expected_df)


def test_smote_is_independent_of_partitioning(cloud):
    _, df = cloud
    assert_same_rows(
        smote(df.repartition(3, "features"), ratio=0.2), smote(df, ratio=0.2)
    )


def test_adasyn_weights_frauds_by_legitimate_neighbour_count(cloud):
    points, df = cloud
    legit_counts = [
        sum(j >= N_FRAUDS for j in brute_force.nearest(points, i, 5))
        for i in range(N_FRAUDS)
    ]
    rows = adasyn(df).collect()
    quotas = {
        i: round(550 * count / sum(legit_counts))
        for i, count in enumerate(legit_counts)
        if count
    }
    expected_copies = [
        (base, n + 1) for base, quota in quotas.items() for n in range(quota)
    ]
    assert sorted((row.base_row_id, row.copy_no) for row in rows) == expected_copies
    for row in rows:
        assert row.legit_neighbours == legit_counts[row.base_row_id]
        assert row.neighbour_row_id in brute_force.nearest(
            points[:N_FRAUDS], row.base_row_id, 5
        )
        base = points[row.base_row_id]
        assert row.features == pytest.approx(
            base + row.gap * (points[row.neighbour_row_id] - base)
        )


@pytest.mark.parametrize("strategy", ["smote", "adasyn"])
def test_oversampling_single_fraud_adds_no_rows(cloud, strategy):
    assert count_classes(
        rebalance(cloud[1].where(f"row_id >= {N_FRAUDS - 1}"), strategy)
    ) == {0: 575, 1: 1}


@pytest.mark.parametrize("query", [smote_oversample, adasyn_oversample])
def test_balanced_set_contains_original_rows_and_synthetic_frauds(
    spark, small_dir, store, query
):
    n_synthetic = query(spark, small_dir, store.root).count()
    counts = Counter(
        (row.label, row.row_id is None) for row in store.read("balanced_set").collect()
    )
    assert counts[1, True] == n_synthetic > 0 and (0, True) not in counts
    assert counts[1, True] + counts[1, False] == pytest.approx(
        counts[0, False], abs=counts[1, False] / 2
    )


@pytest.mark.parametrize(("ratio", "n_kept"), [(1.0, 25), (0.3, 83), (0.001, 575)])
def test_undersampling_keeps_all_frauds(cloud, ratio, n_kept):
    assert count_classes(undersample(cloud[1], ratio)) == {0: n_kept, 1: N_FRAUDS}


def test_undersampled_transactions_are_distinct_and_balanced(spark, rough_dir):
    rows = undersample_legitimate(spark, rough_dir).collect()
    assert (
        len({row.row_id for row in rows})
        == len(rows)
        == 2 * sum(row.label for row in rows)
    )


def test_rebalance_rejects_unknown_strategy(cloud):
    with pytest.raises(ValueError, match="unknown balancing strategy"):
        rebalance(cloud[1], "SMOTE")
