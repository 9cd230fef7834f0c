"""The NumPy helpers that run inside tasks, against brute force."""

import tracemalloc
from math import comb

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.geometry import KDTree, knn_radius_bound, knn_within_radius
from riskloom.functions.selection import prefix_medians
from riskloom.models.isolation import expected_path_length
from riskloom.models.tree_table import NO_SPLIT_THRESHOLD

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
seeds = st.integers(0, 10**6)


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(-5, 20), st.integers(1, 4)), min_size=1, max_size=40)
)
def test_prefix_medians_equal_medians_of_the_repeated_values(pairs):
    values, weights = np.array(pairs).T
    ends = np.arange(1, len(pairs) + 1)
    expected = [np.median(np.repeat(values[:end], weights[:end])) for end in ends]
    assert prefix_medians(values.astype(float), weights, ends).tolist() == expected


@deterministic_settings
@given(seeds, st.integers(0, 4))
def test_a_radius_reaches_the_box_of_every_point_inside_it(seed, depth):
    random = np.random.default_rng(seed)
    points = random.integers(0, 4, (64, 3)).astype(float)
    ids = random.permutation(64)
    boxes = KDTree.around(points, ids, depth)
    radius = random.integers(0, 6, 64).astype(float)
    home = boxes.home(points, ids)
    assert np.bincount(home).tolist() == [64 >> depth] * 2**depth
    reached = list(zip(*boxes.within(points, radius), strict=True))
    needed = {
        (i, home[j])
        for i, j in np.ndindex(64, 64)
        if ((points[i] - points[j]) ** 2).sum() <= radius[i]
    }
    assert needed <= set(reached) and len(reached) == len(set(reached))


@deterministic_settings
@given(seeds)
def test_nearest_points_stay_exact_beside_huge_outliers(seed):
    random = np.random.default_rng(seed)
    points = random.integers(0, 30, (50, 2)) / 10
    points[:20, 0] += 1e8
    query, neighbour, _ = knn_within_radius(
        points, knn_radius_bound(points, points, 3), points, np.arange(50), 3
    )
    squared = ((points[:, None] - points) ** 2).sum(axis=2).round(8)
    assert query.tolist() == np.repeat(np.arange(50), 3).tolist()
    assert (
        neighbour.tolist() == np.argsort(squared, kind="stable")[:, :3].ravel().tolist()
    )


def test_expected_path_lengths():
    assert expected_path_length(np.array([0, 1, 2, 256])) == pytest.approx(
        [0, 0, 1, 10.2448], abs=1e-4
    )


def test_finding_boxes_holds_no_vector_for_every_pair():
    points = np.random.default_rng(0).normal(size=(2048, 17))
    boxes = KDTree.around(points, np.arange(2048), depth=8)
    tracemalloc.start()
    point, box = boxes.within(points, np.full(2048, np.inf))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(np.sort(point * 256 + box), np.arange(2048 * 256))
    assert peak < 64 * len(point)
