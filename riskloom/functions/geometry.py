"""Blockwise distance computation and a k-d tree for spatial partitioning across tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Squared distances are ranked at this precision so that floating-point error cannot break ties.
RANK_DECIMALS = 8
# Error bound for a squared distance computed by matrix product, relative to the squared norms involved.
DOT_PRODUCT_TOLERANCE = 1e-13
DISTANCES_PER_BLOCK = 1 << 18
# Each (point, node) pair stores a distance per axis, so traverse in batches of this size to bound memory.
PAIRS_PER_TRAVERSAL = 1 << 12


@dataclass(frozen=True)
class KDTree:
    """A complete k-d tree in which node i splits on ``axis[i]`` and has children 2i+1 and 2i+2.

    Ties on a split value are broken by id, so leaves stay balanced even with many duplicate values.
    """

    axis: np.ndarray
    cut: np.ndarray
    cut_id: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, ids: np.ndarray, depth: int) -> Self:
        """Build a tree that splits ``sample`` evenly into 2**depth leaves. Requires at least that many points."""
        node_indices = [np.arange(len(sample))]
        splits = []
        for node in range(2**depth - 1):
            indices = node_indices[node]
            low, high = np.quantile(sample[indices], [0.15, 0.85], axis=0)
            axis = np.argmax(high - low)
            indices = indices[np.lexsort((ids[indices], sample[indices, axis]))]
            mid = len(indices) // 2
            splits.append((axis, sample[indices[mid], axis], ids[indices[mid]]))
            node_indices += [indices[:mid], indices[mid:]]
        return cls(*(np.array([split[i] for split in splits]) for i in range(3)))

    def home(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.axis).bit_length()):
            value = points[np.arange(len(points)), self.axis[node]]
            node = (
                2 * node
                + 1
                + np.where(
                    value == self.cut[node],
                    ids >= self.cut_id[node],
                    value > self.cut[node],
                )
            )
        return node - len(self.axis)

    def within(
        self,
        points: np.ndarray,
        squared_radius: np.ndarray,
        first_leaf: int = 0,
        n_leaves: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, leaf index) pairs where the leaf's region comes within the point's radius.

        The search can be restricted to the subtree of ``n_leaves`` leaves starting at ``first_leaf``, which must
        contain the points.
        """
        n_leaves = n_leaves or len(self.axis) + 1
        point_idx = np.arange(len(points))
        node = np.full(len(points), (first_leaf + len(self.axis) + 1) // n_leaves - 1)
        stack = [(n_leaves.bit_length() - 1, point_idx, node, np.zeros_like(points))]
        results = []
        while stack:
            n_levels, point_idx, node, axis_sq_dists = stack.pop()
            if not n_levels or not len(point_idx):
                results.append((point_idx, node - len(self.axis)))
                continue
            axis = self.axis[node]
            split_offset = points[point_idx, axis] - self.cut[node]
            is_right = split_offset >= 0
            far_sq_dists = axis_sq_dists.copy()
            far_sq_dists[np.arange(len(point_idx)), axis] = split_offset**2
            visit_far = far_sq_dists.sum(axis=1) <= squared_radius[point_idx]
            point_idx = np.concatenate([point_idx, point_idx[visit_far]])
            axis_sq_dists = np.concatenate([axis_sq_dists, far_sq_dists[visit_far]])
            node = np.concatenate(
                [2 * node + 1 + is_right, (2 * node + 2 - is_right)[visit_far]]
            )
            for start in range(0, len(point_idx), PAIRS_PER_TRAVERSAL):
                batch = slice(start, start + PAIRS_PER_TRAVERSAL)
                stack.append(
                    (n_levels - 1, point_idx[batch], node[batch], axis_sq_dists[batch])
                )
        return tuple(map(np.concatenate, zip(*results, strict=True)))


def knn_radius_bound(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return a squared radius per query that is guaranteed to contain its ``k`` nearest ``points``, including ties."""
    if len(points) < k:
        return np.full(len(queries), np.inf)
    kth_bounds = [
        np.partition(block, k - 1)[:, k - 1]
        for _, block in _squared_distance_bounds(queries, points, DOT_PRODUCT_TOLERANCE)
    ]
    return np.concatenate(kth_bounds) + 2 * 10.0**-RANK_DECIMALS


def knn_within_radius(
    queries: np.ndarray,
    squared_radius: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, id, squared distance) for each query's ``k`` nearest points within its radius."""
    results = []
    for start, block in _squared_distance_bounds(
        queries, points, -DOT_PRODUCT_TOLERANCE
    ):
        query_idx, point_idx = np.divmod(
            np.flatnonzero(block <= squared_radius[start : start + len(block), None]),
            len(points),
        )
        sq_dists = ((queries[start + query_idx] - points[point_idx]) ** 2).sum(axis=1)
        rounded = sq_dists.round(RANK_DECIMALS)
        sq_dists = np.where(
            np.isclose(sq_dists, rounded, rtol=1e-12, atol=0), rounded, sq_dists
        )
        top_k = np.lexsort((ids[point_idx], rounded, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (start + query_idx[top_k], ids[point_idx[top_k]], sq_dists[top_k])
        )
    return tuple(np.concatenate(part) for part in zip(*results, strict=True))


def _squared_distance_bounds(
    queries: np.ndarray, points: np.ndarray, bias: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield upper (``bias`` > 0) or lower (``bias`` < 0) bounds, using one matrix product per block of queries."""
    origin = np.median(points, axis=0)
    queries = queries - origin
    points = points - origin
    left = np.column_stack(
        [-2 * queries, (1 + bias) * (queries**2).sum(axis=1), np.ones(len(queries))]
    )
    right = np.vstack(
        [points.T, np.ones(len(points)), (1 + bias) * (points**2).sum(axis=1)]
    )
    block_rows = max(1, DISTANCES_PER_BLOCK // len(points))
    for start in range(0, len(queries), block_rows):
        yield start, left[start : start + block_rows] @ right
