"""Array representation of shallow trees, used to score boosted trees and isolation forests."""

import numpy as np

# Threshold for nodes that do not split; it sends every row to the left child.
NO_SPLIT_THRESHOLD = np.finfo(float).max
# Scoring makes a few NumPy calls per node, so large batches amortise the call overhead.
SCORING_BATCH_ROWS = 60_000


def pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``values.flat[positions]`` about twice as fast as a bounds-checked lookup. Positions must be in range."""
    return values.take(positions, mode="wrap")


def find_node_indices(
    columns: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Return each row's zero-based node index in the level below the given nodes of a complete binary tree.

    Node i routes a row to node 2i+2 if its value of ``features[i]`` exceeds ``cuts[i]``, otherwise to node
    2i+1. ``columns`` must be contiguous, with one row per feature.
    """
    n_rows = columns.shape[1]
    rows = np.arange(n_rows)
    column_starts = features * n_rows
    node = np.zeros(n_rows, np.intp)
    for _ in range(len(features).bit_length()):
        node = (
            2 * node
            + 1
            + (pick(columns, pick(column_starts, node) + rows) > pick(cuts, node))
        )
    return node - len(features)


def sum_leaf_values(
    points: np.ndarray, features: np.ndarray, cuts: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Sum each point's leaf values over all trees. ``features``, ``cuts`` and ``leaves`` have one row per tree."""
    columns, cuts = _encode_as_ranks(points, features, cuts)
    has_split = cuts < np.array([column.max(initial=0) for column in columns])[features]
    sums = np.zeros(len(points))
    for *tree, leaf_values in zip(
        features.tolist(), cuts.tolist(), has_split.tolist(), leaves, strict=True
    ):
        sums += pick(leaf_values, _find_leaf_indices(0, columns, *tree))
    return sums


def _encode_as_ranks(
    points: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Encode values and thresholds as ranks among each feature's thresholds, preserving comparisons in less memory."""
    columns, ranks = [], np.zeros(cuts.shape, np.intp)
    for feature, values in enumerate(points.T):
        edges, ranks[features == feature] = np.unique(
            cuts[features == feature], return_inverse=True
        )
        columns.append(
            np.searchsorted(edges, np.fmax(values, -np.inf)).astype(
                np.min_scalar_type(len(edges))
            )
        )
    return columns, ranks


def _find_leaf_indices(
    node: int,
    columns: list[np.ndarray],
    features: list[int],
    cuts: list[int],
    has_split: list[bool],
) -> np.ndarray | np.unsignedinteger:
    """Return the leaf each row reaches from ``node``. Whole-column comparisons are faster than per-row threshold lookups.

    Most isolation tree nodes send no rows to the right, so their right subtrees are skipped.
    """
    while node < len(cuts) and not has_split[node]:
        node = 2 * node + 1
    if node >= len(cuts):
        return np.min_scalar_type(len(cuts)).type(node - len(cuts))
    left, right = (
        _find_leaf_indices(2 * node + side, columns, features, cuts, has_split)
        for side in (1, 2)
    )
    return left + (columns[features[node]] > cuts[node]).view(np.uint8) * (right - left)
