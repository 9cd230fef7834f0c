"""Vectorised, level-wise training and traversal of randomised trees on binned features.

A node's random draws are hashes of its tree seed and its path from the root, and splits are chosen from exact
counts. A tree is therefore identical whether its nodes are grown by distributed scans or within a single task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from riskloom.models.tree_table import pick

MAX_DEPTH = 30
MIN_LEAF_ROWS = 3
# A child pointer is a node index, ``LEAF``, or ``FIRST_EXIT - n`` for the n-th deferred node (grown elsewhere).
LEAF, FIRST_EXIT = -1, -2
# Using this bin as a threshold sends every row left (side 0).
LAST_BIN = np.uint8(255)
# Batch size for (row, node) pairs, chosen to fit in the CPU cache.
PAIRS_PER_STEP = 1 << 16
# Wider levels are counted in multiple passes to bound the result size of each scan.
NODES_PER_COUNT = 250_000
# Nodes with at least this many rows are processed individually to avoid per-row feature and threshold lookups.
CROWD_ROWS = 512
ROWS_PER_COPY = 2048
# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2... times.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])


class Nodes(NamedTuple):
    """Split nodes. A row goes right (side 1) if its ``feature`` bin exceeds ``cut``; ``share`` is a leaf's fraud rate."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray


class FrontierNodes(NamedTuple):
    """Nodes waiting to be split, with their class counts and the per-feature bin ranges their ancestors allow.

    ``path`` is a bit string: a leading 1 followed by the sides taken from the root.
    """

    tree_seed: np.ndarray
    path: np.ndarray
    sizes: np.ndarray
    ranges: np.ndarray


class RowAssignments(NamedTuple):
    """Binned rows (label in the last column) and each ``row``'s frontier node in every tree where it is still active.

    Rows of large nodes are stored in ``crowds`` instead, keyed by node.
    """

    bins: np.ndarray
    row: np.ndarray
    node: np.ndarray
    crowds: dict[int, np.ndarray]


class GrowthConfig(NamedTuple):
    """Tree growth settings. Defaults to extra-trees: all rows, and one random threshold per candidate feature.

    Set ``searched_bins`` to the number of bins per feature to search all thresholds.
    """

    max_depth: int = MAX_DEPTH
    searched_bins: int = 0
    is_bagged: bool = False


# Maps a tree index to the indices of its training rows within a block, repeated once per draw.
BootstrapSampler = Callable[[int], np.ndarray]


def select_nodes(
    frontier: FrontierNodes, selector: np.ndarray | slice
) -> FrontierNodes:
    return FrontierNodes(*(field[selector] for field in frontier))


def make_bootstrap_sampler(ids: np.ndarray, tree_seeds: np.ndarray) -> BootstrapSampler:
    """Return a sampler whose draws depend only on the row id and tree seed, regardless of partitioning."""
    draw_counts = np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16)
    rows = np.arange(len(ids), dtype=np.int32)
    keys = _splitmix64(ids.view(np.uint64))
    return lambda tree: rows.repeat(
        pick(
            draw_counts,
            (_splitmix64(keys + tree_seeds[tree]) >> np.uint64(48)).view(np.int64),
        )
    )


def assign_to_roots(
    bins: np.ndarray, n_roots: int, sampler: BootstrapSampler | None = None
) -> RowAssignments:
    rows = np.arange(len(bins), dtype=np.int32)
    rows_by_root = {root: sampler(root) if sampler else rows for root in range(n_roots)}
    return RowAssignments(
        _to_column_major(bins), *np.empty((2, 0), np.int32), rows_by_root
    )


def root_sizes(pairs: RowAssignments) -> np.ndarray:
    """Return the class counts of each root. Call this before any rows are assigned to children."""
    return np.array(
        [
            np.bincount(pick(pairs.bins[:, -1], rows), minlength=2)
            for rows in pairs.crowds.values()
        ]
    )


def assign_to_children(pairs: RowAssignments, level: Nodes) -> RowAssignments:
    node = pick(level.child, _sides(level, pairs.bins, pairs.row, pairs.node))
    active = np.flatnonzero(node >= 0)
    small_node_pairs = [(pick(pairs.row, active), pick(node, active))]
    large_node_rows = {}
    for parent, parent_rows in pairs.crowds.items():
        for child, rows in zip(
            level.child[parent].tolist(),
            _split_node_rows(level, pairs.bins, parent_rows, parent),
            strict=True,
        ):
            if child >= 0 and len(rows) >= CROWD_ROWS:
                large_node_rows[child] = rows
            elif child >= 0:
                small_node_pairs.append((rows, np.full(len(rows), child, np.int32)))
    return RowAssignments(
        pairs.bins, *_concat_arrays(small_node_pairs), large_node_rows
    )


def grow_trees(
    frontier: FrontierNodes,
    fraud_weight: float,
    aggregate: Callable[[Callable[[RowAssignments], np.ndarray]], np.ndarray],
    update: Callable[[Callable[[RowAssignments], RowAssignments]], None],
    exit_rows: int = 0,
    growth: GrowthConfig = GrowthConfig(),
) -> tuple[Nodes, FrontierNodes]:
    """Grow trees from ``frontier``, whose nodes come first. Children of at most ``exit_rows`` rows are returned as deferred.

    ``aggregate`` sums a function over all ``RowAssignments``, and ``update`` applies a transformation to them.
    """
    levels = []
    deferred = []
    n_nodes = 0
    n_deferred = 0
    max_depth = min(MAX_DEPTH, growth.max_depth)
    batch_size = math.ceil(NODES_PER_COUNT / max(growth.searched_bins, 1))
    while len(frontier.path):
        (features, cuts), counts = _sample_candidate_splits(frontier), []
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(features), batch_size)
        ):
            if growth.searched_bins:
                histograms = aggregate(
                    partial(
                        _compute_histograms,
                        batch.start,
                        features[batch],
                        growth.searched_bins,
                    )
                )
                cuts[batch], right_counts = _find_best_thresholds(
                    histograms, fraud_weight
                )
            else:
                right_counts = aggregate(
                    _make_split_counter(batch.start, features[batch], cuts[batch])
                )
            counts.append(right_counts)
        level, is_splittable, frontier = _select_best_splits(
            frontier, features, cuts, np.concatenate(counts), fraud_weight, max_depth
        )
        is_active = frontier.sizes.sum(axis=1) > exit_rows
        level.child[is_splittable] = np.where(
            is_active,
            is_active.cumsum() - 1,
            FIRST_EXIT - n_deferred - (~is_active).cumsum() + 1,
        )
        update(lambda pairs, level=level: assign_to_children(pairs, level))
        n_nodes = n_nodes + len(features)
        n_deferred = n_deferred + np.count_nonzero(~is_active)
        levels.append(
            level._replace(
                child=np.where(level.child >= 0, level.child + n_nodes, level.child)
            )
        )
        deferred.append(select_nodes(frontier, ~is_active))
        frontier = select_nodes(frontier, is_active)
    return _concat_nodes(levels), _concat_nodes(deferred)


def traverse_trees(
    nodes: Nodes,
    n_roots: int,
    bins: np.ndarray,
    sampler: BootstrapSampler | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Route rows through every tree. Yield row indices with the flat position of the leaf or deferred node they reach."""
    bins, roots_per_batch = _to_column_major(bins), math.ceil(
        PAIRS_PER_STEP / max(len(bins), 1)
    )
    for start in range(0, n_roots, roots_per_batch):
        roots = range(start, min(start + roots_per_batch, n_roots))
        yield _traverse_pending(
            nodes,
            bins,
            [
                (root, sampler(root) if sampler else np.arange(len(bins)))
                for root in roots
            ],
        )


def sum_leaf_scores(nodes: Nodes, n_roots: int, bins: np.ndarray) -> np.ndarray:
    """Sum the fraud rates of the leaves that each row reaches."""
    partial_sums = (
        np.bincount(row, pick(nodes.share, side), len(bins))
        for row, side in traverse_trees(nodes, n_roots, bins)
    )
    return sum(partial_sums, np.zeros(len(bins)))


def _to_column_major(bins: np.ndarray) -> np.ndarray:
    """Copy the matrix to column-major order so that each feature's bins fit in the CPU cache."""
    columns = np.empty_like(bins, order="F")
    for start in range(0, len(bins), ROWS_PER_COPY):
        columns[start : start + ROWS_PER_COPY] = bins[start : start + ROWS_PER_COPY]
    return columns


def _traverse_pending(
    nodes: Nodes, bins: np.ndarray, pending: list[tuple[int, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    small_node_pairs = [np.empty((2, 0), np.intp)]
    results = [np.empty((2, 0), np.intp)]
    while pending:
        node, node_rows = pending.pop()
        if len(node_rows) < CROWD_ROWS:
            small_node_pairs.append((node_rows, np.full(len(node_rows), node)))
            continue
        for side, rows in enumerate(
            _split_node_rows(nodes, bins, node_rows, node), 2 * node
        ):
            if (child := nodes.child.item(side)) >= 0:
                pending.append((child, rows))
            else:
                results.append((rows, np.full(len(rows), side)))
    row, node = _concat_arrays(small_node_pairs)
    while len(row):
        side = _sides(nodes, bins, row, node)
        node = pick(nodes.child, side)
        finished = np.flatnonzero(node < 0)
        active = np.flatnonzero(node >= 0)
        results.append((pick(row, finished), pick(side, finished)))
        row, node = pick(row, active), pick(node, active)
    return _concat_arrays(results)


def _concat_arrays(parts: Sequence[Sequence[np.ndarray]]) -> tuple[np.ndarray, ...]:
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _concat_nodes(
    parts: Sequence[Nodes] | Sequence[FrontierNodes],
) -> Nodes | FrontierNodes:
    return type(parts[0])(*_concat_arrays(parts))


def _split_node_rows(
    nodes: Nodes, bins: np.ndarray, node_rows: np.ndarray, node: int
) -> tuple[np.ndarray, np.ndarray]:
    goes_right = pick(bins[:, nodes.feature[node]], node_rows) > nodes.cut[node]
    return node_rows.compress(~goes_right), node_rows.compress(goes_right)


def _sides(
    nodes: Nodes, bins: np.ndarray, row: np.ndarray, node: np.ndarray
) -> np.ndarray:
    node = node.astype(np.intp)
    return 2 * node + (
        pick(bins.T, pick(nodes.feature, node) * np.intp(len(bins)) + row)
        > pick(nodes.cut, node)
    )


def _splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash values with the SplitMix64 finaliser."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ numbers >> np.uint64(shift)) * np.uint64(multiplier)
    return numbers ^ numbers >> np.uint64(31)


def _sample_candidate_splits(frontier: FrontierNodes) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate features for each node, preferring splittable ones, and a threshold within each one's range."""
    n_features = frontier.ranges.shape[1]
    n_candidates = math.isqrt(n_features)
    offsets = np.arange(n_features + n_candidates, dtype=np.uint64)
    draws = (
        _splitmix64(_splitmix64(frontier.tree_seed + frontier.path)[:, None] + offsets)
        >> np.uint64(12)
    ) / 2**52
    is_constant = frontier.ranges[..., 0] == frontier.ranges[..., 1]
    features = np.argsort(draws[:, :n_features] + is_constant)[:, :n_candidates]
    low, high = np.take_along_axis(
        frontier.ranges, features[..., None], axis=1
    ).transpose(2, 0, 1)
    return features.astype(np.int16), (
        low + draws[:, n_features:] * (high - low)
    ).astype(np.uint8)


def _make_split_counter(
    first_node: int, features: np.ndarray, cuts: np.ndarray
) -> Callable[[RowAssignments], np.ndarray]:
    """Return a function that counts right-child rows for a range of frontier nodes, as [node, class, candidate]."""
    features, cuts = features.T.copy(), cuts.T.copy()

    def count_right_rows(pairs: RowAssignments) -> np.ndarray:
        bins = pairs.bins
        counts = np.zeros((*features.shape, 2), np.int64)
        for node_id, node_rows in pairs.crowds.items():
            if 0 <= (offset := node_id - first_node) < features.shape[1]:
                rows = node_rows.astype(np.intp)
                candidates = zip(
                    features[:, offset].tolist(), cuts[:, offset], strict=True
                )
                right_masks = np.array(
                    [pick(bins[:, feature], rows) > cut for feature, cut in candidates]
                )
                fraud_counts = right_masks.compress(
                    pick(bins[:, -1], rows).view(bool), axis=1
                ).sum(axis=1)
                counts[:, offset, 0], counts[:, offset, 1] = (
                    list(map(np.count_nonzero, right_masks)) - fraud_counts,
                    fraud_counts,
                )
        column_starts = features * np.intp(len(bins))
        for start in range(0, len(pairs.row), PAIRS_PER_STEP):
            row, node = (
                indices[start : start + PAIRS_PER_STEP]
                for indices in (pairs.row, pairs.node)
            )
            in_range = (first_node <= node) & (node < first_node + features.shape[1])
            if not in_range.any():
                continue
            row = row[in_range].astype(np.intp)
            node = node[in_range] - np.intp(first_node)
            low, high = node.min(), node.max() + 1
            cell = 4 * (node - low) + 2 * pick(bins[:, -1], row)
            for candidate_counts, column_start, cut in zip(
                counts, column_starts, cuts, strict=True
            ):
                goes_right = pick(bins.T, pick(column_start, node) + row) > pick(
                    cut, node
                )
                candidate_counts[low:high] += np.bincount(
                    cell + goes_right, minlength=4 * (high - low)
                )[1::2].reshape(-1, 2)
        return counts.transpose(1, 2, 0)

    return count_right_rows


def _compute_histograms(
    first_node: int, features: np.ndarray, n_bins: int, pairs: RowAssignments
) -> np.ndarray:
    """Compute row-count histograms for a range of frontier nodes, as [node, candidate, class, bin]."""
    bins, n_cells = pairs.bins, 2 * n_bins
    selected = np.flatnonzero(
        (first_node <= pairs.node) & (pairs.node < first_node + len(features))
    )
    row = pairs.row[selected].astype(np.intp)
    node = pairs.node[selected] - np.intp(first_node)
    first_cell = (2 * node + pick(bins[:, -1], row)) * n_bins
    cells = (
        first_cell + pick(bins.T, pick(starts, node) + row)
        for starts in features.T.copy() * np.intp(len(bins))
    )
    counts = np.stack(
        [
            np.bincount(cell, minlength=len(features) * n_cells).reshape(-1, n_cells)
            for cell in cells
        ],
        1,
    )
    for node_id, node_rows in pairs.crowds.items():
        if 0 <= (offset := node_id - first_node) < len(features):
            rows = node_rows.astype(np.intp)
            first_cell = pick(bins[:, -1], rows) * np.uint16(n_bins)
            cells = (
                first_cell + pick(bins[:, feature], rows)
                for feature in features[offset].tolist()
            )
            counts[offset] = [np.bincount(cell, minlength=n_cells) for cell in cells]
    return counts.reshape(*features.shape, 2, n_bins)


def _find_best_thresholds(
    histograms: np.ndarray, fraud_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest-impurity threshold per node and feature, and right-child counts as [node, class, candidate]."""
    left_counts = histograms.cumsum(axis=-1).swapaxes(1, 2)
    right_counts = left_counts[..., -1:] - left_counts
    cuts = (
        _gini_impurity(left_counts, fraud_weight)
        + _gini_impurity(right_counts, fraud_weight)
    ).argmin(axis=-1)
    return (
        cuts,
        np.take_along_axis(right_counts, cuts[:, None, :, None], axis=-1)[..., 0],
    )


def _gini_impurity(sizes: np.ndarray, fraud_weight: float) -> np.ndarray:
    """Compute weighted Gini impurity from counts shaped [node, class, ...]; infinite below ``MIN_LEAF_ROWS`` rows."""
    legitimate = sizes[:, 0]
    frauds = sizes[:, 1] * fraud_weight
    impurity = legitimate * frauds / np.maximum(legitimate + frauds, 1e-300)
    return np.where(sizes[:, 0] + sizes[:, 1] < MIN_LEAF_ROWS, np.inf, impurity)


def _select_best_splits(
    frontier: FrontierNodes,
    features: np.ndarray,
    cuts: np.ndarray,
    right_counts: np.ndarray,
    fraud_weight: float,
    max_depth: int,
) -> tuple[Nodes, np.ndarray, FrontierNodes]:
    """Choose each node's lowest-impurity split. Return the nodes, a mask of splittable children and the next frontier."""
    child_counts = np.stack(
        [frontier.sizes[..., None] - right_counts, right_counts], axis=-1
    )
    impurity = _gini_impurity(child_counts, fraud_weight).sum(axis=-1)
    node = np.arange(len(features))
    best = impurity.argmin(axis=1)

    # A node with no valid candidate becomes a single leaf with the fraud rate of all its rows.
    has_split = np.isfinite(impurity[node, best])[:, None]
    feature = features[node, best]
    cut = np.where(has_split[:, 0], cuts[node, best], LAST_BIN)
    child_counts = np.where(
        has_split[..., None], child_counts[node, :, best], frontier.sizes[..., None]
    ).transpose(0, 2, 1)
    can_grow = has_split & (frontier.path < 1 << max_depth - 1)[:, None]
    is_splittable = (
        can_grow
        & child_counts.all(axis=-1)
        & (child_counts.sum(axis=-1) >= 2 * MIN_LEAF_ROWS)
    )
    fraud_rate = (
        ~is_splittable
        * child_counts[..., 1]
        * fraud_weight
        / (child_counts[..., 0] + child_counts[..., 1] * fraud_weight)
    )

    parent, side = np.nonzero(is_splittable)
    ranges = frontier.ranges[parent]
    ranges[np.arange(len(parent)), feature[parent], 1 - side] = cut[parent] + side
    children = FrontierNodes(
        frontier.tree_seed[parent],
        2 * frontier.path[parent] + side.astype(np.uint64),
        child_counts[is_splittable],
        ranges,
    )
    return (
        Nodes(
            feature,
            cut,
            np.full(is_splittable.shape, LEAF, np.int32),
            fraud_rate.astype(np.float32),
        ),
        is_splittable,
        children,
    )
