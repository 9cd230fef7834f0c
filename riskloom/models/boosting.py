"""Histogram-based gradient-boosted trees with a log loss objective.

Spark ML's booster stops at the first tree that fails to improve and omits the Newton step, so it stops too early when
fraud is rare. Here, tasks aggregate gradient histograms over binned rows in one scan per tree level. Histograms are
built only for the smaller child of each node; the sibling's are derived by subtraction. Sums are exact, so the trees do
not depend on partitioning. If the data fits in one task, the same algorithm runs there to avoid scheduling overhead.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.randomness import random_uniform
from riskloom.functions.vectors import group_batches, map_vectors
from riskloom.models.base import LogOddsModel
from riskloom.models.binning import bin_edges, to_bins
from riskloom.models.blocks import (
    EvolvingBlocks,
    LocalBlock,
    BlockAggregator,
    to_matrix_blocks,
)
from riskloom.models.tree_table import SCORING_BATCH_ROWS, pick, sum_leaf_values
from riskloom.operators.ordering import fits_one_task, get_max_group_rows
from riskloom.runtime import get_allocated_cores

CUTS_PER_CLASS = 24
N_BINS = 2 * CUTS_PER_CLASS + 1
LEAF_L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 1.0
# Refresh cached margins after this many trees. In between, each scan applies the pending trees to the rows it uses.
TREES_PER_REFRESH = 3
BLOCK_ROWS, MAX_TASK_ROWS = 100_000, 5_000_000
# Row count at which a task's processing time roughly matches its startup overhead.
BUSY_TASK_ROWS = 500_000
# Approximate sample size for estimating which child of a node is smaller. Affects training time, not the trees.
SAMPLE_ROWS = 4096
# Minimum rows per node at which it is faster to aggregate two features at once in a joint histogram.
MIN_PAIRED_ROWS = 4 * N_BINS**2
# Multiples of this value sum exactly, so summation order cannot affect ties between splits.
DERIVATIVE_UNIT = 2.0**-26


@dataclass(frozen=True)
class BoosterConfig:
    """Boosting hyperparameters. With a validation set, training stops after ``patience`` trees without improvement."""

    max_trees: int
    learning_rate: float
    depth: int
    row_share: float = 1.0
    feature_share: float = 1.0
    held_out_share: float = 0.0
    patience: int = 20


BOOSTER_CONFIGS = {
    "boosting": BoosterConfig(
        max_trees=300, learning_rate=0.06, depth=5, held_out_share=0.1
    ),
    "subsampled_boosting": BoosterConfig(
        max_trees=400, learning_rate=0.05, depth=6, row_share=0.9, feature_share=0.9
    ),
}


@dataclass(frozen=True)
class BoostedTrees(LogOddsModel):
    """Predicts log-odds as ``base`` plus each tree's leaf value. Trees use the ``tree_table`` array layout."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, points: np.ndarray) -> np.ndarray:
        return self.base + sum_leaf_values(
            points, self.features, self.cuts, self.leaves
        )

    def log_odds(self, vectors: DataFrame) -> DataFrame:
        return vectors.withColumn(
            "score", map_vectors(self.margins, run_rows=SCORING_BATCH_ROWS)
        )


class _TrainingBlock(NamedTuple):
    """A block of training rows. ``bins`` has one row per feature.

    ``draw`` is a uniform random value if rows are subsampled, otherwise a flag that is false for validation rows.
    """

    bins: np.ndarray
    is_fraud: np.ndarray
    draw: np.ndarray
    margin: np.ndarray


class _Tree(NamedTuple):
    """A tree over bin indices. ``salt`` seeds row subsampling; ``candidates`` are the features it may split on."""

    salt: np.uint64
    candidates: np.ndarray
    features: np.ndarray = np.empty(0, np.intp)
    cuts: np.ndarray = np.empty(0, np.uint8)
    leaves: np.ndarray | None = None


def fit_boosting(
    train: DataFrame,
    counts: Mapping[int, int],
    fraud_weight: float,
    booster: BoosterConfig,
    seed: int,
) -> BoostedTrees:
    """Fit on rows with ``label``, ``features`` and the row key ``place``. ``counts`` holds the row count per label."""
    edges = bin_edges(train, CUTS_PER_CLASS)
    base_margin = math.log(fraud_weight * counts[1] / counts[0])

    def bin_matrix(matrix: np.ndarray) -> _TrainingBlock:
        is_fraud = matrix[:, -2] == 1
        draw = matrix[:, -1].copy()
        draw = draw if booster.row_share < 1 else draw >= booster.held_out_share
        return _TrainingBlock(
            to_bins(matrix[:, :-2], edges),
            is_fraud,
            draw,
            np.full(len(matrix), base_margin),
        )

    def build_blocks(matrices: Iterable[np.ndarray]) -> Iterator[_TrainingBlock]:
        return map(
            _concat_blocks,
            group_batches(
                map(bin_matrix, matrices), BLOCK_ROWS, lambda rows: len(rows.draw)
            ),
        )

    def fit_partition(matrices: Iterable[np.ndarray]) -> list[_Tree]:
        rows = _concat_blocks(map(bin_matrix, matrices))
        return _boost(LocalBlock(rows), _sample_bins(rows), booster, fraud_weight, seed)

    spark = train.sparkSession
    n_rows = sum(counts.values())
    extra_exprs = ("label", random_uniform(seed, "boosting", "place"))
    if fits_one_task(spark, n_rows):
        tree_tuples = (
            to_matrix_blocks(train.coalesce(1), *extra_exprs)
            .mapPartitions(fit_partition)
            .map(tuple)
            .collect()
        )
        trees = list(map(_Tree._make, tree_tuples))
    else:
        blocks_rdd = to_matrix_blocks(
            train.repartition(_task_count(spark, n_rows), "place"), *extra_exprs
        ).mapPartitions(build_blocks)
        with EvolvingBlocks(blocks_rdd, refresh_every=1) as blocks:
            # count() materializes the cache in parallel; sampling first would leave all but one core idle.
            blocks_rdd.count()
            trees = _boost(
                blocks,
                blocks_rdd.map(_sample_bins).first(),
                booster,
                fraud_weight,
                seed,
            )
    features = np.array([tree.features for tree in trees])
    thresholds = edges[features, np.array([tree.cuts for tree in trees])]
    return BoostedTrees(
        base_margin, features, thresholds, np.array([tree.leaves for tree in trees])
    )


def _task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that minimizes task waves, since training runs thousands of short scans.

    Concurrent fits stay within their allocated cores unless they have enough rows to keep more tasks busy.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_groups = math.ceil(n_rows / get_max_group_rows(spark))
    max_useful_tasks = max(
        2, get_allocated_cores(spark), math.ceil(n_rows / BUSY_TASK_ROWS)
    )
    return min(
        n_groups,
        max_useful_tasks,
        n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS)),
    )


def _boost(
    blocks: EvolvingBlocks | LocalBlock,
    sampled_bins: np.ndarray,
    booster: BoosterConfig,
    fraud_weight: float,
    seed: int,
) -> list[_Tree]:
    rng, n_features, trees, latest, losses = (
        np.random.default_rng(seed),
        len(sampled_bins),
        [],
        (),
        [],
    )

    def scan(
        aggregate: Callable[..., np.ndarray],
        n_nodes: int = 1,
        finalize: Callable | None = None,
        **kwargs,
    ) -> Any:
        aggregate = partial(
            aggregate,
            latest=latest,
            booster=booster,
            fraud_weight=fraud_weight,
            **kwargs,
        )
        return blocks.total(
            BlockAggregator(
                aggregate,
                n_nodes * n_features * N_BINS * np.dtype(complex).itemsize,
                finalize,
            )
        )

    while True:
        candidates = rng.choice(
            n_features, max(1, round(booster.feature_share * n_features)), replace=False
        )
        tree = _Tree(
            rng.integers(2**64, dtype=np.uint64) | np.uint64(1), np.sort(candidates)
        )
        (loss,), root_histograms = np.split(
            scan(_loss_and_root_histograms, tree=tree), [1]
        )
        if trees and booster.held_out_share:
            losses.append(loss)
        if len(trees) == booster.max_trees or (
            losses and len(losses) - 1 - np.argmin(losses) >= booster.patience
        ):
            return trees[: np.argmin(losses) + 1] if losses else trees
        trees.append(
            _grow_tree(
                tree,
                root_histograms.reshape(1, 2, -1, N_BINS),
                partial(scan, _build_histograms),
                sampled_bins,
                booster,
            )
        )
        latest += (trees[-1],)
        if len(latest) == TREES_PER_REFRESH:
            blocks.change(partial(_update_margins, trees=latest))
            latest = ()


def _grow_tree(
    tree: _Tree,
    histograms: np.ndarray,
    scan_level: Callable,
    sampled_bins: np.ndarray,
    booster: BoosterConfig,
) -> _Tree:
    """Grow the tree level by level from its root ``histograms``, then set each leaf value with a Newton step."""
    candidate_idx, split_bin, child_sums = _find_best_splits(histograms)
    for depth in range(1, booster.depth + 1):
        features = np.append(tree.features, tree.candidates[candidate_idx])
        tree = tree._replace(features=features, cuts=np.append(tree.cuts, split_bin))
        if depth < booster.depth:
            child_sizes = np.bincount(
                _assign_nodes(sampled_bins, tree), minlength=2**depth
            ).reshape(-1, 2)
            smaller = 2 * np.arange(len(split_bin)) + child_sizes.argmin(axis=1)
            evaluate_splits = partial(
                _evaluate_child_splits, histograms, smaller, depth + 1 == booster.depth
            )
            histograms, (candidate_idx, split_bin, child_sums) = scan_level(
                len(smaller), evaluate_splits, tree=tree, counted=smaller
            )
    return tree._replace(
        leaves=-booster.learning_rate
        * (child_sums[..., 0] / (child_sums[..., 1] + LEAF_L2_PENALTY)).ravel()
    )


def _evaluate_child_splits(
    parents: np.ndarray, smaller: np.ndarray, is_last: bool, counted: np.ndarray
) -> tuple[np.ndarray | None, tuple[np.ndarray, ...]]:
    """Return the histograms and best splits of all child nodes.

    The last level's histograms are the largest and are not needed outside the task, so they are omitted.
    """
    histograms = np.repeat(parents - counted, 2, axis=0)
    histograms[smaller] = counted
    return None if is_last else histograms, _find_best_splits(histograms)


def _find_best_splits(
    histograms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's highest-gain candidate index and split bin, plus derivative sums as [node, side, derivative]."""
    left = histograms.cumsum(axis=-1).swapaxes(0, 1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        grad**2 / (hess + LEAF_L2_PENALTY) for grad, hess in (left, right, parent)
    )
    gain = (left_score + right_score - parent_score) * (
        np.minimum(left[1], right[1]) >= MIN_LEAF_HESSIAN
    )
    gain = gain.reshape(len(gain), -1)
    candidate_idx, split_bin = np.divmod(gain.argmax(axis=1), N_BINS)
    split_bin = np.where(gain.max(axis=1) > 0, split_bin, N_BINS - 1).astype(np.uint8)
    child_sums = [
        side[:, np.arange(len(split_bin)), candidate_idx, split_bin].T
        for side in (left, right)
    ]
    return candidate_idx, split_bin, np.stack(child_sums, axis=1)


def _loss_and_root_histograms(
    rows: _TrainingBlock,
    tree: _Tree,
    latest: Sequence[_Tree],
    booster: BoosterConfig,
    fraud_weight: float,
) -> np.ndarray:
    """Return a flat array of the current validation loss followed by the next tree's root histograms."""
    rows = _update_margins(rows, latest)
    validation_indices = np.flatnonzero(rows.draw < booster.held_out_share)
    margin = rows.margin[validation_indices]
    is_fraud = rows.is_fraud[validation_indices]
    loss = _quantise(
        np.where(is_fraud, fraud_weight, 1.0)
        * (np.logaddexp(0, margin) - margin * is_fraud)
    ).sum()
    derivatives = _gradients_and_hessians(rows, tree, booster, fraud_weight)
    return np.append(
        loss, _sums_by_bin(rows.bins, tree.candidates, derivatives, node=0, n_nodes=1)
    )


def _build_histograms(
    rows: _TrainingBlock,
    tree: _Tree,
    counted: np.ndarray,
    latest: Sequence[_Tree],
    booster: BoosterConfig,
    fraud_weight: float,
) -> np.ndarray:
    """Build [node, derivative, candidate, bin] histograms for the ``counted`` nodes, one per next-level sibling pair."""
    node = _assign_nodes(rows.bins, tree)
    is_selected = np.zeros(len(rows.draw), bool)
    for node_idx in counted.tolist():
        is_selected |= node == node_idx
    row_indices = np.flatnonzero(is_selected)
    rows = _update_margins(
        _TrainingBlock(
            *(array.take(row_indices, axis=-1, mode="wrap") for array in rows)
        ),
        latest,
    )
    derivatives = _gradients_and_hessians(rows, tree, booster, fraud_weight)
    return _sums_by_bin(
        rows.bins, tree.candidates, derivatives, node[row_indices] >> 1, len(counted)
    )


def _sums_by_bin(
    bins: np.ndarray,
    candidates: np.ndarray,
    derivatives: np.ndarray,
    node: np.ndarray | int,
    n_nodes: int,
) -> np.ndarray:
    shape = (
        (n_nodes, N_BINS, N_BINS)
        if len(derivatives) >= n_nodes * MIN_PAIRED_ROWS
        else (n_nodes, N_BINS)
    )
    node_offset = node * np.intp(math.prod(shape[1:]))

    def accumulate_histogram(bin_indices: np.ndarray) -> np.ndarray:
        sums = np.zeros(math.prod(shape), complex)
        np.add.at(sums, node_offset + bin_indices, derivatives)
        return sums.reshape(shape)

    if len(shape) == 2:
        histograms = [accumulate_histogram(bins[feature]) for feature in candidates]
    else:
        feature_pairs = np.resize(candidates, (math.ceil(len(candidates) / 2), 2))
        joint_histograms = (
            accumulate_histogram(bins[i] * np.uint16(N_BINS) + bins[j])
            for i, j in feature_pairs
        )
        histograms = [
            sums.sum(axis=axis) for sums in joint_histograms for axis in (2, 1)
        ]
    node_histograms = np.stack(histograms[: len(candidates)], axis=1)
    return np.stack([node_histograms.real, node_histograms.imag], axis=1)


def _gradients_and_hessians(
    rows: _TrainingBlock, tree: _Tree, booster: BoosterConfig, fraud_weight: float
) -> np.ndarray:
    """Pack each gradient and Hessian into a complex number so one pass sums both. Out-of-sample rows get 0."""
    is_sampled = rows.draw >= booster.held_out_share
    if booster.row_share < 1:
        is_sampled &= (rows.draw * 2**53).astype(
            np.uint64
        ) * tree.salt / 2.0**64 <= booster.row_share
    weight = np.where(rows.is_fraud, fraud_weight, 1.0) * is_sampled
    prob = (1 + np.tanh(rows.margin / 2)) / 2
    grad_hess = np.empty(len(prob), complex)
    grad_hess.real, grad_hess.imag = _quantise(
        weight * (prob - rows.is_fraud)
    ), _quantise(weight * (prob * (1 - prob)))
    return grad_hess


def _assign_nodes(bins: np.ndarray, tree: _Tree) -> np.ndarray:
    """Return each row's node index in the next level of the tree.

    On byte arrays, evaluating every node's split is faster than a per-row lookup.
    """
    node = np.zeros(bins.shape[1], np.min_scalar_type(len(tree.cuts)))
    splits = list(zip(tree.features.tolist(), tree.cuts.tolist(), strict=True))
    for level in range(len(splits).bit_length()):
        goes_right = np.zeros(len(node), bool)
        for node_idx, (feature, split_bin) in enumerate(
            splits[2**level - 1 : 2 ** (level + 1) - 1]
        ):
            goes_right |= (node == node_idx) & (bins[feature] > split_bin)
        node += node + goes_right.view(np.uint8)
    return node


def _update_margins(rows: _TrainingBlock, trees: Sequence[_Tree]) -> _TrainingBlock:
    return rows._replace(
        margin=sum(
            (pick(tree.leaves, _assign_nodes(rows.bins, tree)) for tree in trees),
            rows.margin,
        )
    )


def _concat_blocks(blocks: Iterable[_TrainingBlock]) -> _TrainingBlock:
    return _TrainingBlock(
        *(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks, strict=True))
    )


def _sample_bins(rows: _TrainingBlock) -> np.ndarray:
    return rows.bins[:, :: math.ceil(len(rows.draw) / SAMPLE_ROWS)].copy()


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values / DERIVATIVE_UNIT) * DERIVATIVE_UNIT
