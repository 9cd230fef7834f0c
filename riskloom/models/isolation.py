"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.vectors import to_matrix
from riskloom.models.base import NoveltyModel
from riskloom.models.tree_table import (
    NO_SPLIT_THRESHOLD,
    SCORING_BATCH_ROWS,
    sum_leaf_values,
)
from riskloom.operators.ordering import add_row_number
from riskloom.runtime import materialize_summary

N_TREES = 300
ROWS_PER_TREE = 256


@dataclass(frozen=True)
class IsolationForest(NoveltyModel):
    """Trees in the ``tree_table`` array layout. ``leaves`` holds path lengths normalised by the expected length."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    run_rows = SCORING_BATCH_ROWS

    def oddness(self, points: np.ndarray) -> np.ndarray:
        return 2 ** -(
            sum_leaf_values(points, self.features, self.cuts, self.leaves)
            / len(self.leaves)
        )


def fit_isolation_forest(
    legitimate: DataFrame, n_rows: int, fraud_share: Fraction, seed: int
) -> IsolationForest:
    """Fit each tree in its own ``applyInArrow`` group, on a sample of all ``n_rows`` legitimate rows."""
    spark = legitimate.sparkSession
    rng = np.random.default_rng(seed)
    sample_idx = np.array(
        [
            rng.choice(n_rows, min(n_rows, ROWS_PER_TREE), replace=False)
            for _ in range(N_TREES)
        ]
    )
    sample_positions = spark.createDataFrame(
        pa.table(
            {
                "tree": np.indices(sample_idx.shape)[0].ravel(),
                "place": sample_idx.ravel() + 1,
            }
        )
    )
    numbered_ids = add_row_number(
        legitimate.select("row_id"), ["row_id"], "place", n_rows
    )
    sampled_ids = materialize_summary(
        numbered_ids.join(F.broadcast(sample_positions), "place")
    )

    def fit_tree(rows: pa.Table) -> pa.Table:
        tree_id = rows["tree"][0].as_py()
        features, thresholds, leaves = _build_isolation_tree(
            to_matrix(rows["features"]), np.random.default_rng([seed, tree_id + 1])
        )
        return pa.table(
            {
                "tree": [tree_id],
                "features": [features],
                "cuts": [thresholds],
                "leaves": [leaves],
            }
        )

    samples = legitimate.join(F.broadcast(sampled_ids), "row_id").select(
        "tree", "features"
    )
    schema = (
        "tree bigint, features array<bigint>, cuts array<double>, leaves array<double>"
    )
    trees = (
        samples.groupBy("tree").applyInArrow(fit_tree, schema).toArrow().sort_by("tree")
    )
    forest = IsolationForest(
        *(to_matrix(trees[name]) for name in ("features", "cuts", "leaves"))
    )
    return forest.calibrated(legitimate, fraud_share)


def expected_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    n_clipped = np.maximum(n_rows, 3)
    return np.where(
        n_rows > 2,
        2 * (np.log(n_clipped - 1) + np.euler_gamma - (n_clipped - 1) / n_clipped),
        n_rows == 2,
    )


def _build_isolation_tree(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree level by level, splitting each node on a random feature that is not constant within it."""
    node = np.zeros(len(points), np.intp)
    n_splits = np.zeros(1)
    features, thresholds = [], []
    for level in range(max(1, math.ceil(math.log2(len(points))))):
        low, high = np.zeros((2, 2**level, points.shape[1]))
        sort_idx = np.argsort(node)
        nonempty, starts = np.unique(node[sort_idx], return_index=True)
        low[nonempty], high[nonempty] = (
            ufunc.reduceat(points[sort_idx], starts)
            for ufunc in (np.minimum, np.maximum)
        )
        feature = (rng.random(low.shape) + (low < high)).argmax(axis=1)
        low, high = (bound[np.arange(2**level), feature] for bound in (low, high))
        features.append(feature)
        thresholds.append(
            np.where(low < high, rng.uniform(low, high), NO_SPLIT_THRESHOLD)
        )
        node = 2 * node + (
            points[np.arange(len(points)), feature[node]] > thresholds[-1][node]
        )
        n_splits = np.repeat(n_splits + (low < high), 2)
    path_lengths = n_splits + expected_path_length(
        np.bincount(node, minlength=len(n_splits))
    )
    return (
        np.concatenate(features),
        np.concatenate(thresholds),
        path_lengths / max(expected_path_length(len(points)), 1),
    )
