"""Discretize features into one-byte bin indices, the row format used for tree training."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.vectors import to_matrix
from riskloom.models.tree_table import NO_SPLIT_THRESHOLD
from riskloom.operators.quantiles import compute_derived_order_statistics


def bin_edges(train: DataFrame, splits_per_class: int) -> np.ndarray:
    """Compute each feature's ascending upper bin edges from the ``label`` and ``features`` of all rows.

    Edges are evenly spaced quantiles of each class, with a rank error of up to half their spacing, so the minority
    fraud class supplies half of them. They are derived from exact counts and do not depend on partitioning.
    """
    n_features = len(train.first().features)

    def split_by_class(table: pa.Table) -> Iterator[np.ndarray]:
        class_indices = [
            np.flatnonzero(table["label"].to_numpy() == label) for label in (0, 1)
        ]
        return (
            values[indices]
            for values in to_matrix(table["features"]).T
            for indices in class_indices
        )

    def get_ranks(n_values: int) -> list[int]:
        return [
            (2 * i + 1) * n_values // (2 * splits_per_class)
            for i in range(splits_per_class)
        ]

    df = train.select("features", "label")
    relative_error = Fraction(1, 2 * splits_per_class)
    stats = compute_derived_order_statistics(
        df,
        split_by_class,
        2 * n_features,
        lambda column: set(get_ranks(column.n_values)),
        relative_error,
    )
    edges = np.reshape(
        [
            column.at_rank[rank]
            for column in stats
            for rank in get_ranks(column.n_values)
        ],
        (n_features, -1),
    )
    return np.column_stack([np.sort(edges), np.full(n_features, NO_SPLIT_THRESHOLD)])


def to_bins(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices with one row per feature. A value exceeds edge i if and only if its bin index exceeds i."""
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, points.T, strict=True)], np.uint8
    )
