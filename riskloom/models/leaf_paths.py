"""Exact Shapley values for deep trees, computed from a table of root-to-leaf paths.

Shapley values are additive over leaves, and a leaf with no fraud contributes nothing. Paths are too long to precompute
every bitmask of features that fail their split conditions, as is done for boosted trees, so only observed patterns are
evaluated. Leaves and rows are cogrouped in tiles of bounded size: the cost is proportional to rows times leaves, but
neither table has to fit on one machine.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import array, with_sql_columns, summarise
from riskloom.functions.vectors import from_matrix, to_matrix

# A row follows a path if ``(features[tested[i]] > cuts[i]) == beyond[i]`` at every step ``i``.
PATHS_SCHEMA = "ending bigint, share double, tested array<int>, cuts array<double>, beyond array<boolean>"
STEP_COLUMNS = ("tested", "cuts", "beyond")
TILE_ROWS, TILE_LEAVES = 20_000, 50_000
# A pattern is a bitmask with one bit per distinct feature on a path.
PATTERN_BITS = 32

_PATH_ARROW_TYPES = [
    pa.int64(),
    pa.float64(),
    pa.list_(pa.int32()),
    pa.list_(pa.float64()),
    pa.list_(pa.bool_()),
]
_PATH_ARROW_SCHEMA = pa.schema(
    zip(("ending", "share", *STEP_COLUMNS), _PATH_ARROW_TYPES, strict=True)
)
# The probability that ``a`` given features all precede ``b`` others in a random permutation.
_SHAPLEY_WEIGHTS = np.array(
    [
        [1 / math.comb(a + b, a) for b in range(PATTERN_BITS + 1)]
        for a in range(PATTERN_BITS + 1)
    ]
)


def extract_tree_paths(
    roots: Iterable[int],
    feature: np.ndarray,
    threshold: np.ndarray,
    child: np.ndarray,
    leaf_value: np.ndarray,
) -> pa.Table:
    """Return every path from a root to a negative ``child`` value, which is stored as ``ending``.

    ``child`` and ``leaf_value`` have one column for each side of a split.
    """
    paths = []
    stack = [(root, [], [], []) for root in roots]
    while stack:
        node, path_features, path_thresholds, goes_right = stack.pop()
        for side in (0, 1):
            steps = (
                [*path_features, int(feature[node])],
                [*path_thresholds, float(threshold[node])],
                [*goes_right, side == 1],
            )
            if child[node, side] >= 0:
                stack.append((child[node, side], *steps))
            else:
                paths.append(
                    (int(child[node, side]), float(leaf_value[node, side]), *steps)
                )
    return pa.Table.from_struct_array(pa.array(paths, pa.struct(_PATH_ARROW_SCHEMA)))


def compute_leaf_contributions(
    rows: DataFrame, leaves: DataFrame, background: np.ndarray
) -> DataFrame:
    """Compute per-feature ``contributions`` to the score of each ``_row``, the sum of the leaf values it reaches.

    Both tables are read twice, so they should be materialized.
    """
    n_row_buckets = rows.count() // TILE_ROWS + 1
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_leaf_buckets = max(leaves.count() // TILE_LEAVES + 1, n_cores // n_row_buckets)
    tiled_rows = with_sql_columns(
        rows.select("_row", "features"),
        lane=f"int(pmod(xxhash64(_row), {n_row_buckets}))",
        block=f"explode(sequence(0, {n_leaf_buckets - 1}))",
    )
    tiled_leaves = with_sql_columns(
        leaves,
        block=f"int(pmod(xxhash64(cuts), {n_leaf_buckets}))",
        lane=f"explode(sequence(0, {n_row_buckets - 1}))",
    )

    def compute_tile_contributions(
        row_bucket: pa.Table, leaf_bucket: pa.Table
    ) -> pa.Table:
        points = (
            to_matrix(row_bucket["features"]) if len(row_bucket) else background[:0]
        )
        values = compute_path_shapley_values(leaf_bucket, background, points)
        return pa.table({"_row": row_bucket["_row"], "parts": from_matrix(values)})

    # Tiles are small but compute-heavy, so set the partition count explicitly rather than deriving it from data size.
    tiled_rows, tiled_leaves = (
        df.repartition(2 * n_row_buckets * n_leaf_buckets, "lane", "block")
        for df in (tiled_rows, tiled_leaves)
    )
    tiles = tiled_rows.groupBy("lane", "block").cogroup(
        tiled_leaves.groupBy("lane", "block")
    )
    sums = array(f"sum(parts[{i}])" for i in range(background.shape[1]))
    return summarise(
        tiles.applyInArrow(
            compute_tile_contributions, "_row bigint, parts array<double>"
        ),
        ["_row"],
        contributions=sums,
    )


def compute_path_shapley_values(
    leaves: pa.Table, background: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return one row of per-feature contributions for each point."""
    columns = np.ascontiguousarray(np.vstack([background, points]).T)
    values = np.zeros((len(columns), len(points)))
    for leaf_value, path_features, path_thresholds, goes_right in zip(
        *(leaves[name].to_numpy() for name in ("share", *STEP_COLUMNS)), strict=True
    ):
        unique_features, bit_positions = np.unique(path_features, return_inverse=True)
        failed_splits = (
            columns[path_features] > path_thresholds[:, None]
        ) != goes_right[:, None]
        patterns = np.bitwise_or.reduce(
            failed_splits * (1 << bit_positions).astype(np.uint32)[:, None]
        )
        background_patterns, counts = np.unique(
            patterns[: len(background)], return_counts=True
        )
        row_patterns, pattern_idx = np.unique(
            patterns[len(background) :], return_inverse=True
        )
        contributions = _compute_pattern_contributions(
            row_patterns,
            background_patterns,
            counts * leaf_value / len(background),
            len(unique_features),
        )
        values[unique_features] += contributions.take(pattern_idx, axis=1)
    return values.T


def _compute_pattern_contributions(
    row_patterns: np.ndarray,
    background_patterns: np.ndarray,
    weights: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Return contributions indexed by [feature, pattern of the explained row].

    A hybrid of an explained row and a background row can reach the leaf only if no feature fails in both. Features
    that fail in the background row then share a positive contribution, and those that fail in the explained row
    share a negative one.
    """
    bit_positions = np.arange(n_features, dtype=np.uint32)[:, None]
    n_row_failures = np.bitwise_count(row_patterns)
    n_background_failures = np.bitwise_count(background_patterns)
    pair_weights = (_SHAPLEY_WEIGHTS[:, n_background_failures] * weights)[
        n_row_failures
    ] * (row_patterns[:, None] & background_patterns == 0)
    gains = (
        (background_patterns >> bit_positions & 1)
        / np.maximum(n_background_failures, 1)
    ) @ pair_weights.T
    return gains - (row_patterns >> bit_positions & 1) * (
        pair_weights.sum(axis=1) / np.maximum(n_row_failures, 1)
    )
