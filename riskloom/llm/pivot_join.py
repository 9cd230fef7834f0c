"""An exact Jaccard similarity self-join of sets, using recursive pivot partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008). A region too large for one task is split into the
Voronoi cells of a few pivots. By the triangle inequality, a set can have a match in another cell only if that cell's
pivot is at most twice the join radius farther away than its own pivot; the set is then replicated to that cell.
Each split has a bit in a member's ``guest`` mask that marks such replicas. A pair is counted only where its masks
are disjoint, so each pair is counted in exactly one task.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import run_bounds
from riskloom.llm.rows import with_join_hint
from riskloom.llm.staging import Stage
from riskloom.runtime import union_all

MEMBER_COLUMNS = ["region", "node", "weight", "guest", "shingles"]
LINK_SCHEMA = "node bigint, peer bigint, n_links bigint"
# The last two bits of the mask are reserved to distinguish the two sides of a tile.
MAX_SPLIT_DEPTH = 61
# Split a region only if its cells' squared loads sum to at most this fraction of its own squared load.
MAX_REMAINING_WORK_RATIO = 0.7
ROUNDING_TOLERANCE = 1e-9
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class RegionLimits:
    """Per-task size limits and the number of pivots used to split a larger region. These do not affect results."""

    members: int = 512
    shingles: int = 1 << 21
    pivots: int = 8

    def load(self) -> Column:
        """Return the fraction of a task's capacity that a member uses."""
        return F.least(
            F.greatest(F.size("shingles") / self.shingles, F.lit(1 / self.members)),
            F.lit(0.5),
        )


def pivot_join(
    members_df: DataFrame, min_percent: int, limits: RegionLimits, stage: Stage
) -> DataFrame:
    """Self-join each ``region`` on the similarity of ``shingles``. Each ``node`` represents ``weight`` documents.

    Returns rows of ``node``, ``peer`` and ``n_links`` rather than all pairs: the node-peer edges span the connected
    components of the similarity graph, and a node's ``n_links`` sum to the total weight of its matches.
    """
    members_df = members_df.withColumn("guest", F.lit(0).cast("bigint"))
    leaf_dfs = []
    core_link_dfs = []
    for depth in range(MAX_SPLIT_DEPTH + 1):
        members_df = stage(members_df.select(MEMBER_COLUMNS))
        oversized_df = stage(
            members_df.groupBy("region")
            .agg(F.sum(limits.load()).alias("load"))
            .filter("load > 1")
        )
        if oversized_df.isEmpty():
            leaf_dfs.append(members_df)
            break
        leaf_dfs.append(
            members_df.join(with_join_hint(oversized_df), "region", "left_anti")
        )
        distances_df = stage(
            _with_pivot_distances(
                members_df.join(with_join_hint(oversized_df), "region"),
                depth,
                min_percent,
                limits,
            )
        )
        cells_df = _assign_cells(distances_df, depth, min_percent)
        cell_work_df = cells_df.groupBy("region", "load", "cell").agg(
            (F.sum(limits.load()) ** 2).alias("work")
        )
        splittable_df = cell_work_df.groupBy("region", "load").agg(
            F.sum("work").alias("work")
        )
        splittable_df = with_join_hint(
            stage(
                splittable_df.filter(
                    f"work <= {MAX_REMAINING_WORK_RATIO} * load * load AND {depth} < {MAX_SPLIT_DEPTH}"
                )
            )
        )
        unsplittable_df = distances_df.join(splittable_df, "region", "left_anti")
        core_link_dfs.append(_core_links(unsplittable_df.filter("is_core"), stage))
        leaf_dfs.append(_assign_tiles(unsplittable_df, limits, stage))
        members_df = cells_df.join(splittable_df, "region", "left_semi").withColumn(
            "region", F.concat_ws("/", "region", "cell")
        )

    def join_leaf(leaf: pa.Table) -> pa.Table:
        return _leaf_links(leaf, min_percent)

    return union_all(
        [
            union_all(leaf_dfs).groupBy("region").applyInArrow(join_leaf, LINK_SCHEMA),
            *core_link_dfs,
        ]
    )


def _jaccard_distance(left: Column, right: Column) -> Column:
    overlap = F.size(F.array_intersect(left, right))
    return 1 - overlap / (F.size(left) + F.size(right) - overlap)


def _with_pivot_distances(
    members_df: DataFrame, depth: int, min_percent: int, limits: RegionLimits
) -> DataFrame:
    """Add ``distances`` to the region's pivots and ``is_core`` (within half the join radius of their consensus set)."""
    sample_hash = F.xxhash64("node", F.lit(depth))
    buckets = members_df.groupBy(
        "region", "load", F.pmod(sample_hash, F.lit(limits.pivots))
    )
    grouped_pivots = buckets.agg(
        F.min_by("shingles", sample_hash).alias("pivot")
    ).groupBy("region", "load")
    pivots_df = grouped_pivots.agg(
        F.sort_array(F.collect_list("pivot")).alias("pivots")
    )
    consensus_expr = "array_distinct(filter(pooled, (shingle, at) -> shingle = get(pooled, at + int(size(pivots) / 2))))"
    pivots_df = pivots_df.selectExpr(
        "*", "sort_array(flatten(pivots)) AS pooled"
    ).selectExpr("*", f"{consensus_expr} AS centre")
    replicated_df = pivots_df.selectExpr(
        "region", "pivots", "centre", "explode(sequence(0, ceil(2 * load) - 1)) AS salt"
    )
    salted_df = members_df.withColumn(
        "salt", F.expr("pmod(xxhash64(node), ceil(2 * load))")
    )
    shingles = F.col("shingles")
    return salted_df.join(replicated_df.hint("merge"), ["region", "salt"]).select(
        *MEMBER_COLUMNS,
        "load",
        F.transform("pivots", lambda pivot: _jaccard_distance(shingles, pivot)).alias(
            "distances"
        ),
        (
            _jaccard_distance(shingles, F.col("centre"))
            <= (100 - min_percent) / 200 - ROUNDING_TOLERANCE
        ).alias("is_core"),
    )


def _assign_cells(distances_df: DataFrame, depth: int, min_percent: int) -> DataFrame:
    """Assign each member to its nearest pivot's cell and replicate it to lower-numbered cells within the window."""
    window = 2 * (100 - min_percent) / 100 + ROUNDING_TOLERANCE
    nearest_df = distances_df.selectExpr(
        "*",
        "array_min(distances) AS nearest",
        "array_position(distances, array_min(distances)) - 1 AS home",
    )
    cells_df = nearest_df.select(
        "*", F.posexplode("distances").alias("cell", "distance")
    )
    cells_df = cells_df.filter(f"cell <= home AND distance - nearest <= {window}")
    return cells_df.withColumn(
        "guest", F.expr(f"guest | shiftleft(CAST(cell != home AS bigint), {depth})")
    )


def _core_links(core_df: DataFrame, stage: Stage) -> DataFrame:
    """Count core links without pairwise comparison: any two sets within half the radius of the same centre match."""
    mask_weights_df = core_df.groupBy("region", "guest").agg(
        F.sum("weight").alias("weight"), F.min("node").alias("node")
    )
    regions_df = mask_weights_df.groupBy("region").agg(
        F.min("node").alias("peer"),
        F.collect_list(F.struct("guest", "weight")).alias("kinds"),
    )
    match_counts_df = regions_df.selectExpr(
        "*", "explode(kinds.guest) AS guest"
    ).selectExpr(
        *("region", "guest", "peer"),
        "aggregate(kinds, 0L, (n, kind) -> n + if((kind.guest & guest) = 0, kind.weight, 0)) AS n_met",
    )
    joined_df = core_df.join(
        with_join_hint(stage(match_counts_df)), ["region", "guest"]
    )
    return joined_df.selectExpr(
        "node", "peer", "n_met - if(guest = 0, weight, 0) AS n_links"
    )


def _assign_tiles(
    unsplittable_df: DataFrame, limits: RegionLimits, stage: Stage
) -> DataFrame:
    """Bucket regions that pivots cannot split, pairing each non-core bucket with every bucket, one tile per pair."""
    bucket_counts = {
        name: F.ceil(
            2 * F.sum(F.when(F.col("is_core") == is_core, limits.load()).otherwise(0))
        ).alias(name)
        for name, is_core in (("n_fringe", False), ("n_core", True))
    }
    with_counts_df = unsplittable_df.join(
        with_join_hint(
            stage(
                unsplittable_df.groupBy("region")
                .agg(*bucket_counts.values())
                .filter("n_fringe > 0")
            )
        ),
        "region",
    )
    paired_df = with_counts_df.selectExpr(
        *MEMBER_COLUMNS,
        "if(is_core, n_fringe, 0) + pmod(xxhash64(node), if(is_core, n_core, n_fringe)) AS own",
        "explode(sequence(0, n_fringe + if(is_core, 0, n_core) - 1)) AS other",
    )
    return paired_df.withColumns(
        {
            "region": F.expr(
                "concat_ws(':', region, least(own, other), greatest(own, other))"
            ),
            "guest": F.expr(
                f"guest | if(own = other, 0L, shiftleft(1L, {MAX_SPLIT_DEPTH} + CAST(own < other AS int)))"
            ),
        }
    ).select(MEMBER_COLUMNS)


def _leaf_links(leaf: pa.Table, min_percent: int) -> pa.Table:
    leaf = leaf.sort_by("node")
    nodes, weights, replica_masks = (
        leaf[name].to_numpy() for name in ("node", "weight", "guest")
    )
    sizes = pc.list_value_length(leaf["shingles"]).to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(pc.list_flatten(leaf["shingles"]).to_numpy(), sizes)
    adjacency = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    np.fill_diagonal(adjacency, False)
    n_links = (adjacency & (replica_masks[:, None] & replica_masks == 0)) @ weights
    roots, prev_roots = np.arange(len(nodes)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = min_roots[min_roots]
    has_match = adjacency.any(axis=1)
    return pa.table(
        {
            "node": nodes[has_match],
            "peer": nodes[roots[has_match]],
            "n_links": n_links[has_match],
        }
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, multiplying the incidence matrix in bounded blocks."""
    sort_indices = np.argsort(shingles)
    shingle_counts = np.diff(run_bounds(shingles[sort_indices]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[sort_indices][
        np.repeat(shingle_counts > 1, shingle_counts)
    ]
    n_shared = np.count_nonzero(shingle_counts > 1)
    columns = np.repeat(np.arange(n_shared), shingle_counts[shingle_counts > 1])
    block_width = max(1, min(n_shared, MATRIX_CELLS // len(sizes)))
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(run_bounds(columns // block_width)):
        block = np.zeros((len(sizes), block_width), np.float32)
        block[rows[start:end], columns[start:end] % block_width] = 1
        overlaps += (block @ block.T).astype(np.int64)
    return overlaps
