"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), which Spark ML does not offer.

Fully grown trees scale with the data, so the forest is stored as a table. Trees are trained in groups. A group's
trunks, the few top nodes with too many rows for one task, are built from count-only scans. The rows below each trunk
exit are then shuffled to one task, which builds that branch (subtree) down to its leaves and writes it as a row.
Scoring routes rows the same way, unless the table is small enough to broadcast or a group is small enough to be
replicated to each block of rows. Only depth and leaf size limit the growth of a branch.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.sql import with_sql_columns, summarise
from riskloom.functions.vectors import (
    from_binary_cells,
    group_batches,
    map_vectors,
    to_binary_cells,
    to_matrix,
)
from riskloom.models.base import LeafProbabilityModel
from riskloom.models.binning import bin_edges, to_bins
from riskloom.models.blocks import EvolvingBlocks, LocalBlock
from riskloom.models.leaf_paths import PATHS_SCHEMA, STEP_COLUMNS, extract_tree_paths
from riskloom.models.random_cuts import (
    FIRST_EXIT,
    LAST_BIN,
    LEAF,
    BootstrapSampler,
    FrontierNodes,
    GrowthConfig,
    Nodes,
    RowAssignments,
    assign_to_roots,
    make_bootstrap_sampler,
    grow_trees,
    root_sizes,
    select_nodes,
    sum_leaf_scores,
    traverse_trees,
)
from riskloom.operators.ordering import get_max_group_rows, get_slice_count
from riskloom.runtime import (
    MAX_BROADCAST_BYTES,
    run_concurrently,
    materialize,
    materialize_columns,
    materialize_summary,
    union_all,
)
from riskloom.sources.store import Store

N_TREES = 250
CUTS_PER_CLASS = 127
# A group gets fewer trees if its trunks would otherwise have more than EXITS_PER_GROUP exits in total.
TREES_PER_GROUP, EXITS_PER_GROUP = 25, 100_000
# When all rows fit in one task no trunks are needed, and this many whole trees share one copy of the rows.
TREES_PER_TASK = 8
# Scans are short, so a few groups are trained concurrently to keep the cores busy between scans.
MAX_CONCURRENT_GROUPS = 3
BLOCK_ROWS, MAX_TASK_ROWS = 150_000, 1_000_000
BUCKETS_PER_TASK = 16
TRUNK_BRANCH_ID = -1
_SCORES_SCHEMA = "block bigint, rows binary, shares binary"
PARTS_SCHEMA = "tree_group int, branch bigint, n_roots int, feature binary, cut binary, child binary, share binary"
_NODE_DTYPES = Nodes(np.int16, np.uint8, np.int32, np.float32)


@dataclass(frozen=True)
class ExtraTrees(LeafProbabilityModel):
    """Scores rows by the mean leaf fraud probability across trees. ``parts`` holds each group's trunks and branches."""

    edges: np.ndarray
    n_trees: int
    n_groups: int
    parts: DataFrame

    def score(self, vectors: DataFrame) -> DataFrame:
        if self._small_parts is not None:
            sums = map_vectors(
                partial(_sum_forest_scores, self._small_parts, self.edges),
                run_rows=BLOCK_ROWS,
            )
            return vectors.withColumn("score", sums / self.n_trees)

        def sum_scores_by_row(block: pa.Table, sums: pa.Table) -> pa.Table:
            ids = from_binary_cells(block["ids"], np.int64)
            return pa.table(
                {
                    "_row": ids,
                    "score": from_binary_cells(sums["sums"], float)
                    .reshape(-1, len(ids))
                    .sum(axis=0),
                }
            )

        rows = materialize_columns(
            vectors.withColumn("_row", F.monotonically_increasing_id())
        )
        blocks = _build_binned_blocks(
            rows.selectExpr("features", "0 AS label", "_row AS id"),
            self.edges,
            rows.count(),
        )
        jobs = {
            group: partial(
                (
                    self._routed_sums
                    if n_bytes > MAX_BROADCAST_BYTES
                    else self._visited_sums
                ),
                blocks,
                group,
            )
            for group, n_bytes in self._group_bytes.items()
        }
        sums = union_all(
            run_concurrently(rows.sparkSession, jobs, MAX_CONCURRENT_GROUPS).values()
        )
        cogrouped = (
            blocks.select("block", "ids")
            .groupBy("block")
            .cogroup(sums.groupBy("block"))
        )
        scores = with_sql_columns(
            cogrouped.applyInArrow(sum_scores_by_row, "_row bigint, score double"),
            score=f"score / {self.n_trees}",
        )
        return rows.drop("score").join(scores, "_row").drop("_row")

    def leaf_paths(self) -> DataFrame:
        edges = np.column_stack([self.edges, np.full(len(self.edges), np.inf)])

        def extract_part_paths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in (part for batch in batches for part in batch.to_pylist()):
                (feature, split_bin, child, leaf_value), n_roots = _deserialize_nodes(
                    part
                )
                child_arrays = child.reshape(-1, 2), leaf_value.reshape(-1, 2)
                paths = extract_tree_paths(
                    range(n_roots), feature, edges[feature, split_bin], *child_arrays
                )
                for name in ("tree_group", "branch"):
                    paths = paths.append_column(name, pa.repeat(part[name], len(paths)))
                yield from paths.to_batches()

        paths = self.parts.mapInArrow(
            extract_part_paths, f"{PATHS_SCHEMA}, tree_group bigint, branch bigint"
        )
        paths = materialize_columns(paths.filter(f"share > 0 OR ending != {LEAF}"))
        exits = paths.filter(f"ending != {LEAF}").selectExpr(
            "tree_group",
            f"{FIRST_EXIT} - ending AS branch",
            f"struct({', '.join(STEP_COLUMNS)}) AS trunk",
        )
        full_path_exprs = {
            name: f"concat(trunk.{name}, {name})" for name in STEP_COLUMNS
        }
        branch_paths = with_sql_columns(
            paths.join(exits, ["tree_group", "branch"]), **full_path_exprs
        )
        leaves = union_all(
            [
                branch_paths,
                paths.filter(f"branch = {TRUNK_BRANCH_ID} AND ending = {LEAF}"),
            ]
        )
        return leaves.selectExpr(f"share / {self.n_trees} AS share", *STEP_COLUMNS)

    def save(self, store: Store) -> dict:
        store.write("parts", self.parts)
        return {
            "edges": self.edges.tolist(),
            "n_trees": self.n_trees,
            "n_groups": self.n_groups,
        }

    @classmethod
    def load(cls, record: dict, store: Store) -> Self:
        return cls(
            np.array(record["edges"]),
            record["n_trees"],
            record["n_groups"],
            store.read("parts", PARTS_SCHEMA),
        )

    @cached_property
    def _group_bytes(self) -> dict[int, int]:
        size_expr = (
            f"sum(200 + {' + '.join(f'length({name})' for name in Nodes._fields)})"
        )
        return dict(
            sorted(summarise(self.parts, ["tree_group"], n_bytes=size_expr).collect())
        )

    @cached_property
    def _small_parts(self) -> dict[tuple[int, int], dict] | None:
        if sum(self._group_bytes.values()) > MAX_BROADCAST_BYTES:
            return None
        return {
            (part["tree_group"], part["branch"]): part
            for part in self.parts.toArrow().to_pylist()
        }

    def _visited_sums(self, blocks: DataFrame, group: int) -> DataFrame:
        """Sum leaf scores for a group that fits in one task.

        The group is replicated to each block, so rows are shuffled once rather than once per tree.
        """

        def score_block(block: pa.Table, parts: pa.Table) -> pa.Table:
            ((_, _, bins),) = _iter_blocks(block.to_batches())
            sums = _sum_binned_scores(
                {(group, part["branch"]): part for part in parts.to_pylist()}, bins
            )
            return pa.table({"block": block["block"], "sums": [sums.tobytes()]})

        block_ids = materialize_summary(blocks.select("block"), broadcast=True)
        replicas, n_tasks = (
            self.parts.filter(f"tree_group = {group}").crossJoin(block_ids),
            block_ids.count() + 1,
        )
        grouped_blocks, replicas = (
            df.repartition(n_tasks, "block").groupBy("block")
            for df in (blocks, replicas)
        )
        return materialize(
            grouped_blocks.cogroup(replicas).applyInArrow(
                score_block, "block bigint, sums binary"
            )
        )

    def _routed_sums(self, blocks: DataFrame, group: int) -> DataFrame:
        """Sum a group's leaf scores by shuffling rows to branches. Skewed branches are salted and replicated."""
        n_columns = len(self.edges) + 1
        parts = self.parts.filter(f"tree_group = {group}")
        trunks = parts.filter(f"branch = {TRUNK_BRANCH_ID}").first().asDict()

        def compute_trunk_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, _, bins in _iter_blocks(batches):
                sums, branches, offsets = zip(
                    *(route[:3] for route in _route_to_branches(trunks, bins)),
                    strict=True,
                )
                branch_counts = pa.table(
                    {
                        "branch": np.concatenate(branches),
                        "n": np.concatenate(list(map(np.diff, offsets))),
                    }
                )
                trunk_sums = pa.table(
                    {
                        "block": [block_id],
                        "sums": [sum(sums, np.zeros(len(bins))).tobytes()],
                    }
                )
                yield from pa.concat_tables(
                    [branch_counts, trunk_sums], promote_options="default"
                ).to_batches()

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, _, bins in _iter_blocks(batches):
                for _, branches, offsets, row_idx in _route_to_branches(trunks, bins):
                    packed_rows = to_binary_cells(row_idx.astype(np.int32), offsets)
                    packed_bins = to_binary_cells(bins.take(row_idx, axis=0), offsets)
                    block_ids = np.full(len(branches), block_id)
                    yield pa.record_batch(
                        {
                            "branch": branches,
                            "block": block_ids,
                            "rows": packed_rows,
                            "bins": packed_bins,
                        }
                    )

        def score_branch(routed: pa.Table, branch: pa.Table) -> pa.Table:
            scores = sum_leaf_scores(
                *_deserialize_nodes(branch.to_pylist()[0]),
                from_binary_cells(routed["bins"], np.uint8).reshape(-1, n_columns),
            )
            offsets = np.append(
                0, pc.binary_length(routed["bins"]).to_numpy().cumsum() // n_columns
            )
            return routed.select(["block", "rows"]).append_column(
                "shares", to_binary_cells(scores.astype(np.float32), offsets)
            )

        def add_branch_scores(block: pa.Table, branch_scores: pa.Table) -> pa.Table:
            sums = from_binary_cells(block["sums"], float)
            row_idx = from_binary_cells(branch_scores["rows"], np.int32)
            sums = sums + np.bincount(
                row_idx,
                from_binary_cells(branch_scores["shares"], np.float32),
                len(sums),
            )
            return pa.table({"block": block["block"], "sums": [sums.tobytes()]})

        trunk_stats = materialize(
            blocks.mapInArrow(
                compute_trunk_stats,
                "branch bigint, n bigint, block bigint, sums binary",
            )
        )
        branch_counts = trunk_stats.filter("block IS NULL")
        trunk_sums = trunk_stats.filter("block IS NOT NULL").select("block", "sums")
        salt_counts = summarise(
            branch_counts,
            ["branch"],
            n_lanes=f"ceil(sum(n) / {get_max_group_rows(blocks.sparkSession)})",
        )
        salt_counts = materialize_summary(salt_counts, broadcast=True)
        (n_tasks,) = salt_counts.selectExpr(
            f"coalesce(sum(n_lanes), 0) div {BUCKETS_PER_TASK} + 1"
        ).first()
        routed = blocks.mapInArrow(
            route_rows, "branch bigint, block bigint, rows binary, bins binary"
        )
        salted_rows = with_sql_columns(
            routed.join(salt_counts, "branch"), lane="pmod(xxhash64(block), n_lanes)"
        )
        replicas = with_sql_columns(
            parts.join(salt_counts, "branch"), lane="explode(sequence(0, n_lanes - 1))"
        )
        salted_rows, replicas = (
            df.drop("n_lanes").repartition(n_tasks, "branch", "lane")
            for df in (salted_rows, replicas)
        )
        by_branch = salted_rows.groupBy("branch", "lane").cogroup(
            replicas.groupBy("branch", "lane")
        )
        by_block = trunk_sums.groupBy("block").cogroup(
            by_branch.applyInArrow(score_branch, _SCORES_SCHEMA).groupBy("block")
        )
        return materialize(by_block.applyInArrow(add_branch_scores, trunk_sums.schema))


def fit_extra_trees(
    train: DataFrame,
    counts: Mapping[int, int],
    fraud_weight: float,
    seed: int,
    n_trees: int = N_TREES,
) -> ExtraTrees:
    """Fit every tree on all rows of ``train``. ``counts`` holds the row count for each label."""
    edges = bin_edges(train, CUTS_PER_CLASS)
    return ExtraTrees(
        edges,
        n_trees,
        *fit_forest_parts(
            train, counts, fraud_weight, seed, n_trees, edges, GrowthConfig()
        ),
    )


def fit_forest_parts(
    train: DataFrame,
    counts: Mapping[int, int],
    fraud_weight: float,
    seed: int,
    n_trees: int,
    edges: np.ndarray,
    growth: GrowthConfig,
) -> tuple[int, DataFrame]:
    """Fit a forest and return its group count and parts table. Bootstrap sampling is keyed on the ``place`` column."""
    roots = FrontierNodes(
        tree_seed=np.random.default_rng(seed).integers(
            2**64, size=n_trees, dtype=np.uint64
        ),
        path=np.ones(n_trees, np.uint64),
        sizes=np.tile([counts[0], counts[1]], (n_trees, 1)),
        ranges=np.tile(
            np.array([0, edges.shape[1] - 1], np.uint8), (n_trees, len(edges), 1)
        ),
    )
    spark = train.sparkSession
    n_rows = sum(counts.values())
    rows = train.selectExpr(
        "features", "label", "place AS id" if growth.is_bagged else "0L AS id"
    )
    fit_group = partial(
        _fit_tree_group, _build_binned_blocks(rows, edges, n_rows), fraud_weight, growth
    )
    n_tasks = math.ceil(n_rows / get_max_group_rows(spark))
    trees_per_group = (
        n_trees
        if n_tasks == 1
        else max(1, min(TREES_PER_GROUP, EXITS_PER_GROUP // n_tasks))
    )
    jobs = {
        group: partial(
            fit_group,
            select_nodes(roots, slice(start, start + trees_per_group)),
            n_tasks,
        )
        for group, start in enumerate(range(0, n_trees, trees_per_group))
    }
    groups = run_concurrently(spark, jobs, MAX_CONCURRENT_GROUPS)
    tagged_parts = (
        parts.selectExpr(f"{group} AS tree_group", "*")
        for group, parts in groups.items()
    )
    return len(groups), union_all(tagged_parts)


def _build_binned_blocks(rows: DataFrame, edges: np.ndarray, n_rows: int) -> DataFrame:
    """Bin rows with ``features``, ``label`` and ``id`` once for all groups and materialize them as numbered blocks."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.vstack(
                [
                    to_bins(to_matrix(batch["features"]), edges),
                    batch["label"].to_numpy().astype(np.uint8),
                ]
            )
            yield pa.record_batch(
                {"ids": [batch["id"].to_numpy().tobytes()], "bins": [bins.T.tobytes()]}
            )

    def merge_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for block_chunks in group_batches(
            chunks, block_rows, lambda chunk: len(chunk["ids"]) // 8
        ):
            yield pa.record_batch(
                {
                    name: [b"".join(chunk[name] for chunk in block_chunks)]
                    for name in ("ids", "bins")
                }
            )

    spark = rows.sparkSession
    schema = "ids binary, bins binary"
    n_cores = spark.sparkContext.defaultParallelism
    block_rows = min(BLOCK_ROWS, get_max_group_rows(spark))
    n_tasks = min(
        get_slice_count(spark, n_rows),
        n_cores * (n_rows // (n_cores * MAX_TASK_ROWS) + 1),
    )
    blocks = (
        rows.mapInArrow(bin_batches, schema)
        .repartition(int(n_tasks))
        .mapInArrow(merge_into_blocks, schema)
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _deserialize_block(block: dict | Row) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the block ID, the row IDs and the bin matrix, whose last column is the label."""
    ids = np.frombuffer(block["ids"], np.int64)
    return (
        block["block"],
        ids,
        np.frombuffer(block["bins"], np.uint8).reshape(len(ids), -1),
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return (
        _deserialize_block(block) for batch in batches for block in batch.to_pylist()
    )


def _fit_tree_group(
    blocks: DataFrame,
    fraud_weight: float,
    growth: GrowthConfig,
    roots: FrontierNodes,
    n_tasks: int,
) -> DataFrame:
    spark, (n_trees, n_features, _) = blocks.sparkSession, roots.ranges.shape

    def make_sampler(ids: np.ndarray) -> BootstrapSampler | None:
        return (
            make_bootstrap_sampler(ids, roots.tree_seed) if growth.is_bagged else None
        )

    def init_assignments(block: Row) -> RowAssignments:
        _, ids, bins = _deserialize_block(block)
        return assign_to_roots(bins, n_trees, make_sampler(ids))

    if n_tasks == 1 and not growth.is_bagged:
        exits, roots_per_branch = roots, TREES_PER_TASK
        trunks = _build_passthrough_trunks(math.ceil(n_trees / roots_per_branch))
    else:
        with EvolvingBlocks(
            blocks.rdd.map(init_assignments), refresh_every=2
        ) as assignments:
            frontier = (
                roots._replace(sizes=assignments.total(root_sizes))
                if growth.is_bagged
                else roots
            )
            nodes, exits = grow_trees(
                frontier,
                fraud_weight,
                assignments.total,
                assignments.change,
                get_max_group_rows(spark),
                growth,
            )
        trunks, roots_per_branch = _part(TRUNK_BRANCH_ID, nodes, n_trees), 1

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (part,) = trunks.to_pylist()
        for _, ids, bins in _iter_blocks(batches):
            for _, branches, offsets, row_idx in _route_to_branches(
                part, bins, make_sampler(ids)
            ):
                yield pa.record_batch(
                    {
                        "branch": branches,
                        "bins": to_binary_cells(bins.take(row_idx, axis=0), offsets),
                    }
                )

    def fit_branch(routed: pa.Table) -> pa.Table:
        branch = routed["branch"][0].as_py()
        branch_roots = select_nodes(
            exits, slice(branch * roots_per_branch, (branch + 1) * roots_per_branch)
        )
        local_block = LocalBlock(
            assign_to_roots(
                from_binary_cells(routed["bins"], np.uint8).reshape(-1, n_features + 1),
                len(branch_roots.path),
            )
        )
        return _part(
            branch,
            grow_trees(
                branch_roots,
                fraud_weight,
                local_block.total,
                local_block.change,
                growth=growth,
            )[0],
            len(branch_roots.path),
        )

    routed = blocks.mapInArrow(route_rows, "branch bigint, bins binary")
    branches = routed.repartition(
        math.ceil(n_tasks * n_trees / TREES_PER_TASK), "branch"
    ).groupBy("branch")
    trunks_df = spark.createDataFrame(trunks)
    return materialize_columns(
        trunks_df.union(branches.applyInArrow(fit_branch, trunks_df.schema))
    )


def _build_passthrough_trunks(n_branches: int) -> pa.Table:
    """Build one root per branch, with a threshold that no bin exceeds so that every row reaches the branch."""
    child = np.column_stack(
        [FIRST_EXIT - np.arange(n_branches), np.full(n_branches, LEAF)]
    )
    nodes = Nodes(
        np.zeros(n_branches),
        np.full(n_branches, LAST_BIN),
        child,
        np.zeros(child.shape),
    )
    return _part(TRUNK_BRANCH_ID, nodes, n_branches)


def _part(branch: int, nodes: Nodes, n_roots: int) -> pa.Table:
    columns = {
        name: [getattr(nodes, name).astype(dtype).tobytes()]
        for name, dtype in _NODE_DTYPES._asdict().items()
    }
    return pa.table(
        {"branch": [branch], "n_roots": pa.array([n_roots], pa.int32()), **columns}
    )


def _deserialize_nodes(part: dict) -> tuple[Nodes, int]:
    return (
        Nodes(
            *(
                np.frombuffer(part[name], dtype)
                for name, dtype in _NODE_DTYPES._asdict().items()
            )
        ),
        part["n_roots"],
    )


def _route_to_branches(
    trunks: dict, bins: np.ndarray, sampler: BootstrapSampler | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (per-row trunk leaf score sums, branch IDs, branch offsets, row indices) for each batch of trunks."""
    nodes, n_roots = _deserialize_nodes(trunks)
    for row_idx, child_slot in traverse_trees(nodes, n_roots, bins, sampler):
        sums = np.bincount(row_idx, nodes.share[child_slot], len(bins))
        branch = FIRST_EXIT - nodes.child[child_slot].astype(np.int64)
        sorted_keys = np.sort((branch << 32 | row_idx)[branch >= 0], kind="stable")
        starts = np.flatnonzero(np.diff(sorted_keys >> 32, prepend=-1) != 0)
        yield sums, sorted_keys[starts] >> 32, np.append(
            starts, len(sorted_keys)
        ), sorted_keys & 0xFFFFFFFF


def _sum_forest_scores(
    parts: dict[tuple[int, int], dict], edges: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return _sum_binned_scores(parts, to_bins(points, edges).T.copy())


def _sum_binned_scores(
    parts: dict[tuple[int, int], dict], bins: np.ndarray
) -> np.ndarray:
    sums = np.zeros(len(bins))
    for group in sorted(group for group, branch in parts if branch == TRUNK_BRANCH_ID):
        for trunk_sums, branches, offsets, row_idx in _route_to_branches(
            parts[group, TRUNK_BRANCH_ID], bins
        ):
            sums += trunk_sums
            for branch, branch_rows in zip(
                branches, np.split(row_idx, offsets[1:]), strict=False
            ):
                sums[branch_rows] += sum_leaf_scores(
                    *_deserialize_nodes(parts[group, branch]),
                    bins.take(branch_rows, axis=0),
                )
    return sums
