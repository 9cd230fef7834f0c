"""Exact or approximate k-nearest-neighbour search by Euclidean distance, without a cross join.

1. Duplicates of a point are capped at the k + 1 lowest ids, since the rest can never be selected as neighbours.
2. A KD-tree splits the space into balanced boxes (leaves), and adjacent boxes form partitions, one per task. Each
   query gets an upper bound on its search radius from its own box, then tightens it over the rest of its partition.
3. One probe per query goes to each other partition with boxes inside that radius, tightening it box by box.
4. Spark keeps the nearest candidates per query and joins them back to the query's duplicates.

The approximate search probes only boxes within a fraction ``reach`` of the radius. In high dimensions
a neighbour is rarely far away along any single axis, so few are missed (Arya et al., 1998).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.geometry import (
    RANK_DECIMALS,
    KDTree,
    knn_radius_bound,
    knn_within_radius,
)
from riskloom.functions.randomness import random_uniform
from riskloom.functions.sql import (
    with_sql_columns,
    double_literal,
    fast_round,
    summarise,
)
from riskloom.functions.vectors import from_matrix, to_matrix
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize, materialize_columns, materialize_summary
from riskloom.settings import SEED

N_NEIGHBOURS = 5
EXACT, NEAR_ENOUGH = 1.0, 0.5
POINTS_PER_BOX = 2048
# These limit the size of the sample collected to the driver to build the KD-tree.
MAX_BOX_DEPTH, SAMPLES_PER_BOX = 15, 16
BOXES_PER_PARTITION = 32
# A partition with more probes than this is replicated across salt buckets so that it cannot overload one task.
PROBES_PER_BUCKET = 1 << 16
_CANDIDATES_SCHEMA = "asker bigint, neighbour_row_id bigint, squared double"
# Candidate rows populate the first three columns; probe rows populate the first and the last four.
# ``asker`` is the query id, ``district`` the target partition and ``tour`` the boxes to probe in it.
_CANDIDATES_AND_PROBES_SCHEMA = pa.schema(
    {
        "asker": pa.int64(),
        "neighbour_row_id": pa.int64(),
        "squared": pa.float64(),
        "features": pa.list_(pa.float64()),
        "radius": pa.float64(),
        "district": pa.int64(),
        "tour": pa.list_(pa.int64()),
    }
)


def find_nearest_neighbours(
    points: DataFrame,
    k: int = N_NEIGHBOURS,
    queries: str = "true",
    reach: float = EXACT,
    box_points: int = POINTS_PER_BOX,
) -> DataFrame:
    """Find the ``k`` nearest other rows for each row matching the predicate ``queries``; ties go to the lower id.

    ``points`` must have ``row_id`` and ``features`` and is read twice. The result has ``row_id``, ``rank_no``,
    ``neighbour_row_id`` and ``distance``.
    """
    flagged = points.selectExpr("row_id", "features", f"{queries} AS is_query")
    # The hash is only an optimisation: it avoids most full-vector comparisons during the sort.
    partition_clause = "PARTITION BY xxhash64(features), features, is_query"
    numbered = with_sql_columns(
        flagged, copy_no=f"row_number() OVER ({partition_clause} ORDER BY row_id)"
    )
    # The search includes the query itself so that its duplicates can reuse the result.
    n_neighbours = k + 1
    capped = numbered.where(f"copy_no <= {n_neighbours}")
    search_points = materialize(
        capped.selectExpr("row_id", "features", "is_query AND copy_no = 1 AS asks")
    )

    candidates = with_sql_columns(
        _find_candidates(search_points, n_neighbours, reach, box_points),
        closeness=fast_round("squared", RANK_DECIMALS),
    )
    ranked = with_sql_columns(
        candidates,
        place="row_number() OVER (PARTITION BY asker ORDER BY closeness, neighbour_row_id)",
    )
    nearest_expr = "sort_array(collect_list(struct(place, neighbour_row_id, squared)))"
    nearest_by_query = summarise(
        ranked.where(f"place <= {n_neighbours}"), ["asker"], nearest=nearest_expr
    )
    nearest_by_point = (
        search_points.where("asks")
        .selectExpr("row_id AS asker", "features")
        .join(nearest_by_query, "asker")
    )
    exclude_self_expr = (
        f"slice(filter(nearest, n -> n.neighbour_row_id != row_id), 1, {k})"
    )
    joined = join_lookup(flagged.where("is_query"), nearest_by_point, "features")
    exploded = joined.selectExpr(
        "row_id", f"posexplode({exclude_self_expr}) AS (place, n)"
    )
    return exploded.selectExpr(
        "row_id",
        "place + 1 AS rank_no",
        "n.neighbour_row_id",
        "sqrt(n.squared) AS distance",
    )


def _build_spatial_index(points: DataFrame, box_points: int) -> KDTree:
    n_points = points.count()
    depth = min(MAX_BOX_DEPTH, math.ceil(math.log2(max(1, n_points / box_points))))
    if depth == 0:
        return KDTree.around(np.empty((0, 0)), np.empty(0), 0)
    sample_fraction = SAMPLES_PER_BOX * max(2**depth, 256) / n_points
    sample = points.where(
        f"{random_uniform(SEED, 'boxes', 'row_id')} < {double_literal(sample_fraction)}"
    ).toArrow()
    depth = min(depth, int(math.log2(len(sample))))
    return KDTree.around(
        to_matrix(sample["features"]), sample["row_id"].to_numpy(), depth
    )


def _find_candidates(
    points: DataFrame, n_neighbours: int, reach: float, box_points: int
) -> DataFrame:
    """Return candidates (asker, neighbour_row_id, squared) that include each query's ``n_neighbours`` nearest points."""
    tree = _build_spatial_index(points, box_points)

    @F.arrow_udf("bigint")
    def assign_box(features: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(tree.home(to_matrix(features), ids.to_numpy()))

    def search_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = pa.Table.from_batches(batches).combine_chunks()
        for result in _search_local_partition(
            partition, tree, n_neighbours, reach, boxes_per_partition
        ):
            padded = pa.concat_tables(
                [_CANDIDATES_AND_PROBES_SCHEMA.empty_table(), result],
                promote_options="default",
            )
            yield from filter(len, padded.to_batches())

    def search_remote(probes: pa.Table, partition: pa.Table) -> pa.Table:
        box_lists = probes["tour"].combine_chunks()
        query_box_pairs = (
            box_lists.value_parent_indices().to_numpy(),
            box_lists.flatten().to_numpy(),
        )
        queries = to_matrix(probes["features"])
        radius = probes["radius"].to_numpy().copy()
        return _probe_boxes(
            partition,
            probes["asker"].to_numpy(),
            queries,
            radius,
            query_box_pairs,
            n_neighbours,
        )

    # Use smaller partitions for small inputs so that they still run as several tasks.
    n_boxes = len(tree.axis) + 1
    boxes_per_partition = max(1, min(BOXES_PER_PARTITION, n_boxes // 8))
    partitioned = with_sql_columns(
        points.withColumn("box", assign_box("features", "row_id")),
        district=f"box div {boxes_per_partition}",
    )
    local_results = partitioned.groupBy("district").applyInArrow(
        search_local, from_arrow_schema(_CANDIDATES_AND_PROBES_SCHEMA)
    )
    if n_boxes == 1:
        return local_results.select("asker", "neighbour_row_id", "squared")
    local_results = materialize_columns(local_results)
    probes_df = local_results.where("district IS NOT NULL").drop(
        "neighbour_row_id", "squared"
    )
    salt_counts = materialize_summary(
        summarise(
            probes_df, ["district"], n_lanes=f"ceil(count(*) / {PROBES_PER_BUCKET})"
        ),
        broadcast=True,
    )
    probes_df = with_sql_columns(
        probes_df.join(salt_counts, "district"), lane="pmod(xxhash64(asker), n_lanes)"
    )
    replicated = with_sql_columns(
        partitioned.join(salt_counts, "district"),
        lane="explode(sequence(0, n_lanes - 1))",
    )
    cogrouped = (
        probes_df.drop("n_lanes")
        .groupBy("district", "lane")
        .cogroup(replicated.drop("n_lanes").groupBy("district", "lane"))
    )
    local_candidates = local_results.where("district IS NULL").select(
        "asker", "neighbour_row_id", "squared"
    )
    return local_candidates.union(
        cogrouped.applyInArrow(search_remote, _CANDIDATES_SCHEMA)
    )


def _search_local_partition(
    partition: pa.Table,
    tree: KDTree,
    n_neighbours: int,
    reach: float,
    boxes_per_partition: int,
) -> Iterator[pa.Table]:
    """For each box's queries, yield local candidates, then one probe row per query and remote partition to search."""
    points = to_matrix(partition["features"])
    ids = partition["row_id"].to_numpy()
    box_ids = partition["box"].to_numpy()
    is_query = partition["asks"].to_numpy()
    for box_id in np.unique(box_ids[is_query]):
        query_ids = ids[is_query & (box_ids == box_id)]
        queries = points[is_query & (box_ids == box_id)]
        radius = knn_radius_bound(queries, points[box_ids == box_id], n_neighbours)
        probe_radius = radius * reach**2
        query_box_pairs = tree.within(
            queries,
            probe_radius,
            box_id // boxes_per_partition * boxes_per_partition,
            boxes_per_partition,
        )
        yield _probe_boxes(
            partition, query_ids, queries, radius, query_box_pairs, n_neighbours
        )

        query_idx, target_boxes = tree.within(queries, np.minimum(radius, probe_radius))
        remote_idx = np.flatnonzero(
            target_boxes // boxes_per_partition != box_id // boxes_per_partition
        )
        remote_idx = remote_idx[
            np.lexsort((target_boxes[remote_idx], query_idx[remote_idx]))
        ]
        probe_keys, offsets = np.unique(
            query_idx[remote_idx] << 32
            | target_boxes[remote_idx] // boxes_per_partition,
            return_index=True,
        )
        probes = {
            "asker": query_ids[probe_keys >> 32],
            "features": from_matrix(queries[probe_keys >> 32]),
            "radius": radius[probe_keys >> 32],
            "district": probe_keys & 0xFFFFFFFF,
            "tour": pa.ListArray.from_arrays(
                np.append(offsets, len(remote_idx)).astype(np.int32),
                target_boxes[remote_idx],
            ),
        }
        yield pa.table(probes)


def _probe_boxes(
    partition: pa.Table,
    query_ids: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    query_box_pairs: tuple[np.ndarray, np.ndarray],
    n_neighbours: int,
) -> pa.Table:
    """Return each query's nearest candidates in the boxes it probes, tightening ``radius`` in place after each box."""
    points = to_matrix(partition["features"])
    ids = partition["row_id"].to_numpy()
    box_ids = partition["box"].to_numpy()
    best_sq_dists = np.full((len(queries), n_neighbours), np.inf)
    matches = []
    target_boxes, probe_counts = np.unique(query_box_pairs[1], return_counts=True)
    for box_id in target_boxes[np.argsort(-probe_counts)]:
        box_query_idx = query_box_pairs[0][query_box_pairs[1] == box_id]
        in_box = box_ids == box_id
        points_and_ids = (points[in_box], ids[in_box])
        local_idx, neighbour_ids, sq_dists = knn_within_radius(
            queries[box_query_idx], radius[box_query_idx], *points_and_ids, n_neighbours
        )
        matches.append((box_query_idx[local_idx], neighbour_ids, sq_dists))
        box_sq_dists = np.full((len(box_query_idx), n_neighbours), np.inf)
        box_sq_dists[
            local_idx, np.arange(len(local_idx)) - np.searchsorted(local_idx, local_idx)
        ] = sq_dists
        best_sq_dists[box_query_idx] = np.sort(
            np.hstack([best_sq_dists[box_query_idx], box_sq_dists])
        )[:, :n_neighbours]
        radius[box_query_idx] = np.minimum(
            radius[box_query_idx],
            best_sq_dists[box_query_idx, -1] * (1 + 1e-11) + 2 * 10.0**-RANK_DECIMALS,
        )
    query_idx, neighbour_ids, sq_dists = map(np.concatenate, zip(*matches, strict=True))
    candidates = pa.table(
        {
            "asker": query_ids[query_idx],
            "neighbour_row_id": neighbour_ids,
            "squared": sq_dists,
        }
    )
    return candidates.filter(sq_dists <= radius[query_idx])
