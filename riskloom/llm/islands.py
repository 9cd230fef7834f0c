"""Initial partitioning for a Jaccard similarity join, guaranteed never to separate a matching pair of sets.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivots cannot separate them, and
the pivot windows would replicate the corpus into every region. The two filters in this module make the initial
split instead. They only narrow down the candidates and do not produce similarity edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.vectors import from_binary_cells
from riskloom.llm.arrays import extended, run_bounds, pack_by_shard, sum_by_key
from riskloom.llm.components import connected_components
from riskloom.llm.shingles import shingle_sets
from riskloom.llm.staging import Stage
from riskloom.llm.words import chunks
from riskloom.operators.skew import join_lookup

SHARD_SHINGLES = 1 << 21
# Sentinel owner id for a shingle that is known to occur in more than one set.
NO_OWNER = np.iinfo(np.int64).min
OWNER = f"coalesce(key.doc_id, {NO_OWNER + 1})"


def drop_isolated_sets(
    sets: DataFrame, texts: DataFrame, n_words: int, min_percent: int
) -> DataFrame:
    """Return the rows of ``sets`` (``key``, ``n_shingles``, ...) that may have a match, given all their ``texts``.

    The fraction of shingles unique to a set is a lower bound on its Jaccard distance to any other set. Shingles are
    compared by truncated hash, and sets that share an id are always kept: both can only cause false positives.
    """
    n_shards = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // SHARD_SHINGLES + 1

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles = shingle_sets(chunk["text"], n_words)
            hashes, owners = _find_unique_owners(
                np.concatenate(shingles),
                np.repeat(chunk["owner"], list(map(len, shingles))),
            )
            shards = (hashes >> 32) % n_shards
            order = _stable_argsort(shards)
            yield pack_by_shard(
                shards[order],
                cells=hashes[order].astype(np.uint32),
                owners=owners[order],
            )

    def count_unique_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashes = np.zeros(0, np.uint32)
        owners = np.zeros(0, np.int64)
        for batch in batches:
            hashes = np.concatenate(
                [hashes, from_binary_cells(batch["cells"], np.uint32)]
            )
            hashes, owners = _find_unique_owners(
                hashes,
                np.concatenate([owners, from_binary_cells(batch["owners"], np.int64)]),
            )
        owners, counts = np.unique(owners[owners != NO_OWNER], return_counts=True)
        shards = _assign_shards(owners, n_shards)
        order = _stable_argsort(shards)
        yield pack_by_shard(shards[order], owners=owners[order], counts=counts[order])

    def sum_counts_by_owner(table: pa.Table) -> pa.Table:
        owners, counts = sum_by_key(
            from_binary_cells(table["owners"], np.int64),
            from_binary_cells(table["counts"], np.int64),
        )
        return pa.table({"owner": owners, "n_own": counts})

    texts_with_owner = texts.selectExpr(f"{OWNER} AS owner", "text")
    postings = texts_with_owner.mapInArrow(
        build_postings, "shard bigint, cells binary, owners binary"
    )
    partial_counts = postings.groupBy("shard").applyInArrow(
        count_unique_shingles, "shard bigint, owners binary, counts binary"
    )
    unique_counts = partial_counts.groupBy("shard").applyInArrow(
        sum_counts_by_owner, "owner bigint, n_own bigint"
    )
    sets = sets.withColumn("owner", F.expr(OWNER))
    sizes = sets.groupBy("owner").agg(
        F.count("*").alias("n_sets"), F.sum("n_shingles").alias("size")
    )
    isolated_owners = sizes.join(unique_counts, "owner").filter(
        f"n_sets = 1 AND 100 * n_own > {100 - min_percent} * size"
    )
    return sets.join(isolated_owners, "owner", "left_anti").drop("owner")


def find_candidate_components(
    sets: DataFrame, min_percent: int, stage: Stage
) -> DataFrame:
    """Return ``weight``, ``size``, ``n_shared``, ``pattern`` and ``root`` for each candidate ``node`` in ``sets``.

    Uses prefix filtering: with shingles ordered from rare to common, two matching sets must share one before either
    reaches its last ``min_percent``. Sets that share a prefix shingle are connected to their smallest node rather
    than pairwise, and get the same root. Sets of equal size get the same pattern if they differ only in shingles
    that occur in no other set.
    """
    postings = sets.selectExpr(
        "node", "weight", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    n_postings = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    shared_shingles = stage(postings.groupBy("shingle").count().filter("count > 1"))
    node_window = Window.partitionBy("node")
    checksums = [
        F.bit_xor(hash_col).over(node_window)
        for hash_col in (F.col("shingle"), F.xxhash64("shingle"))
    ]
    ranked_postings = join_lookup(
        postings, shared_shingles, "shingle", n_rows=n_postings
    ).withColumns(
        {
            "from_the_end": F.row_number().over(
                node_window.orderBy(F.desc("count"), "shingle")
            ),
            "n_shared": F.count("*").over(node_window),
            "pattern": F.struct(
                "size", checksums[0].alias("low"), checksums[1].alias("high")
            ),
        }
    )
    prefix_postings = stage(
        ranked_postings.filter(f"100L * from_the_end >= {min_percent}L * size").drop(
            "count"
        )
    )
    min_nodes = stage(
        prefix_postings.groupBy("shingle").agg(F.min("node").alias("peer"))
    )
    roots = connected_components(
        join_lookup(prefix_postings.select("node", "shingle"), min_nodes, "shingle"),
        stage,
    )
    return (
        prefix_postings.filter("from_the_end = n_shared")
        .drop("shingle", "from_the_end")
        .join(roots, "node")
    )


def _find_unique_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in input order and their owners, using ``NO_OWNER`` for duplicated hashes."""
    sort_order = np.argsort(hashes)
    bounds = run_bounds(hashes[sort_order])
    occurrences = np.zeros(len(hashes), np.int32)
    occurrences[sort_order[bounds[:-1]]] = np.diff(bounds)
    return (
        hashes[occurrences > 0],
        np.where(occurrences == 1, owners, NO_OWNER)[occurrences > 0],
    )


def _assign_shards(owners: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash-partition ids of any distribution into shards, keeping adjacent ids together so they compress well."""
    blocks = (owners >> 8).view(np.uint64)
    return (extended(blocks, blocks) >> np.uint64(32)).view(np.int64) % n_shards


def _stable_argsort(shards: np.ndarray) -> np.ndarray:
    return np.sort(shards << 32 | np.arange(len(shards))) & 0xFFFFFFFF
