"""Near-duplicate detection using an exact Jaccard similarity join on word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.islands import find_candidate_components, drop_isolated_sets
from riskloom.llm.pivot_join import RegionLimits, pivot_join
from riskloom.llm.rows import (
    deduplicate_kept_rows,
    select_key_and_text,
    row_sort_key,
    anti_join_keys,
    with_join_hint,
)
from riskloom.llm.shingles import fingerprint_texts, with_shingles
from riskloom.llm.staging import Stage, compact, staging, stored
from riskloom.operators.skew import join_lookup


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_id``, ``n_links`` and a ``kept`` flag.

    Each text becomes a set of shingles of ``shingle_words`` words, with A-Z lower-cased; a shorter text is one shingle.
    Two rows are linked if their Jaccard similarity is at least ``min_percent`` percent, with no false negatives.
    ``component_id`` is the smallest id in the connected component (nulls last), and one row with that id is kept.

    Rows with identical shingle sets, including duplicate rows, are linked and collapsed to one node for the join.
    Texts that are null or have no words are never linked and are always kept.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    with staging(docs.sparkSession) as stage:
        rows = stage(
            fingerprint_texts(select_key_and_text(docs), shingle_words).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        n_rows = rows.count()
        non_empty_rows = rows.filter("n_shingles > 0")
        representative = F.min_by(
            F.struct(F.col("row").alias("node"), "key"), row_sort_key()
        )
        sets = non_empty_rows.groupBy("fingerprint", "n_shingles").agg(
            representative.alias("first"), F.count("*").alias("weight")
        )
        sets = stage(
            compact(
                sets.select("fingerprint", "n_shingles", "weight", "first.*"), n_rows
            )
        )
        excluded_keys = stage(
            compact(rows.join(sets, "key", "left_anti").select("key"), n_rows)
        )
        texts = select_key_and_text(anti_join_keys(docs, excluded_keys))
        edges = stage(
            compact(
                _find_similarity_edges(
                    sets, texts, shingle_words, min_percent, limits, stage
                ),
                n_rows,
            )
        )
        grouped_rows = join_lookup(
            non_empty_rows,
            stage(compact(_build_duplicate_groups(sets, edges, n_rows, stage), n_rows)),
            "fingerprint",
        )
        grouped_rows = grouped_rows.selectExpr(
            "key", "n_shingles", "component_id", "n_links", "row = keep_row AS kept"
        )
        empty_rows = rows.filter("n_shingles = 0").selectExpr(
            "key", "n_shingles", "key.doc_id", "0L", "true"
        )
        return stored(grouped_rows.union(empty_rows))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    return deduplicate_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, min_percent)
    )


def _find_similarity_edges(
    sets: DataFrame,
    texts: DataFrame,
    n_words: int,
    min_percent: int,
    limits: RegionLimits,
    stage: Stage,
) -> DataFrame:
    candidates = drop_isolated_sets(sets, texts, n_words, min_percent).select(
        "key", "node", "weight"
    )
    candidates = stage(compact(candidates, sets.count()))
    candidate_texts = (
        texts.join(with_join_hint(candidates), "key")
        .select("node", "weight", "text")
        .distinct()
    )
    points = stage(with_shingles(candidate_texts, n_words))
    candidate_nodes = stage(
        compact(
            find_candidate_components(points, min_percent, stage), candidates.count()
        )
    )
    return _join_by_pattern(points, candidate_nodes, min_percent, limits, stage)


def _join_by_pattern(
    points: DataFrame,
    candidate_nodes: DataFrame,
    min_percent: int,
    limits: RegionLimits,
    stage: Stage,
) -> DataFrame:
    """Run the similarity join on one representative per pattern, and propagate its matches to the other members.

    Sets with the same pattern, such as pages built from one template, are equidistant from any other set.
    """
    n_sets = candidate_nodes.count()
    patterns = candidate_nodes.groupBy("pattern", "root").agg(
        F.min("node").alias("peer"), F.sum("weight").alias("total")
    )
    patterns = stage(compact(patterns, n_sets))
    representatives = patterns.selectExpr(
        "peer AS node", "total AS weight", "CAST(root AS string) AS region"
    )
    edges = stage(
        pivot_join(
            points.drop("weight").join(with_join_hint(representatives), "node"),
            min_percent,
            limits,
            stage,
        )
    )
    match_counts = edges.groupBy(F.col("node").alias("peer")).agg(
        F.sum("n_links").alias("n_partners")
    )
    pattern_stats = stage(
        compact(
            patterns.join(match_counts, "peer", "left")
            .fillna(0, ["n_partners"])
            .drop("root"),
            n_sets,
        )
    )
    matches_within_pattern = f"100 * n_shared >= {min_percent} * (2L * size - n_shared)"
    matched_nodes = join_lookup(
        candidate_nodes, pattern_stats, "pattern", n_rows=n_sets
    ).filter(f"n_partners > 0 OR {matches_within_pattern}")
    n_links_expr = f"if(node = peer, 0, n_partners) + if({matches_within_pattern}, total - weight, 0) AS n_links"
    return edges.union(matched_nodes.selectExpr("node", "peer", n_links_expr))


def _build_duplicate_groups(
    sets: DataFrame, edges: DataFrame, n_rows: int, stage: Stage
) -> DataFrame:
    """Return each ``fingerprint`` with its ``component_id``, the component's ``keep_row`` and per-row ``n_links``."""
    match_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_partners"))
    nodes = sets.join(connected_components(edges, stage), "node", "left").join(
        match_counts, "node", "left"
    )
    nodes = nodes.selectExpr(
        "fingerprint",
        "node",
        "key",
        "coalesce(root, node) AS root",
        "coalesce(n_partners, 0) + weight - 1 AS n_links",
    )
    nodes = stage(compact(nodes, n_rows))
    components = nodes.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id"),
        F.min_by("node", row_sort_key()).alias("keep_row"),
    )
    labelled_nodes = join_lookup(
        nodes, stage(compact(components, n_rows)), "root", n_rows=n_rows
    )
    return labelled_nodes.select("fingerprint", "component_id", "keep_row", "n_links")
