"""Measure benchmark contamination in training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.phrase_index import PhraseIndex, build_index_entries
from riskloom.llm.rows import anti_join_keys
from riskloom.llm.staging import staging, stored


def benchmark_overlap(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each indexed row.

    A word is a hit if a ``PhraseIndex.search`` match covers it. A document is contaminated if it has hits and they
    make up at least ``min_percent`` of its words. ``item_ids`` lists the matching items, sorted as strings; items
    with a null id produce hits but are not listed. Null and empty texts have no words and are never flagged, and an
    empty benchmark flags nothing. Duplicate rows get the same result, and duplicate items count once.
    """
    matches_by_key = index.search(benchmark, window, slop).groupBy("key")
    hits = matches_by_key.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    overlap = index.documents().join(stored(hits), "key", "left")
    overlap = overlap.select(
        "key",
        F.col("n_words").cast("bigint"),
        F.coalesce(_count_covered_words("spans"), F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    return overlap.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, **overlap_kwargs: int
) -> DataFrame:
    """Build a temporary phrase index over ``docs`` and run ``benchmark_overlap`` against it."""
    with staging(docs.sparkSession) as stage:
        return stored(
            benchmark_overlap(
                PhraseIndex(stage(build_index_entries(docs))),
                benchmark,
                **overlap_kwargs,
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **overlap_kwargs: int
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    return anti_join_keys(
        docs,
        measure_contamination(docs, benchmark, **overlap_kwargs).filter("contaminated"),
    )


def _count_covered_words(sorted_spans: str) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        newly_covered = max_end - F.greatest(acc.reach, span.start)
        return F.struct(
            (acc.total + newly_covered).alias("total"), max_end.alias("reach")
        )

    return F.aggregate(
        sorted_spans,
        F.expr("struct(0L AS total, 0L AS reach)"),
        merge_span,
        lambda acc: acc.total,
    )
