"""Exact deduplication by progressive refinement, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import (
    deduplicate_kept_rows,
    select_key_and_text,
    row_sort_key,
    semi_join_keys,
    with_join_hint,
)
from riskloom.llm.staging import Stage, staging, stored
from riskloom.operators.skew import join_lookup

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space, without trimming or changing case."""
    return F.regexp_replace(text, IRREGULAR_SPACE, " ")


def find_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Return each row's ``key``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Candidates are narrowed down by normalised text length, then by a hash of the first ``prefix_chars``
    characters. Only the remaining candidates are read again to compute a SHA-256 of the full text.
    Groups are counted with partial aggregates and never collected, so one group can safely hold most of the table.

    Exactly one row per group is kept, even among identical rows: one with the smallest id, with nulls sorted last.
    Null and empty texts are treated as duplicates of each other.
    """
    texts = select_key_and_text(docs).select(
        "key", normalise_whitespace("text").alias("text")
    )
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, F.substring("text", 1, prefix_chars))
    with staging(docs.sparkSession) as stage:
        signatures = stage(
            texts.select("key", length.alias("length"), prefix_hash.alias("prefix"))
        )
        candidate_keys = _filter_duplicated(
            _filter_duplicated(signatures, "length", stage), "prefix", stage
        ).select("key")
        unique_rows = signatures.join(
            with_join_hint(candidate_keys), "key", "left_anti"
        ).selectExpr("key", "key.doc_id AS keep_id", "1L AS group_size", "true AS kept")
        return stored(
            unique_rows.unionByName(
                _group_by_full_hash(semi_join_keys(docs, candidate_keys), stage)
            )
        )


def drop_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return deduplicate_kept_rows(docs, find_exact_duplicates(docs, prefix_chars))


def _filter_duplicated(rows: DataFrame, column: str, stage: Stage) -> DataFrame:
    duplicate_values = stage(
        rows.groupBy(column).count().filter("count > 1").select(column)
    )
    return stage(join_lookup(rows, duplicate_values, column, "left_semi"))


def _group_by_full_hash(docs: DataFrame, stage: Stage) -> DataFrame:
    digest = F.unhex(F.sha2(normalise_whitespace("text"), 256))
    hashed_rows = stage(
        select_key_and_text(docs).select(
            "key", digest.alias("digest"), F.monotonically_increasing_id().alias("row")
        )
    )
    groups = hashed_rows.groupBy("digest").agg(
        F.min("key.doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.min_by("row", row_sort_key()).alias("keep_row"),
    )
    return join_lookup(hashed_rows, stage(groups), "digest").selectExpr(
        "key", "keep_id", "group_size", "row = keep_row AS kept"
    )
