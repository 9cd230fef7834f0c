"""Row keys for document tables, and key-based filters that leave the columns unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import stored
from riskloom.runtime import broadcast_if_small

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
KEY_FIELD = f"key {KEY_TYPE}"
# Conservative size estimate for a key and a few numeric columns in a broadcast hash table.
BYTES_PER_KEY = 200


def row_key(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes rows with null or reused ids. Rows with equal id and text share a key."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"].cast("string")).alias("text_hash"),
    )


def text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``, replacing null text with an empty string."""
    return docs.select(row_key(docs).alias("key"), text_or_empty(docs).alias("text"))


def with_join_hint(df: DataFrame, row_bytes: int = BYTES_PER_KEY) -> DataFrame:
    """Count a narrow, materialised DataFrame and hint a broadcast join if it is small, otherwise a shuffle join."""
    return broadcast_if_small(df, df.count() * row_bytes)


def semi_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in the materialised ``keys_df``."""
    return _join_on_row_key(docs, keys_df, "left_semi")


def anti_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the materialised ``keys_df``."""
    return _join_on_row_key(docs, keys_df, "left_anti")


def deduplicate_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key flagged ``kept``. ``keep_flags`` must have one row per row of ``docs``."""
    key_stats = keep_flags.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys = stored(key_stats.filter("NOT kept OR n_rows > 1"))
    unique_docs = anti_join_keys(docs, affected_keys)
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = semi_join_keys(docs, duplicate_keys).select(
        row_key(docs).alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        duplicates.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def row_sort_key(key_col: str = "key") -> Column:
    """Build a sort key that orders rows by id, nulls last, then by text hash."""
    return F.struct(
        F.isnull(f"{key_col}.doc_id").alias("unnamed"), F.col(key_col).alias("key")
    )


def _join_on_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    hinted_keys = with_join_hint(keys_df.select("key"))
    return docs.join(hinted_keys, row_key(docs) == hinted_keys["key"], how)
