"""Hot key detection and skew-aware joins, for keys with too many rows for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import get_max_group_rows
from riskloom.runtime import broadcast_if_small, materialize, union_all

# Expected number of sampled rows for a key exactly at the group limit.
SAMPLES_AT_LIMIT = 100
# Joins stream their rows, so only keys with at least this fraction of them are isolated. This bounds the broadcast size.
MIN_HOT_KEY_FRACTION = 1 / 16_384


def find_hot_keys(
    df: DataFrame, key: str, n_rows: int, min_fraction: float = 0.0
) -> DataFrame | None:
    """Return the ``key`` values, including null, estimated by sampling to exceed the group limit; None if there are none.

    ``n_rows`` is an upper bound on the row count of ``df``; a hot key must also account for ``min_fraction`` of it.
    The result has a broadcast hint if it is small enough.
    """
    limit = max(get_max_group_rows(df.sparkSession), min_fraction * n_rows)
    if n_rows <= limit:
        return None
    sample_fraction = min(1.0, SAMPLES_AT_LIMIT / limit)
    counts_df = df.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
    hot_keys_df = materialize(
        counts_df.filter(F.col("count") > sample_fraction * limit).select(key)
    )
    (n_bytes,) = hot_keys_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct(key))))
    ).first()
    return broadcast_if_small(hot_keys_df, n_bytes) if n_bytes else None


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table of any size that has one row per ``key``.

    Only the lookup entries for hot keys are broadcast, which avoids shuffling the rows with those keys.
    """
    hot_keys_df = find_hot_keys(
        df, key, df.count() if n_rows is None else n_rows, MIN_HOT_KEY_FRACTION
    )
    if hot_keys_df is None:
        return df.join(lookup_df, key, how)
    non_skewed_df = df.dropna(subset=key).join(hot_keys_df, key, "left_anti")
    skewed_df = union_all(
        [df.join(hot_keys_df, key, "left_semi"), df.filter(F.isnull(key))]
    )
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, key, "left_semi"))
    return union_all(
        [
            non_skewed_df.join(lookup_df, key, how),
            skewed_df.join(hot_lookup_df, key, how),
        ]
    )
