"""Compact daily quantile sketches that can be stored and merged over any longer period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.clock import DAY
from riskloom.functions.sql import array, with_sql_columns, quoted, summarise, text

# KLL sketches (Karnin, Lang and Liberty, 2016) of this size have a rank error of about 0.07%.
SKETCH_SIZE = 4096
PERCENTILES = (1, 25, 50, 75, 99)


def daily_sketches(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build a sketch and an exact value count for each day and feature with non-null values."""
    feature_structs = array(
        f"struct({text(name)} AS feature, double({quoted(name)}) AS value)"
        for name in features
    )
    values_df = df.filter("time_s IS NOT NULL").selectExpr(
        f"floor(time_s / {DAY}) AS day", f"inline({feature_structs})"
    )
    return summarise(
        values_df.filter("value IS NOT NULL"),
        ["day", "feature"],
        n_values="count(*)",
        sketch=f"kll_sketch_agg_double(value, {SKETCH_SIZE})",
    )


def estimate_percentiles(
    sketches_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles for each day and for the period ``all``, using only the daily sketches."""
    merged_df = summarise(
        with_sql_columns(sketches_df, period="explode(array(string(day), 'all'))"),
        ["period", "feature"],
        n_values="sum(n_values)",
        sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
    )
    estimates_expr = f"kll_sketch_get_quantile_double(sketch, {array(f'{pct / 100}D' for pct in percentiles)})"
    exploded_df = merged_df.selectExpr(
        "period",
        "feature",
        "n_values",
        f"posexplode({estimates_expr}) AS (place, estimate)",
    )
    return exploded_df.selectExpr(
        "period",
        "feature",
        f"{array(map(str, percentiles))}[place] AS pct",
        "n_values",
        "estimate",
    )
