"""Isotonic calibration: fit the non-decreasing function of a model's score that best matches the labels.

Adjacent scores whose fraud rates do not increase are pooled (pool adjacent violators). Pooling order does not matter,
so ranges of the curve are pooled in parallel, then merged into progressively larger ranges until each model has one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    with_sql_columns,
    quoted,
    summarise,
    with_bucket_index,
)
from riskloom.operators.ordering import get_max_group_rows
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize

POOLS_SCHEMA = (
    "model string, place bigint, low double, high double, n bigint, frauds bigint"
)
MERGE_FAN_IN = 64


def fit_isotonic(curve: DataFrame) -> DataFrame:
    """Fit each model's mapping from one split's curve: ascending scores (``knots``) and probabilities (``chances``)."""
    pools = materialize(
        curve.selectExpr(
            "model",
            "n_cases - alerts AS place",
            "score AS low",
            "score AS high",
            "n",
            "frauds",
        )
    )
    (max_position,), range_size = pools.selectExpr(
        "coalesce(max(place), 0)"
    ).first(), get_max_group_rows(curve.sparkSession)
    while True:
        pools = (
            with_sql_columns(pools, part=f"place div {range_size}")
            .groupBy("model", "part")
            .applyInArrow(_pool_adjacent_violators, POOLS_SCHEMA)
        )
        if range_size > max_position:
            break
        range_size *= MERGE_FAN_IN
    endpoints = pools.selectExpr(
        "model",
        "explode(array_distinct(array(low, high))) AS knot",
        "frauds / n AS chance",
    )
    mappings = summarise(
        endpoints, ["model"], ends="sort_array(collect_list(struct(knot, chance)))"
    )
    return mappings.selectExpr("model", "ends.knot AS knots", "ends.chance AS chances")


def calibrated(scores: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add ``calibrated_score``, linearly interpolated between knots and clamped outside them. Drop unmapped models."""
    (max_knots,) = mappings.selectExpr("coalesce(max(size(knots)), 0)").first()
    bucketed = with_bucket_index(
        join_lookup(scores, mappings, "model"), "_next", "knots", "score", max_knots
    )
    fraction_expr = "(score - knots[_next - 1]) / (knots[_next] - knots[_next - 1])"
    probability_expr = f"""CASE _next WHEN 0 THEN chances[0] WHEN size(knots) THEN chances[_next - 1]
        ELSE least(chances[_next - 1] + (chances[_next] - chances[_next - 1]) * ({fraction_expr}), chances[_next]) END"""
    return bucketed.selectExpr(
        *map(quoted, scores.columns), f"{probability_expr} AS calibrated_score"
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    pools = pools.sort_by("place")
    stack = []
    for start, (n, frauds) in enumerate(
        zip(pools["n"].to_pylist(), pools["frauds"].to_pylist(), strict=True)
    ):
        while stack and stack[-1][2] * n >= frauds * stack[-1][1]:
            start, prev_n, prev_frauds = stack.pop()
            n, frauds = n + prev_n, frauds + prev_frauds
        stack.append((start, n, frauds))
    starts, sizes, n_frauds = np.array(stack).T
    first_values = {
        name: pools[name].take(starts) for name in ("model", "place", "low")
    }
    upper_bounds = pools["high"].take(np.append(starts[1:], len(pools)) - 1)
    return pa.table(
        {**first_values, "high": upper_bounds, "n": sizes, "frauds": n_frauds}
    )
