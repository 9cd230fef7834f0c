"""Class rebalancing for training data. Rows used for scoring are never rebalanced.

The oversamplers take ``points`` with ``row_id``, ``label`` and ``features`` and read them several times.
Random draws are hashes of row numbers, so the same input always produces the same synthetic frauds.
"""

import math
from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.randomness import random_below, random_uniform
from riskloom.functions.sql import array, with_sql_columns, summarise
from riskloom.operators.neighbours import EXACT, N_NEIGHBOURS, find_nearest_neighbours
from riskloom.operators.ordering import add_row_number, get_slice_count
from riskloom.operators.skew import join_lookup
from riskloom.operators.splits import count_classes, assign_by_quota
from riskloom.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    union_all,
)
from riskloom.settings import BALANCE_STRATEGIES, SEED, require_choice

# A feature with at most this many distinct values among frauds, all integers, is a code or count, so SMOTE rounds it.
MAX_DISCRETE_VALUES = 30
COPIES_PER_BLOCK = 1024


def rebalance(
    points: DataFrame,
    strategy: str,
    ratio: float = 1.0,
    seed: int = SEED,
    reach: float = EXACT,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Resample the training set with the given strategy, targeting ``ratio`` frauds per legitimate row.

    'none' and 'class_weight' return the input unchanged. ``reach`` is passed to the neighbour search.
    Pass ``segments`` from ``build_fraud_segments`` to reuse them when oversampling the same points repeatedly.
    """
    require_choice("balancing strategy", strategy, BALANCE_STRATEGIES)
    if ratio <= 0:
        raise ValueError("the balancing ratio must be positive")
    if strategy == "undersample":
        return undersample(points, ratio, seed)
    if strategy in ("smote", "adasyn"):
        oversample = smote if strategy == "smote" else adasyn
        return append_synthetic(
            points, oversample(points, ratio, seed, reach, segments)
        )
    return points


def append_synthetic(points: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Append the synthetic samples to ``points``, labelled as fraud and with a null ``row_id``."""
    return union_all([points, synthetic.selectExpr("1 AS label", "features")])


def undersample(df: DataFrame, ratio: float = 1.0, seed: int = SEED) -> DataFrame:
    """Keep all frauds and a random sample of exactly frauds / ``ratio`` legitimate rows, or all if there are fewer."""
    counts = count_classes(df)
    sample_size = min(counts[0], math.floor(counts[1] / Fraction(str(ratio))))
    quotas = {
        0: [(True, sample_size), (False, counts[0] - sample_size)],
        1: [(True, counts[1])],
    }
    return (
        assign_by_quota(df, "is_kept", quotas, seed).filter("is_kept").drop("is_kept")
    )


def smote(
    points: DataFrame,
    ratio: float = 1.0,
    seed: int = SEED,
    reach: float = EXACT,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Generate synthetic frauds by random interpolation between a fraud and a fraud neighbour (Chawla et al., 2002)."""
    counts = count_classes(points)
    n_synthetic = (
        max(0, math.floor(Fraction(str(ratio)) * counts[0]) - counts[1])
        if counts[1] > 1
        else 0
    )
    n_segments = counts[1] * min(N_NEIGHBOURS, max(counts[1] - 1, 0))
    frauds = materialize(points.filter("label = 1").select("row_id", "features"))
    steps = {
        "segments": lambda: segments or build_fraud_segments(frauds, reach),
        "discrete": lambda: _find_discrete_coordinates(frauds),
    }
    results = run_concurrently(points.sparkSession, steps)
    draws = points.sparkSession.range(1, n_synthetic + 1).selectExpr(
        "id AS synth_no",
        f"{random_below(max(n_segments, 1), seed, 'segment', 'id')} + 1 AS segment_no",
        f"{random_uniform(seed, 'gap', 'id')} AS gap",
    )
    segments = add_row_number(
        results["segments"], ["base_row_id", "rank_no"], "segment_no", n_segments
    )
    (n_bytes,) = (
        results["segments"]
        .selectExpr("coalesce(sum(8 * (size(base) + size(neighbour)) + 100), 0)")
        .first()
    )
    return draws.join(broadcast_if_small(segments, n_bytes), "segment_no").selectExpr(
        "synth_no",
        "base_row_id",
        "neighbour_row_id",
        "gap",
        f"{_interpolation_expr(results['discrete'])} AS features",
    )


def adasyn(
    points: DataFrame,
    ratio: float = 1.0,
    seed: int = SEED,
    reach: float = EXACT,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Generate synthetic frauds in proportion to each fraud's number of legitimate neighbours (He et al., 2008)."""
    counts = count_classes(points)
    n_synthetic = (
        max(0, Fraction(str(ratio)) * counts[0] - counts[1]) if counts[1] > 1 else 0
    )
    frauds = materialize(points.filter("label = 1").select("row_id", "features"))

    def count_legitimate_neighbours() -> DataFrame:
        neighbours = materialize(
            find_nearest_neighbours(points, queries="label = 1", reach=reach)
        )
        fraud_ids = frauds.selectExpr("row_id AS neighbour_row_id")
        legitimate = join_lookup(neighbours, fraud_ids, "neighbour_row_id", "left_anti")
        return materialize(
            summarise(legitimate, ["row_id"], legit_neighbours="int(count(*))")
        )

    steps = {
        "segments": lambda: segments or build_fraud_segments(frauds, reach),
        "exposure": count_legitimate_neighbours,
    }
    results = run_concurrently(points.sparkSession, steps)
    (total,) = (
        results["exposure"].selectExpr("coalesce(sum(legit_neighbours), 1)").first()
    )
    quotas = array(
        f"{round(Fraction(n_synthetic * r, total))}L" for r in range(N_NEIGHBOURS + 1)
    )
    bases = with_sql_columns(
        results["exposure"].withColumnRenamed("row_id", "base_row_id"),
        quota=f"{quotas}[legit_neighbours]",
    )
    segments_expr = (
        "sort_array(collect_list(struct(rank_no, neighbour_row_id, base, neighbour)))"
    )
    bases = bases.filter("quota > 0").join(
        summarise(results["segments"], ["base_row_id"], segments=segments_expr),
        "base_row_id",
    )

    # One fraud's quota can dominate the output, so generate its samples in repartitioned blocks to avoid skew.
    blocks = with_sql_columns(
        bases, first=f"explode(sequence(1L, quota, {COPIES_PER_BLOCK}L))"
    )
    copies = with_sql_columns(
        blocks.repartition(
            get_slice_count(points.sparkSession, int(n_synthetic)),
            "base_row_id",
            "first",
        ),
        copy_no=f"explode(sequence(first, least(quota, first + {COPIES_PER_BLOCK - 1})))",
    )
    draws = with_sql_columns(
        copies,
        segment=f"segments[int({random_below('size(segments)', seed, 'segment', 'base_row_id', 'copy_no')})]",
        gap=random_uniform(seed, "gap", "base_row_id", "copy_no"),
    )
    return draws.select("*", "segment.*").selectExpr(
        "base_row_id",
        "copy_no",
        "legit_neighbours",
        "neighbour_row_id",
        "gap",
        f"{_interpolation_expr(())} AS features",
    )


def compare_class_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows per label in both DataFrames, reporting 0 where a label is absent from one of them."""
    combined = before.selectExpr("label", "true AS is_before").unionByName(
        after.selectExpr("label", "false AS is_before")
    )
    return summarise(
        combined,
        ["label"],
        n_before="count_if(is_before)",
        n_after="count_if(NOT is_before)",
    )


def build_fraud_segments(frauds: DataFrame, reach: float = EXACT) -> DataFrame:
    """Pair each fraud with its nearest fraud neighbours, including the feature vectors of both endpoints."""
    pairs = materialize(find_nearest_neighbours(frauds, reach=reach).drop("distance"))
    # Duplicate points share the same few neighbours, which become hot join keys.
    neighbour_features = frauds.selectExpr(
        "row_id AS neighbour_row_id", "features AS neighbour"
    )
    segments = join_lookup(pairs, neighbour_features, "neighbour_row_id").join(
        frauds, "row_id"
    )
    return materialize(
        segments.withColumnsRenamed({"row_id": "base_row_id", "features": "base"})
    )


def _find_discrete_coordinates(frauds: DataFrame) -> list[int]:
    values = frauds.selectExpr("posexplode(features) AS (coordinate, value)")
    integer_values = values.selectExpr(
        "coordinate", "if(value = rint(value), value, NULL) AS whole"
    ).distinct()
    is_discrete = f"count(whole) = count(*) AND count(*) <= {MAX_DISCRETE_VALUES}"
    discrete_flags = summarise(
        integer_values, ["coordinate"], is_discrete=is_discrete
    ).collect()
    return sorted(row.coordinate for row in discrete_flags if row.is_discrete)


def _interpolation_expr(discrete: Collection[int]) -> str:
    """Build SQL that interpolates from ``base`` to ``neighbour`` by fraction ``gap``, rounding ``discrete`` coordinates."""
    value_expr = "x + gap * (neighbour[i] - x)"
    if discrete:
        value_expr = f"if(i IN ({', '.join(map(str, discrete))}), rint({value_expr}), {value_expr})"
    return f"transform(base, (x, i) -> {value_expr})"
