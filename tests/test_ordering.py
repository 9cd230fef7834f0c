"""Tests for range-partitioned running totals, exact range boundaries and exact quantiles."""

from fractions import Fraction

import numpy as np
import pytest

from riskloom.operators.amount_fill import fill_amounts
from riskloom.operators.ordering import (
    MAX_SLICES,
    Cuts,
    add_running_totals,
    get_slice_count,
)
from riskloom.operators.quantiles import DECILES, QUARTILES, compute_quantiles
from riskloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture
def tied(spark):
    """A skewed DataFrame in which most rows share one group key and one sort value."""
    rng = np.random.default_rng(1)
    group_keys = rng.choice(["hot", "é", "z", ""], 400, p=[0.85, 0.05, 0.05, 0.05])
    sort_values = np.where(rng.random(400) < 0.6, 5.0, rng.integers(-9, 20, 400))
    rows = [
        (str(group_keys[i]), float(sort_values[i]), 2**60 + i, i % 7)
        for i in range(400)
    ]
    return create_small_dataframe(
        spark, rows, "key string, place double, id bigint, n int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_functions(tied, either_plan, keys):
    mark_expr = "if(n = 0, place, NULL)"
    actual_df = add_running_totals(
        tied, keys, ["place", "id"], {"n": "n"}, {"mark": mark_expr}
    )
    partition_clause = f"PARTITION BY {keys[0] if keys else 'id > 0'}"
    preceding_window = f"OVER ({partition_clause} ORDER BY place, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = tied.selectExpr(
        "*",
        f"coalesce(sum(n) {preceding_window}, 0) AS n_before",
        f"sum(n) OVER ({partition_clause}) AS n_total",
        f"last({mark_expr}, true) {preceding_window} AS mark_previous",
    )
    assert_same_rows(actual_df, expected_df)


def test_range_boundaries_split_skewed_key_and_sort_value(tied, sliced):
    boundaries = Cuts.even(tied, ["key", "place", "id"], 400)
    assert (
        max(row["count"] for row in tied.groupBy(boundaries.index()).count().collect())
        <= 40
    )


def test_slice_count_grows_with_row_count_up_to_maximum(spark):
    counts = [get_slice_count(spark, 10**power) for power in (3, 6, 9, 12, 15)]
    assert (
        counts[0] == 1 and counts[1] < counts[2] < counts[3] <= counts[4] <= MAX_SLICES
    )


def test_boundaries_at_positions_give_exact_partition_sizes(tied, either_plan):
    boundaries = Cuts.at(tied, ["place", "id"], 400, [0, 150, 150, 399, 400])
    assert dict(tied.groupBy(boundaries.index()).count().collect()) == {
        1: 150,
        3: 249,
        4: 1,
    }


def test_quartiles_are_interpolated(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, None), (2.0, None), (3.0, None), (10.0, None)],
        "`a b` double, empty double",
    )
    assert compute_quantiles(df, ["a b", "empty"], QUARTILES) == {
        "a b": [1.75, 2.5, 4.75],
        "empty": [None] * 3,
    }
    assert compute_quantiles(df.limit(0), ["a b"], QUARTILES) == {"a b": [None] * 3}


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    df = spark.range(30_000).selectExpr(
        "1e9 + rand(1) AS crowded",
        "if(id = 0, 1.001, 1 + rand(2) * 1e-11) AS nested",
        "randn(3) * exp(randn(4) * 60) AS wide",
        "if(id % 3 = 0, 0, if(id % 7 = 0, NULL, randn(5))) AS tied",
    )
    levels = [*DECILES, Fraction(999, 1000)]
    values = df.toArrow().to_pandas()
    for name, actual in compute_quantiles(df, df.columns, levels).items():
        assert actual == pytest.approx(
            np.nanquantile(values[name], list(map(float, levels))), rel=1e-10, abs=0
        )
        assert actual[5] == pytest.approx(values[name].median(), rel=4e-16, abs=0)


def test_quantiles_scan_input_once(spark):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(20_001)
        .selectExpr("1e9 + id AS crowded")
        .mapInArrow(count_rows_read, "crowded double")
    )
    assert compute_quantiles(df, ["crowded"], QUARTILES) == {
        "crowded": [1e9 + 5_000, 1e9 + 10_000, 1e9 + 15_000]
    }
    assert n_rows_read.value == 20_001


def test_exact_boundaries_and_fills_avoid_interpreted_search_over_all_rows(
    spark, sliced, monkeypatch
):
    df = spark.range(0, 300, numPartitions=2).selectExpr(
        "id", "id div 7 AS time_s", "nullif(id, 250) * 1D AS amount"
    )
    order_by = ["time_s", "id"]
    positions = [0, 140, 141, 299]
    assert [
        point["id"] for point in Cuts.at(df, order_by, 300, positions).points
    ] == positions
    monkeypatch.setattr(
        Cuts, "index", lambda self: pytest.fail("the search was interpreted")
    )
    filled_df, _ = fill_amounts(df, order_by)
    assert filled_df.where("amount IS NULL").first().filled_amount == 124.5
