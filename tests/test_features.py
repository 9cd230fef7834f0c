"""Tests for point-in-time features: hand-computed examples, and edge cases checked against brute force."""

import numpy as np
import pytest

from riskloom.operators.amount_fill import approximate_fills, fill_amounts
from riskloom.operators.features import add_features
from riskloom.operators.scoring_features import (
    add_features_from_history,
    compact_history,
)
from riskloom.plans.features import approx_causal_amount_fill
from riskloom.runtime import materialize, create_small_dataframe, union_all
from riskloom.schema import TIME_ORDER
from riskloom.sources.tables import read_table
from tests.building import group_rows
from tests.comparing import assert_same_rows

INPUT_SCHEMA = (
    "row_id bigint, time_s double, card_id bigint, category string, amount double"
)


def make_transactions_df(spark, *rows):
    """Build a DataFrame from (time, card, category, amount) tuples, assigning row IDs in input order."""
    return create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], INPUT_SCHEMA
    )


def make_amounts_df(spark, amounts):
    return make_transactions_df(
        spark,
        *((i // 50, 1, "x", None if np.isnan(x) else x) for i, x in enumerate(amounts)),
    )


def collect_sorted_columns(df) -> dict[str, list]:
    return df.toArrow().sort_by("row_id").to_pydict()


def test_windows_include_lower_bound_and_preceding_ties(spark):
    single_card_rows = [
        (0, 1, "a", 10),
        (0, 1, "a", 20),
        (3600, 1, "A", 30),
        (3601, 1, None, 40),
    ]
    rows = [*single_card_rows, (3601, 2, "a", 0), (9, None, "a", 7)]
    actual = collect_sorted_columns(
        add_features(make_transactions_df(spark, *rows, (None, 1, "a", 1)))
    )
    assert actual["prior_cnt_1h"] == [0, 1, 2, 1, 0, 0]
    assert actual["prior_sum_1h"] == [0, 10, 30, 30, 0, 0]
    assert actual["prior_cnt_24h"] == [0, 1, 2, 3, 0, 0]
    assert actual["secs_since_prev"] == [2592000, 0, 3600, 1, 2592000, 0]
    assert actual["hist_mean_amount"] == [10, 10, 15, 20, 0, 1]
    assert actual["amount_vs_hist_mean"] == [1, 2, 2, 2, 0, 7]
    assert actual["is_new_category"] == [1, 0, 1, 0, 1, 0]


def test_window_sums_keep_precision_over_long_history(spark, either_plan):
    history_rows = [(i, 1, "a", 987654.31) for i in range(100)]
    actual = collect_sorted_columns(
        add_features(
            make_transactions_df(
                spark, *history_rows, (10**6, 1, "a", 0.07), (10**6, 1, "a", 1)
            )
        )
    )
    assert actual["prior_sum_24h"][-2:] == [0, 0.07]


def test_history_precedes_new_rows_with_same_time_and_id(spark):
    history_df = make_transactions_df(
        spark, (5, 2, "a", 100), (5, 1, "a", 10), (6, 1, "a", 1000)
    )
    actual = collect_sorted_columns(
        add_features_from_history(
            history_df, make_transactions_df(spark, (5, 1, "a", None))
        )
    )
    assert (
        actual["prior_cnt_1h"],
        actual["amount"],
        actual["amount_vs_hist_mean"],
    ) == ([1], [None], [5.5])


@pytest.mark.parametrize("dropped", [[], ["card_id"]], ids=["cards", "no cards"])
def test_features_from_compacted_history_match_full_history(spark, rough_dir, dropped):
    df = read_table(spark, rough_dir, "card_transactions").drop(*dropped)
    cutoff, start = 2_000_000, 2_000_000 + 86_400
    expected_df = add_features(df).filter(f"time_s >= {start}")
    with group_rows(spark, 150):
        history_df = union_all(
            [
                materialize(compact_history(df, cutoff)),
                df.filter(f"{cutoff} <= time_s AND time_s < {start}"),
            ]
        )
        assert_same_rows(
            add_features_from_history(history_df, df.filter(f"time_s >= {start}")),
            expected_df,
        )


def test_history_with_only_null_amounts_is_not_compacted(spark):
    history_df = compact_history(
        make_transactions_df(spark, (0, 1, "a", None), (1, 1, "a", None)), until=10
    )
    actual = collect_sorted_columns(
        add_features_from_history(
            history_df,
            make_transactions_df(spark, (10**6, 2, "a", 8), (10**6, 1, "a", 4)),
        )
    )
    assert actual["hist_mean_amount"] == [8, 8]


def test_add_features_rejects_missing_amount_column(spark):
    with pytest.raises(ValueError, match="amount"):
        add_features(make_transactions_df(spark).drop("amount"))


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([np.nan, 10, 20, np.nan, 50], [10, 10, 20, 15, 50]),
        ([np.nan, np.nan], [0, 0]),
        ([], []),
    ],
)
def test_null_amounts_are_imputed_with_median_of_prior_amounts(
    spark, amounts, expected
):
    filled_df, n_rows = fill_amounts(make_amounts_df(spark, amounts), TIME_ORDER)
    assert (collect_sorted_columns(filled_df)["filled_amount"], n_rows) == (
        expected,
        len(amounts),
    )


def make_edge_case_amounts(shape: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    indices = np.arange(n)
    amounts = {
        "rising": indices + rng.random(n),
        "two_levels": np.where(indices // 37 % 2, 1.0, 1000.0) + rng.integers(0, 2, n),
        "late_start": np.where(indices < n / 3, np.nan, rng.lognormal(3, 1, n)),
    }[shape]
    return np.where(rng.random(n) < 1 / 3, np.nan, amounts)


@pytest.mark.parametrize("shape", ["rising", "two_levels", "late_start"])
def test_range_partitioned_running_median_is_exact(spark, sliced, shape):
    amounts = make_edge_case_amounts(shape, 500)
    first_valid = np.flatnonzero(~np.isnan(amounts))[0]
    expected = [
        np.nanmedian(amounts[: max(i, first_valid + 1)]) if np.isnan(x) else x
        for i, x in enumerate(amounts)
    ]
    assert (
        collect_sorted_columns(
            fill_amounts(make_amounts_df(spark, amounts), TIME_ORDER)[0]
        )["filled_amount"]
        == expected
    )


@pytest.mark.parametrize("shape", ["rising", "two_levels", "late_start"])
def test_approximate_fill_rank_error_is_within_two_percent(spark, shape):
    amounts = make_edge_case_amounts(shape, 3000)
    fills = approximate_fills(make_amounts_df(spark, amounts), TIME_ORDER).collect()
    assert (
        sorted(row.row_id for row in fills)
        == np.flatnonzero(np.isnan(amounts)).tolist()
    )
    for row in fills:
        prior = amounts[: row.row_id][~np.isnan(amounts[: row.row_id])]
        assert row.n_earlier == len(prior)
        assert max(
            (prior < row.filled_amount).sum(), (prior > row.filled_amount).sum()
        ) <= 0.52 * len(prior)
        assert len(prior) or row.filled_amount == amounts[~np.isnan(amounts)][0]


def test_approximate_fill_query_stays_within_rank_error_bound(spark, medium_dir):
    table = (
        read_table(spark, medium_dir, "card_transactions")
        .dropna(subset="time_s")
        .orderBy(*TIME_ORDER)
        .toArrow()
    )
    amounts = table["amount"].to_numpy()
    ids = table["row_id"].to_numpy()
    fills = dict(
        approx_causal_amount_fill(spark, medium_dir)
        .select("row_id", "filled_amount")
        .collect()
    )
    assert fills.keys() == set(ids[np.isnan(amounts)])
    for index in np.flatnonzero(np.isnan(amounts)):
        prior = amounts[:index][~np.isnan(amounts[:index])]
        fill_value = fills[ids[index]]
        assert max(
            (prior < fill_value).sum(), (prior > fill_value).sum()
        ) <= 0.52 * len(prior)
