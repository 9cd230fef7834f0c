"""Tests that feature store updates are idempotent, incremental and resumable after an interruption."""

from pathlib import Path

import pytest

from riskloom.operators.card_state import (
    STATE_SCHEMA,
    StoredCardState,
    upsert_state,
    summarise_cards,
)
from riskloom.operators.velocity_table import VALUE_COLUMNS, VelocityTable
from riskloom.plans.features import upsert_card_state
from riskloom.plans.features_sql import CARD_STATE_UPSERT, HISTORY_AND_NEW_WITH_FEATURES
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def tables(spark, rough_dir):
    return [
        read_table(spark, rough_dir, name)
        for name in ("card_transactions", "new_transactions")
    ]


def test_card_state_upsert_resumes_and_skips_applied_batches(tables, store, rough_dir):
    history_df, batches_df = tables
    upsert_card_state(history_df, batches_df.filter("batch_no <= 2"), store)
    Path(store.path("card_state/3/v00001")).mkdir(parents=True)
    upsert_card_state(history_df, batches_df, store)
    assert_same_rows(
        upsert_card_state(history_df, batches_df, store),
        run_sql(CARD_STATE_UPSERT, rough_dir),
    )
    with pytest.raises(ValueError, match="delivery 0"):
        upsert_card_state(
            history_df,
            batches_df.withColumn("batch_no", batches_df.batch_no * 0),
            store,
        )


def test_upsert_writes_only_changed_cards_between_snapshots(spark, store):
    schema = "row_id bigint, batch_no int, time_s double, card_id string, category string, amount double"
    batch_cards = [(0, "A"), (0, "B"), (0, "C"), (1, "A"), (2, "D"), (3, "B"), (4, "A")]
    df = create_small_dataframe(
        spark,
        [
            (i, batch_no, 1e5 * batch_no, card, "x", 2.0)
            for i, (batch_no, card) in enumerate(batch_cards)
        ],
        schema,
    )
    state = StoredCardState(store, "string", snapshot_every=3)
    for batch_no in range(5):
        batch_df = df.filter(df.batch_no == batch_no)
        state.upsert(batch_no, state.of_cards_in(batch_df, batch_no), batch_df)
    rows_by_batch = [
        store.read(f"card_state/{batch_no}").collect() for batch_no in range(5)
    ]
    written_cards = [
        "".join(sorted({row.card_id for row in rows})) for rows in rows_by_batch
    ]
    assert written_cards == ["ABC", "A", "D", "ABCD", "A"]
    assert dict(
        summarise_cards(state.read()).select("card_id", "n_rows").collect()
    ) == {"A": 3, "B": 2, "C": 1, "D": 1}


def test_card_state_retains_last_day_and_compacts_older_rows(spark):
    rows = [
        (i, float(time), 1, "a", 2.0)
        for i, time in enumerate([0, 1, 2, 13_600, 100_000])
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "row_id bigint, time_s double, card_id bigint, category string, amount double",
    )
    state_rows = upsert_state(
        create_small_dataframe(spark, [], STATE_SCHEMA), df
    ).collect()
    actual = sorted((row.time_s, row.n_rows, row.amount_sum) for row in state_rows)
    assert actual == [(2, 3, 6), (13_600, 1, 2), (100_000, 1, 2)]


def test_incremental_velocity_merge_matches_full_recompute(tables, store, rough_dir):
    history_df, batches_df = tables
    table = VelocityTable(store)
    table.load(history_df)
    table.merge(batches_df.filter("batch_no > 3"))
    Path(store.path("velocity/2/v00001")).mkdir(parents=True)
    table.merge(batches_df)
    assert table.merge(batches_df).isEmpty()
    columns = ", ".join(
        ["is_new::INT AS source", "row_id", "time_s", "card_id", *VALUE_COLUMNS]
    )
    recompute_sql = f"SELECT {columns} FROM {HISTORY_AND_NEW_WITH_FEATURES}"
    assert_same_rows(table.read(), run_sql(recompute_sql, rough_dir))
