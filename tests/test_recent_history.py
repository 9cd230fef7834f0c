"""Tests for reading the recent transaction history needed to score a delivery."""

from riskloom.streaming.scoring import shortened_history
from tests.building import group_rows
from tests.comparing import assert_same_rows


def test_read_once_returns_same_rows_without_rescanning_history(spark, store):
    columns = (
        "id AS row_id",
        "id * 7 % 60 * 1e4 AS time_s",
        "id % 5 AS card_id",
        "double(id) AS amount",
    )
    history_df = store.write(
        "cards",
        spark.range(0, 60, numPartitions=2).selectExpr(
            *columns, "int(id % 2) AS batch_no"
        ),
    )
    with group_rows(spark, 50):
        materialized_df = shortened_history(
            history_df, 443_200.0, store, read_once=True
        )
        assert_same_rows(
            materialized_df, shortened_history(history_df, 443_200.0, store)
        )
    assert not set(materialized_df.inputFiles()) & set(history_df.inputFiles())
