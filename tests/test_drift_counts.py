"""Tests for the time-partitioned storage that lets per-column drift counts skip files in long histories."""

import numpy as np
import pyarrow.parquet as pq
from riskloom.runtime import materialize_columns
from tests.comparing import assert_same_rows


def test_partitioning_by_period_preserves_rows_and_writes_one_period_per_file(spark):
    df = spark.range(0, 30, numPartitions=2).selectExpr(
        "id", "if(id = 4, NULL, id * 7 % 30) AS time_s"
    )
    partitioned_df = materialize_columns(df, "time_s div 10")
    assert_same_rows(partitioned_df, df)
    for file in partitioned_df.inputFiles():
        assert (
            len(
                np.unique(
                    pq.read_table(file, partitioning=None)["time_s"].to_numpy() // 10
                )
            )
            == 1
        )
