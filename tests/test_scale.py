"""Tests for behaviour at cluster scale: skew handling, scan pruning and fault recovery."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models.blocks import EvolvingBlocks, to_matrix_blocks
from riskloom.models.logistic import LinearModel
from riskloom.operators import amount_fill, ordering
from riskloom.operators.features import add_features
from riskloom.operators.score_curve import aggregate_scores
from riskloom.operators.skew import join_lookup
from riskloom.plans import evaluation, features, preparation, profiling
from riskloom.sources.tables import read_table, scan_table
from riskloom.streaming.scoring import shortened_history
from tests.building import group_rows, make_points_df
from tests.comparing import assert_same_rows


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable AQE and automatic broadcast joins, which would hide skew on small test data."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    with group_rows(spark, 300):
        yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def skewed(spark):
    """Return transactions where a third share one card and timestamp, and another third have a null card ID."""
    return spark.range(0, 3000, numPartitions=10).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 5D, id) AS time_s",
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 9 END AS card_id",
        "double(id % 50) AS amount",
    )


def max_partition_size(df) -> int:
    return np.bincount(
        df.withColumn("part", F.spark_partition_id()).toArrow()["part"]
    ).max()


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("dropped", [[], ["card_id"]], ids=["cards", "no cards"])
def test_hot_key_history_is_split_across_partitions(skewed, as_on_a_cluster, dropped):
    assert max_partition_size(add_features(skewed.drop(*dropped))) < 500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_distributes_hot_and_null_keys(spark, skewed, as_on_a_cluster, how):
    lookup_df = spark.range(-1, 200).selectExpr("id AS card_id", "id * 2 AS entry")
    joined_df = join_lookup(skewed, lookup_df, "card_id", how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "card_id", how))
    assert max_partition_size(joined_df) < 500


@pytest.mark.parametrize(
    "query",
    [
        features.global_features,
        preparation.stratified_split,
        evaluation.gain_lift_curve,
        evaluation.roc_curve,
    ],
    ids=lambda query: query.__name__,
)
def test_ordered_queries_avoid_single_partition_and_cross_joins(
    spark, small_dir, capsys, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_query_plan(query(spark, small_dir), capsys),
    )


def test_unskewed_card_features_shuffle_once_and_read_five_columns(
    spark, small_dir, capsys
):
    plan = get_query_plan(features.card_features(spark, small_dir), capsys)
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert (
        "ReadSchema: struct<row_id:bigint,time_s:double,card_id:bigint,category:string,amount:double>"
        in plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(profiling.fraud_rate_by_hour(spark, small_dir), capsys)
    assert (
        "In(label, [0,1])" in plan
        and "ReadSchema: struct<time_s:double,label:int>" in plan
    )


def test_evicted_blocks_are_recomputed_with_all_updates(spark):
    with EvolvingBlocks(
        to_matrix_blocks(make_points_df(spark, np.zeros((10, 1)))), refresh_every=2
    ) as blocks:
        for step in range(1, 6):
            blocks.change(lambda block: block + 1)
            assert blocks.total(np.sum) == 10 * step
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                    cached_rdd.id(), True
                )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_features_match_when_fill_values_exceed_broadcast_limit(
    spark, rough_dir, monkeypatch
):
    transactions_df = read_table(spark, rough_dir, "card_transactions")
    expected_df = add_features(transactions_df)
    monkeypatch.setattr(amount_fill, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(add_features(transactions_df), expected_df)


def test_features_match_with_two_level_range_partitioning(
    spark, rough_dir, monkeypatch
):
    transactions_df = read_table(spark, rough_dir, "card_transactions").select(
        "row_id", "time_s", "card_id", "amount"
    )
    expected = add_features(transactions_df).toArrow()
    monkeypatch.setattr(ordering, "MAX_SLICES", 3)
    with group_rows(spark, 100):
        assert_same_rows(add_features(transactions_df), expected)


def test_second_level_range_partitions_have_bounded_size(
    spark, skewed, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_SLICES", 2)
    sort_keys = ["time_s", "row_id"]
    sliced_df = skewed.withColumn(
        "slice", ordering.Cuts.even(skewed, sort_keys, 3000).index()
    )
    partitioned_df = ordering.range_partition_groups(
        sliced_df, "slice", sort_keys, "part", ordering.get_parts_per_slice(spark, 3000)
    )
    assert (
        partitioned_df.groupBy("slice", "part").count().agg(F.max("count")).first()[0]
        <= 300
    )


def test_streaming_history_pushes_down_time_filter(spark, small_dir, store, capsys):
    with group_rows(spark, 1000):
        recent_df = shortened_history(
            scan_table(spark, small_dir, "card_transactions"), 643_200.0, store
        )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(time_s,600000",
        get_query_plan(recent_df, capsys),
    )


def test_linear_score_aggregation_stays_within_jit_method_size_limit(
    spark, small_dir, request, capsys
):
    preprocessor, vectors_df = preparation.vectorize_table(
        preparation.build_card_training_table(spark, small_dir)
    )
    model = LinearModel(np.linspace(0.1, 0.9, len(preprocessor.feature_names)), 0.5)
    request.getfixturevalue("as_on_a_cluster")
    aggregate_scores(
        model.score(vectors_df.filter("split != 'train'")), ["split"]
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_row_number_range_lookup_uses_codegen(skewed, as_on_a_cluster, capsys):
    numbered_df = ordering.add_row_number(skewed, ["time_s", "row_id"], "place")
    numbered_df.explain("codegen")
    code = capsys.readouterr().out
    assert (
        "lambdafunction" not in code
        and max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
    )
    assert [
        row.place
        for row in sorted(numbered_df.select("time_s", "row_id", "place").collect())
    ] == list(range(1, 3001))
