"""Tests for dataset splits, cross-validation folds, preprocessing and the persisted training table."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.operators import splits
from riskloom.operators.categories import LookupTableCodes
from riskloom.operators.preprocessing import Preprocessor, fit_scalings
from riskloom.plans.preparation import (
    prepare_training_table,
    stratified_folds,
    stratified_split,
    temporal_split,
)
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import read_table
from tests.building import group_rows
from tests.comparing import assert_same_rows


def make_labelled_df(spark, n_legit: int, n_frauds: int):
    return spark.range(n_legit + n_frauds).selectExpr(
        "id * 3 AS row_id", f"int(id < {n_frauds}) AS label"
    )


@pytest.mark.parametrize(("n_legit", "n_frauds"), [(17, 3), (963, 38), (5, 0), (0, 1)])
def test_stratified_split_has_exact_sizes_and_class_ratios(spark, n_legit, n_frauds):
    split_df = splits.split_stratified(make_labelled_df(spark, n_legit, n_frauds))
    counts = Counter((row.split, row.label) for row in split_df.collect())
    n_rows = n_legit + n_frauds
    assert counts.total() == n_rows
    for split, divisor in (("test", 4), ("validation", 5)):
        size = -(-n_rows // divisor)
        assert counts[split, 0] + counts[split, 1] == size
        assert abs(counts[split, 1] - size * n_frauds / max(n_rows, 1)) < 1
        n_rows = n_rows - size
        n_frauds = n_frauds - counts[split, 1]


def test_stratified_split_is_uniform_and_independent_of_partitioning(spark, small_dir):
    split_df = stratified_split(spark, small_dir)
    with group_rows(spark, 100):
        assert_same_rows(
            splits.split_stratified(split_df.drop("split").repartition(5)), split_df
        )
    legit_splits = [row.split for row in sorted(split_df.filter("label = 0").collect())]
    half = len(legit_splits) // 2
    for split in splits.SPLITS:
        assert (
            abs(legit_splits[:half].count(split) - legit_splits.count(split) / 2)
            <= 2 * half**0.5
        )


def test_folds_are_balanced_per_class_and_overall(spark, rough_dir):
    for folds_df in (
        stratified_folds(spark, rough_dir),
        splits.assign_stratified_folds(make_labelled_df(spark, 13, 9)),
    ):
        counts = Counter((row.label, row.fold) for row in folds_df.collect())
        sizes = np.array(
            [[counts[label, fold] for fold in range(1, 6)] for label in (0, 1)]
        )
        assert (
            sizes.sum() == counts.total()
            and np.ptp(sizes, axis=1).max() <= 1
            and np.ptp(sizes.sum(axis=0)) <= 1
        )


def test_expanding_folds_are_empty_with_too_few_rows(spark):
    df = make_labelled_df(spark, 3, 1).selectExpr("*", "1D AS time_s")
    assert splits.summarise_expanding_folds(splits.assign_expanding_folds(df)).isEmpty()


def test_scaling_is_fitted_on_imputed_values(spark):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 50, (21, 22)).astype(float)
    values[np.arange(21)[:, None] < np.arange(22)] = np.nan
    names = [f"gaps_{n}" for n in range(22)]
    rows = [[None if np.isnan(value) else value for value in row] for row in values]
    scalings = fit_scalings(
        create_small_dataframe(
            spark, rows, ", ".join(f"{name} double" for name in names)
        ),
        names,
    )
    for n_missing, (column, scaling) in enumerate(zip(values.T, scalings, strict=True)):
        fill_value = np.median(column[n_missing:]) if n_missing < 21 else 0
        q1, median, q3 = np.quantile(
            np.nan_to_num(column, nan=fill_value), [0.25, 0.5, 0.75]
        )
        assert (scaling.n_missing, scaling.fill_value, scaling.center) == (
            n_missing,
            fill_value,
            median,
        )
        assert scaling.spread == (q3 - q1 or 1)


@pytest.mark.parametrize("n_levels", [3, 301])
def test_loaded_preprocessor_applies_training_statistics(
    spark, store, sliced, n_levels
):
    train_df = spark.range(n_levels).selectExpr(
        "double(id) AS size", "format_string('%03d', id) AS shop"
    )
    fitted = Preprocessor.fit(train_df, ["size"], ["shop"])
    assert isinstance(fitted.codes, LookupTableCodes) == (n_levels > 3)
    fitted.save(store)
    rows = [(0, n_levels - 1.0, "002"), (1, None, "new"), (2, 0.0, None)]
    inference_df = create_small_dataframe(
        spark, rows, "id int, size double, shop string"
    )
    loaded = Preprocessor.load(store)
    assert [
        row.features for row in sorted(loaded.vectorize(inference_df).collect())
    ] == [[1, 2], [0, -1], [-1, -1]]
    assert loaded.vectorize(inference_df.select("id")).first().features == [0, -1]


def test_training_table_is_written_with_feature_list_and_quarantine(
    spark, rough_dir, store
):
    training_df = prepare_training_table(spark, rough_dir, store.root)
    partition_dirs = {
        path.name for path in Path(store.location("training_table")).glob("split=*")
    }
    assert partition_dirs == {f"split={split}" for split in splits.SPLITS}
    features = store.read_record("feature_list")["features"]
    assert (
        len(features) == 31
        and features[-2:] == ["category", "channel"]
        and set(features) < set(training_df.columns)
    )
    invalid_df = read_table(spark, rough_dir, "card_transactions").filter(
        "label IS NULL OR time_s IS NULL"
    )
    assert_same_rows(store.read("quarantine").drop("reason"), invalid_df)


def test_temporal_splits_are_written_in_time_order(
    spark, rough_dir, store, either_plan
):
    n_rows = temporal_split(spark, rough_dir, store.root).count()
    splits_dir = Path(store.location("splits"))
    files = [
        path
        for split in splits.SPLITS
        for path in sorted(splits_dir.glob(f"split={split}/*.parquet"))
    ]
    seq_nos = [
        seq_no for path in files for seq_no in pq.read_table(path)["seq_no"].to_pylist()
    ]
    assert seq_nos == list(range(1, n_rows + 1))
