"""Train/validation/test splits and cross-validation folds with exact row counts.

To avoid a shuffle, the boundary rows between splits are looked up first, and each row is then assigned
by comparing its sort key with those boundaries. Random splits use the same approach ordered by
a hash of ``row_id``, so the result is independent of partitioning and physical row order.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import random_bits
from riskloom.functions.sql import with_sql_columns, summarise
from riskloom.operators.ordering import Cuts, add_row_number
from riskloom.schema import TIME_ORDER
from riskloom.settings import SEED, RunSettings

SPLITS = ("train", "validation", "test")
# Minimum fraud counts in the training and validation sets for a fold to be usable.
MIN_FOLD_TRAIN_FRAUDS = 5
MIN_FOLD_VALID_FRAUDS = 2
STRATIFIED_FOLDS = 5
MAX_FRAUD_WEIGHT = 50.0


def count_classes(frame: DataFrame) -> dict[int, int]:
    """Return the row count per label: legitimate (0) and fraud (1)."""
    return dict(
        enumerate(
            frame.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )
    )


def compute_temporal_split_sizes(
    n_rows: int, test_size: float, val_size: float
) -> list[int]:
    """Return the train, validation and test row counts, rounding both holdout sizes down."""
    n_test = math.floor(n_rows * _to_exact_fraction(test_size))
    n_valid = math.floor((n_rows - n_test) * _to_exact_fraction(val_size))
    return [n_rows - n_test - n_valid, n_valid, n_test]


def split_by_time(
    frame: DataFrame,
    test_size: float = RunSettings.test_size,
    val_size: float = RunSettings.val_size,
) -> Column:
    """Return a temporal split column for ``frame`` or a DataFrame derived from it; the latest rows are ``test``."""
    sizes = compute_temporal_split_sizes(frame.count(), test_size, val_size)
    return _build_split_column(frame, TIME_ORDER, list(zip(SPLITS, sizes, strict=True)))


def number_and_split_by_time(
    frame: DataFrame,
    test_size: float = RunSettings.test_size,
    val_size: float = RunSettings.val_size,
) -> DataFrame:
    """Add ``seq_no``, a 1-based row number in time order, and the temporal ``split`` column."""
    n_rows = frame.count()
    n_train, n_valid, _ = compute_temporal_split_sizes(n_rows, test_size, val_size)
    split_expr = f"if(seq_no <= {n_train}, 'train', if(seq_no <= {n_train + n_valid}, 'validation', 'test'))"
    return with_sql_columns(
        add_row_number(frame, TIME_ORDER, "seq_no", n_rows), split=split_expr
    )


def split_stratified(
    frame: DataFrame,
    test_size: float = RunSettings.test_size,
    val_size: float = RunSettings.val_size,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``split`` column to labelled rows, stratified by label. Holdout sizes are rounded up."""
    remaining_counts = count_classes(frame)
    split_counts = {}
    for split, fraction in (("test", test_size), ("validation", val_size)):
        split_counts[split] = _allocate_stratified_counts(
            remaining_counts, _to_exact_fraction(fraction)
        )
        remaining_counts = {
            label: count - split_counts[split][label]
            for label, count in remaining_counts.items()
        }
    split_counts["train"] = remaining_counts
    quotas = {
        label: [(split, split_counts[split][label]) for split in SPLITS]
        for label in remaining_counts
    }
    return assign_by_quota(frame, "split", quotas, seed)


def assign_stratified_folds(
    frame: DataFrame, n_folds: int = STRATIFIED_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random 1-based ``fold`` to labelled rows. Fold sizes differ by at most 1, per class and overall."""
    quotas, offset = {}, 0
    for label, count in count_classes(frame).items():
        base_size, remainder = divmod(count, n_folds)
        quotas[label] = [
            (fold + 1, base_size + ((fold - offset) % n_folds < remainder))
            for fold in range(n_folds)
        ]
        offset += remainder
    return assign_by_quota(frame, "fold", quotas, seed)


def assign_by_quota(
    frame: DataFrame,
    output_col: str,
    quotas: Mapping[int, Sequence[tuple[object, int]]],
    seed: int,
) -> DataFrame:
    """Randomly assign values to ``output_col``, exactly matching each label's (value, row count) quotas."""
    hashed_df = with_sql_columns(frame, _draw=random_bits(seed, output_col, "row_id"))
    splits = [quota for label in sorted(quotas) for quota in quotas[label]]
    return hashed_df.withColumn(
        output_col, _build_split_column(hashed_df, ["label", "_draw", "row_id"], splits)
    ).drop("_draw")


def assign_expanding_folds(
    frame: DataFrame, n_folds: int = RunSettings.cv_folds, test_size: float = 0.0
) -> DataFrame:
    """Drop the latest ``test_size`` fraction of rows and add ``fold`` for expanding-window cross-validation.

    An initial block 0 is followed by equal-sized blocks 1 to ``n_folds``.
    Fold k is validated on block k and trained on all earlier blocks.
    """
    n_rows = frame.count()
    n_cv_rows, _, n_test = compute_temporal_split_sizes(n_rows, test_size, 0.0)
    block_size = n_cv_rows // (n_folds + 1)
    blocks = [
        (0, n_cv_rows - n_folds * block_size),
        *((fold + 1, block_size) for fold in range(n_folds)),
        (-1, n_test),
    ]
    return frame.withColumn(
        "fold", _build_split_column(frame, TIME_ORDER, blocks)
    ).filter("fold >= 0")


def summarise_expanding_folds(
    folds_df: DataFrame, n_folds: int = RunSettings.cv_folds
) -> DataFrame:
    """Return row counts, fraud counts and the validation time range per fold from ``assign_expanding_folds``."""
    count_exprs = {"n": "count(*)", "frauds": "count_if(label = 1)"}
    block_stats = summarise(
        folds_df, ["fold"], **count_exprs, start="min(time_s)", end="max(time_s)"
    )
    fold_blocks = with_sql_columns(
        block_stats.withColumnRenamed("fold", "block"),
        fold=f"explode(sequence(greatest(block, 1), {n_folds}))",
    )
    fold_stats = summarise(
        fold_blocks,
        ["fold"],
        n_train="sum(n) FILTER (WHERE block < fold)",
        n_valid="sum(n) FILTER (WHERE block = fold)",
        frauds_train="sum(frauds) FILTER (WHERE block < fold)",
        frauds_valid="sum(frauds) FILTER (WHERE block = fold)",
        valid_from_s="min(start) FILTER (WHERE block = fold)",
        valid_to_s="max(end) FILTER (WHERE block = fold)",
    )
    usable_expr = f"frauds_train >= {MIN_FOLD_TRAIN_FRAUDS} AND frauds_valid >= {MIN_FOLD_VALID_FRAUDS}"
    return with_sql_columns(fold_stats.filter("n_valid > 0"), usable=usable_expr)


def summarise_splits(frame: DataFrame) -> DataFrame:
    """Return the row count and fraud rate per split, with class weights for the ``train`` split."""
    weight_exprs = {
        "weight_legit": "try_divide(n_rows, 2 * (n_rows - n_frauds))",
        "weight_fraud": "try_divide(n_rows, 2 * n_frauds)",
        "pos_weight": "(n_rows - n_frauds) / greatest(1, n_frauds)",
    }
    weight_exprs["pos_weight_capped"] = (
        f"least({weight_exprs['pos_weight']}, {MAX_FRAUD_WEIGHT}D)"
    )
    return with_sql_columns(
        summarise(frame, ["split"], n_rows="count(*)", n_frauds="count_if(label = 1)"),
        fraud_pct="100 * n_frauds / n_rows",
        **{
            name: f"if(split = 'train', {sql}, NULL)"
            for name, sql in weight_exprs.items()
        },
    )


def _build_split_column(
    frame: DataFrame, order_by: Sequence[str], splits: Sequence[tuple[object, int]]
) -> Column:
    """Return a column that assigns rows, ordered by ``order_by``, to consecutive (name, size) splits."""
    names, sizes = zip(*splits, strict=True)
    boundaries = Cuts.at(frame, order_by, sum(sizes), list(accumulate(sizes[:-1])))
    return F.get(F.lit(list(names)), boundaries.index())


def _allocate_stratified_counts(
    class_counts: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    total = sum(class_counts.values())
    n_sampled = math.ceil(total * fraction)
    n_frauds = round(Fraction(n_sampled * class_counts[1], max(total, 1)))
    return {0: n_sampled - n_frauds, 1: n_frauds}


def _to_exact_fraction(value: float) -> Fraction:
    """Convert a float via its decimal string to avoid floating-point error, so 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))
