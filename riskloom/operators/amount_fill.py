"""Impute missing amounts with the median of all prior amounts to avoid look-ahead leakage.

Medians cannot be merged across slices, but adding ``s`` values shifts the median by at most ``s / 2``
ranks. A time slice therefore needs only its own rows, a band of about ``s`` prior amounts around the
prior median, and the counts of prior amounts below and above that band. The exact running median then
takes one shuffle with bounded group sizes. The same approach applies recursively to a slice and its band,
so slices of very large tables are subdivided once more.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.selection import prefix_medians
from riskloom.functions.sql import (
    array,
    with_sql_columns,
    quote_columns,
    double_literal,
    summarise,
)
from riskloom.operators.ordering import (
    SLICE_COLUMN,
    Cuts,
    get_parts_per_slice,
    add_running_totals,
    range_partition_groups,
)
from riskloom.runtime import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    materialize,
    materialize_summary,
    create_small_dataframe,
    union_all,
)

# Approximate imputation uses epochs that each extend the history by 2% and are summarised by 200 quantiles.
# Ignoring the current epoch causes a rank error of up to 1%, and the sketches add about 0.3%.
EPOCH_GROWTH = 1.02
EPOCH_POINTS = 200


def fill_amounts(
    df: DataFrame, order: Sequence[str], weight: str = "1L"
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``filled_amount`` added, and its row count, which is computed as a by-product.

    Leading nulls are backfilled with the first non-null amount (the only look-ahead), or 0 if there is none. Each
    non-null amount counts ``weight`` times. ``df`` is read several times, so it should be a scan or materialized.
    """
    n_rows, n_non_null = df.selectExpr("count(*)", "count(amount)").first()
    if n_non_null in (0, n_rows):
        return with_sql_columns(df, filled_amount="coalesce(amount, 0D)"), n_rows

    boundaries = Cuts.even(df, order, n_rows)
    rows = boundaries.with_index(
        df.select(*order, "amount", F.expr(weight).alias("weight")), SLICE_COLUMN
    )
    if boundaries.points:
        bins = Cuts.even(df.filter("amount IS NOT NULL"), ["amount"], n_non_null)
        amount_counts = materialize(bins.with_index(_count_amounts(rows, []), "bin"))
        rows = union_all(
            [
                rows,
                _summarise_prior_amounts(
                    amount_counts, [], last_slice=len(boundaries.points)
                ),
            ]
        )
    n_parts = get_parts_per_slice(df.sparkSession, n_rows)
    rows = (
        _subdivide_slices(materialize(rows), order, n_parts)
        if n_parts > 1
        else boundaries.distribute(rows)
    )
    fill_values = materialize(
        _compute_medians_at_nulls(rows, SLICE_COLUMN, order).drop(SLICE_COLUMN)
    )
    # The fallback is only needed for slices that end before the first non-null amount.
    fallback = _get_first_amount(df, order) if boundaries.points else 0.0
    if (n_rows - n_non_null) * 8 * (len(order) + 2) <= MAX_BROADCAST_BYTES:
        return _apply_fills(df, F.broadcast(fill_values), order, fallback), n_rows
    # There are too many fill values to broadcast, so shuffle only the rows with a null amount.
    imputed = _apply_fills(df.filter("amount IS NULL"), fill_values, order, fallback)
    return (
        with_sql_columns(
            df.filter("amount IS NOT NULL"), filled_amount="amount"
        ).unionByName(imputed),
        n_rows,
    )


def fill_amounts_within(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``filled_amount`` using only each group's own amounts. Groups must be small, such as single requests."""
    groups_with_nulls = df.join(
        df.filter("amount IS NULL").select(group), group, "left_semi"
    )
    fill_values = _compute_medians_at_nulls(
        groups_with_nulls.selectExpr(group, *order, "amount", "1L AS weight"),
        group,
        order,
    )
    return _apply_fills(df, fill_values, [group, *order], 0.0)


def approximate_fills(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return null-amount rows with the count of prior amounts (``n_earlier``) and their median, within 2% rank error.

    Each epoch is reduced to a quantile sketch. Epochs grow geometrically, so even 2**63 amounts need
    only about 2,200 epochs.
    """
    with_counts = add_running_totals(
        df.select(*order, "amount"), [], order, {"known": "int(amount IS NOT NULL)"}
    )
    epoch_expr = f"int(ln(known_before + 1) / ln({double_literal(EPOCH_GROWTH)}))"
    rows = materialize(
        with_counts.selectExpr(
            *order, "amount", "known_before AS n_earlier", f"{epoch_expr} AS epoch"
        )
    )
    quantile_levels = array(
        double_literal((i + 0.5) / EPOCH_POINTS) for i in range(EPOCH_POINTS)
    )
    epochs = summarise(
        rows,
        ["epoch"],
        n="count(amount)",
        points=f"percentile_approx(amount, {quantile_levels}, 5000)",
    )
    estimates = create_small_dataframe(
        df.sparkSession,
        _compute_prior_medians(sorted(epochs.collect())),
        "epoch int, median double",
    )
    null_rows = rows.filter("amount IS NULL").join(
        F.broadcast(estimates), "epoch", "left"
    )
    first_amount = double_literal(_get_first_amount(df, order))
    return null_rows.selectExpr(
        *order, "n_earlier", f"coalesce(median, {first_amount}) AS filled_amount"
    )


def _compute_prior_medians(epochs: list) -> list[tuple[int, float]]:
    """For each epoch after the first, estimate the median from the sketches of all prior epochs."""
    completed = epochs[:-1]
    if not completed:
        return []
    values = np.concatenate([epoch.points for epoch in completed])
    weights = np.repeat([epoch.n for epoch in completed], EPOCH_POINTS)
    medians = prefix_medians(values, weights, np.arange(1, len(epochs)) * EPOCH_POINTS)
    return [
        (next_epoch.epoch, median)
        for next_epoch, median in zip(epochs[1:], medians.tolist(), strict=True)
    ]


def _get_first_amount(df: DataFrame, order: Sequence[str]) -> float:
    first = df.filter("amount IS NOT NULL").orderBy(*order).select("amount").first()
    return first.amount if first else 0.0


def _apply_fills(
    df: DataFrame, fill_values: DataFrame, key: Sequence[str], fallback: float
) -> DataFrame:
    fill_expr = f"coalesce(amount, filled_amount, {double_literal(fallback)})"
    return with_sql_columns(
        df.join(fill_values, list(key), "left"), filled_amount=fill_expr
    )


def _compute_medians_at_nulls(
    rows: DataFrame, group: str, order: Sequence[str]
) -> DataFrame:
    """Compute the running median at each row with a null amount. Null sort keys are ordered first."""
    key = [group, *order]

    def compute_group_medians(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in order], null_placement="at_start"
        )
        has_amount = table["amount"].is_valid().to_numpy()
        non_null_rows = table.filter(has_amount)
        null_rows = table.select(key).filter(~has_amount)
        if not len(non_null_rows) or not len(null_rows):
            return null_rows.append_column(
                "filled_amount", pa.nulls(len(null_rows), pa.float64())
            )
        prefix_lengths = np.maximum(np.cumsum(has_amount)[~has_amount], 1)
        medians = prefix_medians(
            non_null_rows["amount"].to_numpy(),
            non_null_rows["weight"].to_numpy(),
            prefix_lengths,
        )
        return null_rows.append_column("filled_amount", pa.array(medians))

    schema = rows.selectExpr(*key, "amount AS filled_amount").schema.toNullable()
    return rows.groupBy(group).applyInArrow(compute_group_medians, schema)


def _subdivide_slices(rows: DataFrame, order: Sequence[str], n_parts: int) -> DataFrame:
    """Subdivide slices that already include their prior amounts, treating those as a leading sub-slice."""
    rows = rows.withColumnRenamed(SLICE_COLUMN, "_outer")
    is_prior = F.isnull(order[0])
    slice_rows = range_partition_groups(
        rows.filter(~is_prior), "_outer", order, SLICE_COLUMN, n_parts
    )
    amount_counts = materialize(
        _count_amounts(
            union_all(
                [slice_rows, rows.filter(is_prior).withColumn(SLICE_COLUMN, F.lit(-1))]
            ),
            ["_outer"],
        )
    )
    (last_part,) = slice_rows.selectExpr(f"max({SLICE_COLUMN})").first()
    prior_amounts = _summarise_prior_amounts(
        range_partition_groups(amount_counts, "_outer", ["amount"], "bin", n_parts),
        ["_outer"],
        last_part,
    )
    return with_sql_columns(
        union_all([slice_rows, prior_amounts]),
        **{SLICE_COLUMN: f"shiftleft(bigint(_outer), 32) + {SLICE_COLUMN}"},
    ).drop("_outer")


def _count_amounts(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    return summarise(
        rows.filter("amount IS NOT NULL"),
        [*scope, SLICE_COLUMN, "amount"],
        weight="sum(weight)",
    )


def _summarise_prior_amounts(
    amount_counts: DataFrame, scope: Sequence[str], last_slice: int
) -> DataFrame:
    """For each slice, summarise all prior slices in its ``scope`` as weighted amounts.

    Amounts in the slice's median band stay exact; those below and above collapse to negative and positive infinity.
    """
    bands = materialize_summary(_compute_median_bands(amount_counts, scope, last_slice))
    (n_band_bins,) = bands.selectExpr(
        "coalesce(sum(last_bin - first_bin + 1), 0)"
    ).first()
    band_bins = bands.selectExpr(
        *scope, "target", "explode(sequence(first_bin, last_bin)) AS bin"
    )
    band_counts = amount_counts.join(
        broadcast_if_small(band_bins, 32 * n_band_bins), [*scope, "bin"]
    ).filter(f"{SLICE_COLUMN} < target")
    inside_band = summarise(
        band_counts, [*scope, "target", "amount"], weight="sum(weight)"
    )
    outside_band = bands.selectExpr(
        *scope,
        "target",
        "stack(2, double('-inf'), n_below, double('inf'), n_above) AS (amount, weight)",
    )
    return inside_band.unionByName(outside_band).withColumnRenamed(
        "target", SLICE_COLUMN
    )


def _compute_median_bands(
    amount_counts: DataFrame, scope: Sequence[str], last_slice: int
) -> DataFrame:
    """For each slice with prior amounts, return the bin range its medians can fall in and the counts outside it."""
    bin_window = (
        f"OVER (PARTITION BY {quote_columns([*scope, 'bin'])} ORDER BY {SLICE_COLUMN})"
    )
    bin_counts = with_sql_columns(
        summarise(amount_counts, [*scope, SLICE_COLUMN, "bin"], n="sum(weight)"),
        so_far=f"sum(n) {bin_window}",
        unchanged_until=f"lead({SLICE_COLUMN}, 1, {last_slice + 1}) {bin_window} - 1",
    )
    target_counts = with_sql_columns(
        bin_counts, target=f"explode(sequence({SLICE_COLUMN}, unchanged_until))"
    ).selectExpr(
        *scope,
        "target",
        "bin",
        f"if(target = {SLICE_COLUMN}, n, 0) AS own",
        "so_far - own AS earlier",
    )
    target_window = f"PARTITION BY {quote_columns([*scope, 'target'])}"
    ranked = with_sql_columns(
        target_counts,
        up_to=f"sum(earlier) OVER ({target_window} ORDER BY bin)",
        lowest_rank=f"sum(earlier - own) OVER ({target_window}) div 2 - 1",
        highest_rank=f"sum(earlier + own) OVER ({target_window}) div 2",
    )
    flagged = with_sql_columns(
        ranked.filter("earlier > 0"),
        below="up_to <= lowest_rank",
        above="up_to - earlier > highest_rank",
    )
    return summarise(
        flagged,
        [*scope, "target"],
        n_below="sum(if(below, earlier, 0))",
        n_above="sum(if(above, earlier, 0))",
        first_bin="min(if(below OR above, NULL, bin))",
        last_bin="max(if(below OR above, NULL, bin))",
    )
