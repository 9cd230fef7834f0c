"""Exact quantiles of many columns at once, without shuffling their values.

Spark's exact ``percentile`` collects all distinct values of a column in one task. Here the first scan
counts values in logarithmic bins, which needs no prior knowledge of their range. Each later scan
subdivides only the ranges (cells) that contain a target rank, until each has a single value. Only histograms
of bounded size leave the executors; typical data converges in two or three scans, and any doubles in six.
The table itself is read once into cached sorted runs, in which each scan locates its cells by binary search.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import array, quoted, summarise
from riskloom.functions.vectors import group_batches, to_matrix

MEDIAN = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), MEDIAN, Fraction(3, 4))
DECILES = tuple(Fraction(i, 10) for i in range(11))

# Number of bins per cell. A cell with at most this many values gets one bin per distinct value instead.
HISTOGRAM_BINS = 8192
# When many cells are unresolved, each gets fewer bins, at the cost of more scans.
BINS_PER_SCAN = 1 << 21
ROWS_PER_RUN = 100_000
_RUNS_SCHEMA = "column bigint, values binary, counts binary"
_HISTOGRAM_SCHEMA = "cell_no bigint, part double, n bigint, low double, high double"

# For a column's sorted values: each cell's index, its slice of the values, and the bin of each value in that slice.
_BinAssignments = Iterator[tuple[int, slice, np.ndarray]]


@dataclass
class OrderStatistics:
    """One column's value and missing counts, and its sorted values at selected 0-based ranks."""

    n_values: int = 0
    n_missing: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)

    def quantile(self, level: Fraction) -> float | None:
        return interpolate(self.at_rank.__getitem__, self.n_values, level)


@dataclass(frozen=True)
class _ValueRange:
    """A range (cell) of one column's values that contains target ranks. Defaults to the whole column."""

    column: int
    ranks: list[int]
    n_below: int = 0
    n_values: float = math.inf
    low: float = -math.inf
    high: float = math.inf


def get_bracketing_ranks(n_values: int, levels: Iterable[Fraction]) -> set[int]:
    """Return the ranks on either side of each quantile in ``levels``."""
    positions = [level * (n_values - 1) for level in levels] if n_values else []
    return {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }


def interpolate(
    value_at: Callable[[int], float], n_values: int, level: Fraction
) -> float | None:
    """Return the linearly interpolated quantile at position ``level * (n_values - 1)``, or None if there are no values."""
    if not n_values:
        return None
    position = level * (n_values - 1)
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    return low + (high - low) * float(position % 1)


def compute_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Compute the exact quantiles of each column's non-null values."""
    column_stats = compute_order_statistics(
        df, columns, lambda stats: get_bracketing_ranks(stats.n_values, levels)
    )
    return {
        name: [stats.quantile(level) for level in levels]
        for name, stats in column_stats.items()
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column's non-null values."""
    return {
        name: median
        for name, (median,) in compute_quantiles(df, columns, [MEDIAN]).items()
    }


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    choose_ranks: Callable[[OrderStatistics], Iterable[int]],
    relative_error: Fraction = Fraction(0),
) -> dict[str, OrderStatistics]:
    """Compute each column's values at the ranks that ``choose_ranks`` selects from its counts.

    A nonzero ``relative_error`` saves scans by accepting a value up to ``relative_error * n_values`` ranks higher.
    """
    if not columns:
        return {}
    values_df = df.selectExpr(
        f"{array(f'double({quoted(name)})' for name in columns)} AS numbers"
    )
    column_stats = compute_derived_order_statistics(
        values_df,
        lambda table: to_matrix(table[0]).T,
        len(columns),
        choose_ranks,
        relative_error,
    )
    return dict(zip(columns, column_stats, strict=True))


def compute_derived_order_statistics(
    df: DataFrame,
    to_columns: Callable[[pa.Table], Iterable[np.ndarray]],
    n_columns: int,
    choose_ranks: Callable[[OrderStatistics], Iterable[int]],
    relative_error: Fraction,
) -> list[OrderStatistics]:
    """Compute order statistics of the double columns (NaN if missing) that ``to_columns`` derives from any batch of ``df``."""

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in group_batches(batches, ROWS_PER_RUN):
            for column, raw_values in enumerate(to_columns(pa.Table.from_batches(run))):
                values, counts = np.unique(raw_values, return_counts=True)
                serialized = {
                    "values": [values.tobytes()],
                    "counts": [counts.astype(np.int32).tobytes()],
                }
                yield pa.record_batch({"column": [column], **serialized})

    column_stats = [OrderStatistics() for _ in range(n_columns)]
    pending_cells = []
    runs_df = df.mapInArrow(build_sorted_runs, _RUNS_SCHEMA).persist()
    try:
        for column, log_histogram in _compute_histograms(runs_df, _assign_log_bins):
            stats, non_null_bins = column_stats[column], log_histogram.dropna()
            stats.n_values = int(non_null_bins["n"].sum())
            stats.n_missing = int(log_histogram["n"].sum()) - stats.n_values
            pending_cells += _narrow_ranges(
                stats,
                non_null_bins,
                _ValueRange(column, list(choose_ranks(stats))),
                relative_error,
            )

        while pending_cells:
            current_cells, pending_cells = pending_cells, []
            for cell_no, histogram in _compute_histograms(
                runs_df, partial(_assign_range_bins, current_cells)
            ):
                cell = current_cells[cell_no]
                pending_cells += _narrow_ranges(
                    column_stats[cell.column], histogram, cell, relative_error
                )
    finally:
        runs_df.unpersist()
    return column_stats


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to one row per ``value``, with ``column`` holding its index in ``columns``."""
    return df.selectExpr(
        f"posexplode({array(f'double({quoted(name)})' for name in columns)}) AS (column, value)"
    )


def _compute_histograms(
    runs_df: DataFrame, assign_bins: Callable[[int, np.ndarray], _BinAssignments]
) -> Iterable[tuple[int, pd.DataFrame]]:
    """Compute a histogram for each cell, with the count, minimum and maximum of each bin."""

    def aggregate_bins(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for run in batch.to_pylist():
            values = np.frombuffer(run["values"])
            counts = np.frombuffer(run["counts"], np.int32)
            for cell_no, cell_slice, bin_ids in assign_bins(run["column"], values):
                if len(bin_ids):
                    starts = np.flatnonzero(
                        np.append(True, bin_ids[1:] != bin_ids[:-1])
                    )
                    sizes = np.add.reduceat(counts[cell_slice], starts, dtype=np.int64)
                    lows = values[cell_slice][starts]
                    highs = values[cell_slice][np.append(starts[1:], len(bin_ids)) - 1]
                    yield np.full(len(starts), cell_no), bin_ids[
                        starts
                    ], sizes, lows, highs

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if columns := list(
                map(np.concatenate, zip(*aggregate_bins(batch), strict=True))
            ):
                yield pa.record_batch(
                    columns, names=["cell_no", "part", "n", "low", "high"]
                )

    partial_df = runs_df.mapInArrow(build_partial_histograms, _HISTOGRAM_SCHEMA)
    merged_df = summarise(
        partial_df, ["cell_no", "part"], n="sum(n)", low="min(low)", high="max(high)"
    )
    return merged_df.toArrow().to_pandas().groupby("cell_no")


def _assign_log_bins(column: int, values: np.ndarray) -> _BinAssignments:
    """Assign all values of a column to logarithmic bins, 64 per factor of e.

    The offset keeps the smallest double out of bin 0, which is reserved for zero. Clipping handles values with no
    finite logarithm.
    """
    log_magnitude = np.log(np.where(values == 0, 1, np.abs(values))).clip(max=720)
    yield column, slice(None), np.trunc(np.sign(values) * (log_magnitude * 64 + 50000))


def _assign_range_bins(
    cells: list[_ValueRange], column: int, values: np.ndarray
) -> _BinAssignments:
    """Split each cell into at most ``HISTOGRAM_BINS`` + 1 bins. There is at most one cell per target rank."""
    n_bins = max(16, min(HISTOGRAM_BINS, BINS_PER_SCAN // len(cells)))
    for cell_no, cell in enumerate(cells):
        if cell.column == column:
            cell_slice = slice(
                values.searchsorted(cell.low),
                values.searchsorted(cell.high, side="right"),
            )
            if cell.n_values <= n_bins:
                yield cell_no, cell_slice, values[cell_slice]
            else:
                yield cell_no, cell_slice, np.rint(
                    (values[cell_slice] - cell.low) / (cell.high - cell.low) * n_bins
                )


def _narrow_ranges(
    stats: OrderStatistics,
    histogram: pd.DataFrame,
    cell: _ValueRange,
    relative_error: Fraction,
) -> list[_ValueRange]:
    """Record the ranks resolved by a cell's ``histogram`` in ``stats``, and return the bins containing the rest."""
    sort_indices = np.argsort(histogram["low"].to_numpy())
    sizes, lows, highs = (
        histogram[name].to_numpy()[sort_indices] for name in ("n", "low", "high")
    )
    ends = cell.n_below + sizes.cumsum()
    rank_tolerance = math.floor(relative_error * stats.n_values)
    unresolved = []
    for bin_idx, ranks in groupby(
        sorted(cell.ranks), lambda rank: ends.searchsorted(rank, side="right")
    ):
        size = int(sizes[bin_idx])
        low = float(lows[bin_idx])
        high = float(highs[bin_idx])
        if low == high or size <= rank_tolerance:
            stats.at_rank.update(dict.fromkeys(ranks, high))
        else:
            unresolved.append(
                _ValueRange(
                    cell.column, list(ranks), int(ends[bin_idx]) - size, size, low, high
                )
            )
    return unresolved
