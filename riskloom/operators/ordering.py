"""Running totals and row numbers that never send a whole group to a single task.

A window function sends each group to one task, which fails for "all transactions in time order" or for
the scores of one model. This module range-partitions rows into slices of bounded size using sampled
boundaries. Windows run within each slice, and offsets from earlier slices come from a table with one row per
slice. Boundaries include the tie-breaking columns, so a heavily repeated time or score is split as well.
They are fixed once sampled, so a retried task assigns every row to the same slice. First-level boundaries
are literals in the plan; if the slices are still too large, a materialized second level subdivides them.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.sql import (
    array,
    with_sql_columns,
    quote_columns,
    literal,
    json_array_literal,
    quoted,
    summarise,
    with_bucket_index,
)
from riskloom.runtime import materialize, materialize_summary

MAX_GROUP_ROWS_KEY = "spark.riskloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
# Caps the number of first-level slices, regardless of data size.
MAX_SLICES = 32_768
# Target a slice size well below the group limit to allow for sampling error.
SLICES_PER_GROUP = 2
SAMPLES_PER_SLICE = 24
MAX_INLINE_BOUNDARIES = 10
SLICE_COLUMN = "_slice"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def fits_one_task(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a table is small enough to skip the extra steps needed for large tables."""
    return n_rows <= get_max_group_rows(spark)


def get_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of first-level slices for ``n_rows``: 1 if they fit one task, at most ``MAX_SLICES``."""
    if fits_one_task(spark, n_rows):
        return 1
    return min(
        MAX_SLICES, math.ceil(n_rows * SLICES_PER_GROUP / get_max_group_rows(spark))
    )


def get_parts_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the number of second-level partitions per slice; 1 means no second level is needed."""
    return max(
        1, math.ceil(n_rows * SLICES_PER_GROUP / get_max_group_rows(spark) / MAX_SLICES)
    )


def range_partition_groups(
    df: DataFrame, group_key: str, order: Sequence[str], name: str, n_parts: int
) -> DataFrame:
    """Range-partition each ``group_key`` group by ``order`` into bounded parts, adding the 0-based index as ``name``.

    Each group's boundaries are one row of a materialized table. The join is salted with ``n_parts`` copies of that
    row, about one per part.
    """
    sort_key = f"struct({quote_columns(order)})"
    sample = df.sample(
        min(
            1.0,
            SAMPLES_PER_SLICE * SLICES_PER_GROUP / get_max_group_rows(df.sparkSession),
        ),
        seed=1,
    )
    boundaries_expr = f"filter(sort_array(collect_list({sort_key})), (point, i) -> (i + 1) % {SAMPLES_PER_SLICE} = 0)"
    boundaries_df = materialize(summarise(sample, [group_key], _cuts=boundaries_expr))
    (max_boundaries,) = boundaries_df.selectExpr(
        "coalesce(max(size(_cuts)), 0)"
    ).first()
    replicated_df = with_sql_columns(
        boundaries_df, _copy=f"explode(sequence(0, {n_parts - 1}))"
    )
    salted_df = with_sql_columns(
        df, _copy=f"pmod(hash({quote_columns(df.columns)}), {n_parts})"
    )
    bucketed_df = with_bucket_index(
        salted_df.join(replicated_df, [group_key, "_copy"], "left"),
        name,
        "_cuts",
        sort_key,
        max_boundaries,
    )
    return materialize(bucketed_df.select(*map(quoted, df.columns), name))


@dataclass(frozen=True)
class Cuts:
    """Range boundaries, sorted ascending by the columns of ``schema``. Those columns must not contain nulls."""

    schema: StructType
    points: list[dict]

    @classmethod
    def even(cls, df: DataFrame, order: Sequence[str], n_rows: int) -> Self:
        """Sample boundaries that split the ``n_rows`` of ``df`` into slices of roughly equal size."""
        keys_df = df.select(*order)
        n_slices = get_slice_count(df.sparkSession, n_rows)
        if n_slices == 1:
            return cls(keys_df.schema, [])
        sample = keys_df.sample(
            min(1.0, SAMPLES_PER_SLICE * n_slices / n_rows), seed=0
        ).toArrow()
        sample = sample.sort_by([(name, "ascending") for name in order])
        indices = sorted({len(sample) * i // n_slices for i in range(1, n_slices)})
        return cls(
            keys_df.schema, sample.take(indices).to_pylist() if len(sample) else []
        )

    @classmethod
    def at(
        cls, df: DataFrame, order: Sequence[str], n_rows: int, positions: Sequence[int]
    ) -> Self:
        """Return exact boundaries at the ascending, 0-based row ``positions``. ``order`` must be unique.

        Only the order columns of the slices containing those rows are sorted.
        """
        boundaries = cls.even(df, order, n_rows)
        valid_positions = [position for position in positions if position < n_rows]
        keys_df = df.select(*order)
        sizes = (
            dict(
                boundaries.with_index(keys_df, SLICE_COLUMN)
                .groupBy(SLICE_COLUMN)
                .count()
                .collect()
            )
            if boundaries.points
            else {}
        )
        starts = list(
            accumulate(
                (sizes.get(i, 0) for i in range(len(boundaries.points))), initial=0
            )
        )
        slice_ids = [bisect_right(starts, position) - 1 for position in valid_positions]
        offsets = [
            position - starts[slice_id]
            for position, slice_id in zip(valid_positions, slice_ids, strict=True)
        ]
        ranked_df = with_sql_columns(
            keys_df.filter(boundaries._within(slice_ids)).withColumn(
                SLICE_COLUMN, boundaries.index()
            ),
            _offset=f"row_number() OVER (PARTITION BY {SLICE_COLUMN} ORDER BY {quote_columns(order)}) - 1",
        )
        rows_by_location = {
            (row[SLICE_COLUMN], row["_offset"]): row
            for row in ranked_df.filter(F.col("_offset").isin(offsets)).collect()
        }
        rows = [
            rows_by_location[location]
            for location in zip(slice_ids, offsets, strict=True)
        ]
        return cls(
            boundaries.schema, [{name: row[name] for name in order} for row in rows]
        )

    def index(self) -> Column:
        """Return each row's slice index: the number of boundaries at or before it."""
        names = self.schema.names
        if not self.points:
            # Always zero. A literal would trigger Spark's warning about an unpartitioned window.
            return F.expr(f"pmod(hash({quoted(names[0])}), 1)")
        if len(self.points) <= MAX_INLINE_BOUNDARIES:
            at_or_after = (
                self._reaches([literal(point[name]) for name in names])
                for point in self.points
            )
            return F.expr(
                " + ".join(f"if({condition}, 1, 0)" for condition in at_or_after)
            )

        # Binary search over one constant array per column.
        at_or_after = self._reaches(
            [f"get({values}, passed + step - 1)" for values in self._arrays()]
        )
        steps = array(
            str(1 << bit) for bit in reversed(range(len(self.points).bit_length()))
        )
        return F.expr(
            f"reduce({steps}, 0, (passed, step) -> if({at_or_after}, passed + step, passed))"
        )

    def with_index(self, df: DataFrame, name: str) -> DataFrame:
        """Add ``index`` as the column ``name``, unrolling the binary search so it stays in generated code."""
        if len(self.points) <= MAX_INLINE_BOUNDARIES:
            return df.withColumn(name, self.index())
        df = with_sql_columns(df, **{name: "0"})
        for bit in reversed(range(len(self.points).bit_length())):
            midpoints = self._arrays(slice((1 << bit) - 1, None, 2 << bit))
            at_or_after = self._reaches(
                [f"get({values}, {name})" for values in midpoints]
            )
            df = with_sql_columns(df, **{name: f"2 * {name} + if({at_or_after}, 1, 0)"})
        # The generator is an optimizer barrier: a filter or join on the column cannot inline the steps into each other.
        return with_sql_columns(df, **{name: f"explode(array({name}))"})

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition to one partition per slice, in order, regardless of the session's shuffle partition count."""
        return (
            sliced_df.repartitionById(len(self.points) + 1, SLICE_COLUMN)
            if self.points
            else sliced_df
        )

    def _arrays(self, selection: slice = slice(None)) -> list[str]:
        points = self.points[selection]
        return [
            json_array_literal(
                [point[f.name] for point in points], f.dataType.simpleString()
            )
            for f in self.schema
        ]

    def _within(self, slice_ids: Sequence[int]) -> str:
        """Build a SQL predicate matching rows in any of a small number of slices."""

        def build_boundary_predicate(boundary_idx: int) -> str:
            if 0 <= boundary_idx < len(self.points):
                return self._reaches(
                    [
                        literal(self.points[boundary_idx][name])
                        for name in self.schema.names
                    ]
                )
            return "true" if boundary_idx < 0 else "false"

        return (
            " OR ".join(
                f"(({build_boundary_predicate(i - 1)}) AND NOT ({build_boundary_predicate(i)}))"
                for i in sorted(set(slice_ids))
            )
            or "false"
        )

    def _reaches(self, boundary: Sequence[str]) -> str:
        """Build a SQL predicate matching rows at or after ``boundary``, given as one expression per column."""
        *leading, (last_name, last_value) = zip(
            map(quoted, self.schema.names), boundary, strict=True
        )
        condition = f"{last_name} >= {last_value}"
        for name, value in reversed(leading):
            condition = f"if({name} = {value}, {condition}, {name} > {value})"
        return condition


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    previous: Mapping[str, str] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, sorted ascending by the unique ``order``.

    Each entry of ``sums`` names a non-null expression and adds ``<name>_before``, its sum over the
    preceding rows of the group, and ``<name>_total``, its sum over the whole group. Each entry of
    ``previous`` adds ``<name>_previous``, the expression's last preceding non-null value; that
    expression must be equal for rows that tie on the first order column.

    ``df`` is read several times, so it should be a scan or materialized. Pass ``n_rows`` if known.
    """
    previous, n_rows = previous or {}, df.count() if n_rows is None else n_rows
    boundaries = Cuts.even(df, [*keys, *order], n_rows)
    sliced_df = boundaries.with_index(df, SLICE_COLUMN)
    partitioned_df = boundaries.distribute(sliced_df)
    if (n_parts := get_parts_per_slice(df.sparkSession, n_rows)) > 1:
        parts_df = range_partition_groups(
            sliced_df, SLICE_COLUMN, [*keys, *order], "_part", n_parts
        )
        sliced_df = partitioned_df = with_sql_columns(
            parts_df, **{SLICE_COLUMN: f"shiftleft(bigint({SLICE_COLUMN}), 32) + _part"}
        ).drop("_part")
    window = f"PARTITION BY {quote_columns([*keys, SLICE_COLUMN])} ORDER BY {quote_columns(order)} ROWS BETWEEN UNBOUNDED PRECEDING"
    preceding_window = f"OVER ({window} AND 1 PRECEDING)"
    full_window = f"OVER ({window} AND UNBOUNDED FOLLOWING)"
    windowed_df = with_sql_columns(
        partitioned_df,
        **{
            f"{name}_before": f"coalesce(sum({expr}) {preceding_window}, 0)"
            for name, expr in sums.items()
        },
        **{
            f"{name}_total": f"sum({expr}) {full_window}" for name, expr in sums.items()
        },
        **{
            f"{name}_previous": f"last({expr}, true) {preceding_window}"
            for name, expr in previous.items()
        },
    )
    if not boundaries.points:
        return windowed_df.drop(SLICE_COLUMN)

    offsets_df = _compute_slice_offsets(sliced_df, keys, order, sums, previous)
    combined_df = with_sql_columns(
        windowed_df.join(offsets_df, [*keys, SLICE_COLUMN], "left"),
        **{
            f"{name}_before": f"{name}_before + coalesce(_sum_{name}_before, 0)"
            for name in sums
        },
        **{
            f"{name}_total": f"coalesce(_sum_{name}_total, {name}_total)"
            for name in sums
        },
        **{
            f"{name}_previous": f"coalesce({name}_previous, _last_{name}_previous)"
            for name in previous
        },
    )
    return combined_df.selectExpr(
        *(quoted(name) for name in windowed_df.columns if name != SLICE_COLUMN)
    )


def add_row_number(
    df: DataFrame, order: Sequence[str], name: str, n_rows: int | None = None
) -> DataFrame:
    """Add ``name``, a global 1-based row number over the unique ``order``. Rows are returned in that order."""
    counted_df = add_running_totals(df, [], order, {"_rows": "1"}, n_rows=n_rows)
    return with_sql_columns(counted_df, **{name: "_rows_before + 1"}).drop(
        "_rows_before", "_rows_total"
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute offsets for groups that span slices, as running totals of their per-slice subtotals.

    Only the first and last group of a slice can extend beyond it, so there are at most two rows per slice.
    """
    sum_exprs = {f"_sum_{name}": f"sum({expr})" for name, expr in sums.items()}
    last_exprs = {
        f"_last_{name}": f"max_by({expr}, {quoted(order[0])}) FILTER (WHERE {expr} IS NOT NULL)"
        for name, expr in previous.items()
    }
    subtotals_df = summarise(
        sliced_df, [*keys, SLICE_COLUMN], **sum_exprs, **last_exprs
    )
    if keys:
        group_key = f"struct({quote_columns(keys)})"
        window = f"OVER (PARTITION BY {SLICE_COLUMN})"
        subtotals_df = with_sql_columns(
            subtotals_df,
            _is_outer=f"{group_key} = min({group_key}) {window} OR {group_key} = max({group_key}) {window}",
        )
        subtotals_df = subtotals_df.filter("_is_outer").drop("_is_outer")
    subtotals_df = materialize_summary(subtotals_df).withColumnRenamed(
        SLICE_COLUMN, "_piece"
    )
    offsets_df = add_running_totals(
        subtotals_df,
        keys,
        ["_piece"],
        {name: name for name in sum_exprs},
        {name: name for name in last_exprs},
    )
    return materialize_summary(
        offsets_df.drop(*sum_exprs, *last_exprs).withColumnRenamed(
            "_piece", SLICE_COLUMN
        ),
        broadcast=True,
    )
