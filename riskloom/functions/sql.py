"""Helpers for building Spark SQL expressions as strings.

Wide tables need hundreds of small expressions. Building them as strings takes only one JVM call per expression.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def text(value: str | None) -> str:
    """Return a SQL string literal."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if value.isidentifier():
        return f"'{value}'"
    # Hex encoding needs no escaping and is unaffected by Spark's variable substitution.
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float | None) -> str:
    """Return a SQL double literal that round-trips to exactly ``value``."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"double('{float(value)!r}')"


def literal(value: str | float | int | bool) -> str:
    """Return a SQL literal matching the type of ``value``."""
    if isinstance(value, str):
        return text(value)
    return double_literal(value) if isinstance(value, float) else f"({value})"


def array(items: Iterable[str]) -> str:
    """Return a SQL array of the given expressions."""
    return f"array({', '.join(items)})"


def json_array_literal(values: Sequence, element_type: str) -> str:
    """Return SQL for a large constant array, encoded as one JSON string to keep query planning cheap."""
    return f"from_json({text(json.dumps(values))}, 'array<{element_type}>')"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that evaluates to 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def fast_round(value: str, decimals: int) -> str:
    """Return SQL that rounds ``value`` in floating point, which is far cheaper per row than decimal rounding."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def to_named_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL expressions."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def summarise(df: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``keys`` columns and compute aggregates given as SQL expressions."""
    return df.groupBy(*map(quoted, keys)).agg(*to_named_columns(aggregates))


def with_bucket_index(
    df: DataFrame, name: str, boundaries: str, value: str, longest: int
) -> DataFrame:
    """Add column ``name`` with the number of entries <= ``value`` in the sorted array ``boundaries``.

    ``longest`` is the maximum array length. The binary search is unrolled so that it stays in generated code
    and the array is not copied for each row.
    """
    df = with_sql_columns(df, **{name: "0"})
    for step in (1 << bit for bit in reversed(range(longest.bit_length()))):
        df = with_sql_columns(
            df,
            **{
                name: f"if(get({boundaries}, {name} + {step - 1}) <= {value}, {name} + {step}, {name})"
            },
        )
    return df
