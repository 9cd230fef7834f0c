"""Readers for the standard tables and for transaction files with arbitrary schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.missing import nan_to_null
from riskloom.functions.sql import with_sql_columns, quoted, summarise, text
from riskloom.operators.ordering import add_running_totals
from riskloom.runtime import collect_bounded, materialize, materialize_summary
from riskloom.schema import LABELLED_TRANSACTION_SCHEMA, TABLE_SCHEMAS, to_ddl

# CSV field values that are read as null.
NULL_TOKENS = ("", "NA", "NaN", "null")
MAX_DELIVERIES = 100_000
KNOWN_TYPES = {"row_id": "bigint", "batch_no": "int", **LABELLED_TRANSACTION_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, leaving NaN as is to allow predicate pushdown."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, converting NaN to null."""
    return nan_to_null(scan_table(spark, data_dir, name))


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard transaction table with the columns in its files, for jobs that adapt to the input schema."""
    return read_transactions(spark, table_path(data_dir, name))


def read_transactions(
    spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Read transactions from Parquet, or from CSV with a header if ``path`` ends in ``.csv`` or ``.csv.gz``.

    Columns are inferred from the file. ``renames`` maps source column names to the standard ones
    (``time_s``, ``card_id``, ``category``, ``amount``, ``label``, ...), which are cast to their standard types.
    String card IDs are cast only if all are plain integers. If any label is not an integer, labels are read as
    doubles so that validation can reject them. If ``row_id`` is missing, it is generated in file order.
    """
    is_csv = str(path).rstrip("/").lower().endswith((".csv", ".csv.gz"))
    df = (
        spark.read.csv(str(path), header=True, escape='"')
        if is_csv
        else spark.read.parquet(str(path))
    )
    df = df.withColumnsRenamed(dict(renames or {}))
    if "row_id" not in df.columns:
        df = _add_row_ids(df)
    df = nan_to_null(df)
    if is_csv:
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        df = with_sql_columns(
            df, **{name: null_if_missing(quoted(name)) for name in string_columns}
        )
    return nan_to_null(with_sql_columns(df, **_infer_casts(df, guess_numbers=is_csv)))


def delivery_numbers(deliveries: DataFrame) -> list[int | None]:
    """Return the distinct ``batch_no`` values in ascending order, nulls first."""
    rows = collect_bounded(
        deliveries.select("batch_no").distinct(), MAX_DELIVERIES, "deliveries"
    )
    return sorted(
        (row.batch_no for row in rows),
        key=lambda batch_no: (batch_no is not None, batch_no),
    )


def null_if_missing(field: str) -> str:
    """Build a SQL expression that replaces ``NULL_TOKENS`` in a CSV field with null."""
    return f"if({field} IN ({', '.join(map(text, NULL_TOKENS))}), NULL, {field})"


def _infer_casts(df: DataFrame, guess_numbers: bool) -> dict[str, str]:
    """Return cast expressions for standard columns and, with ``guess_numbers``, other all-numeric string columns."""
    casts, conditions = {}, {}
    for name, dtype in df.dtypes:
        column = quoted(name)
        target_type = KNOWN_TYPES.get(name, "double" if guess_numbers else dtype)
        if target_type == dtype:
            continue
        # Cast integers via decimal, which parses "1.0" and preserves all 64 bits of an ID.
        exact_expr = (
            f"CAST({column} AS decimal(38, 18))"
            if target_type in ("bigint", "int")
            else column
        )
        casts[name] = f"CAST({exact_expr} AS {target_type})"
        if name == "card_id" and dtype == "string":
            conditions[name] = (
                f"string(try_cast(try_{exact_expr} AS bigint)) = regexp_replace({column}, '[.]0*$', '')"
            )
        elif name == "label":
            conditions[name] = f"try_cast(double({column}) AS int) = double({column})"
        elif name not in KNOWN_TYPES:
            conditions[name] = f"try_cast({column} AS double) IS NOT NULL"
    count_exprs = {
        name: f"count({quoted(name)}) - count_if({condition})"
        for name, condition in conditions.items()
    }
    invalid_counts = (
        summarise(df, [], **count_exprs).first().asDict() if count_exprs else {}
    )
    casts = {name: cast for name, cast in casts.items() if not invalid_counts.get(name)}
    return casts | ({"label": "double(label)"} if invalid_counts.get("label") else {})


def _add_row_ids(df: DataFrame) -> DataFrame:
    position_exprs = {
        "_file": "_metadata.file_path",
        "_block": "_metadata.file_block_start",
        "_line": "monotonically_increasing_id()",
    }
    # The generated line IDs depend on input partitioning, so materialize them before use.
    indexed_df = materialize(with_sql_columns(df, **position_exprs))
    block_keys = ["_file", "_block"]
    # Line IDs are consecutive within a block, so a per-block offset numbers the rows without shuffling them.
    block_stats = materialize_summary(
        summarise(indexed_df, block_keys, _n="count(*)", _first="min(_line)")
    )
    running_totals = add_running_totals(block_stats, [], block_keys, {"_lines": "_n"})
    offsets = materialize_summary(
        running_totals.selectExpr(*block_keys, "_lines_before + 1 - _first AS _shift"),
        broadcast=True,
    )
    return indexed_df.join(offsets, block_keys).selectExpr(
        "_line + _shift AS row_id", *map(quoted, df.columns)
    )
