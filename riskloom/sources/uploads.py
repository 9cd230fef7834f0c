"""Parse CSV files uploaded as rows of text lines, where each file has its own header and column order.

Spark's CSV reader supports one schema per read. This module joins each line to its file's header and splits it
with built-in functions, so any number of schemas is parsed in one pass and a large file is not a bottleneck.
"""

from pyspark.sql import DataFrame

from riskloom.functions.sql import array, with_sql_columns, summarise, text
from riskloom.operators.skew import join_lookup
from riskloom.runtime import spread
from riskloom.schema import LABELLED_TRANSACTION_SCHEMA
from riskloom.sources.tables import null_if_missing

# Matches a double-quoted field (where "" is an escaped quote) or an unquoted field.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_BOM_AND_CR_PATTERN = r"\A\x{FEFF}|\r\z"


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the ID of each file's first line as ``header_id`` and its column names as ``header``."""
    first_line_ids = summarise(lines, ["file_id"], line_id="min(line_id)")
    headers = _split_csv_fields(
        lines.join(first_line_ids, ["file_id", "line_id"], "left_semi")
    )
    return headers.selectExpr(
        "file_id",
        "line_id AS header_id",
        f"transform(fields, f -> {_unquote_sql('f')}) AS header",
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed transaction with a ``status``.

    Rejected lines have a ``reason`` and null values. Columns missing from a file or a short line are null.
    """
    positions = array(
        f"int(array_position(header, {text(name)})) - 1"
        for name in LABELLED_TRANSACTION_SCHEMA
    )
    layouts = headers.selectExpr(
        "file_id", "header_id", "size(header) AS width", f"{positions} AS places"
    )
    joined_df = join_lookup(spread(lines), layouts, "file_id", n_rows=lines.count())
    records = _split_csv_fields(joined_df.filter("line_id != header_id")).filter(
        "line != ''"
    )

    raw_cols = {name: f"raw_{name}" for name in LABELLED_TRANSACTION_SCHEMA}
    raw_df = with_sql_columns(
        records,
        **{
            raw_cols[name]: _unquote_sql(f"get(fields, places[{i}])")
            for i, name in enumerate(raw_cols)
        },
    )
    raw_df = with_sql_columns(
        raw_df, **{field: null_if_missing(field) for field in raw_cols.values()}
    )
    typed_df = with_sql_columns(
        raw_df,
        **{
            name: _try_cast_sql(raw_cols[name], dtype)
            for name, dtype in LABELLED_TRANSACTION_SCHEMA.items()
        },
    )

    cast_checks = " ".join(
        f"WHEN {raw_cols[name]} IS NOT NULL AND {name} IS NULL THEN 'bad_number: {name}'"
        for name in raw_cols
    )
    format_checks = "WHEN NOT is_whole THEN 'unclosed_quote' WHEN size(fields) > width THEN 'too_many_fields'"
    reason_expr = f"CASE {format_checks} {cast_checks} END"
    return with_sql_columns(typed_df, reason=reason_expr).selectExpr(
        "line_id",
        "file_id",
        "if(reason IS NULL, 'ok', 'rejected') AS status",
        *(
            f"if(reason IS NULL, {name}, NULL) AS {name}"
            for name in LABELLED_TRANSACTION_SCHEMA
        ),
        "reason",
        "line_text",
    )


def _split_csv_fields(lines: DataFrame) -> DataFrame:
    """Add ``line`` (without BOM or trailing CR), its raw ``fields``, and ``is_whole`` (true if fully parsed)."""
    stripped_df = with_sql_columns(
        lines, line=f"regexp_replace(line_text, {text(_BOM_AND_CR_PATTERN)}, '')"
    )
    next_field_pattern = text(rf"\G({_CSV_FIELD_PATTERN}),")
    split_df = with_sql_columns(
        stripped_df, fields=f"regexp_extract_all(line || ',', {next_field_pattern})"
    )
    return with_sql_columns(split_df, is_whole="array_join(fields, ',') = line")


def _unquote_sql(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _try_cast_sql(field: str, dtype: str) -> str:
    """Build a cast to ``dtype``. Numeric casts return null unless the value is finite and fits the type exactly."""
    if dtype == "string":
        return field
    if dtype == "double":
        cast_expr = f"try_cast({field} AS double)"
        condition = f"abs({cast_expr}) < double('inf')"
    else:
        decimal_expr = f"try_cast({field} AS decimal(38, 18))"
        cast_expr = f"try_cast({decimal_expr} AS {dtype})"
        condition = f"{decimal_expr} % 1 = 0"
    return (
        f"if({field} RLIKE {text(_NUMBER_PATTERN)} AND {condition}, {cast_expr}, NULL)"
    )
