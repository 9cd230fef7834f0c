"""Ingestion of uploaded CSV files and validation of data for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import text
from riskloom.operators.validation import (
    Acceptance,
    file_validation_report,
    require_usable,
    validation_report,
)
from riskloom.runtime import materialize, union_all
from riskloom.schema import LABELLED_SOURCES
from riskloom.sources.store import Store
from riskloom.sources.tables import read_source, read_table
from riskloom.sources.uploads import extract_file_headers, parse_lines


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each uploaded line into a typed transaction with status 'ok' or 'rejected'.

    Accepted rows are written to ``transactions`` and rejected lines, with their raw text and reason, to
    ``quarantine``. Both tables are overwritten, so reruns are idempotent.
    """
    lines_df = read_table(spark, data_dir, "upload_lines")
    store = Store.at(spark, output_dir)
    parsed_df = materialize(parse_lines(lines_df, extract_file_headers(lines_df)))
    store.write_all(
        transactions=parsed_df.filter("status = 'ok'").drop(
            "status", "reason", "line_text"
        ),
        quarantine=parsed_df.filter("status != 'ok'").select(
            "line_id", "file_id", "line_text", "reason"
        ),
    )
    return parsed_df.drop("reason", "line_text")


def validate_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of each uploaded file's suitability for training, warnings, and feature and split modes."""
    report_df = _build_file_report(read_table(spark, data_dir, "upload_lines"))
    return Store.at(spark, output_dir).write("validation_report", report_df)


def validate_file(lines_df: DataFrame, file_id: int) -> Acceptance:
    """Validate one uploaded file, raising ``UnusableDataError`` on a fatal validation failure."""
    report = _build_file_report(lines_df.filter(F.col("file_id") == file_id)).first()
    if report is None:
        raise LookupError(f"no file has the id {file_id}")
    return require_usable(report)


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each labelled source table with the same checks as uploaded files."""
    return union_all(
        validation_report(read_source(spark, data_dir, name)).selectExpr(
            f"{text(name)} AS source_table", "*"
        )
        for name in LABELLED_SOURCES
    )


def _build_file_report(lines_df: DataFrame) -> DataFrame:
    headers_df = materialize(extract_file_headers(lines_df))
    return file_validation_report(parse_lines(lines_df, headers_df), headers_df)
