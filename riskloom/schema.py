"""Column names and the declared schemas of the standard tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

SIGNALS = [f"v{i}" for i in range(1, 15)]
WIDE_SIGNALS = [f"v{i}" for i in range(1, 29)]
MEASURES = ["distance_km", *SIGNALS, "amount"]
CATEGORICAL_COLUMNS = ["category", "channel"]

# Transactions are ordered by event time, with ties broken by arrival order.
TIME_ORDER = ("time_s", "row_id")
# Sentinel values that sort before and after every possible ``batch_no``.
BEFORE_DELIVERIES = -(2**31) - 1
AFTER_DELIVERIES = 2**31
# Identifier, label and metadata columns. Every other column is a model feature.
NON_FEATURES = ("row_id", "batch_no", "time_s", "card_id", "label", "split", "fold")

TRANSACTION_SCHEMA = {
    "time_s": "double",
    "card_id": "bigint",
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
    **dict.fromkeys(MEASURES, "double"),
}
LABELLED_TRANSACTION_SCHEMA = {**TRANSACTION_SCHEMA, "label": "int"}

LABELLED_SOURCES = ("card_transactions", "anon_transactions", "untimed_transactions")
TABLE_SCHEMAS = {
    "card_transactions": {"row_id": "bigint", **LABELLED_TRANSACTION_SCHEMA},
    "new_transactions": {"row_id": "bigint", "batch_no": "int", **TRANSACTION_SCHEMA},
    "anon_transactions": {
        "row_id": "bigint",
        **dict.fromkeys(["time_s", *WIDE_SIGNALS, "amount"], "double"),
        "label": "int",
    },
    "untimed_transactions": {
        "row_id": "bigint",
        **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
        **dict.fromkeys(["distance_km", *SIGNALS], "double"),
        "label": "int",
    },
    "upload_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "model_scores": {
        "case_id": "bigint",
        "model": "string",
        "split": "string",
        "label": "int",
        "amount": "double",
        "score": "double",
    },
    "detectors": {"detector": "string", "intercept": "double", "threshold": "double"},
    "detector_terms": {
        "detector": "string",
        "feature": "string",
        **dict.fromkeys(["weight", "center", "spread"], "double"),
        "levels": "array<string>",
    },
    "run_settings": {
        "run_name": "string",
        "threshold_strategy": "string",
        **dict.fromkeys(["review_cost", "fn_factor", "recall_target"], "double"),
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def numeric_columns(df: DataFrame, without: Iterable[str] = ("row_id",)) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``without``."""
    excluded = set(without)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical feature column names, each in schema order."""
    numeric_features = numeric_columns(df, without=NON_FEATURES)
    return numeric_features, [
        name
        for name in df.columns
        if name not in numeric_features and name not in NON_FEATURES
    ]
