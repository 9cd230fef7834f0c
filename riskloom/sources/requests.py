"""Parsing of JSON scoring requests: ``{"transactions": [...], "history": [...]}``, where history is optional.

Payloads are parsed as variants, which preserve each value's JSON type. ``from_json`` would silently coerce a
number to a category string, and cannot distinguish a missing key from a null value.
"""

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_sql_columns
from riskloom.schema import TRANSACTION_SCHEMA

# Allowed variant types for each column type, as three-letter prefixes. VOID is JSON null.
_ALLOWED_VARIANT_TYPES = {
    "double": "('VOI', 'BIG', 'DEC', 'DOU')",
    "bigint": "('VOI', 'BIG', 'DEC')",
    "string": "('VOI', 'STR')",
}
_OBJECT_ARRAY_TYPE = "array<map<string, variant>>"
DUPLICATE_KEYS_CONFIG_KEY = "spark.sql.variant.allowDuplicateKeys"


def parse_requests(requests_df: DataFrame, with_history: bool) -> DataFrame:
    """Parse payloads into arrays of JSON objects and add a ``status``: 'malformed', 'empty', 'missing_column' or 'ok'.

    If ``with_history`` is set, the history must also be well-formed, and the keys ``time_s`` and ``amount``
    must each appear in at least one object of either array. Otherwise the history is ignored. For duplicate
    JSON keys the last value is used; this function enables that behaviour for the whole session.
    """
    requests_df.sparkSession.conf.set(DUPLICATE_KEYS_CONFIG_KEY, "true")
    # Wrap the payload in an array ending in a sentinel, so trailing content after the JSON object is rejected too.
    wrapped_df = with_sql_columns(
        requests_df, _json="try_parse_json('[' || payload || ',true]')"
    )
    is_single_value = "to_json(try_variant_get(_json, '$[1]')) = 'true' AND try_variant_get(_json, '$[2]') IS NULL"
    parsed_df = with_sql_columns(
        wrapped_df,
        transactions=f"try_variant_get(_json, '$[0].transactions', '{_OBJECT_ARRAY_TYPE}')",
    )
    is_well_formed = f"{is_single_value} AND {_type_check_sql('transactions')}"
    has_required_columns = "true"
    if with_history:
        raw_history = "try_variant_get(_json, '$[0].history')"
        history_expr = f"if({raw_history} IS NULL OR is_variant_null({raw_history}), array(), try_cast({raw_history} AS {_OBJECT_ARRAY_TYPE}))"
        parsed_df = with_sql_columns(parsed_df, history=history_expr)
        is_well_formed += f" AND {_type_check_sql('history')}"
        has_required_columns = " AND ".join(
            f"exists(concat(transactions, history), item -> map_contains_key(item, '{key}'))"
            for key in ("time_s", "amount")
        )
    status_expr = f"""CASE WHEN ({is_well_formed}) IS NOT TRUE THEN 'malformed' WHEN size(transactions) = 0 THEN 'empty'
        WHEN NOT ({has_required_columns}) THEN 'missing_column' ELSE 'ok' END"""
    return with_sql_columns(parsed_df, status=status_expr).drop("_json")


def explode_request_transactions(parsed_df: DataFrame) -> DataFrame:
    """Explode 'ok' requests into typed rows, numbered from 1 in each array. ``is_new`` is false for history rows."""
    history_expr = "history" if "history" in parsed_df.columns else "array()"
    items_df = parsed_df.selectExpr(
        "request_id",
        f"size({history_expr}) AS n_history",
        f"posexplode(if(status = 'ok', concat({history_expr}, transactions), array())) AS (place, item)",
    )
    return items_df.selectExpr(
        "request_id",
        "place >= n_history AS is_new",
        "if(is_new, place - n_history, place) + 1 AS item_no",
        *(
            f"CAST(item['{name}'] AS {dtype}) AS {name}"
            for name, dtype in TRANSACTION_SCHEMA.items()
        ),
    )


def _type_check_sql(array_column: str) -> str:
    type_checks = [
        f"coalesce(left(schema_of_variant(item['{name}']), 3), 'VOI') IN {_ALLOWED_VARIANT_TYPES[dtype]}"
        for name, dtype in TRANSACTION_SCHEMA.items()
    ]
    card_id_cast = "try_cast(item['card_id'] AS {})"
    type_checks.append(
        f"({card_id_cast.format('double')} IS NULL OR {card_id_cast.format('decimal(38, 18)')} = {card_id_cast.format('bigint')})"
    )
    return f"forall({array_column}, item -> item IS NOT NULL AND {' AND '.join(type_checks)})"
