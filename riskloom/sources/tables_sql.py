"""DuckDB SQL equivalents of ``tables.read_table`` for the standard tables."""

from riskloom.schema import TABLE_SCHEMAS


def table(name: str) -> str:
    """Build a subquery over the view ``name`` that converts NaN to null."""
    columns = (
        f"if(isnan({c}), NULL, {c}) AS {c}" if dtype == "double" else c
        for c, dtype in TABLE_SCHEMAS[name].items()
    )
    return f"(SELECT {', '.join(columns)} FROM {name})"


def unpivot_sql(source: str, columns: list[str], id_columns: str = "row_id") -> str:
    """Build a subquery that unpivots ``columns`` of ``source`` into (``id_columns``, feature, value) rows."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"(SELECT {id_columns}, unnest({list(columns)}) AS feature, unnest([{values}]) AS value FROM {source})"


CARDS = table("card_transactions")
NEW_TRANSACTIONS = table("new_transactions")
ANON = table("anon_transactions")
UNTIMED = table("untimed_transactions")
