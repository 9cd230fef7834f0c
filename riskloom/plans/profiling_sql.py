"""DuckDB reference SQL for the ``profiling`` queries."""

from riskloom.schema import LABELLED_SOURCES, TABLE_SCHEMAS
from riskloom.sources.tables_sql import ANON, CARDS, unpivot_sql, table


def _numeric_columns(name: str, *exclude: str) -> list[str]:
    return [
        column
        for column, dtype in TABLE_SCHEMAS[name].items()
        if dtype != "string" and column not in ("row_id", *exclude)
    ]


def _iqr_outliers_sql(name: str) -> str:
    return f"""
    WITH cells AS {unpivot_sql(table(name), _numeric_columns(name, "label"))},
    quartiles AS (
        SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM cells GROUP BY ALL),
    fences AS (
        SELECT feature, round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence
        FROM quartiles)
    SELECT feature AS column_name, lower_fence, upper_fence,
        count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outliers
    FROM cells JOIN fences USING (feature) GROUP BY ALL"""


def _profile_summary_sql(name: str) -> str:
    columns = [column for column in TABLE_SCHEMAS[name] if column != "row_id"]
    return f"""
    SELECT '{name}' AS source_table, count(*) AS n_rows, {len(columns)} AS n_columns,
        {" + ".join(f"count(*) - count({column})" for column in columns)} AS n_missing,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {table(name)})) AS n_duplicates,
        (SELECT coalesce(sum(n_outliers), 0)::BIGINT FROM ({_iqr_outliers_sql(name)})) AS n_outliers,
        count(*) FILTER (label = 1) AS n_frauds, count(*) - count(label) AS n_unlabelled,
        100 * n_frauds / nullif(count(label), 0) AS fraud_pct
    FROM {table(name)}"""


def deduplicate_sql(source: str, condition: str = "label IS NOT NULL") -> str:
    """Build SQL that deduplicates the rows of ``source`` matching ``condition``, keeping the lowest ``row_id``."""
    return f"SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM {source} WHERE {condition} GROUP BY ALL"


_CARD_VALUES = unpivot_sql(CARDS, _numeric_columns("card_transactions"))
_LABELLED_CARDS = f"(SELECT * FROM {CARDS} WHERE label IN (0, 1))"
_FRAUD_RATE_AGGREGATES = f"""count(*) AS n_rows, count(*) FILTER (label = 1) AS n_frauds, 100 * avg(label) AS fraud_pct,
    (SELECT 100 * avg(label) FROM {_LABELLED_CARDS}) AS overall_pct"""

PROFILE_TRANSACTIONS = " UNION ALL ".join(map(_profile_summary_sql, LABELLED_SOURCES))

DESCRIPTIVE_STATS = f"""
SELECT feature AS column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM {_CARD_VALUES} GROUP BY ALL"""

MISSING_VALUES = f"""
SELECT column_name, n_missing, 100 * n_missing / (SELECT count(*) FROM card_transactions) AS missing_pct,
    (row_number() OVER (ORDER BY n_missing, column_name))::INT AS rank_no
FROM ({" UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing FROM {CARDS}"
    for name in TABLE_SCHEMAS["card_transactions"]
)})
WHERE n_missing > 0"""

IQR_OUTLIERS = _iqr_outliers_sql("card_transactions")

CLASS_BALANCE = """
SELECT label, count(*) AS n_rows, round_even(100 * count(*) / sum(count(*)) OVER (), 3) AS pct
FROM card_transactions WHERE label IS NOT NULL GROUP BY label"""

CORRELATION_MATRIX = f"""
SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM {_CARD_VALUES} a JOIN {_CARD_VALUES} b USING (row_id) GROUP BY ALL"""

FRAUD_RATE_BY_HOUR = f"""
SELECT floor((time_s - 86400 * floor(time_s / 86400)) / 3600)::INT AS hour_of_day, {_FRAUD_RATE_AGGREGATES}
FROM {_LABELLED_CARDS} WHERE time_s IS NOT NULL GROUP BY hour_of_day"""

FRAUD_RATE_BY_SEGMENT = f"""
SELECT dimension, segment, {_FRAUD_RATE_AGGREGATES}
FROM (
    SELECT unnest(['channel', 'category']) AS dimension, unnest([channel, category]) AS segment, label FROM {_LABELLED_CARDS})
WHERE segment IS NOT NULL GROUP BY dimension, segment"""

CLEAN_TRANSACTIONS = deduplicate_sql(CARDS)

CLEAN_AND_FILL_MEDIANS = f"""
SELECT row_id,
    {", ".join(f"coalesce({c}, median({c}) OVER ()) AS {c}" for c in _numeric_columns("anon_transactions", "label"))}, label
FROM ({deduplicate_sql(ANON)})"""
