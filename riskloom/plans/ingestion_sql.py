"""DuckDB reference SQL for the ``ingestion`` queries."""

from riskloom.schema import LABELLED_TRANSACTION_SCHEMA, LABELLED_SOURCES, TABLE_SCHEMAS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|),'


def _try_cast_sql(column: str, dtype: str) -> str:
    if dtype == "string":
        return column
    if dtype == "double":
        return f"if(isfinite(try_cast({column} AS DOUBLE)), try_cast({column} AS DOUBLE), NULL)"
    return f"if(try_cast({column} AS DECIMAL(38, 18)) % 1 = 0, try_cast({column} AS {dtype}), NULL)"


_PARSED_LINES_CTE = f"""
WITH bare AS (
    SELECT line_id, file_id, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
        regexp_replace(regexp_replace(line_text, '^' || chr(65279), ''), chr(13) || '$', '') AS line
    FROM upload_lines),
split AS (
    SELECT *, regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN})*') AS is_closed,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
    FROM bare),
headers AS (SELECT file_id, fields AS header FROM split WHERE is_header),
texts AS (
    SELECT line_id, file_id, is_closed AND len(fields) <= len(header) AS is_shaped,
        [if(f IN ('', 'NA', 'NaN', 'null'), NULL, f) FOR f IN fields] AS given,
        {", ".join(f"given[list_position(header, '{name}')] AS {name}" for name in LABELLED_TRANSACTION_SCHEMA)}
    FROM split JOIN headers USING (file_id) WHERE NOT is_header AND line != ''),
judged AS (
    SELECT *, is_shaped AND {" AND ".join(
        f"({name} IS NULL OR {_try_cast_sql(name, dtype)} IS NOT NULL)" for name, dtype in LABELLED_TRANSACTION_SCHEMA.items()
    )} AS is_ok
    FROM texts),
lines AS (
    SELECT line_id, file_id, if(is_ok, 'ok', 'rejected') AS status,
        {", ".join(f"if(is_ok, {_try_cast_sql(name, dtype)}, NULL) AS {name}" for name, dtype in LABELLED_TRANSACTION_SCHEMA.items())}
    FROM judged)"""


def _validation_report_sql(counts_query: str) -> str:
    return f"""
    SELECT * EXCLUDE (header, n_bad, is_accepted, has_history),
        if(is_accepted, 'time_s' NOT IN header, NULL) AS warn_no_time,
        if(is_accepted, 'amount' NOT IN header, NULL) AS warn_no_amount,
        if(is_accepted, n_frauds < 200, NULL) AS warn_few_frauds,
        if(is_accepted, if(has_history, if('card_id' IN header, 'card', 'global'), 'none'), NULL) AS feature_mode,
        if(is_accepted, if(has_history, 'temporal', 'stratified'), NULL) AS split_mode
    FROM (
        SELECT *, CASE WHEN 'label' NOT IN header THEN 'no_label' WHEN n_bad > 0 THEN 'bad_label'
                WHEN n_frauds < 30 THEN 'too_few_frauds' ELSE 'accepted' END AS verdict,
            verdict = 'accepted' AS is_accepted, list_has_all(header, ['time_s', 'amount']) AS has_history
        FROM ({counts_query}))"""


_LABEL_COUNTS = "count(*) FILTER (label = 1) AS n_frauds, count(*) FILTER (label NOT IN (0, 1)) AS n_bad"

INGEST_TRANSACTION_FILES = f"{_PARSED_LINES_CTE} SELECT * FROM lines"

VALIDATE_TRANSACTION_FILES = _PARSED_LINES_CTE + _validation_report_sql(f"""
    SELECT file_id, header, count(*) FILTER (status = 'ok') AS n_rows,
        count(*) FILTER (status = 'rejected') AS n_rejected, {_LABEL_COUNTS}
    FROM headers LEFT JOIN lines USING (file_id) GROUP BY ALL""")

VALIDATE_SOURCES = _validation_report_sql(
    " UNION ALL ".join(
        f"SELECT '{name}' AS source_table, {list(TABLE_SCHEMAS[name])} AS header, count(*) AS n_rows, {_LABEL_COUNTS}"
        f" FROM {name}"
        for name in LABELLED_SOURCES
    )
)
