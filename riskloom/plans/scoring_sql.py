"""DuckDB SQL equivalents of the queries in ``scoring``."""

from riskloom.operators.features import CARD_FEATURES
from riskloom.plans.features_sql import (
    HISTORY_AND_NEW_WITH_FEATURES,
    build_features_sql,
)
from riskloom.schema import MEASURES, TRANSACTION_SCHEMA
from riskloom.sources.tables_sql import NEW_TRANSACTIONS

NUMERIC_INPUT_COLUMNS = ["time_s", "card_id", *MEASURES]
ALL_NUMERIC_COLUMNS = [*NUMERIC_INPUT_COLUMNS, *CARD_FEATURES]
_JSON_TYPES = {
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "string": "'VARCHAR'",
}


def term_value_sql(numeric_columns: list[str]) -> str:
    """Build the expression for a detector term's feature value, given the transaction's numeric columns."""
    return f"""if(levels IS NULL,
        coalesce(CASE feature {" ".join(f"WHEN '{name}' THEN {name}" for name in numeric_columns)} END, center),
        coalesce(list_position(levels, CASE feature WHEN 'category' THEN category WHEN 'channel' THEN channel END), 0)
            - 1)"""


def score_sql(
    source: str,
    detector_filter: str = "detector = 'card_main'",
    numeric_columns: list[str] = ALL_NUMERIC_COLUMNS,
) -> str:
    """Build a subquery that scores each row of ``source`` with every detector matching ``detector_filter``."""
    return f"""(
    WITH cases AS MATERIALIZED (SELECT *, row_number() OVER () AS case_no FROM {source} JOIN detectors ON {detector_filter}),
    sums AS (
        SELECT case_no,
            sum(weight * ({term_value_sql(numeric_columns)} - center) / if(spread = 0, 1, spread) ORDER BY feature) AS total
        FROM cases JOIN detector_terms USING (detector) GROUP BY case_no)
    SELECT *, intercept + coalesce(total, 0) AS margin, 1 / (1 + exp(-margin)) AS risk_score,
        (risk_score >= threshold)::INT AS is_alert,
        CASE WHEN is_alert = 1 THEN 'high' WHEN risk_score >= threshold / 2 THEN 'medium' ELSE 'low' END AS risk_band
    FROM cases LEFT JOIN sums USING (case_no))"""


def request_items_sql(array_field: str) -> str:
    """Build a query that unnests ``array_field`` of each parsed request into typed rows with a type-check flag."""
    type_checks = (
        f"coalesce(json_type(item, '$.{key}'), 'NULL') IN ('NULL', {_JSON_TYPES[dtype]})"
        for key, dtype in TRANSACTION_SCHEMA.items()
    )
    return f"""
    SELECT request_id, item_no::INT AS item_no, json_keys(item) AS keys,
        coalesce(json_type(item) = 'OBJECT', false) AND {" AND ".join(type_checks)} AS is_typed,
        {", ".join(f"try_cast(item ->> '$.{key}' AS {dtype}) AS {key}" for key, dtype in TRANSACTION_SCHEMA.items())}
    FROM (
        SELECT request_id, unnest(objects) AS item, generate_subscripts(objects, 1) AS item_no
        FROM (SELECT request_id, json_extract(body, '$.{array_field}[*]') AS objects FROM requests))"""


PARSED_REQUESTS = """
WITH requests AS (SELECT DISTINCT request_id, if(json_valid(payload), payload, NULL) AS body FROM score_requests)"""
NEW_WITH_FEATURES = f"(SELECT * FROM {HISTORY_AND_NEW_WITH_FEATURES} WHERE is_new)"

SCORE_NEW_TRANSACTIONS = f"""
SELECT row_id, time_s, card_id, margin, risk_score, is_alert, risk_band FROM {score_sql(NEW_WITH_FEATURES)}"""

SCORE_WITHOUT_HISTORY = f"""
SELECT row_id, margin, risk_score, is_alert, risk_band FROM {score_sql(build_features_sql(NEW_TRANSACTIONS), "detector = 'card_legacy'")}"""

TOP_RISK_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY margin DESC, row_id))::INT AS rank_no,
    row_id, time_s, card_id, amount, category, risk_score, risk_band
FROM {score_sql(NEW_WITH_FEATURES)} QUALIFY rank_no <= 10"""

ALERT_SUMMARY = f"""
SELECT detector, threshold, count(row_id) AS n_scored, count(*) FILTER (risk_band = 'high') AS n_alerts,
    count(*) FILTER (risk_band = 'medium') AS n_medium, count(*) FILTER (risk_band = 'low') AS n_low,
    100 * n_alerts / greatest(1, n_scored) AS alert_pct
FROM detectors LEFT JOIN {score_sql(NEW_WITH_FEATURES, "true")} USING (detector, threshold) GROUP BY detector, threshold"""

ANSWER_SCORE_REQUESTS = f"""{PARSED_REQUESTS},
items AS MATERIALIZED (
    SELECT *, true AS is_new FROM ({request_items_sql("transactions")})
    UNION ALL SELECT *, false FROM ({request_items_sql("history")})),
verdicts AS (
    SELECT request_id, CASE
        WHEN json_type(body, '$.transactions') IS DISTINCT FROM 'ARRAY' OR NOT bool_and(is_typed)
            OR json_type(body, '$.history') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
        WHEN count(*) FILTER (is_new) = 0 THEN 'empty'
        WHEN NOT (bool_or('time_s' IN keys) AND bool_or('amount' IN keys)) THEN 'missing_column' ELSE 'ok' END AS status
    FROM requests LEFT JOIN items USING (request_id) GROUP BY request_id, body),
valid AS (SELECT * FROM items JOIN verdicts USING (request_id) WHERE status = 'ok')
SELECT request_id, item_no, valid.status, valid.time_s, valid.card_id, risk_score, is_alert, risk_band
FROM valid LEFT JOIN {score_sql(build_features_sql("valid", "time_s, is_new, item_no", "request_id"))}
    USING (request_id, is_new, item_no)
WHERE is_new
UNION ALL BY NAME SELECT request_id, 0 AS item_no, status FROM verdicts WHERE status != 'ok'"""
