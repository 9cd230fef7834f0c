"""DuckDB SQL batch queries that reproduce the final output tables of ``streams``."""

from riskloom.operators.card_state import STATE_FEATURES
from riskloom.plans.features_sql import HISTORY_AND_NEW, build_features_sql
from riskloom.plans.monitoring_sql import psi_sql
from riskloom.plans.scoring_sql import (
    NUMERIC_INPUT_COLUMNS,
    PARSED_REQUESTS,
    request_items_sql,
    score_sql,
)
from riskloom.schema import MEASURES, TRANSACTION_SCHEMA
from riskloom.sources.tables_sql import CARDS, NEW_TRANSACTIONS, unpivot_sql

_DELIVERIES = "(SELECT DISTINCT batch_no AS delivery FROM new_transactions)"
_ROWS_AS_OF_DELIVERY = f"(SELECT * FROM {HISTORY_AND_NEW} JOIN {_DELIVERIES} ON coalesce(batch_no <= delivery, true))"
_FEATURES_AS_OF_DELIVERY = build_features_sql(
    _ROWS_AS_OF_DELIVERY, "time_s, is_new, batch_no, row_id", "delivery"
)

STREAM_INGEST_REQUESTS = f"""{PARSED_REQUESTS}
SELECT * EXCLUDE (keys, is_typed) FROM ({request_items_sql("transactions")})
QUALIFY bool_and(is_typed) OVER (PARTITION BY request_id)"""

STREAM_DEDUP = f"""
SELECT * FROM {NEW_TRANSACTIONS} QUALIFY row_number() OVER (PARTITION BY {", ".join(TRANSACTION_SCHEMA)} ORDER BY batch_no, row_id) = 1"""

STREAM_CARD_FEATURES = f"""
WITH complete AS (
    SELECT *, if(time_s < max(time_s) OVER earlier_deliveries, 'late', 'ok') AS status
    FROM {NEW_TRANSACTIONS} WHERE card_id IS NOT NULL AND time_s IS NOT NULL AND amount IS NOT NULL
    WINDOW earlier_deliveries AS (
        PARTITION BY card_id ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT row_id, coalesce(complete.status, 'incomplete') AS status, {", ".join(STATE_FEATURES)}
FROM new_transactions LEFT JOIN complete USING (row_id)
LEFT JOIN {build_features_sql("(SELECT * FROM complete WHERE status = 'ok')", "time_s, batch_no, row_id")} USING (row_id)"""

STREAM_SCORE_WITH_HISTORY = f"""
SELECT row_id, batch_no, risk_score, is_alert, risk_band
FROM {score_sql(f"(SELECT * FROM {_FEATURES_AS_OF_DELIVERY} WHERE batch_no = delivery)")}"""

STREAM_ALERT_RATE = f"""
SELECT width_s, window_start_s, count(*) AS n_scored, sum(is_alert)::BIGINT AS n_alerts,
    100 * avg(is_alert) AS alert_pct
FROM (
    SELECT width_s, is_alert, floor(time_s / 3600)::BIGINT * 3600 - unnest(range(0, width_s, 3600)) AS window_start_s
    FROM (SELECT *, unnest([3600, 86400]) AS width_s FROM {score_sql(NEW_TRANSACTIONS, "detector = 'raw_only'", NUMERIC_INPUT_COLUMNS)})
    WHERE time_s IS NOT NULL)
GROUP BY ALL"""

STREAM_DRIFT = f"""
SELECT * EXCLUDE (n_expected) FROM ({psi_sql(
    f'''SELECT delivery AS batch_no, feature, value AS expected
    FROM {unpivot_sql(CARDS, MEASURES)} JOIN {_DELIVERIES} ON true
    UNION ALL BY NAME SELECT batch_no, feature, value AS actual FROM {unpivot_sql(NEW_TRANSACTIONS, MEASURES, "batch_no")}''',
    "batch_no, feature",
)})"""
