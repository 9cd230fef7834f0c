"""DuckDB reference SQL for the ``features`` queries, using a naive self-join of each row to its prior rows."""

from riskloom.operators.features import CARD_FEATURES, GLOBAL_FEATURES
from riskloom.operators.history import SPENDING_FEATURES, VELOCITY_FEATURES
from riskloom.sources.tables_sql import ANON, CARDS, NEW_TRANSACTIONS, unpivot_sql


def build_features_sql(
    source: str, order_by: str = "time_s, row_id", partition_by: str = "0"
) -> str:
    """Build a subquery that adds features to the timestamped rows of ``source``, per ``partition_by`` group."""
    return f"""(
    WITH ordered AS (
        SELECT *, {partition_by} AS scope, row_number() OVER (ORDER BY {partition_by}::BIGINT, {order_by}) AS seq,
            time_s - 86400 * floor(time_s / 86400) AS second_of_day
        FROM {source} WHERE time_s IS NOT NULL),
    filled AS MATERIALIZED (
        SELECT *, coalesce(
            amount,
            median(amount) OVER (PARTITION BY scope ORDER BY seq ROWS UNBOUNDED PRECEDING),
            arg_min(amount, seq) OVER (PARTITION BY scope),
            0) AS filled_amount
        FROM ordered),
    past AS (
        SELECT own.seq,
            count(*) FILTER (p.time_s >= own.time_s - 3600) AS prior_cnt_1h,
            count(*) FILTER (p.time_s >= own.time_s - 86400) AS prior_cnt_24h,
            coalesce(fsum(p.filled_amount) FILTER (p.time_s >= own.time_s - 3600), 0) AS prior_sum_1h,
            coalesce(fsum(p.filled_amount) FILTER (p.time_s >= own.time_s - 86400), 0) AS prior_sum_24h,
            max(p.time_s) AS previous_time, favg(p.filled_amount) AS prior_mean,
            count(*) FILTER (p.category = own.category) AS n_alike
        FROM filled own LEFT JOIN filled p ON p.scope = own.scope AND p.card_id = own.card_id AND p.seq < own.seq
        GROUP BY own.seq)
    SELECT *, floor(second_of_day / 3600)::INT AS hour_of_day,
        sin(2 * pi() * second_of_day / 86400) AS hour_sin, cos(2 * pi() * second_of_day / 86400) AS hour_cos,
        (hour_of_day <= 5)::INT AS is_night, CASE WHEN filled_amount > -1 THEN ln(1 + filled_amount) END AS log_amount,
        if(card_id IS NULL, 0, coalesce(time_s - previous_time, 2592000)) AS secs_since_prev,
        if(card_id IS NULL, 1, coalesce(prior_mean, filled_amount)) AS hist_mean_amount,
        filled_amount / greatest(hist_mean_amount, 1e-6) AS amount_vs_hist_mean,
        (card_id IS NOT NULL AND category IS NOT NULL AND n_alike = 0)::INT AS is_new_category
    FROM filled JOIN past USING (seq))"""


CARDS_WITH_FEATURES = build_features_sql(CARDS)
HISTORY_AND_NEW = f"(SELECT *, false AS is_new FROM {CARDS} UNION ALL BY NAME SELECT *, true AS is_new FROM {NEW_TRANSACTIONS})"
HISTORY_AND_NEW_WITH_FEATURES = build_features_sql(
    HISTORY_AND_NEW, "time_s, is_new, row_id"
)
_EARLIER_HALF = f"""(
    SELECT * FROM {CARDS} WHERE time_s IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY time_s, row_id) <= count(*) OVER () // 2)"""

CAUSAL_AMOUNT_FILL = f"SELECT row_id, amount IS NULL AS was_missing, filled_amount FROM {CARDS_WITH_FEATURES}"

CARD_VELOCITY = (
    f"SELECT row_id, {', '.join(VELOCITY_FEATURES)} FROM {CARDS_WITH_FEATURES}"
)

CARD_SPENDING_HISTORY = (
    f"SELECT row_id, {', '.join(SPENDING_FEATURES)} FROM {CARDS_WITH_FEATURES}"
)

ALL_CARD_FEATURES = (
    f"SELECT row_id, {', '.join(CARD_FEATURES)} FROM {CARDS_WITH_FEATURES}"
)

ALL_GLOBAL_FEATURES = f"""
SELECT row_id, {", ".join(GLOBAL_FEATURES)} FROM {build_features_sql(f"(SELECT *, 0 AS card_id, '' AS category FROM {ANON})")}"""

FEATURE_LEAKAGE_CHECK = f"""
SELECT feature, count(*) AS n_compared,
    count(*) FILTER (abs(past.value - whole.value) > 1e-6 * greatest(1, abs(whole.value))
        OR (past.value IS NULL) != (whole.value IS NULL)) AS n_changed,
    coalesce(sum(abs(past.value)), 0) AS abs_total
FROM {unpivot_sql(build_features_sql(_EARLIER_HALF), CARD_FEATURES)} past
JOIN {unpivot_sql(CARDS_WITH_FEATURES, CARD_FEATURES)} whole USING (row_id, feature) GROUP BY ALL"""

CARD_STATE_UPSERT = f"""
SELECT card_id, count(*) AS n_rows, count(amount) AS n_amounts, coalesce(sum(amount), 0) AS amount_sum,
    max(time_s) AS last_time_s, list_sort(list_distinct(list(category))) AS categories,
    count(*) FILTER (is_recent) AS recent_cnt, coalesce(sum(amount) FILTER (is_recent), 0) AS recent_sum,
    max(batch_no) AS last_batch_no
FROM (
    SELECT *, time_s >= max(time_s) OVER (PARTITION BY card_id) - 86400 AS is_recent
    FROM {HISTORY_AND_NEW} WHERE card_id IS NOT NULL AND time_s IS NOT NULL)
GROUP BY card_id"""

FEATURE_TABLE_MERGE = f"""
SELECT if(is_new, 'insert', 'update') AS change_type, row_id, prior_cnt_1h, prior_cnt_24h, secs_since_prev
FROM {HISTORY_AND_NEW_WITH_FEATURES}
EXCEPT SELECT 'update', row_id, prior_cnt_1h, prior_cnt_24h, secs_since_prev FROM {CARDS_WITH_FEATURES}"""
