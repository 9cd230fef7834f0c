"""DuckDB reference SQL for the ``preparation`` queries."""

from riskloom.operators.features import CARD_FEATURES
from riskloom.plans.features_sql import build_features_sql
from riskloom.plans.profiling_sql import deduplicate_sql
from riskloom.schema import MEASURES, TABLE_SCHEMAS, WIDE_SIGNALS
from riskloom.sources.tables_sql import ANON, CARDS, unpivot_sql


def _temporal_split_sql(source: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (ORDER BY time_s, row_id) AS seq_no, count(*) OVER () AS n, n - n // 4 AS m,
        CASE WHEN seq_no > m THEN 'test' WHEN seq_no > m - m // 5 THEN 'validation' ELSE 'train' END AS split
    FROM {source} WHERE time_s IS NOT NULL)"""


def category_code_sql(column: str, fit_source: str) -> str:
    """Build SQL for a value's zero-based index in the sorted categories of ``fit_source``, or -1 if not found."""
    levels = f"(SELECT list_sort(list_distinct(list({column}))) FROM {fit_source})"
    return f"coalesce(list_position({levels}, {column}) - 1, -1)"


def _scaled_columns_sql(column: str, prefix: str) -> str:
    iqr = (
        f"quantile_cont({column}, 0.75) OVER () - quantile_cont({column}, 0.25) OVER ()"
    )
    stddev = f"stddev_pop({column}) OVER ()"
    return f"""({column} - median({column}) OVER ()) / coalesce(nullif({iqr}, 0), 1) AS {prefix}_robust,
        ({column} - avg({column}) OVER ()) / coalesce(nullif({stddev}, 0), 1) AS {prefix}_standard"""


_CLEANED_CARDS = f"({deduplicate_sql(CARDS, 'label IN (0, 1)')})"
NUMERIC_FEATURES = [*MEASURES, *CARD_FEATURES]

PREPARE_TRAINING_TABLE = f"""
SELECT {", ".join([*TABLE_SCHEMAS["card_transactions"], *CARD_FEATURES])}, split FROM {_temporal_split_sql(build_features_sql(_CLEANED_CARDS))}"""

FEATURE_MATRIX = f"""
WITH prepared AS MATERIALIZED ({PREPARE_TRAINING_TABLE}),
train AS (SELECT * FROM prepared WHERE split = 'train'),
filled AS (
    SELECT row_id, split, feature,
        coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature), 0) AS x
    FROM {unpivot_sql("prepared", NUMERIC_FEATURES, "row_id, split")}),
scaling AS (
    SELECT feature, median(x) AS center, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS spread
    FROM filled WHERE split = 'train' GROUP BY feature),
numbers AS (
    SELECT row_id,
        list((x - center) / if(spread < 1e-9, 1, spread) ORDER BY list_position({NUMERIC_FEATURES}, feature)) AS scaled
    FROM filled JOIN scaling USING (feature) GROUP BY row_id)
SELECT row_id, split, label, scaled || [{category_code_sql("category", "train")}, {category_code_sql("channel", "train")}]::DOUBLE[] AS features
FROM prepared JOIN numbers USING (row_id)"""

FIT_PREPROCESSOR = f"""
SELECT feature, count(*) - count(value) AS n_missing, max(fill) AS fill_value, median(x) AS center,
    coalesce(nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0), 1) AS spread
FROM (
    SELECT *, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill, coalesce(value, fill) AS x
    FROM {unpivot_sql(_temporal_split_sql(ANON), [*WIDE_SIGNALS, "amount"], "split")} WHERE split = 'train')
GROUP BY feature"""

ENCODE_CATEGORIES = f"""
SELECT row_id, {category_code_sql("category", "card_transactions")} AS category_code,
    {category_code_sql("channel", "card_transactions")} AS channel_code
FROM new_transactions"""

SCALE_WHOLE_TABLE = f"SELECT row_id, {_scaled_columns_sql('amount', 'amount')}, {_scaled_columns_sql('distance_km', 'distance')} FROM {CARDS}"

TEMPORAL_SPLIT = f"SELECT row_id, seq_no, split FROM {_temporal_split_sql(CARDS)}"

EXPANDING_WINDOW_FOLDS = f"""
SELECT fold::INT AS fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_valid,
    count(*) FILTER (trains AND label = 1) AS frauds_train, count(*) FILTER (NOT trains AND label = 1) AS frauds_valid,
    min(time_s) FILTER (NOT trains) AS valid_from_s, max(time_s) FILTER (NOT trains) AS valid_to_s,
    frauds_train >= 5 AND frauds_valid >= 2 AS usable
FROM (
    SELECT *, seq_no <= m - (5 - fold) * (m // 5) AS trains
    FROM (
        SELECT *, unnest([1, 2, 3, 4]) AS fold FROM {_temporal_split_sql(f"(SELECT * FROM {CARDS} WHERE label IN (0, 1))")})
    WHERE m >= 5 AND seq_no <= m - (4 - fold) * (m // 5))
GROUP BY fold"""

SPLIT_SUMMARY_AND_WEIGHTS = f"""
SELECT split, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_frauds, 100 * n_frauds / n_rows AS fraud_pct,
    if(split = 'train', n_rows / nullif(2 * (n_rows - n_frauds), 0), NULL) AS weight_legit,
    if(split = 'train', n_rows / nullif(2 * n_frauds, 0), NULL) AS weight_fraud,
    if(split = 'train', (n_rows - n_frauds) / greatest(1, n_frauds), NULL) AS pos_weight,
    if(split = 'train', least(pos_weight, 50), NULL) AS pos_weight_capped
FROM {_temporal_split_sql(_CLEANED_CARDS)} GROUP BY split"""
