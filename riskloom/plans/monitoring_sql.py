"""DuckDB reference SQL for the ``monitoring`` queries."""

from riskloom.plans.evaluation_sql import EVALUATION_CTES, bin_index_sql, edges
from riskloom.plans.monitoring import REPORTED_METRICS
from riskloom.plans.preparation_sql import NUMERIC_FEATURES, PREPARE_TRAINING_TABLE
from riskloom.sources.tables_sql import unpivot_sql


def psi_sql(values_query: str, group_keys: str) -> str:
    """Build SQL for the population stability index per group, from rows with an ``expected`` or ``actual`` value."""
    return f"""
    WITH sides AS MATERIALIZED ({values_query}),
    sized AS (
        SELECT {group_keys}, count(expected) AS n_expected, count(actual) AS n_actual, {edges("expected")} AS edges
        FROM sides GROUP BY {group_keys}),
    bins AS (
        SELECT {group_keys}, n_expected, n_actual, len(edges) AS n_edges, {bin_index_sql("coalesce(expected, actual)")} AS bin,
            greatest(count(expected) / n_expected, 1e-4) AS e, greatest(count(actual) / n_actual, 1e-4) AS a
        FROM sides JOIN sized USING ({group_keys}) GROUP BY {group_keys}, n_expected, n_actual, n_edges, bin)
    SELECT {group_keys}, n_expected, n_actual,
        CASE WHEN n_expected = 0 OR n_actual = 0 THEN NULL WHEN max(n_edges) < 3 THEN 0
            ELSE sum((a - e) * ln(a / e)) END AS psi,
        CASE WHEN psi IS NULL THEN 'unknown' WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'attention'
            ELSE 'shifted' END AS status
    FROM bins GROUP BY {group_keys}, n_expected, n_actual"""


FEATURE_DRIFT = psi_sql(
    f"""
    SELECT feature, if(split = 'train', round(value, 6), NULL) AS expected,
        if(split = 'test', round(value, 6), NULL) AS actual
    FROM {unpivot_sql(f"({PREPARE_TRAINING_TABLE})", NUMERIC_FEATURES, "split")}""",
    "feature",
)

SCORE_DRIFT = psi_sql(
    """
    SELECT model, if(split = 'validation', score, NULL) AS expected, if(split = 'test', score, NULL) AS actual
    FROM (SELECT DISTINCT * FROM model_scores WHERE NOT isnan(score))""",
    "model",
)

PUBLISH_RUN_REPORT = f"""{EVALUATION_CTES},
best AS (
    SELECT model AS best_model, threshold AS best_threshold, psi AS best_score_psi
    FROM comparison JOIN ({SCORE_DRIFT}) USING (model) WHERE is_best)
SELECT model, feature AS metric, value AS metric_value, 'backtest' AS run_id, best.*
FROM {unpivot_sql("comparison", list(REPORTED_METRICS), "model")} LEFT JOIN best ON true"""
