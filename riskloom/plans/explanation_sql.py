"""DuckDB reference SQL for the ``explanation`` queries that have exact results."""

from riskloom.plans.features_sql import CARDS_WITH_FEATURES
from riskloom.plans.scoring_sql import (
    ALL_NUMERIC_COLUMNS,
    NEW_WITH_FEATURES,
    NUMERIC_INPUT_COLUMNS,
    score_sql,
    term_value_sql,
)
from riskloom.sources.tables_sql import CARDS, NEW_TRANSACTIONS


def _detector_terms_sql(detector: str) -> str:
    slope = "weight / if(spread = 0, 1, spread)"
    return f"SELECT * EXCLUDE (detector), {slope} AS slope FROM detector_terms WHERE detector = '{detector}'"


def _mode_sql(column: str) -> str:
    by_frequency = f"SELECT {column} FROM history WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1"
    return f"({by_frequency} LIMIT 1) AS {column}"


OCCLUSION_EXPLANATIONS = f"""
WITH terms AS ({_detector_terms_sql("card_main")}),
history AS MATERIALIZED {CARDS_WITH_FEATURES},
typical AS (
    SELECT *, {_mode_sql("category")}, {_mode_sql("channel")}
    FROM (SELECT {", ".join(f"median({name}::DOUBLE) AS {name}" for name in ALL_NUMERIC_COLUMNS)} FROM history)),
usual AS (SELECT terms.*, {term_value_sql(ALL_NUMERIC_COLUMNS)} AS usual_value FROM typical JOIN terms ON true),
effects AS (
    SELECT row_id, feature, slope * ({term_value_sql(ALL_NUMERIC_COLUMNS)} - usual_value) AS logit_effect, risk_score
    FROM {score_sql(NEW_WITH_FEATURES)} JOIN usual ON is_alert = 1)
SELECT row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY round(abs(logit_effect), 6) DESC, feature))::INT AS rank_no,
    feature, logit_effect, risk_score
FROM effects QUALIFY rank_no <= 6"""

LINEAR_ATTRIBUTIONS = f"""
WITH terms AS ({_detector_terms_sql("raw_only")}),
background AS (
    SELECT feature, levels, center, slope, favg({term_value_sql(NUMERIC_INPUT_COLUMNS)}) AS mean
    FROM {CARDS} JOIN terms ON true GROUP BY ALL),
shares AS (
    SELECT row_id, feature, slope * ({term_value_sql(NUMERIC_INPUT_COLUMNS)} - mean) AS contribution
    FROM {NEW_TRANSACTIONS} JOIN background ON true)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY abs(contribution) DESC, feature))::INT AS rank_no,
    feature, contribution,
    (SELECT intercept FROM detectors WHERE detector = 'raw_only')
        + (SELECT sum(slope * (mean - center)) FROM background) AS base_value
FROM shares QUALIFY rank_no <= 5"""
