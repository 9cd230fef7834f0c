"""DuckDB reference SQL for the non-random ``balancing`` queries, using brute-force nearest-neighbour search."""

from riskloom.plans.preparation_sql import category_code_sql
from riskloom.schema import SIGNALS
from riskloom.sources.tables_sql import UNTIMED

_IMPUTED_FEATURES_SQL = ", ".join(
    f"coalesce({name}, median({name}) OVER (), 0)" for name in ("distance_km", *SIGNALS)
)
_POINTS_CTES = f"""
WITH labelled AS (SELECT * FROM {UNTIMED} WHERE label IN (0, 1)),
points AS MATERIALIZED (
    SELECT row_id, label, [{_IMPUTED_FEATURES_SQL}, {category_code_sql("category", "labelled")}, {category_code_sql("channel", "labelled")}] AS point
    FROM labelled)"""


def _five_nearest_sql(candidate_filter: str) -> str:
    return f"""
    SELECT a.row_id,
        (row_number() OVER (
            PARTITION BY a.row_id ORDER BY round(list_distance(a.point, b.point) ** 2, 8), b.row_id))::INT AS rank_no,
        b.row_id AS neighbour_row_id, list_distance(a.point, b.point) AS distance, b.label
    FROM points a JOIN points b ON a.row_id != b.row_id WHERE a.label = 1 AND {candidate_filter} QUALIFY rank_no <= 5"""


FRAUD_NEIGHBOURS = (
    f"{_POINTS_CTES} SELECT * EXCLUDE (label) FROM ({_five_nearest_sql('b.label = 1')})"
)

BALANCE_REPORT = f"""{_POINTS_CTES},
sizes AS (SELECT count(*) FILTER (label = 0) AS legit, count(*) FILTER (label = 1) AS frauds FROM points),
exposure AS (
    SELECT count(*) AS r, sum(r) OVER () AS total FROM ({_five_nearest_sql("true")}) WHERE label = 0 GROUP BY row_id),
outcomes AS (
    SELECT *, if(frauds >= 2 AND frauds < legit, legit - frauds, 0) AS gap,
        (SELECT coalesce(sum(round_even(gap * r / total, 0)), 0)::BIGINT FROM exposure) AS adaptive
    FROM sizes),
strategies AS (
    SELECT *, unnest(['none', 'class_weight', 'undersample', 'smote', 'adasyn']) AS strategy,
        unnest([legit, legit, least(legit, frauds), legit, legit]) AS legit_after,
        unnest([frauds, frauds, frauds, frauds + gap, frauds + adaptive]) AS frauds_after
    FROM outcomes)
SELECT * FROM (
    SELECT strategy, unnest([0, 1]) AS label, unnest([legit, frauds]) AS n_before,
        unnest([legit_after, frauds_after]) AS n_after
    FROM strategies)
WHERE n_before + n_after > 0"""
