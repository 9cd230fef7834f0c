"""DuckDB reference SQL for the ``evaluation`` queries that have exact results."""


def quantile(sorted_list: str, numerator: str, denominator: int) -> str:
    """Return SQL for the ``numerator / denominator`` quantile of ``sorted_list``, using linear interpolation."""
    position = f"(({numerator}) * (len({sorted_list}) - 1))"
    low, high = (
        f"{sorted_list}[({position} + {offset}) // {denominator} + 1]"
        for offset in (0, denominator - 1)
    )
    return f"({low} + ({high} - {low}) * ({position} % {denominator} / {denominator}))"


def edges(values: str) -> str:
    """Return a SQL aggregate for the sorted, distinct decile edges of ``values``, including the min and max."""
    deciles = f"[{quantile('ordered', 'i', 10)} FOR i IN range(11)]"
    sorted_list = f"list_sort(list({values}) FILTER ({values} IS NOT NULL))"
    return f"[list_sort(list_distinct({deciles})) FOR ordered IN [{sorted_list}]][1]"


def bin_index_sql(value: str) -> str:
    return f"len([edge FOR edge IN edges[2:-2] IF edge <= {value}])"


def _decision_metrics_sql(relation: str, keys: str) -> str:
    """Return SQL for decision metrics. ``relation`` must include ``threshold``, ``review_cost`` and ``fn_factor``."""
    return f"""
    SELECT {keys}, threshold,
        count(*) FILTER (score >= threshold AND fraud) AS tp, count(*) FILTER (score >= threshold AND NOT fraud) AS fp,
        count(*) FILTER (score < threshold AND fraud) AS fn, count(*) FILTER (score < threshold AND NOT fraud) AS tn,
        tp + fp AS alerts, tp / greatest(1, alerts) AS precision, tp / greatest(1, tp + fn) AS recall,
        2 * tp / greatest(1, 2 * tp + fp + fn) AS f1, fp / greatest(1, fp + tn) AS fpr,
        (tp * tn - fp * fn) / greatest(1, sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))) AS mcc,
        list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
        fn_factor * fsum(if(fraud AND score < threshold, amount, 0)) AS missed_loss,
        fn_factor * fsum(if(fraud, amount, 0)) AS baseline_loss, review_cost * alerts + missed_loss AS total_cost,
        baseline_loss - total_cost AS saving, if(baseline_loss > 0, saving / baseline_loss, 0) AS saving_share
    FROM {relation} GROUP BY {keys}, threshold, review_cost, fn_factor"""


def _chosen_thresholds_sql(rules_table: str) -> str:
    """Return SQL that selects the best validation candidate and threshold per model and rule in ``rules_table``."""
    return f"""
    SELECT *, strategy = 'cost' AND round(cost, 6) >= round(fn_factor * all_fraud, 6) AS stays_silent,
        CASE WHEN strategy = 'default' THEN 0.5 WHEN stays_silent THEN top_score + 1e-9 ELSE score END AS threshold
    FROM (
        SELECT *, review_cost * alerts + fn_factor * missed AS cost,
            tp / alerts AS precision, tp / greatest(1, p) AS recall,
            if(strategy = 'f2', 5 * tp / (4 * p + alerts), 2 * tp / (p + alerts)) AS f_score
        FROM points JOIN {rules_table} ON split = 'validation')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rule, model
        ORDER BY CASE strategy WHEN 'cost' THEN round(cost, 6)
            WHEN 'recall' THEN if(recall >= recall_target, -precision, 1)
            ELSE -f_score END, if(strategy = 'cost', -score, score))"""


EVALUATION_CTES = f"""
WITH scores AS (SELECT DISTINCT *, label = 1 AS fraud FROM model_scores WHERE NOT isnan(score)),
points AS (
    SELECT model, split, score, count(*) AS step_n, count(*) FILTER (fraud) AS step_tp,
        (sum(step_n) OVER falling)::BIGINT AS alerts, (sum(step_tp) OVER falling)::BIGINT AS tp, alerts - tp AS fp,
        (sum(step_n) OVER whole)::BIGINT AS n, (sum(step_tp) OVER whole)::BIGINT AS p,
        fsum(if(fraud, amount, 0)) AS step_amount, fsum(step_amount) OVER whole AS all_fraud,
        max(score) OVER whole AS top_score,
        coalesce(fsum(step_amount) OVER (falling ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS missed,
        alerts = step_n OR lead([step_n, step_tp]) OVER falling IS DISTINCT FROM [step_n, step_tp] AS is_corner
    FROM scores GROUP BY model, split, score
    WINDOW whole AS (PARTITION BY model, split), falling AS (PARTITION BY model, split ORDER BY score DESC)),
queue AS (
    SELECT *, row_number() OVER riskiest AS rank_no, count(*) FILTER (fraud) OVER riskiest AS caught,
        count(*) OVER whole AS n, count(*) FILTER (fraud) OVER whole AS p,
        rank() OVER (whole ORDER BY score) + (count(*) OVER (PARTITION BY model, split, score) - 1) / 2 AS mid_rank,
        avg(fraud::INT) OVER (whole ORDER BY score DESC) AS precision_here
    FROM scores
    WINDOW whole AS (PARTITION BY model, split), riskiest AS (PARTITION BY model, split ORDER BY score DESC, case_id)),
ranking AS (
    SELECT model, split, n AS n_cases, p AS n_frauds, coalesce(avg(precision_here) FILTER (fraud), 0) AS pr_auc,
        (sum(mid_rank) FILTER (fraud) - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS roc_auc,
        if(starts_with(model, 'novelty_'), NULL, avg((least(greatest(score, 0), 1) - fraud::INT) ** 2)) AS brier
    FROM queue GROUP BY model, split, n, p),
reviewed AS (
    SELECT model, split, rank_no AS n_reviewed, caught AS frauds_found, caught / rank_no AS precision_top,
        caught / greatest(1, p) AS recall_top
    FROM queue WHERE rank_no = greatest(1, round_even(n / 100, 0))),
standard_rules AS (
    SELECT strategy AS rule, strategy, 5::DOUBLE AS review_cost, 1::DOUBLE AS fn_factor, 0.8::DOUBLE AS recall_target
    FROM (SELECT unnest(['default', 'f1', 'f2', 'recall', 'cost']) AS strategy)),
chosen AS ({_chosen_thresholds_sql("standard_rules")}),
tested AS ({_decision_metrics_sql(
    "scores JOIN (SELECT model, strategy, threshold, review_cost, fn_factor FROM chosen) USING (model)"
    " WHERE split = 'test'",
    "model, strategy",
)}),
comparison AS (
    SELECT model, (row_number() OVER (ORDER BY round(val_pr_auc, 9) DESC, model))::INT AS rank_no,
        NOT starts_with(model, 'novelty_') AND 1 = row_number() OVER (
            PARTITION BY starts_with(model, 'novelty_') ORDER BY round(val_pr_auc, 9) DESC, model) AS is_best,
        val_pr_auc, threshold, pr_auc, roc_auc, brier, precision_top, recall_top,
        tp, fp, fn, tn, precision, recall, f1, mcc, missed_loss, saving_share
    FROM ranking JOIN reviewed USING (model, split) JOIN tested USING (model)
    JOIN (SELECT model, pr_auc AS val_pr_auc FROM ranking WHERE split = 'validation') USING (model)
    WHERE split = 'test' AND strategy = 'cost')
"""

RANKING_METRICS = f"{EVALUATION_CTES} SELECT * FROM ranking"

REVIEW_CAPACITY_METRICS = f"""{EVALUATION_CTES}
SELECT * FROM reviewed JOIN (
    SELECT model, split,
        max(CASE WHEN p > 0 AND p < n THEN if(is_corner AND fp * 1000 <= n - p, tp / p, 0) END) AS recall_at_fpr
    FROM points GROUP BY ALL) USING (model, split)"""

DECISION_METRICS = f"""{EVALUATION_CTES},
at_one_half AS (SELECT *, 0.5::DOUBLE AS threshold, 5 AS review_cost, 1 AS fn_factor FROM scores)
SELECT * EXCLUDE (threshold) FROM ({_decision_metrics_sql("at_one_half", "model, split")})"""

CONFUSION_MATRICES = f"""{EVALUATION_CTES}
SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted, unnest([tn, fp, fn, tp]) AS n_cases
FROM comparison"""

ENSEMBLE_SCORES = f"""{EVALUATION_CTES},
members AS (
    SELECT model, pr_auc AS weight, row_number() OVER (ORDER BY round(pr_auc, 9) DESC, model) AS place
    FROM ranking WHERE split = 'validation' AND NOT starts_with(model, 'novelty_')
    QUALIFY place <= 3 AND count(*) OVER () > 1)
SELECT *, (score >= 0.5)::INT AS predicted FROM (
    SELECT case_id, split, list(model ORDER BY place) AS members,
        if(sum(weight) = 0, avg(score), sum(weight * score) / sum(weight)) AS score
    FROM scores JOIN members USING (model) GROUP BY case_id, split)"""

ENSEMBLE_DECISION_METRICS = f"""
WITH predictions AS (
    SELECT split, predicted AS score, label = 1 AS fraud, amount, 1 AS threshold, 5 AS review_cost, 1 AS fn_factor
    FROM ({ENSEMBLE_SCORES})
    JOIN (SELECT DISTINCT case_id, split, label, amount FROM model_scores) USING (case_id, split))
SELECT * EXCLUDE (threshold) FROM ({_decision_metrics_sql("predictions", "split")})"""

METRIC_BARS = f"""{EVALUATION_CTES}
SELECT model, rank_no, unnest(['pr_auc', 'roc_auc', 'precision', 'recall', 'f1']) AS metric,
    unnest([pr_auc, roc_auc, precision, recall, f1]) AS metric_value
FROM comparison"""

MODEL_COMPARISON = f"{EVALUATION_CTES} SELECT * FROM comparison"

REPRESENTATIVE_ALERT = f"""{EVALUATION_CTES}
SELECT model, threshold, tp AS n_detected, case_id, score, label, amount
FROM scores JOIN comparison USING (model)
WHERE split = 'test' AND NOT starts_with(model, 'novelty_') AND (tp = 0 OR (fraud AND score >= threshold))
QUALIFY row_number() OVER (PARTITION BY model ORDER BY if(tp = 0, -score, score), case_id) = tp // 2 + 1"""

THRESHOLD_FBETA = f"""{EVALUATION_CTES}
SELECT model, strategy[2]::INT AS beta, threshold, f_score, alerts, precision, recall
FROM chosen WHERE strategy IN ('f1', 'f2')"""

THRESHOLD_MIN_COST = f"""{EVALUATION_CTES}
SELECT model, threshold, if(stays_silent, 0, alerts) AS alerts, if(stays_silent, all_fraud, cost) AS total_cost,
    all_fraud AS baseline_loss
FROM chosen WHERE strategy = 'cost'"""

THRESHOLD_RECALL_TARGET = f"""{EVALUATION_CTES}
SELECT model, threshold, recall >= recall_target AS target_met, alerts, precision, recall
FROM chosen WHERE strategy = 'recall'"""

THRESHOLD_STRATEGY_TABLE = f"""{EVALUATION_CTES}
SELECT strategy, model, threshold, alerts, precision, recall, f1, mcc, missed_loss, saving_share
FROM tested WHERE model IN (SELECT model FROM comparison WHERE is_best)"""

THRESHOLDS_BY_RUN_SETTINGS = f"""{EVALUATION_CTES},
runs AS (
    SELECT run_name AS rule, coalesce(threshold_strategy, 'cost') AS strategy,
        coalesce(nullif(review_cost, 'NaN'::DOUBLE), 5) AS review_cost,
        coalesce(nullif(fn_factor, 'NaN'::DOUBLE), 1) AS fn_factor,
        coalesce(nullif(recall_target, 'NaN'::DOUBLE), 0.8) AS recall_target
    FROM run_settings),
choices AS (SELECT rule, model, strategy, threshold, review_cost, fn_factor FROM ({_chosen_thresholds_sql("runs")})),
priced AS ({_decision_metrics_sql(
    "scores JOIN choices USING (model) WHERE split = 'test' AND strategy IN (SELECT strategy FROM standard_rules)",
    "rule, model",
)})
SELECT rule AS run_name, model, if(alerts IS NULL, 'unknown_strategy', 'ok') AS status,
    priced.threshold, alerts, total_cost, saving_share
FROM choices LEFT JOIN priced USING (rule, model) WHERE model IN (SELECT model FROM comparison)"""

PRECISION_RECALL_CURVE = f"""{EVALUATION_CTES}
SELECT model, split, score AS threshold, alerts, tp, tp / alerts AS precision, tp / greatest(1, p) AS recall,
    2 * tp / (alerts + p) AS f1, p / n AS chance
FROM points"""

ROC_CURVE = f"""{EVALUATION_CTES},
corners AS (SELECT * FROM points WHERE split = 'test' AND p > 0 AND p < n AND is_corner)
SELECT model, fp, tp, score AS threshold, fp / (n - p) AS fpr, tp / p AS tpr FROM corners
UNION ALL SELECT DISTINCT model, 0, 0, NULL::DOUBLE, 0, 0 FROM corners"""

CALIBRATION_CURVE = f"""{EVALUATION_CTES},
chances AS (SELECT * FROM scores WHERE split = 'test' AND NOT starts_with(model, 'novelty_'))
SELECT model, {bin_index_sql("score")}::INT AS bin_no, count(*) AS n_cases,
    avg(score) AS mean_score, avg(fraud::INT) AS fraud_rate
FROM chances JOIN (SELECT model, {edges("score")} AS edges FROM chances GROUP BY model) USING (model)
WHERE len(edges) > 1 GROUP BY model, bin_no"""

GAIN_LIFT_CURVE = f"""{EVALUATION_CTES}
SELECT model, rank_no, case_id, rank_no / n AS share_reviewed, caught / greatest(1, p) AS gain,
    if(5 * rank_no <= n, gain / share_reviewed, NULL) AS lift
FROM queue WHERE split = 'test'"""

COST_CURVE = f"""{EVALUATION_CTES},
grids AS (
    SELECT model, [{quantile("ordered", "1245000 + 4999 * i", 2490000)} FOR i IN range(250)] AS grid
    FROM (SELECT model, list_sort(list(score)) AS ordered FROM scores WHERE split = 'test' GROUP BY model)),
steps AS (
    SELECT model, min(step)::INT AS step_no, threshold
    FROM (SELECT model, unnest(range(250)) AS step, unnest(grid) AS threshold FROM grids) GROUP BY ALL)
SELECT model, step_no, threshold, count(*) FILTER (score >= threshold) AS alerts,
    5 * alerts + sum(if(fraud AND score < threshold, amount, 0)) AS total_cost,
    sum(if(fraud, amount, 0)) AS baseline_loss
FROM steps JOIN scores USING (model) WHERE split = 'test' GROUP BY model, step_no, threshold"""
