"""Model evaluation metrics for ranking quality, limited review capacity and alert thresholds."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.money import from_micros, to_micros
from riskloom.functions.risk import IS_NOVELTY
from riskloom.functions.sql import (
    with_sql_columns,
    double_literal,
    safe_divide,
    summarise,
)
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.score_curve import MODEL_AND_SPLIT
from riskloom.runtime import materialize, materialize_summary
from riskloom.settings import DecisionRule

REVIEW_FRACTION = Fraction(1, 100)
MAX_FALSE_POSITIVE_RATE = Fraction(1, 1000)

# A point midway along a straight segment of the ROC curve is redundant.
IS_ROC_CORNER = (
    "alerts = n OR lower_n IS NULL OR lower_n != n OR lower_frauds != frauds"
)
HAS_BOTH_CLASSES = "n_frauds > 0 AND n_frauds < n_cases"
COST_COLUMNS = ("missed_loss", "baseline_loss", "total_cost", "saving", "saving_share")
CONFUSION_METRICS = {
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "mcc": safe_divide(
        "double(tp) * tn - double(fp) * fn",
        "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
    ),
}


def compute_ranking_metrics(
    curve: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Compute average precision, ROC AUC and Brier score per group; tied scores count as one step.

    Spark ML's area under the precision-recall curve interpolates, which is overly optimistic for rare classes.
    """
    probability_expr = "least(greatest(score, 0), 1)"
    brier_expr = f"sum(frauds * pow(1 - {probability_expr}, 2) + (n - frauds) * pow({probability_expr}, 2)) / max(n_cases)"
    true_negatives_expr = "((n_cases - alerts) - (n_frauds - tp))"
    return summarise(
        curve,
        keys,
        n_cases="max(n_cases)",
        n_frauds="max(n_frauds)",
        pr_auc=safe_divide("sum(frauds * (tp / alerts))", "max(n_frauds)"),
        roc_auc=f"""try_divide(
            sum(frauds * ({true_negatives_expr} + (n - frauds) / 2)), max(double(n_frauds) * (n_cases - n_frauds)))""",
        brier=(
            f"if({IS_NOVELTY}, NULL, {brier_expr})" if "model" in keys else brier_expr
        ),
    )


def compute_top_fraction_metrics(
    scores: DataFrame,
    curve: DataFrame,
    keys: Sequence[str] = MODEL_AND_SPLIT,
    fraction: Fraction = REVIEW_FRACTION,
) -> DataFrame:
    """Compute precision and recall for the top-scoring ``fraction`` of each group; ties go to the lower ``case_id``.

    Counts above the cutoff score come from the curve. Only rows tied at the cutoff are ranked, using
    range-partitioned slices because a constant model ties every row.
    """
    with_capacity = with_sql_columns(
        curve,
        n_reviewed=f"greatest(1, bigint(rint(n_cases * {fraction.numerator} / {fraction.denominator})))",
    )
    cutoffs = with_capacity.filter(
        "alerts - n < n_reviewed AND n_reviewed <= alerts"
    ).selectExpr(
        *(*keys, "score", "n_reviewed", "n_frauds"),
        "n_reviewed - (alerts - n) AS places_left",
        "tp - frauds AS found_above",
    )
    cases = scores.select(*keys, "score", "case_id", "label")
    tied = materialize(
        cases.join(materialize_summary(cutoffs, broadcast=True), [*keys, "score"])
    )
    reviewed = add_running_totals(tied, keys, ["case_id"], {"places": "1"}).filter(
        "places_before < places_left"
    )
    true_positives_expr = "max(found_above) + count_if(label = 1)"
    counts = summarise(
        reviewed, [*keys, "n_reviewed", "n_frauds"], frauds_found=true_positives_expr
    )
    return with_sql_columns(
        counts,
        precision_top="frauds_found / n_reviewed",
        recall_top="frauds_found / greatest(1, n_frauds)",
    ).drop("n_frauds")


def compute_recall_at_fpr(
    curve: DataFrame,
    keys: Sequence[str] = MODEL_AND_SPLIT,
    max_fpr: Fraction = MAX_FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Compute the highest recall among ROC corners with a false positive rate of at most ``max_fpr``."""
    fpr_condition = f"(alerts - tp) * {max_fpr.denominator} <= (n_cases - n_frauds) * {max_fpr.numerator}"
    recall_expr = f"CASE WHEN {HAS_BOTH_CLASSES} THEN if(({IS_ROC_CORNER}) AND {fpr_condition}, tp / n_frauds, 0) END"
    return summarise(curve, keys, recall_at_fpr=f"max({recall_expr})")


def compute_metrics_at_threshold(
    scores: DataFrame,
    threshold: float,
    keys: Sequence[str] = MODEL_AND_SPLIT,
    costs: DecisionRule = DecisionRule(),
) -> DataFrame:
    """Apply ``compute_decision_metrics`` to scored rows at one threshold, in a single aggregation."""
    amount_micros_expr = to_micros("amount") if "amount" in scores.columns else "0D"
    score_counts = with_sql_columns(
        scores,
        n="1L",
        frauds="bigint(label = 1)",
        fraud_micros=f"if(label = 1, {amount_micros_expr}, 0)",
        threshold=double_literal(threshold),
        review_cost=double_literal(costs.review_cost),
        fn_factor=double_literal(costs.fn_factor),
    )
    return compute_decision_metrics(score_counts, keys)


def compute_prediction_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``compute_decision_metrics`` to an existing 0/1 ``predicted`` column, however it was produced."""
    return compute_metrics_at_threshold(
        with_sql_columns(predictions, score="predicted"), 1, keys
    ).drop("threshold")


def compute_decision_metrics(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, classification metrics and business cost per group.

    ``score_counts`` holds per-score counts or curve points, along with each group's ``threshold``,
    ``review_cost`` and ``fn_factor``. A ratio with a zero denominator is 0.
    """
    counts = summarise(
        score_counts,
        keys,
        threshold="max(threshold)",
        tp="sum(if(score >= threshold, frauds, 0))",
        fp="sum(if(score >= threshold, n - frauds, 0))",
        fn="sum(if(score < threshold, frauds, 0))",
        tn="sum(if(score < threshold, n - frauds, 0))",
        review_cost="max(review_cost)",
        missed_loss=f"max(fn_factor) * {from_micros('sum(if(score < threshold, fraud_micros, 0))')}",
        baseline_loss=f"max(fn_factor) * {from_micros('sum(fraud_micros)')}",
    )
    return counts.selectExpr(
        *keys,
        *("threshold", "tp", "fp", "fn", "tn"),
        "tp + fp AS alerts",
        *(
            f"{CONFUSION_METRICS[name]} AS {name}"
            for name in ("precision", "recall", "f1")
        ),
        f"{safe_divide('fp', 'fp + tn')} AS fpr",
        f"{CONFUSION_METRICS['mcc']} AS mcc",
        f"(recall + {safe_divide('tn', 'tn + fp')}) / (int(tp + fn > 0) + int(tn + fp > 0)) AS balanced_accuracy",
        *("missed_loss", "baseline_loss"),
        "review_cost * alerts + missed_loss AS total_cost",
        "baseline_loss - total_cost AS saving",
        "if(baseline_loss > 0, saving / baseline_loss, 0) AS saving_share",
    )


def unpivot_confusion_matrix(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each group's confusion matrix into four rows, including zero counts."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp)"
    return metrics_df.selectExpr(*keys, f"{stack_expr} AS (label, predicted, n_cases)")
