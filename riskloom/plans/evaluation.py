"""Model evaluation on logged scores: metrics, threshold selection, curves and model comparison."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.risk import IS_NOVELTY
from riskloom.functions.sql import array, with_sql_columns, double_literal, text
from riskloom.operators import charts, comparison, metrics
from riskloom.operators.bootstrap import average_precision_intervals, metric_intervals
from riskloom.operators.calibration import calibrated, fit_isotonic
from riskloom.operators.coarse_curve import build_coarse_score_curve
from riskloom.operators.score_curve import (
    MODEL_AND_SPLIT,
    build_score_curve,
    filter_valid_scores,
)
from riskloom.operators.thresholds import (
    DEFAULT_THRESHOLD,
    F_BETAS,
    choose_thresholds,
    choose_and_evaluate_thresholds,
    build_strategy_rules,
    f_beta_expr,
)
from riskloom.runtime import (
    collect_bounded,
    materialize,
    materialize_summary,
    union_all,
)
from riskloom.settings import THRESHOLD_STRATEGIES, DecisionRule
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table

MAX_RUNS = 10_000
COMPARISON_COLUMNS = [
    *("model", "rank_no", "is_best", "val_pr_auc", "threshold"),
    *("pr_auc", "roc_auc", "brier", "precision_top", "recall_top"),
    *(
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        "f1",
        "mcc",
        "missed_loss",
        "saving_share",
    ),
]
STRATEGY_COLUMNS = [
    "model",
    "threshold",
    "alerts",
    "precision",
    "recall",
    "f1",
    "mcc",
    "missed_loss",
    "saving_share",
]
CHARTED_METRICS = ["pr_auc", "roc_auc", "precision", "recall", "f1"]
_MODEL = ["model"]


def read_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the valid rows of ``model_scores``, optionally filtered to ``splits``."""
    raw_scores = read_table(spark, data_dir, "model_scores")
    return filter_valid_scores(
        raw_scores.filter(raw_scores["split"].isin(*splits)) if splits else raw_scores
    )


def build_strategy_table(
    curve: DataFrame, rule: DecisionRule = DecisionRule(), with_cost: bool = True
) -> DataFrame:
    """Select each strategy's threshold on the validation set and return its test metrics."""
    return choose_and_evaluate_thresholds(
        curve, build_strategy_rules(rule, with_cost)
    ).selectExpr("rule AS strategy", *STRATEGY_COLUMNS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision, ROC AUC and Brier score per model and split."""
    return metrics.compute_ranking_metrics(
        build_score_curve(read_scores(spark, data_dir))
    )


def review_capacity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the top 1% of scores, and recall at a 0.1% false positive rate."""
    scores = materialize(read_scores(spark, data_dir))
    curve = materialize(build_score_curve(scores))
    return metrics.compute_top_fraction_metrics(scores, curve).join(
        metrics.compute_recall_at_fpr(curve), list(MODEL_AND_SPLIT)
    )


def decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, classification metrics and business cost per model at a threshold of 0.5."""
    return metrics.compute_metrics_at_threshold(
        read_scores(spark, data_dir), DEFAULT_THRESHOLD
    ).drop("threshold")


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test confusion matrix at its minimum-cost validation threshold."""
    curve = materialize(
        build_score_curve(read_scores(spark, data_dir, "validation", "test"))
    )
    return metrics.unpivot_confusion_matrix(
        choose_and_evaluate_thresholds(curve, {"cost": DecisionRule()}), _MODEL
    )


def ensemble_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend the scores of the top three models, weighted by validation average precision."""
    ranking, ensemble_df = _build_ensemble(spark, data_dir)
    Store.at(spark, output_dir).write("model_ranking", ranking)
    return ensemble_df.select("case_id", "split", "members", "score", "predicted")


def ensemble_decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ensemble's binary predictions on each split."""
    _, ensemble_df = _build_ensemble(spark, data_dir)
    return metrics.compute_prediction_metrics(ensemble_df, ["split"])


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the model comparison: validation ranks and thresholds, test metrics and a best-model flag."""
    comparison_df = _build_comparison(spark, data_dir)
    Store.at(spark, output_dir).write_all(
        "csv",
        model_comparison=comparison_df.orderBy("rank_no"),
        confusion=metrics.unpivot_confusion_matrix(comparison_df, _MODEL),
    )
    return comparison_df


def metric_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the main test metrics to one row per model and metric for a grouped bar chart."""
    return _build_comparison(spark, data_dir).unpivot(
        ["model", "rank_no"], CHARTED_METRICS, "metric", "metric_value"
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's test average precision using a class-stratified bootstrap."""
    curve = materialize(_load_score_curve(spark, data_dir, "test"))
    point_estimates = metrics.compute_ranking_metrics(curve, _MODEL).select(
        "model", "pr_auc"
    )
    return point_estimates.join(average_precision_intervals(curve), "model")


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each model's other test metrics at its minimum-cost validation threshold."""
    cost_thresholds = choose_thresholds(
        _load_score_curve(spark, data_dir, "validation"), {"cost": DecisionRule()}
    )
    thresholds = materialize_summary(
        cost_thresholds.select("model", "threshold"), broadcast=True
    )
    return metric_intervals(
        materialize(read_scores(spark, data_dir, "test").join(thresholds, "model"))
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibration on the validation set, then map test scores to fraud probabilities."""
    mappings = Store.at(spark, output_dir).write(
        "calibration", fit_isotonic(_load_score_curve(spark, data_dir, "validation"))
    )
    test_scores = materialize(
        read_scores(spark, data_dir, "test").select(
            "case_id", "model", "label", "score"
        )
    )
    return calibrated(test_scores, mappings)


def representative_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's median-scoring true positive on the test set, as an example to explain in reports."""
    scores = materialize(
        read_scores(spark, data_dir, "validation", "test").filter(f"NOT {IS_NOVELTY}")
    )
    thresholds = choose_thresholds(
        build_score_curve(scores.filter("split = 'validation'"), _MODEL),
        {"cost": DecisionRule()},
    )
    return comparison.typical_detections(scores.filter("split = 'test'"), thresholds)


def approx_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate validation ranking metrics and the minimum-cost threshold, binning scores to avoid a full sort."""
    curve = build_coarse_score_curve(read_scores(spark, data_dir, "validation")).filter(
        metrics.HAS_BOTH_CLASSES
    )
    thresholds = choose_thresholds(curve, {"cost": DecisionRule()}).drop("n_frauds")
    evaluation_df = metrics.compute_ranking_metrics(curve, _MODEL).join(
        thresholds, "model"
    )
    return evaluation_df.select(
        "model",
        "n_cases",
        "n_frauds",
        "baseline_loss",
        "pr_auc",
        "roc_auc",
        "threshold",
        "total_cost",
    )


def threshold_fbeta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the thresholds that maximise validation F1 and F2 per model. Ties go to the lowest threshold."""
    rules = {str(beta): DecisionRule(strategy) for strategy, beta in F_BETAS.items()}
    return choose_thresholds(
        _load_score_curve(spark, data_dir, "validation"), rules
    ).selectExpr(
        "model",
        "int(rule) AS beta",
        "threshold",
        f"{f_beta_expr('beta')} AS f_score",
        "alerts",
        "precision",
        "recall",
    )


def threshold_min_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's validation threshold minimising review cost plus missed fraud loss. Ties go to the highest."""
    thresholds = choose_thresholds(
        _load_score_curve(spark, data_dir, "validation"), {"cost": DecisionRule()}
    )
    return thresholds.select(
        "model", "threshold", "alerts", "total_cost", "baseline_loss"
    )


def threshold_recall_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's highest-precision threshold with at least 80% validation recall."""
    rule = DecisionRule("recall")
    return choose_thresholds(
        _load_score_curve(spark, data_dir, "validation"), {"recall": rule}
    ).selectExpr(
        "model",
        "threshold",
        f"recall >= {double_literal(rule.recall_target)} AS target_met",
        "alerts",
        "precision",
        "recall",
    )


def threshold_strategy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's threshold and test metrics for the best classifier."""
    curve = materialize(
        build_score_curve(
            read_scores(spark, data_dir, "validation", "test").filter(
                f"NOT {IS_NOVELTY}"
            )
        )
    )
    best_models = (
        comparison.rank_tested_models(metrics.compute_ranking_metrics(curve))
        .filter("is_best")
        .select("model")
        .collect()
    )
    return build_strategy_table(
        curve.filter(curve["model"].isin([row.model for row in best_models]))
    )


def thresholds_by_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a validation threshold per run and model using the run's settings, and report its test cost."""
    rules, unknown_strategy_runs = {}, []
    for run_name, *values in collect_bounded(
        read_table(spark, data_dir, "run_settings"), MAX_RUNS, "runs"
    ):
        overrides = {
            f.name: value
            for f, value in zip(fields(DecisionRule), values, strict=True)
            if value is not None
        }
        if overrides.get("strategy", DecisionRule.strategy) in THRESHOLD_STRATEGIES:
            rules[run_name] = DecisionRule(**overrides)
        else:
            unknown_strategy_runs.append(run_name)

    curve = materialize(
        build_score_curve(read_scores(spark, data_dir, "validation", "test"))
    )
    run_costs = choose_and_evaluate_thresholds(curve, rules).selectExpr(
        "rule AS run_name",
        "model",
        "'ok' AS status",
        "threshold",
        "alerts",
        "total_cost",
        "saving_share",
    )
    # Each curve has exactly one minimum-score row, so a count of 2 means the model has both splits.
    models = (
        curve.filter("alerts = n_cases").groupBy("model").count().filter("count = 2")
    )
    run_name_expr = f"explode(CAST({array(map(text, unknown_strategy_runs))} AS array<string>)) AS run_name"
    return union_all(
        [
            run_costs,
            models.selectExpr(run_name_expr, "model", "'unknown_strategy' AS status"),
        ]
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every candidate threshold per model and split."""
    return charts.precision_recall_points(
        build_score_curve(read_scores(spark, data_dir)), MODEL_AND_SPLIT
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of each model's ROC curve on the test set."""
    return charts.roc_points(_load_score_curve(spark, data_dir, "test"), _MODEL)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed test fraud rate, in up to ten bins per classifier."""
    scores = read_scores(spark, data_dir, "test").filter(f"NOT {IS_NOVELTY}")
    return charts.calibration_bins(build_score_curve(scores, _MODEL), _MODEL)


def gain_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift on the test set, with cases ranked by descending score."""
    return charts.gain_and_lift(read_scores(spark, data_dir, "test"), _MODEL)


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's total test cost over a threshold grid, along with the no-model baseline."""
    return charts.cost_points(_load_score_curve(spark, data_dir, "test"), _MODEL)


def _build_ensemble(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the classifier ranking with ensemble weights, and the blended scores of the top models."""
    scores = materialize(read_scores(spark, data_dir).filter(f"NOT {IS_NOVELTY}"))
    ranking = materialize_summary(comparison.rank_by_validation(scores))
    weights = comparison.ensemble_weights(ranking)
    return with_sql_columns(
        ranking, weight=f"if(rank_no <= {len(weights)}, val_pr_auc, NULL)"
    ), comparison.blend(scores, weights)


def _build_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = materialize(read_scores(spark, data_dir, "validation", "test"))
    return comparison.compare_models(
        scores, materialize(build_score_curve(scores))
    ).select(*COMPARISON_COLUMNS)


def _load_score_curve(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return build_score_curve(read_scores(spark, data_dir, split), _MODEL)
