"""Alert threshold selection on a validation score curve. Every distinct score is a candidate threshold."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from riskloom.functions.money import from_micros
from riskloom.functions.sql import array, double_literal, fast_round, summarise, text
from riskloom.operators.metrics import compute_decision_metrics
from riskloom.runtime import materialize_summary, union_all
from riskloom.settings import THRESHOLD_STRATEGIES, DecisionRule

DEFAULT_THRESHOLD = 0.5
# Added to the maximum score to disable alerts when no threshold beats the baseline cost.
NO_ALERT_MARGIN = 1e-9
COST_DECIMALS = 6
F_BETAS = {"f1": 1, "f2": 2}
RULES_PER_PASS = 64


def build_strategy_rules(
    rule: DecisionRule, with_cost: bool = True
) -> dict[str, DecisionRule]:
    """Return a copy of ``rule`` for each threshold strategy, keeping its costs and recall target."""
    return {
        name: replace(rule, strategy=name)
        for name in THRESHOLD_STRATEGIES
        if with_cost or name != "cost"
    }


def f_beta_expr(beta: int | str) -> str:
    """Return the SQL expression for F-beta. A single division of integer counts keeps tied scores exactly equal."""
    return f"((1 + {beta} * {beta}) * tp) / ({beta} * {beta} * n_frauds + alerts)"


def choose_thresholds(
    curve: DataFrame,
    rules: Mapping[str, DecisionRule],
    keys: Sequence[str] = ("model",),
) -> DataFrame:
    """Return one row per group and ``rule`` with the selected ``threshold`` and its metrics on ``curve``.

    Each rule is an aggregate expression, so a batch of rules runs in one pass without replicating the curve.
    """
    if not rules:
        return choose_thresholds(curve, {"any": DecisionRule()}, keys).limit(0)
    named_rules = list(rules.items())
    batch_results = []
    for batch_start in range(0, len(rules), RULES_PER_PASS):
        choices_expr = array(
            f"""struct({text(name)} AS rule, {double_literal(rule.review_cost)} AS review_cost,
                {double_literal(rule.fn_factor)} AS fn_factor, {_rule_outcome_expr(rule)} AS chosen)"""
            for name, rule in named_rules[batch_start : batch_start + RULES_PER_PASS]
        )
        total_exprs = {
            "n_frauds": "max(n_frauds)",
            "baseline_micros": "max(baseline_micros)",
        }
        batch_results.append(
            summarise(curve, keys, choices=choices_expr, **total_exprs).selectExpr(
                *keys, *total_exprs, "inline(choices)"
            )
        )
    return union_all(batch_results).selectExpr(
        *keys,
        *(
            "rule",
            "review_cost",
            "fn_factor",
            "n_frauds",
            "chosen.threshold",
            "chosen.alerts",
            "chosen.tp",
        ),
        "try_divide(chosen.tp, chosen.alerts) AS precision",
        "chosen.tp / greatest(1, n_frauds) AS recall",
        f"review_cost * chosen.alerts + fn_factor * {from_micros('chosen.missed_micros')} AS total_cost",
        f"fn_factor * {from_micros('baseline_micros')} AS baseline_loss",
    )


def choose_and_evaluate_thresholds(
    curve: DataFrame,
    rules: Mapping[str, DecisionRule],
    keys: Sequence[str] = ("model",),
) -> DataFrame:
    """Select a threshold per group and rule on the ``validation`` split and evaluate it on the ``test`` split."""
    thresholds = choose_thresholds(curve.filter("split = 'validation'"), rules, keys)
    thresholds = materialize_summary(
        thresholds.select(*keys, "rule", "threshold", "review_cost", "fn_factor"),
        broadcast=True,
    )
    return compute_decision_metrics(
        curve.filter("split = 'test'").join(thresholds, list(keys)), [*keys, "rule"]
    )


def _outcome_expr(
    threshold: str,
    alerts: str = "alerts",
    tp: str = "tp",
    missed_micros: str = "missed_micros",
) -> str:
    return f"struct({threshold} AS threshold, {alerts} AS alerts, {tp} AS tp, {missed_micros} AS missed_micros)"


def _best_outcome_expr(*sort_keys: str) -> str:
    """Return an aggregate expression for the outcome of the first candidate in ascending ``sort_keys`` order."""
    return f"min_by({_outcome_expr('score')}, struct({', '.join(sort_keys)}))"


def _rule_outcome_expr(rule: DecisionRule) -> str:
    """Return an aggregate expression for the threshold selected by ``rule`` and its outcome."""
    if rule.strategy in F_BETAS:
        return _best_outcome_expr(f"-({f_beta_expr(F_BETAS[rule.strategy])})", "score")
    if rule.strategy == "recall":
        meets_recall_target = (
            f"tp / greatest(1, n_frauds) >= {double_literal(rule.recall_target)}"
        )
        return _best_outcome_expr(
            f"if({meets_recall_target}, -(tp / alerts), 1)", "score"
        )
    if rule.strategy == "cost":
        fn_factor = double_literal(rule.fn_factor)
        missed_loss = f"{fn_factor} * {from_micros('missed_micros')}"
        cost = fast_round(
            f"{double_literal(rule.review_cost)} * alerts + {missed_loss}",
            COST_DECIMALS,
        )
        baseline_loss = fast_round(
            f"{fn_factor} * {from_micros('max(baseline_micros)')}", COST_DECIMALS
        )
        no_alert_outcome = _outcome_expr(
            f"max(score) + {double_literal(NO_ALERT_MARGIN)}",
            "0L",
            "0L",
            "max(baseline_micros)",
        )
        return f"if(min({cost}) < {baseline_loss}, {_best_outcome_expr(cost, '-score')}, {no_alert_outcome})"
    is_alert = f"score >= {double_literal(DEFAULT_THRESHOLD)}"
    return _outcome_expr(
        double_literal(DEFAULT_THRESHOLD),
        f"sum(if({is_alert}, n, 0))",
        f"sum(if({is_alert}, frauds, 0))",
        f"sum(if({is_alert}, 0, fraud_micros))",
    )
