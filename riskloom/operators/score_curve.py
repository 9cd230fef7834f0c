"""The score curve: outcomes at each possible alert threshold. Used by metrics, thresholds and charts.

Rows are first aggregated by distinct score, so ties add no cost, and running counts are computed in
slices, so no task processes all scores of a model. Each point on the curve has these columns:

``score``                       the threshold; rows scoring at or above it raise an alert
``n``, ``frauds``               row and fraud counts at exactly this score
``fraud_micros``                the amount of those frauds, in millionths
``alerts``, ``tp``              row and fraud counts at or above the threshold
``missed_micros``               the fraud amount below the threshold
``n_cases``, ``n_frauds``       total row and fraud counts of the group
``baseline_micros``             the total fraud amount of the group
``lower_score``, ...            score, n and frauds of the next lower point; null at the lowest
"""

from collections.abc import Sequence
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame

from riskloom.functions.money import to_micros
from riskloom.functions.sql import with_sql_columns, summarise
from riskloom.operators.ordering import add_running_totals
from riskloom.runtime import materialize, materialize_summary

MODEL_AND_SPLIT = ("model", "split")


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Drop rows with a null score from a score log and deduplicate the rest."""
    return score_log_df.filter("score IS NOT NULL").distinct()


def aggregate_scores(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Aggregate row count, fraud count and fraud amount by group and score. Amounts are 0 if the column is absent."""
    amount_micros = to_micros("amount") if "amount" in scores_df.columns else "0D"
    agg_exprs = {
        "n": "count(*)",
        "frauds": "count_if(label = 1)",
        "fraud_micros": f"sum(if(label = 1, {amount_micros}, 0))",
    }
    return summarise(scores_df, [*keys, "score"], **agg_exprs)


def build_curve_from_counts(
    counts_df: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Build the curve for each group of ``keys`` from the output of ``aggregate_scores``."""
    running_totals_df = add_running_totals(
        materialize(counts_df),
        keys,
        ["score"],
        sums={name: name for name in ("n", "frauds", "fraud_micros")},
        previous={name: name for name in ("score", "n", "frauds")},
    )
    return running_totals_df.selectExpr(
        *keys,
        "score",
        "n",
        "frauds",
        "fraud_micros",
        "n_total - n_before AS alerts",
        "frauds_total - frauds_before AS tp",
        "fraud_micros_before AS missed_micros",
        "n_total AS n_cases",
        "frauds_total AS n_frauds",
        "fraud_micros_total AS baseline_micros",
        *(f"{name}_previous AS lower_{name}" for name in ("score", "n", "frauds")),
    )


def build_score_curve(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Build the curve for each group of ``keys`` from rows with ``score``, ``label`` and optionally ``amount``."""
    return build_curve_from_counts(aggregate_scores(scores_df, keys), keys)


def compute_score_quantiles(
    curve_df: DataFrame, first_level: Fraction, last_level: Fraction, n_steps: int
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each group at evenly spaced levels.

    Each is returned as ``step_no`` and ``quantile`` on the lowest curve point at or above it. A point's
    steps are derived from its own rank range using integer arithmetic, which avoids a join.
    """
    level_step = (last_level - first_level) / (n_steps - 1)
    scale = lcm(first_level.denominator, level_step.denominator)
    start = int(first_level * scale)
    step = int(level_step * scale)

    def count_steps_up_to(rank: str) -> str:
        offset = f"({scale} * ({rank}) - {start} * (n_cases - 1))"
        return f"""CASE WHEN {offset} < 0 THEN 0 WHEN n_cases = 1 THEN {n_steps}
            ELSE int(least({n_steps}, {offset} div ({step} * (n_cases - 1)) + 1)) END"""

    ranges_df = with_sql_columns(
        curve_df,
        _first=count_steps_up_to("n_cases - alerts - 1"),
        _end=count_steps_up_to("n_cases - alerts + n - 1"),
    )
    steps_df = with_sql_columns(
        ranges_df.filter("_first < _end"), step_no="explode(sequence(_first, _end - 1))"
    )
    position = f"(({start}L + {step}L * step_no) * (n_cases - 1))"
    interpolated = (
        f"lower_score + (score - lower_score) * ({position} % {scale} / {scale})"
    )
    quantile = f"if({position} div {scale} >= n_cases - alerts, score, {interpolated})"
    return with_sql_columns(steps_df, quantile=quantile).drop("_first", "_end")


def compute_decile_edges(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``edges`` per group: the distinct values among its minimum score, deciles and maximum score."""
    deciles_df = compute_score_quantiles(curve_df, Fraction(0), Fraction(1), 11)
    return materialize_summary(
        summarise(deciles_df, keys, edges="sort_array(collect_set(quantile))"),
        broadcast=True,
    )
