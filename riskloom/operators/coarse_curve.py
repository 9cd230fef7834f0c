"""A binned score curve of bounded size, for score logs too large to sort.

Only fraud rows, a small minority, are sorted. Bin boundaries are chosen from their scores so that at most
1/2048 of a model's frauds and 1/1024 of its fraud amount lie between consecutive boundaries. All rows are then
aggregated by bin, and scores exactly on a boundary get their own bin, which keeps heavy ties exact. The error
is at most 0.00025 for ROC AUC and at most 0.1% of the fraud amount for the minimum-cost threshold.
"""

from pyspark.sql import DataFrame

from riskloom.functions.money import to_micros
from riskloom.functions.sql import with_sql_columns, summarise, with_bucket_index
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.score_curve import build_curve_from_counts, aggregate_scores
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize, materialize_columns

COUNT_BINS = 2048
AMOUNT_BINS = 1024


def build_coarse_score_curve(
    scores: DataFrame, count_bins: int = COUNT_BINS, amount_bins: int = AMOUNT_BINS
) -> DataFrame:
    """Build each model's score curve with one point per bin, at the bin's minimum score.

    Alerts and costs at these points are exact; only the ordering within a bin is lost.
    """
    scores = materialize_columns(scores.select("model", "score", "label", "amount"))
    frauds = materialize(aggregate_scores(scores.filter("label = 1"), ["model"]))
    running_totals = add_running_totals(
        frauds, ["model"], ["score"], {"frauds": "frauds", "worth": "abs(fraud_micros)"}
    )
    boundaries = running_totals.filter(
        f"""frauds_before = 0 OR {_crosses_boundary_expr("frauds", "frauds", count_bins)}
            OR {_crosses_boundary_expr("worth", "abs(fraud_micros)", amount_bins)}"""
    )
    boundaries = materialize(
        summarise(boundaries, ["model"], starts="sort_array(collect_list(score))")
    )
    bucketed = join_lookup(scores, boundaries, "model", "left")
    bucketed = with_bucket_index(
        bucketed, "passed", "starts", "score", longest=count_bins + amount_bins + 1
    )
    bins = summarise(
        with_sql_columns(
            bucketed, bin="2 * passed - int(get(starts, passed - 1) <=> score)"
        ),
        ["model", "bin"],
        score="min(score)",
        n="count(*)",
        frauds="count_if(label = 1)",
        fraud_micros=f"sum(if(label = 1, {to_micros('amount')}, 0))",
    )
    return build_curve_from_counts(bins.drop("bin"), ["model"])


def _crosses_boundary_expr(measure: str, increment_expr: str, n_bins: int) -> str:
    """Build a SQL predicate for rows whose running total crosses one of ``n_bins`` evenly spaced boundaries."""
    bin_exprs = (
        f"floor(try_divide(({measure}_before + {offset}) * {n_bins}, {measure}_total))"
        for offset in ("0", increment_expr)
    )
    return " < ".join(bin_exprs)
