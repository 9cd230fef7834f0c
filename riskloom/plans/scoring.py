"""Batch scoring of new transactions and logged requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    array,
    with_sql_columns,
    double_literal,
    summarise,
    text,
)
from riskloom.models.detector import Detector
from riskloom.operators.features import add_features_within, filter_timestamped
from riskloom.operators.scoring_features import add_features_from_history
from riskloom.runtime import (
    run_concurrently,
    materialize,
    create_small_dataframe,
    union_all,
)
from riskloom.sources.detectors import read_detector, read_detectors
from riskloom.sources.requests import parse_requests, explode_request_transactions
from riskloom.sources.store import Store
from riskloom.sources.tables import read_source, read_table

MAIN_DETECTOR = "card_main"
LEGACY_DETECTOR = "card_legacy"
RAW_DETECTOR = "raw_only"
DECISION_COLUMNS = ["risk_score", "is_alert", "risk_band"]
TOP_RISK_LIMIT = 10
_BAND_COUNTS = {"n_alerts": "high", "n_medium": "medium", "n_low": "low"}

log = logging.getLogger(__name__)


def score_batch(
    detector: Detector,
    new_df: DataFrame,
    history: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a batch and return the new rows with their features, log-odds, scores, alerts and risk bands.

    Also writes the rows as CSV to ``scored``, a ``scoring_report``, and a ``quarantine`` table of rows
    that cannot be scored because their timestamp is null. A rerun replaces all three. If the detector uses
    history features, an input without the time or amount column is rejected.
    """
    store = Store.at(new_df.sparkSession, output_dir)
    needs_time = detector.feature_mode != "none"
    scored_df = materialize(
        detector.decide(detector.add_features(new_df, history), with_margin=True)
    )

    def write_report() -> None:
        n_scored, n_alerts = scored_df.selectExpr(
            "count(*)", "count_if(is_alert = 1)"
        ).first()
        metrics = {
            "n_scored": n_scored,
            "n_alerts": n_alerts,
            "alert_pct": 100 * n_alerts / max(1, n_scored),
        }
        store.write_record("scoring_report", detector.describe() | metrics)
        log.info(
            "model %(model)s, version %(version)s, threshold %(threshold).4f",
            detector.describe(),
        )
        log.info(
            "scored %(n_scored)d rows with %(n_alerts)d alerts (%(alert_pct).2f%%)",
            metrics,
        )

    steps = {
        "scored": lambda: store.write("scored", scored_df, "csv"),
        "quarantine": lambda: store.write(
            "quarantine", new_df.filter("time_s IS NULL" if needs_time else "false")
        ),
        "report": write_report,
    }
    run_concurrently(new_df.sparkSession, steps)
    return scored_df


def rank_by_risk(scored_df: DataFrame, n: int = TOP_RISK_LIMIT) -> DataFrame:
    """Return the top ``n`` rows by ``margin`` with a 1-based ``rank_no``, breaking ties by lowest ``row_id``."""
    top_df = scored_df.orderBy(F.desc("margin"), "row_id").limit(n)
    ranking_df = top_df.selectExpr(
        "sort_array(collect_list(struct(-margin, row_id, struct(*) AS row))) AS ranking"
    )
    return ranking_df.selectExpr("posexplode(ranking.row) AS (place, row)").selectExpr(
        "place + 1 AS rank_no", "row.*"
    )


def score_requests(detector: Detector, requests_df: DataFrame) -> DataFrame:
    """Score each request against its own history. Return one row per transaction, or one per invalid request."""
    deduplicated_df = requests_df.select("request_id", "payload").distinct()
    parsed_df = materialize(
        parse_requests(deduplicated_df, with_history=True).drop("payload")
    )
    transactions_df = materialize(explode_request_transactions(parsed_df))
    features_df = add_features_within(
        transactions_df, "request_id", ("time_s", "is_new", "item_no")
    )
    output_columns = ["request_id", "item_no", "'ok' AS status", "time_s", "card_id"]
    return union_all(
        [
            detector.decide(features_df.filter("is_new")).selectExpr(
                *output_columns, *DECISION_COLUMNS
            ),
            transactions_df.filter("is_new AND time_s IS NULL").selectExpr(
                *output_columns
            ),
            parsed_df.filter("status != 'ok'").selectExpr(
                "request_id", "0 AS item_no", "status"
            ),
        ]
    )


def build_responses(results_df: DataFrame) -> DataFrame:
    """Build one row per request with its time-ordered results or its error. Row size is bounded by request size."""
    result_expr = f"struct(time_s IS NULL AS is_untimed, struct(time_s, item_no, card_id, {', '.join(DECISION_COLUMNS)}) AS result)"
    grouped_df = summarise(
        results_df,
        ["request_id", "status"],
        results=f"sort_array(collect_list({result_expr}))",
    )
    return grouped_df.selectExpr(
        "request_id",
        "if(status = 'ok', results.result, NULL) AS results",
        "nullif(status, 'ok') AS error",
    )


def score_new_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the new transactions against the card history with the main detector."""
    new_df, history_df = (
        read_source(spark, data_dir, name)
        for name in ("new_transactions", "card_transactions")
    )
    scored_df = score_batch(
        read_detector(spark, data_dir, MAIN_DETECTOR), new_df, history_df, output_dir
    )
    return filter_timestamped(scored_df).select(
        "row_id", "time_s", "card_id", "margin", *DECISION_COLUMNS
    )


def score_without_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the new transactions with the legacy detector, computing card features from this input only."""
    detector = read_detector(spark, data_dir, LEGACY_DETECTOR)
    scored_df = score_batch(
        detector,
        read_source(spark, data_dir, "new_transactions"),
        output_dir=output_dir,
    )
    return filter_timestamped(scored_df).select("row_id", "margin", *DECISION_COLUMNS)


def top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk new transactions for priority review by an analyst."""
    detector = read_detector(spark, data_dir, MAIN_DETECTOR)
    top_df = rank_by_risk(
        detector.decide(featurize_new_transactions(spark, data_dir), with_margin=True)
    )
    return top_df.select(
        "rank_no",
        "row_id",
        "time_s",
        "card_id",
        "amount",
        "category",
        "risk_score",
        "risk_band",
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the alert volume of each published detector. Features are computed once and shared."""
    detectors = read_detectors(spark, data_dir).values()
    if not detectors:
        count_columns = ", ".join(
            f"{name} bigint" for name in ("n_scored", *_BAND_COUNTS)
        )
        return create_small_dataframe(
            spark,
            [],
            f"detector string, threshold double, {count_columns}, alert_pct double",
        )
    df = featurize_new_transactions(spark, data_dir)
    summary_structs = []
    for i, detector in enumerate(detectors):
        df = (
            detector.decide(df)
            .withColumnRenamed("risk_band", f"band_{i}")
            .drop("risk_score", "is_alert")
        )
        count_columns = ", ".join(
            f"count_if(band_{i} = '{band}') AS {name}"
            for name, band in _BAND_COUNTS.items()
        )
        detector_columns = f"{text(detector.name)} AS detector, {double_literal(detector.threshold)} AS threshold"
        summary_structs.append(
            f"struct({detector_columns}, count(*) AS n_scored, {count_columns})"
        )
    summary_df = df.selectExpr(f"{array(summary_structs)} AS loads").selectExpr(
        "inline(loads)"
    )
    return with_sql_columns(
        summary_df, alert_pct="100 * n_alerts / greatest(1, n_scored)"
    )


def answer_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all logged requests and write one JSON response each. Invalid requests do not fail the batch."""
    detector = read_detector(spark, data_dir, MAIN_DETECTOR)
    results_df = materialize(
        score_requests(detector, read_table(spark, data_dir, "score_requests"))
    )
    Store.at(spark, output_dir).write("responses", build_responses(results_df), "json")
    return results_df


def featurize_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped new transactions with features computed using the card history."""
    history_df = read_table(spark, data_dir, "card_transactions")
    return add_features_from_history(
        history_df, read_table(spark, data_dir, "new_transactions")
    )
