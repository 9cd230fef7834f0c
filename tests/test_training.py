"""End-to-end tests for training and scoring."""

import csv
import json
from pathlib import Path

import pytest

from riskloom.cli import main
from riskloom.plans.scoring import (
    answer_score_requests,
    score_batch,
    score_new_transactions,
)
from riskloom.sources.detectors import read_detector
from riskloom.sources.tables import read_table

FAST_SETTINGS = {
    "models": ("logistic",),
    "novelty_models": ("novelty_distance",),
    "n_bootstrap": 50,
    "cv_folds": 2,
}


def assert_metrics_consistent(rows) -> None:
    (best,) = [row for row in rows if row.is_best]
    assert best.val_pr_auc == pytest.approx(
        max(row.val_pr_auc for row in rows if not row.model.startswith("novelty_"))
    )
    for row in rows:
        assert (row.tp + row.fn, row.tp + row.fn + row.fp + row.tn) == (
            row.test_frauds,
            row.n_test,
        )
        assert 0 <= row.ci_low <= row.ci_high <= 1


def test_batch_scoring_writes_rows_report_and_quarantine(spark, rough_dir, store):
    rows = score_new_transactions(spark, rough_dir, store.root).collect()
    input_df = read_table(spark, rough_dir, "new_transactions")
    report = store.read_record("scoring_report")
    assert (report["n_scored"], report["n_alerts"]) == (
        len(rows),
        sum(row.is_alert for row in rows),
    )
    assert store.read("quarantine").count() == input_df.count() - len(rows) > 0
    assert {*input_df.columns, "prior_cnt_1h", "risk_band"} < set(
        store.read("scored", form="csv").columns
    )
    with pytest.raises(ValueError, match="time_s"):
        score_batch(
            read_detector(spark, rough_dir, "card_main"), input_df.drop("time_s")
        )


def test_each_request_gets_one_response(spark, medium_dir, store):
    n_requests = (
        answer_score_requests(spark, medium_dir, store.root)
        .select("request_id")
        .distinct()
        .count()
    )
    lines = [row.value for row in store.read("responses", form="text").collect()]
    assert len(lines) == n_requests
    for response in map(json.loads, lines):
        assert (response["error"] is None) != (response["results"] is None)
        times = [
            result["time_s"]
            for result in response["results"] or []
            if result["time_s"] is not None
        ]
        assert times == sorted(times)


def test_cli_trains_on_csv_and_scores_with_saved_detector(
    spark, small_dir, tmp_path, capsys
):
    input_path = tmp_path / "payments.csv"
    transactions_df = read_table(spark, small_dir, "card_transactions")
    input_df = transactions_df.select(
        "time_s", "distance_km", "channel", "amount", "label"
    )
    with input_path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [
                ("Seconds", "km.from home", "Sales Channel", "Sum", "Fraud"),
                *input_df.collect(),
            ]
        )
    common_args = [
        "--input",
        str(input_path),
        "--rename",
        "Seconds=time_s",
        "Sum=amount",
        "Fraud=label",
    ]
    main(
        [
            "train",
            *common_args,
            "--output",
            str(tmp_path / "run"),
            "--models",
            "logistic",
            "--novelty-models",
            "--reports",
        ]
    )
    main(
        [
            "score",
            *common_args,
            "--output",
            str(tmp_path / "scored"),
            "--detector",
            str(tmp_path / "run"),
            "--top",
            "3",
        ]
    )
    assert capsys.readouterr().out.count("|high") == 3
