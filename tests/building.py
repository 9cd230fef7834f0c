"""Test data builders. All values are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.ordering import MAX_GROUP_ROWS_KEY
from riskloom.runtime import create_small_dataframe
from riskloom.schema import TABLE_SCHEMAS, to_ddl


@contextmanager
def group_rows(spark: SparkSession, limit: int) -> Iterator[None]:
    spark.conf.set(MAX_GROUP_ROWS_KEY, str(limit))
    try:
        yield
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_KEY)


def make_points_df(spark: SparkSession, points: np.ndarray, labels=None) -> DataFrame:
    """Create a DataFrame of feature vectors with sequential row IDs starting at 0."""
    labels = np.ones(len(points)) if labels is None else labels
    rows = [
        (i, int(label), point.tolist())
        for i, (point, label) in enumerate(zip(points, labels, strict=True))
    ]
    return create_small_dataframe(
        spark, rows, "row_id bigint, label int, features array<double>"
    )


def make_scores_df(
    spark: SparkSession,
    scores,
    labels,
    amounts=None,
    model: str = "m",
    split: str = "test",
) -> DataFrame:
    amounts = np.ones(len(scores)) if amounts is None else amounts
    cases = enumerate(zip(labels, amounts, scores, strict=True))
    rows = [
        (i, model, split, int(label), float(amount), float(score))
        for i, (label, amount, score) in cases
    ]
    return create_small_dataframe(spark, rows, to_ddl(TABLE_SCHEMAS["model_scores"]))


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name.endswith("transactions"):
            rows = _make_edge_case_transactions(rows, rng)
        elif name == "model_scores":
            rows = _make_edge_case_scores(rows)
        elif name == "detectors":
            rows.append(
                rows[0] | {"detector": "no terms", "intercept": -1.0, "threshold": 0.4}
            )
        elif name == "detector_terms":
            rows = [
                row | {"spread": 0.0} if row["feature"] == "v2" else row for row in rows
            ]
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        pq.write_table(
            pa.Table.from_pylist(shuffled, table.schema), target_dir / f"{name}.parquet"
        )


def _make_edge_case_transactions(
    rows: list[dict], rng: np.random.Generator
) -> list[dict]:
    middle_row = rows[len(rows) // 2]
    mutations = [
        ("card_id", 1 / 3, lambda _: 2**62 + 1),
        ("time_s", 1 / 3, lambda _: middle_row["time_s"]),
        (
            "time_s",
            0.05,
            lambda _: middle_row["time_s"]
            + float(rng.choice([-86400, -3600, 3600, 86400])),
        ),
        ("time_s", 0.02, lambda _: -float(rng.integers(200_000))),
        ("amount", 1 / 3, lambda _: 25.0),
        ("amount", 0.02, lambda _: -float(rng.integers(1, 4))),
        ("category", 0.02, lambda _: "it's ${user} \\ odd"),
        ("v13", 1, lambda _: 0.1),
        ("v14", 1, lambda _: None),
        *(
            (column, 0.04, lambda _: None)
            for column in ("time_s", "card_id", "category", "channel", "v1", "amount")
        ),
        *(
            (column, 0.04, lambda _: float("nan"))
            for column in ("time_s", "distance_km", "amount")
        ),
        ("label", 0.03, lambda label: label or None),
    ]
    middle_row = dict(middle_row)
    for column, probability, mutate in mutations:
        for row in rows if column in middle_row else []:
            if rng.random() < probability:
                row[column] = mutate(row[column])
    # Add many duplicates of one transaction (a fraudulent one if the table is labelled).
    original = next(row for row in rows if row.get("label", 1) == 1)
    return rows + [
        original | {"row_id": rows[-1]["row_id"] + 10**9 + i}
        for i in range(len(rows) // 10)
    ]


def _make_edge_case_scores(rows: list[dict]) -> list[dict]:
    base_rows = [row for row in rows if row["model"] == "logistic"]
    rows_by_model = {
        "only_test": [row for row in base_rows if row["split"] == "test"],
        "only_legitimate": [row for row in base_rows if row["label"] == 0],
        "only_frauds": [row for row in base_rows if row["label"] == 1],
        "two_cases": [
            min(base_rows, key=lambda row: row["case_id"]),
            max(base_rows, key=lambda row: row["case_id"]),
        ],
        "never_scored": [row | {"score": None} for row in base_rows],
        "novelty_zeros": [
            row | {"score": -0.0 if row["case_id"] % 2 else 0.0} for row in base_rows
        ],
        "Logistic's twin": base_rows,
    }
    return rows + [
        row | {"model": model}
        for model, model_rows in rows_by_model.items()
        for row in model_rows
    ]
