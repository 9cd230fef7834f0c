"""Command-line interface: ``python -m riskloom train | profile | score``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from riskloom.models.detector import Detector
from riskloom.plans.profiling import write_profile
from riskloom.plans.scoring import TOP_RISK_LIMIT, rank_by_risk, score_batch
from riskloom.plans.training import RESULT_COLUMNS, train
from riskloom.session import build_session
from riskloom.settings import RunSettings, load_settings
from riskloom.sources.store import Store
from riskloom.sources.tables import read_transactions

_RISK_COLUMNS = (
    "rank_no",
    "row_id",
    "time_s",
    "card_id",
    "amount",
    "category",
    "risk_score",
    "risk_band",
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    options.run(options).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input",
        required=True,
        help="transactions, as Parquet or as CSV with a header",
    )
    common_parser.add_argument("--output", required=True, help="folder for the results")
    common_parser.add_argument(
        "--rename",
        nargs="+",
        default=[],
        metavar="OLD=NEW",
        help="give columns their standard names",
    )
    common_parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        nargs="+",
        default=[],
        metavar="KEY=VALUE",
        help="further Spark settings",
    )

    parser = argparse.ArgumentParser(
        prog="riskloom", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "profile", parents=[common_parser], help="explore labelled transactions"
    ).set_defaults(run=_run_profile)

    train_parser = subparsers.add_parser(
        "train", parents=[common_parser], help="compare models and package the best"
    )
    train_parser.add_argument(
        "--settings", help="YAML file of settings; the options below override it"
    )
    for setting in fields(RunSettings):
        arg_kwargs = (
            {"nargs": "*"}
            if isinstance(setting.default, tuple)
            else {"type": type(setting.default)}
        )
        train_parser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            help=f"default: {setting.default}",
            **arg_kwargs,
        )
    train_parser.set_defaults(run=_run_train)

    score_parser = subparsers.add_parser(
        "score",
        parents=[common_parser],
        help="score transactions with a packaged detector",
    )
    score_parser.add_argument(
        "--detector", required=True, help="the output folder of a training run"
    )
    score_parser.add_argument(
        "--history", help="earlier transactions of the same cards"
    )
    score_parser.add_argument(
        "--top",
        type=int,
        default=TOP_RISK_LIMIT,
        help="how many of the riskiest rows to show",
    )
    score_parser.set_defaults(run=_score)
    return parser


def _read_input(options: argparse.Namespace, path: str) -> DataFrame:
    spark = build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )
    return read_transactions(
        spark, path, dict(pair.rsplit("=", 1) for pair in options.rename)
    )


def _run_profile(options: argparse.Namespace) -> DataFrame:
    transactions = _read_input(options, options.input)
    return write_profile(
        transactions, Store.at(transactions.sparkSession, options.output)
    )


def _run_train(options: argparse.Namespace) -> DataFrame:
    overrides = {
        setting.name: getattr(options, setting.name) for setting in fields(RunSettings)
    }
    settings = load_settings(options.settings, **overrides)
    _, model_comparison = train(
        _read_input(options, options.input), settings, options.output
    )
    return model_comparison.select(
        *(name for name in RESULT_COLUMNS if name in model_comparison.columns)
    )


def _score(options: argparse.Namespace) -> DataFrame:
    transactions = _read_input(options, options.input)
    history = _read_input(options, options.history) if options.history else None
    detector = Detector.load(Store.at(transactions.sparkSession, options.detector))
    top_risks = rank_by_risk(
        score_batch(detector, transactions, history, options.output), options.top
    )
    return top_risks.select(
        *(name for name in _RISK_COLUMNS if name in top_risks.columns)
    )
