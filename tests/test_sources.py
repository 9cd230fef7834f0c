"""Tests for reading uploads, JSON requests and transaction files. The malformed lines and payloads are synthetic."""

import json

import pytest
from riskloom.plans.ingestion import ingest_transaction_files
from riskloom.runtime import materialize, create_small_dataframe
from riskloom.sources.requests import parse_requests, explode_request_transactions
from riskloom.sources.tables import read_transactions
from riskloom.sources.uploads import extract_file_headers, parse_lines


def make_upload_lines_df(spark, *files):
    rows = [
        (1000 * file_id + i, file_id, line)
        for file_id, lines in enumerate(files)
        for i, line in enumerate(lines)
    ]
    return create_small_dataframe(
        spark, rows, "line_id bigint, file_id bigint, line_text string"
    )


def test_lines_are_parsed_using_their_file_header(spark):
    long_text = 'x"' * 20_000
    expected = {
        '1.0,"a, ""b""",9007199254740993,1e2,x\r': (
            None,
            1,
            'a, "b"',
            9007199254740993,
            100.0,
        ),
        "2, é ,NA": (None, 2, " é ", None, None),
        'null,"",,-.5,': (None, None, None, None, -0.5),
        '0,5" disk': (None, 0, '5" disk', None, None),
        '0,"' + long_text.replace('"', '""') + '"': (None, 0, long_text, None, None),
        "0,a,1,1,x,": ("too_many_fields", None, None, None, None),
        '0,"a,1,1': ("unclosed_quote", None, None, None, None),
        "0.5,a": ("bad_number: label", None, None, None, None),
        "3000000000,a": ("bad_number: label", None, None, None, None),
        "0,a,1e30": ("bad_number: card_id", None, None, None, None),
        '0,a,1,"1,5"': ("bad_number: amount", None, None, None, None),
        "0,a,1,1e999": ("bad_number: amount", None, None, None, None),
        "0,a,1,1d": ("bad_number: amount", None, None, None, None),
        "0,a,1,Infinity": ("bad_number: amount", None, None, None, None),
    }
    lines_df = make_upload_lines_df(
        spark,
        ['\N{BOM}label,"category",card_id,amount,amount\r', "", "\r", *expected],
        ["amount"],
    )
    parsed = parse_lines(lines_df, extract_file_headers(lines_df)).collect()
    assert {
        row.line_text: (row.reason, row.label, row.category, row.card_id, row.amount)
        for row in parsed
    } == expected


def test_file_ingestion_is_idempotent(spark, small_dir, store):
    for _ in range(2):
        status_counts = dict(
            ingest_transaction_files(spark, small_dir, store.root)
            .groupBy("status")
            .count()
            .collect()
        )
    assert store.read("transactions").count() == status_counts["ok"]
    assert store.read("quarantine").dropna().count() == status_counts["rejected"]


def test_request_statuses(spark):
    item = '{"time_s": 1, "amount": null, "memo": [1]}'
    expected = {
        f'{{"transactions": [{item}], "history": null}}': ("ok", "ok"),
        '{"transactions": [{"time_s": 1}], "history": [{"amount": 2e0}]}': ("ok", "ok"),
        '{"transactions": [{"time_s": 1, "Amount": 2}]}': ("missing_column", "ok"),
        '{"transactions": [{"time_s": 1, "amount": 2, "memo": 1, "memo": 2}]}': (
            "ok",
            "ok",
        ),
        '{"transactions": [{"time_s": 1, "amount": 2, "card_id": 7.0}]}': ("ok", "ok"),
        '{"transactions": [{"card_id": 99999999999999999999}]}': (
            "malformed",
            "malformed",
        ),
        '{"transactions": []}': ("empty", "empty"),
        f'{{"transactions": [{item}], "history": 5}}': ("malformed", "ok"),
        '{"transactions": [], "history": [{"amount": "1"}]}': ("malformed", "empty"),
        f'{{"transactions": [{item}]}} trailing': ("malformed", "malformed"),
        f'{{"transactions": [{item}': ("malformed", "malformed"),
        f'[{{"transactions": [{item}]}}]': ("malformed", "malformed"),
        f'{{"transactions": {item}}}': ("malformed", "malformed"),
        '{"transactions": [null]}': ("malformed", "malformed"),
        '{"transactions": [7]}': ("malformed", "malformed"),
        '{"transactions": [{"category": 5}]}': ("malformed", "malformed"),
        '{"transactions": [{"card_id": 1.5}]}': ("malformed", "malformed"),
        '{"transactions": [{"amount": true}]}': ("malformed", "malformed"),
        '{"transactions": [{"amount": "NaN"}]}': ("malformed", "malformed"),
        "{'transactions': []}": ("malformed", "malformed"),
        "": ("malformed", "malformed"),
        None: ("malformed", "malformed"),
    }
    requests_df = create_small_dataframe(
        spark, enumerate(expected), "request_id bigint, payload string"
    )
    for i, with_history in enumerate((True, False)):
        actual = dict(
            parse_requests(requests_df, with_history)
            .select("payload", "status")
            .collect()
        )
        assert actual == {
            payload: statuses[i] for payload, statuses in expected.items()
        }


def test_request_values_are_typed_and_unescaped(spark):
    item = {"card_id": 9007199254740993, "category": "café", "channel": "", "v1": 0.1}
    payload = json.dumps({"transactions": [{}, item]}, ensure_ascii=True)
    requests_df = create_small_dataframe(
        spark, [(1, payload)], "request_id bigint, payload string"
    )
    actual_df = explode_request_transactions(parse_requests(requests_df, False)).select(
        "item_no", "card_id", "category", "channel", "v1"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (1, None, None, None, None),
        (2, 9007199254740993, "café", "", 0.1),
    ]


def test_csv_reader_normalizes_schema_and_assigns_ids_in_file_order(spark, tmp_path):
    input_dir = tmp_path / "payments.csv"
    input_dir.mkdir()
    header = "When,Card,shop.size,shop name,Fraud\n"
    (input_dir / "a.csv").write_text(header + '7,9007199254740993,NA,"x, ""y""",1.0\n')
    (input_dir / "b.csv").write_text(
        header + "".join(f"{i},1,2.5,z,0\n" for i in range(50))
    )
    df = read_transactions(
        spark, str(input_dir), {"When": "time_s", "Card": "card_id", "Fraud": "label"}
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "double",
        "string",
        "int",
    ]
    first_row, *remaining_rows = sorted(df.collect())
    assert tuple(first_row) == (1, 7.0, 9007199254740993, None, 'x, "y"', 1)
    assert [(row.row_id, row.time_s) for row in remaining_rows] == [
        (i + 2, i) for i in range(50)
    ]


@pytest.mark.parametrize(
    "cards", [["C-17", "17"], ["007", "7"], ["1", "1" * 25], ["1.5", "1"]]
)
def test_card_ids_remain_strings_when_numeric_cast_is_lossy(spark, tmp_path, cards):
    (tmp_path / "cards.csv").write_text(
        "row_id,card_id\n" + "".join(f"{i},{card}\n" for i, card in enumerate(cards))
    )
    assert [
        row.card_id
        for row in sorted(
            read_transactions(spark, str(tmp_path / "cards.csv")).collect()
        )
    ] == cards


def test_csv_rows_are_numbered_across_files_and_splits_with_one_materialization(
    spark, tmp_path, monkeypatch
):
    (input_dir := tmp_path / "export.csv").mkdir()
    for name, times in (("b", range(8, 301)), ("a", range(1, 8)), ("c", [])):
        (input_dir / name).write_text(
            "time_s,amount\n" + "".join(f"{time},1.5\n" for time in times)
        )
    session = spark.newSession()
    materialize_calls = []
    monkeypatch.setattr(
        "riskloom.sources.tables.materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    transactions_df = read_transactions(session, str(input_dir))
    assert sorted(transactions_df.select("row_id", "time_s").collect()) == [
        (i, i) for i in range(1, 301)
    ]
    assert len(materialize_calls) == 1
