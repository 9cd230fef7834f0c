"""Tests for settings, runtime helpers, the shared directory and the table store."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.runtime import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    collect_bounded,
    get_shared_dir,
    create_small_dataframe,
)
from riskloom.settings import RunSettings, load_settings
from tests.comparing import assert_same_rows


def test_settings_precedence_is_arguments_then_file_then_defaults(tmp_path):
    path = tmp_path / "run.yaml"
    path.write_text("review_cost: 9\nseed: 1\nmodels: [forest]\n")
    assert load_settings(str(path), seed=2, fn_factor=None) == RunSettings(
        review_cost=9, seed=2, models=("forest",)
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"colour": 1},
        {"models": ["guess"]},
        {"models": []},
        {"threshold_strategy": "COST"},
        {"test_size": 1},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        load_settings(**wrong)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_only_small_tables_are_broadcast(spark, capsys):
    for n_bytes, join_strategy in (
        (1, "BroadcastHashJoin"),
        (MAX_BROADCAST_BYTES + 1, "SortMergeJoin"),
    ):
        spark.range(9).join(broadcast_if_small(spark.range(3), n_bytes), "id").explain()
        assert join_strategy in capsys.readouterr().out


def test_table_overwrite_is_atomic(spark, store):
    store.write("numbers", spark.range(3))
    store.write("numbers", store.read("numbers").union(spark.range(2)))
    with pytest.raises(Exception, match="interrupted"):
        store.write(
            "numbers",
            spark.range(1).selectExpr(
                "id", "string(raise_error('interrupted')) AS never"
            ),
        )
    assert store.read("numbers").count() == 5
    assert Path(store.path("numbers/v00001/_SUCCESS")).exists()
    with pytest.raises(FileNotFoundError):
        store.read("others")


def test_bundle_write_is_atomic(store):
    with store.new_bundle("run") as bundle:
        bundle.write_record("record", {"attempt": 1})
    with pytest.raises(ZeroDivisionError), store.new_bundle("run") as bundle:
        bundle.write_record("record", {"attempt": 2})
        raise ZeroDivisionError
    assert store.bundle("run").read_record("record") == {"attempt": 1}


def test_append_once_is_idempotent(spark, store):
    for part, size in ((9, 1), (10, 2), (9, 5)):
        store.append_once("log", part, spark.range(size))
    assert store.parts("log") == [9, 10]
    assert store.read_parts("log", "id bigint").count() == 3
    assert [
        store.read_last_part("log", "id bigint", before).count()
        for before in (9, 10, None)
    ] == [0, 1, 2]


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, store):
    df = create_small_dataframe(
        spark,
        enumerate([" a ", 'b, "c"', "", None, "two\nlines", "é\\"]),
        "id int, text string",
    )
    assert_same_rows(store.write("texts", df, "csv"), df)
