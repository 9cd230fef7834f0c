"""End-to-end pipeline tests on synthetic documents, with rows injected for each filtering stage to drop."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm.staging import stored
from tests.llm.corpora import documents, apply_random_edits, make_random_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def test_each_stage_drops_only_expected_rows(spark, small_dir):
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    clean_rows = [
        (
            i,
            make_random_text(i, 120, "abcdefgh" if i % 2 else "stuvwxyz"),
            "odd" if i % 2 else "even",
        )
        for i in range(60)
    ]
    clean_rows += [
        (None, make_random_text(70, 120, "abcdefgh"), None),
        (71, make_random_text(71, 40_000, "abcdefgh"), "odd"),
    ]
    expected_drops = {
        "language_id": [(100, None, "odd"), (101, "", None), (102, "123 456", "even")],
        "exact_dedup": [
            (200, clean_rows[1][1].replace(" ", "\n"), "odd"),
            clean_rows[2],
        ],
        "jaccard_join": [
            (300, apply_random_edits(clean_rows[3][1], 0, 1), "odd"),
            (301, clean_rows[4][1].upper(), "even"),
        ],
        "decontamination": [
            (400, f"{make_random_text(80, 200, 'abcdefgh')} {benchmark_text}", "odd")
        ],
    }
    rows = clean_rows + [
        row for stage_rows in expected_drops.values() for row in stage_rows
    ]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    for stage_name, apply in corpus_pipeline.STAGES[:-1]:
        result_df = stored(apply(spark, docs, small_dir))
        for dropped_row in expected_drops[stage_name]:
            rows.remove(dropped_row)
        assert result_df.columns == docs.columns
        assert sorted(map(repr, (row[:3] for row in result_df.collect()))) == sorted(
            map(repr, rows)
        ), stage_name
        docs = result_df


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, small_dir, apply):
    docs = documents(spark, [], DOCUMENTS_SCHEMA)
    result_df = apply(spark, docs, small_dir)
    assert result_df.columns == docs.columns and result_df.isEmpty()


def test_output_is_sampled_from_deduplicated_source_documents(spark, small_dir):
    source_rows_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    mixed_rows = corpus_pipeline.run(spark, small_dir).collect()
    assert all(row.asDict() == source_rows_by_id[row.doc_id] for row in mixed_rows)
    assert (
        len(source_rows_by_id) / 3
        < len({row.doc_id for row in mixed_rows})
        == len({row.text for row in mixed_rows})
        < len(source_rows_by_id)
    )
