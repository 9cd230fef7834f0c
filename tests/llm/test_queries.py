"""Tests for the built-in queries on the standard tables, using reference SQL, brute-force scans or held-out metrics."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries, queries_sql
from tests.comparing import assert_same_rows

REFERENCE_SQL = {
    queries.chat_transcripts: queries_sql.CHAT_TRANSCRIPTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}
SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_queries_match_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, medium_dir), pa.table(connection.sql(REFERENCE_SQL[query]))
        )


def test_secret_spans_match_brute_force_scan(spark, medium_dir):
    texts = column(medium_dir, "documents", "text")
    rows = queries.secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = sorted(
            (match.start(), rule_index, match.end(), kind)
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_RULES
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        assert row[1:5] == (
            *(formatted_spans.count(kind) for kind, *_ in SECRET_RULES),
            sha256(formatted_spans.encode()).hexdigest(),
        )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [f"😀 Token = '{'ab' * 16}'", "password: short", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    spans = "assign:2:43,hex:11:43"
    no_findings = (0, 0, 0, sha256().hexdigest(), "")
    expected = [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
        (2, *no_findings),
        (3, *no_findings),
    ]
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == expected


def test_page_texts_match_article_content(spark, medium_dir):
    pages = column(medium_dir, "pages", "html")
    rows = queries.page_texts(spark, medium_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, blocks)),
            len(row.text),
        )


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, medium_dir):
    languages = column(medium_dir, "documents", "lang")
    rows = queries.document_languages(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        i for i in languages if zlib.crc32(str(i).encode()) % 5 == 0
    }
    accuracy = sum(row.lang_pred == languages[row.doc_id] for row in held_out) / len(
        held_out
    )
    assert accuracy > 0.98
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.07
    )


def test_language_model_outperforms_add_one_baseline_on_held_out_texts(
    spark, medium_dir
):
    scores_pdf = queries.language_model_scores(spark, medium_dir).toArrow().to_pandas()
    train = scores_pdf[~scores_pdf.held_out]
    held_out = scores_pdf[scores_pdf.held_out]
    assert (
        set(scores_pdf.train_tokens) == {train.n_tokens.sum()}
        and (train.n_known == train.n_tokens).all()
    )
    assert 0 > held_out.score.sum() > held_out.base_score.sum()


def test_language_model_scores_use_two_words_of_context(spark, tmp_path):
    # All four synthetic texts have equally frequent bigrams, but the first two have more frequent trigrams.
    texts = ["a x b", "c x d"] * 20 + ["a x d", "c x b"]
    ids = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2][: len(texts)]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    scores = dict(
        queries.language_model_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[ids[0]] > scores[ids[-2]] + 1


def test_mixture_rates_meet_target_shares(spark, medium_dir):
    rates_pdf = queries.mixture_rates(spark, medium_dir).toArrow().to_pandas()
    weights = rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    shares = {
        domain: (weights * rates_pdf[f"p_{domain}"]).sum()
        for domain in queries.DOMAIN_TARGETS
    }
    assert shares == pytest.approx(queries.DOMAIN_TARGETS, abs=1e-3)
    rate_by_quality = rates_pdf.rate.groupby(
        rates_pdf.doc_id.map(column(medium_dir, "labels", "quality"))
    ).mean()
    rate_by_language = rates_pdf.rate.groupby(
        rates_pdf.doc_id.map(column(medium_dir, "documents", "lang"))
    ).mean()
    assert (
        rate_by_quality[0] < 0.9 < rate_by_quality[1]
        and rate_by_language.idxmax() == "es"
    )
