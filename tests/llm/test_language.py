"""Tests for language identification on synthetic languages with different alphabets."""

import numpy as np
import pytest

from riskloom.llm.classifier import TrainingConfig
from riskloom.llm.ftrl import fit_temperature, softmax
from riskloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)

LETTERS = {
    "early": "abcdefghijklmnop",
    "late": "ijklmnopqrstuvwx",
    "greek": "αβγδεζηθικλμ",
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SMALL_TRAINING_CONFIG = TrainingConfig(
    examples_per_class=40, epochs=2, examples_per_task=40
)


def make_examples(ids) -> list[tuple]:
    return [
        (i, make_random_text(i, 40, LETTERS[lang]), lang)
        for i in ids
        for lang in [list(LETTERS)[i % 3]]
    ]


@pytest.fixture(scope="module")
def train():
    return [
        *make_examples(range(300)),
        (1, "abc", None),
        (2, None, "void"),
        (3, "123", "digits"),
    ]


@pytest.fixture(scope="module")
def model(spark, train):
    return fit_language_model(
        documents(spark, train, LABELLED_SCHEMA), SMALL_TRAINING_CONFIG
    )


def test_sparse_model_predicts_language_of_held_out_texts(spark, model):
    held_out = make_examples(range(1000, 1090))
    predictions_df = identify_languages(
        documents(
            spark, [(i, text, "wrong") for i, text, _ in held_out], LABELLED_SCHEMA
        ),
        model,
    )
    assert to_sorted_tuples(
        predictions_df.select("key.doc_id", "lang_pred")
    ) == to_sorted_tuples((i, lang) for i, _, lang in held_out)
    assert 0.8 < predictions_df.selectExpr("avg(score)").first()[0] < 1
    assert model.classes == ("early", "greek", "late")
    assert (
        np.count_nonzero(model.weights.any(axis=0))
        < np.count_nonzero(model.idf < model.idf.max()) / 2
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, train, model):
    refitted_model = fit_language_model(
        documents(spark, train[::-1], LABELLED_SCHEMA).repartition(5),
        SMALL_TRAINING_CONFIG,
    )
    assert (
        np.allclose(refitted_model.weights, model.weights, atol=1e-5)
        and refitted_model.temperature == model.temperature
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{make_random_text(1, 2000, LETTERS['early'])} {make_random_text(2, 100_000, LETTERS['late'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "late"
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = documents(spark, make_edge_case_rows())
    predictions = identify_languages(docs, model).collect()
    undetermined = [
        (row.key.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert len(predictions) == len(make_edge_case_rows())
    assert to_sorted_tuples(undetermined) == to_sorted_tuples(
        (i, 0.0) for i in (9001, 9002, 9003, 9004, None)
    )
    assert to_sorted_tuples(
        filter_by_language(docs, model, ["early"], 0.6)
    ) == to_sorted_tuples(docs.filter("length(text) > 99"))


def test_handles_empty_input_and_missing_model(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert fit_language_model(documents(spark, [], LABELLED_SCHEMA)) is None
    assert (
        identify_languages(documents(spark, [(1, "abc")]), None).first().lang_pred
        == "und"
    )
    assert [
        row.doc_id
        for row in filter_by_language(
            documents(spark, [(1, "abc"), (2, "1")]), None
        ).collect()
    ] == [1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
