"""Tests for phrase index search and contamination detection, checked against a brute-force scan."""

import pytest

from riskloom.llm.contamination import (
    benchmark_overlap,
    drop_contaminated,
    measure_contamination,
)
from riskloom.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window, slop) -> tuple[int, int, list[str]]:
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        terms = tokenize_words(item_text, WORD_PATTERN)
        for phrase in (
            terms[i : i + window]
            for i in range(max(len(terms) - window + 1, 1) if terms else 0)
        ):
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                n_matched = 0
                for end, word in enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                ):
                    n_matched += word == phrase[n_matched]
                    if n_matched == len(phrase):
                        matched_positions.update(range(start, end))
                        matched_item_ids.add(item_id)
                        break
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus whose four-word vocabulary makes partial, overlapping and boundary-crossing matches common."""
    return [
        *make_edge_case_rows(),
        *[
            (i, make_random_text(i, i % 40, "ab", 2).replace("ab ", "Ab, "))
            for i in range(120)
        ],
    ]


@pytest.fixture(scope="module")
def index(spark, corpus, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("phrases") / "index")
    PhraseIndex.build(documents(spark, corpus), index_dir, segment_bytes=3000)
    return PhraseIndex.load(spark, index_dir)


@pytest.mark.parametrize(("window", "slop"), [(5, 0), (7, 2), (13, 0)])
def test_benchmark_overlap_matches_brute_force(spark, corpus, index, window, slop):
    items = [(i, make_random_text(1000 + i, 4 + i, "ab", 2)) for i in range(12)]
    items += [
        items[2],
        (20, None),
        (21, "?!"),
        (22, "漢字"),
        (23, corpus[10][1][5000:5200]),
        (None, "12-34"),
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items, window, slop))
        for doc_id, text in corpus
    ]
    actual = benchmark_overlap(
        index, documents(spark, items, ITEMS_SCHEMA), window, slop
    )
    assert to_sorted_tuples(
        actual.select("key.doc_id", "n_words", "n_hit", "item_ids")
    ) == to_sorted_tuples(expected)


def test_search_results_are_independent_of_block_size(spark, index):
    items_df = documents(
        spark,
        [(i, make_random_text(1000 + i, 6, "ab", 2)) for i in range(6)],
        ITEMS_SCHEMA,
    )
    expected = to_sorted_tuples(index.search(items_df, 5))
    assert (
        expected
        and to_sorted_tuples(index.search(items_df, 5, block_bytes=250)) == expected
    )


def test_drops_documents_at_five_percent_word_overlap(spark):
    item_text = make_random_text(1, 13)
    texts = [
        f"{make_random_text(2, 247)} {item_text.upper()}",
        f"{make_random_text(3, 248)} {item_text}",
        item_text.partition(" ")[2],
        None,
    ]
    rows = list(enumerate(texts, 1))
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(
        docs_df, documents(spark, [(1, item_text)], ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(docs_df.filter("doc_id != 1"))


def test_empty_inputs_report_no_contamination(spark):
    assert measure_contamination(
        documents(spark, []), documents(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    (row,) = measure_contamination(
        documents(spark, [(1, "a")]), documents(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (1, 0, [], False)
