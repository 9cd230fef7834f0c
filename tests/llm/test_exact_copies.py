"""Tests for exact deduplication against a reference that groups by normalised text."""

import re
from collections import defaultdict

from riskloom.llm.exact_copies import find_exact_duplicates, drop_exact_duplicates
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)

SHARED_PREFIX = make_random_text(1, 80)
ROWS = [
    *make_edge_case_rows(),
    *[
        (i, "the same  text" if i % 2 else "the\tsame\r\n\x0b\x0c text")
        for i in range(100, 200)
    ],
    (None, "the same text"),
    (1, " the same text"),
    (2, "The same text"),
    (3, "the same text"),
    (4, f"{SHARED_PREFIX} ends so"),
    (5, f"{SHARED_PREFIX} ends no"),
    (6, f"{SHARED_PREFIX}\nends so"),
    (7, " "),
]


def test_groups_duplicates_by_normalised_text(spark, either_plan):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    result_df = find_exact_duplicates(documents(spark, ROWS)).select(
        "key.doc_id", "keep_id", "group_size", "kept"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_drops_duplicates_and_preserves_columns(spark):
    docs = documents(
        spark,
        [(2, "a"), (2, "a"), (1, "b"), (3, "b"), (None, "c"), (None, "c"), (4, None)],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        docs.filter("doc_id IS DISTINCT FROM 3").distinct()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
