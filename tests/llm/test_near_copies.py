"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from riskloom.llm import near_copies
from riskloom.llm.components import connected_components
from riskloom.llm.near_copies import find_near_duplicates
from riskloom.llm.pivot_join import RegionLimits, pivot_join
from riskloom.llm.staging import stored
from riskloom.runtime import create_small_dataframe
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)


def find_similar_pairs(
    shingle_sets: list[set], min_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if (n := len(a & b)) and 100 * n >= min_percent * (len(a) + len(b) - n)
    ]


def find_connected_components(n_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([node]) for node in range(n_nodes)]
    for src, dst in edges:
        for node in (
            (merged := components[src] | components[dst])
            if dst not in components[src]
            else ()
        ):
            components[node] = merged
    return components


def make_corpus() -> list[tuple]:
    """Build rows with tight and loose clusters, a chain of cumulative edits, duplicates, templates and short texts."""
    chain = [make_random_text(3, 150)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [
        *(
            apply_random_edits(make_random_text(1, 200), seed, seed % 3)
            for seed in range(40)
        ),
        *(
            apply_random_edits(make_random_text(2, 120), seed, seed % 5)
            for seed in range(30)
        ),
        *chain,
        *(
            f"{make_random_text(4, 30)} {make_random_text(seed, seed % 7)}"
            for seed in range(10, 30)
        ),
        *(
            f"{make_random_text(5 + seed % 2, 50)} {make_random_text(seed, 2 + 5 * (seed % 2))}"
            for seed in range(60, 72)
        ),
        *(make_random_text(seed, 50) for seed in range(40, 60)),
        *(
            "one",
            "ONE",
            "one two",
            "one  two\n",
            "one two three",
            "a a a a a a",
            "a a a a a a a a",
            "É",
            "é",
        ),
    ]
    ids = random.Random(0).sample(range(1000), len(texts))
    return [
        *zip(ids, texts, strict=True),
        *make_edge_case_rows(),
        (None, apply_random_edits(make_random_text(40, 50), 0, 0)),
        (9005, chain[5] + " more"),
    ]


@pytest.mark.parametrize(
    ("n_words", "min_percent", "limits"),
    [(5, 80, RegionLimits()), (4, 85, RegionLimits(members=12, pivots=4))],
)
def test_components_and_degrees_match_brute_force(spark, n_words, min_percent, limits):
    rows = make_corpus()
    tokenized = [tokenize_words(text) for _, text in rows]
    raw_shingle_sets = [
        {
            tuple(words[pos : pos + n_words])
            for pos in range(max(len(words) - n_words + 1, 1))
        }
        for words in tokenized
    ]
    shingle_sets = [shingles - {()} for shingles in raw_shingle_sets]
    edges = find_similar_pairs(shingle_sets, min_percent)
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(len(rows), edges)
    min_doc_ids = {
        component: min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    }
    expected = [
        (rows[i][0], len(shingle_sets[i]), min_doc_ids[components[i]], degrees[i])
        for i in range(len(rows))
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), n_words, min_percent, limits
    )
    assert to_sorted_tuples(
        result_df.select("key.doc_id", "n_shingles", "component_id", "n_links")
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        result_df.filter("kept").select("key.doc_id")
    ) == to_sorted_tuples([(i,) for i in min_doc_ids.values()])


def test_templated_documents_collapse_to_one_row_before_join(spark, monkeypatch):
    def pivot_join_spy(members, *args):
        assert members.count() == 1
        return pivot_join(members, *args)

    monkeypatch.setattr(near_copies, "pivot_join", pivot_join_spy)
    result_df = find_near_duplicates(
        documents(
            spark,
            [
                (i, f"{make_random_text(1, 30)} order{i} {make_random_text(2, 30)}")
                for i in range(3000)
            ],
        )
    )
    assert result_df.select("component_id", "n_links").distinct().collect() == [
        (0, 2999)
    ]


def test_pivot_join_counts_each_edge_once(spark):
    """Overlapping ranges form a chain that forces recursive pivot splits; the 17/20 pair is exactly at the threshold."""
    shingle_sets = [set(range(start, start + 100)) for start in range(0, 1200, 4)] + [
        set(range(-20, 0)),
        set(range(-17, 0)),
    ]
    rows = [
        ("all", node, 1 + node % 3, sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    members_df = create_small_dataframe(
        spark, rows, "region string, node bigint, weight bigint, shingles array<bigint>"
    )
    regions = set()

    def stored_spy(df):
        staged_df = stored(df)
        regions.update(row.region for row in staged_df.select("region").collect())
        return staged_df

    result_rows = pivot_join(
        members_df.coalesce(2), 85, RegionLimits(members=40), stored_spy
    ).collect()
    assert any(region.count("/") > 1 for region in regions)
    edges = find_similar_pairs(shingle_sets, 85)
    expected = Counter()
    actual = Counter()
    for src, dst in edges:
        expected.update({src: rows[dst][2], dst: rows[src][2]})
    for row in result_rows:
        actual[row.node] += row.n_links
    assert actual == expected
    assert find_connected_components(
        len(shingle_sets), [row[:2] for row in result_rows]
    ) == find_connected_components(len(shingle_sets), edges)


def test_connected_components_on_path_and_star_graphs(spark, sliced):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((node, 999) for node in range(100, 200)),
        (7000, 7000),
    ]
    roots_df = connected_components(
        create_small_dataframe(spark, edges, "node bigint, peer bigint"), stored
    )
    assert dict(roots_df.collect()) == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(100, 200), 999], 100
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
