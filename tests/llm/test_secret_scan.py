"""Tests for the indexed secret scan against a brute-force scan. All credentials here are fake and grant no access."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    Rule,
    find_candidate_blocks,
    find_secrets,
    build_trigram_index,
)
from riskloom.llm.trigram_query import Query, build_trigram_query
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)

RULES = BASE_RULES + FORMAT_RULES
HEX = "0123456789abcdef" * 2
TEXTS = [
    f"😀 é TOKEN = \"{HEX}\" and Api_Key:abcdefgh, apikey=short passwd' : '12345678",
    "token=secret: abcdefghij token=token=abc SECRET=",
    f"AKIA{'X' * 12} AKIA{'Y' * 11} akia{'z' * 20} xAKIAAKIA{'0' * 9}",
    f"{HEX[:-1]} {HEX}{HEX}g{HEX.upper()}",
    f"ghp_{'x' * 36} xoxb-{'0' * 12} sk_live_{'x' * 20} eyJx.eyJy.z https://me:madeup@host.example",
    "-----BEGIN MADE UP PRIVATE KEY-----",
    f"{make_random_text(1, 50_000)} İpassword=made.up.value",
    "secret=12345678 " * 3000,
]


def brute_force_scan(rows, rules) -> list[tuple]:
    return to_sorted_tuples(
        (doc_id, rule.kind, *match.span(rule.group))
        for doc_id, text in set(rows)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def test_findings_match_brute_force_scan(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(TEXTS, 60),
        (60, TEXTS[0]),
        (None, TEXTS[2]),
        (-5, TEXTS[0]),
        (9005, TEXTS[4]),
    ]
    findings = to_sorted_tuples(
        find_secrets(documents(spark, rows)).select(
            "key.doc_id", "kind", "start", "end"
        )
    )
    assert findings == brute_force_scan(rows, RULES)
    assert {kind for _, kind, _, _ in findings} == {rule.kind for rule in RULES}


def test_prebuilt_index_supports_new_rules_and_prunes_documents(spark):
    rows = [(0, "a KEY-77 here"), (1, "key and y-7"), (2, "nothing"), (65, "key-7")]
    docs = documents(spark, rows)
    rule = Rule("ticket", r"KEY-\d+")
    index = build_trigram_index(docs)
    assert dict(
        find_candidate_blocks(index, {0: build_trigram_query(rule.pattern)}).collect()
    ) == {0: 0b1, 1: 0b10}
    assert find_secrets(docs, [rule], index).select(
        "key.doc_id", "start", "end"
    ).collect() == [(0, 2, 8)]


def test_empty_input_returns_no_findings(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|x", "(abc)?", "ab.cd", r"\p{L}abc", "[a-z&&[^b]]bcd", "ééé"],
)
def test_patterns_without_mandatory_trigrams_have_no_query(pattern):
    assert build_trigram_query(pattern) is None


def test_all_built_in_rules_except_hex_use_index():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["abc", "Ab", "cabd", "b", "[ab]", "[^a]", "[a-d]", ".", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    query = build_trigram_query(pattern)
    assert query is None or matches_query(
        query, data.draw(st.from_regex(pattern, fullmatch=True))
    )
