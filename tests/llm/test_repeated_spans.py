"""Tests for span deduplication against a sequential reference that tracks previously seen spans."""

import random
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.repeated_spans import remove_repeated_spans, split_sentences
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)


def make_sentences(*seeds: int, n_words: int = 8) -> str:
    return "".join(f"{make_random_text(seed, n_words)}. " for seed in seeds)


def test_matches_sequential_reference(spark, either_plan):
    rng = random.Random(3)
    sentence_pool = [make_sentences(seed, n_words=1 + 2 * seed) for seed in range(12)]
    texts = [
        [sentence_pool[0]] * 3
        + rng.choices(sentence_pool, range(12, 0, -1), k=rng.randint(0, 12))
        for _ in range(120)
    ]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(texts):
        duplicate_positions = set()
        for start, end in (
            (pos, pos + n) for n in (1, 2, 3) for pos in range(len(sentences) - n + 1)
        ):
            span = "".join(sentences[start:end])
            if end - start == 3 or len(span.split()) >= 20:
                duplicate_positions.update(range(start, end) if span in seen else ())
                seen.add(span)
        runs = groupby(range(len(sentences)), duplicate_positions.__contains__)
        segments = [
            (is_duplicate, "".join(sentences[pos] for pos in run))
            for is_duplicate, run in runs
        ]
        retained_text = "".join(
            segment
            for is_duplicate, segment in segments
            if not is_duplicate or len(segment.split()) < 20
        )
        n_removed_words = len("".join(sentences).split()) - len(retained_text.split())
        expected.append(
            (
                doc_id,
                retained_text,
                len(sentences),
                len(sentences) - retained_text.count("."),
                n_removed_words,
            )
        )
    result_df = remove_repeated_spans(
        documents(
            spark, [(i, "".join(sentences)) for i, sentences in enumerate(texts)][::-1]
        )
    )
    assert to_sorted_tuples(
        result_df.withColumn("key", result_df.key.doc_id)
    ) == to_sorted_tuples(expected)


def test_deduplication_ignores_case_and_spacing_and_preserves_line_breaks(spark):
    passage = make_sentences(1, 2, 3, 4)
    rows = [
        (1, f"Own start. {passage}Own end."),
        (
            2,
            f"Another start! {passage.upper().replace(' ', '  ').strip()}\nAnother line.",
        ),
        (3, make_sentences(5, 6, 7, 8, 5, 6, 7)),
        (4, make_sentences(1, 2, 9)),
        (None, passage),
    ]
    actual = dict(
        remove_repeated_spans(documents(spark, rows))
        .select("key.doc_id", "text")
        .collect()
    )
    assert actual == dict(rows) | {
        2: "Another start!\nAnother line.",
        3: make_sentences(5, 6, 7, 8),
        None: "",
    }


def test_removes_unpunctuated_duplicate_within_sentence(spark):
    rows = [
        (
            i,
            f"{make_random_text(10 + i, 30)} {make_random_text(i // 2, 60)} {make_random_text(30 + i, 30)}.",
        )
        for i in range(12)
    ]
    result_rows = sorted(remove_repeated_spans(documents(spark, rows)).collect())
    assert [row.text for row in result_rows[::2]] == [text for _, text in rows[::2]]
    assert [row.n_removed_words for row in result_rows[1::2]] == [60] * 6


def test_removes_duplicate_spanning_partial_sentences_if_at_least_51_words(spark):
    passage = f"{make_random_text(1, 20)}. {make_random_text(2, 11)}。{make_random_text(3, 20)}"
    short_passage = f"{make_random_text(4, 25)}. {make_random_text(5, 25)}"
    rows = [
        (1, f"First start {passage} first end."),
        (2, f"Second opening {passage.upper().replace(' ', '  ')}\nsecond end."),
        (3, f"Third start {short_passage} third end."),
        (4, f"Fourth opening {short_passage} fourth end."),
    ]
    result_rows = sorted(remove_repeated_spans(documents(spark, rows)).collect())
    assert {row.key.doc_id: row.text for row in result_rows} == dict(rows) | {
        2: "Second opening\nsecond end."
    }
    assert [(row.n_removed, row.n_removed_words) for row in result_rows] == [
        (0, 0),
        (2, 51),
        (0, 0),
        (0, 0),
    ]


def test_removes_only_words_in_duplicate_windows(spark, either_plan):
    # Synthetic texts have unique first and last words and no clause boundaries, so only sliding windows can match.
    rng = random.Random(5)
    source_words = [
        word
        for word in make_random_text(6, 2000).split()
        if len(split_sentences(f"{word} " * 60)) == 1
    ]

    def sample_segment() -> list[str]:
        start = rng.randrange(len(source_words))
        n_words = rng.randint(1, 130)
        return (
            source_words[start : start + n_words]
            if rng.random() < 0.7
            else (source_words[: rng.randint(1, 4)] * n_words)[:n_words]
        )

    texts = [
        [f"<{i}>", *sample_segment(), *sample_segment(), *sample_segment(), f"</{i}>"]
        for i in range(100)
    ]
    texts = [words for words in texts if len(split_sentences(" ".join(words))) == 1]
    seen, expected = set(), {}
    for doc_id, words in enumerate(texts):
        duplicate_positions = set()
        for pos in range(len(words) - 50):
            window = tuple(words[pos : pos + 51])
            duplicate_positions.update(range(pos, pos + 51) if window in seen else ())
            seen.add(window)
        expected[doc_id] = (
            " ".join(
                word for pos, word in enumerate(words) if pos not in duplicate_positions
            ),
            len(duplicate_positions),
        )
    result_rows = remove_repeated_spans(
        documents(spark, list(enumerate(map(" ".join, texts)))[::-1])
    ).collect()
    assert {
        row.key.doc_id: (row.text, row.n_removed_words) for row in result_rows
    } == expected


def test_removes_nothing_from_edge_case_rows(spark):
    result_df = remove_repeated_spans(documents(spark, make_edge_case_rows())).select(
        "key.doc_id", "text", "n_removed"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, text or "", 0) for doc_id, text in make_edge_case_rows()
    )
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_splits_at_sentence_boundaries():
    expected = [' "Hi!" ', "she said. ", "3.14 is pi\n\n", "好。", "好"]
    assert split_sentences("".join(expected)) == expected


@given(st.text('a .!"\n\t。'))
def test_split_sentences_round_trips(text):
    assert "".join(split_sentences(text)) == (text if text.strip() else "")
