"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random

import pytest

from riskloom.llm.chats import ChatTemplate, format_chats
from tests.llm.corpora import documents

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(before_role="[", before_text="]", after_text=";")


@pytest.mark.parametrize("part_turns", [1024, 4])
def test_removes_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(5)
    chats = {
        conv_id: tuple(
            (("user", "assistant")[i % 2], rng.choice("aab"))
            for i in range(rng.randint(1, 7))
        )
        for conv_id in range(80)
    }
    rows = [
        (conv_id, conv_id % 5 - 2 + i * (1 + conv_id % 3), *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    expected = {}
    for turns in set(chats.values()):
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in chats.values()
        ):
            duplicate_ids = [
                conv_id for conv_id, other in chats.items() if other == turns
            ]
            expected[min(duplicate_ids), len(duplicate_ids)] = "".join(
                f"[{role}]{text};" for role, text in turns
            )
    actual = {}
    for part in (
        format_chats(documents(spark, rows, TURNS_SCHEMA), PLAIN_TEMPLATE, part_turns)
        .orderBy("part")
        .collect()
    ):
        actual[part.conv_id, part.n_copies] = (
            actual.get((part.conv_id, part.n_copies), "") + part.text
        )
    assert actual == expected


def test_renders_edge_case_turns_with_loss_spans_on_assistant_replies(spark):
    long_text = "😀" * 300_000
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
        (1, 2, "assistant", None),
        (2, None, None, "first"),
        (2, 0, "user", "tie b"),
        (2, 0, "user", "tie a"),
        (3, 0, "use", "rhi"),
        (None, 0, "user", "lost"),
    ]
    chat1, chat2, chat3 = (
        format_chats(documents(spark, rows, TURNS_SCHEMA), PLAIN_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    assert (
        chat1.text == f"[user]hi;[assistant]{long_text};[assistant];"
        and chat1.n_turns == 3
    )
    assert [chat1.text[span.start : span.end] for span in chat1.loss_spans] == [
        f"{long_text};",
        ";",
    ]
    assert (chat2.text, chat2.loss_spans) == (
        "[unknown]first;[user]tie a;[user]tie b;",
        [],
    )
    assert chat3.text == "[use]rhi;"


def test_empty_input_returns_no_chats(spark):
    assert format_chats(documents(spark, [], TURNS_SCHEMA)).isEmpty()
