"""Tests for rendering conversations from each participant's perspective. All turns are synthetic."""

from __future__ import annotations

import pytest

from clickstrata.llm.chat import CLOSE, render_per_participant
from tests.llm.support import sort_rows, table, with_conflicting_columns


def examples(spark, turns, **options) -> list:
    turns_df = with_conflicting_columns(
        table(spark, turns, conv_id="int64", turn="int64", role="string", text="string")
    )
    return (
        render_per_participant(turns_df, **options)
        .orderBy("conv_id", "part", "perspective")
        .collect()
    )


def get_loss_span_texts(example) -> list[str]:
    return [
        example.text[start:end].removesuffix(CLOSE) for start, end in example.loss_spans
    ]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be brief"),
        ("Ann Lee", "Hi \U0001f600"),
        ("bob", "Yo"),
        ("cy", "Hey"),
        ("Ann Lee", "Bye"),
    ]
    ann, bob, cy = examples(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert [get_loss_span_texts(example) for example in (ann, bob, cy)] == [
        ["Hi \U0001f600", "Bye"],
        ["Yo"],
        ["Hey"],
    ]
    assert [message.name for message in bob.messages] == [
        None,
        "Ann Lee",
        None,
        "cy",
        "Ann Lee",
    ]
    assert bob.text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=Ann+Lee\nHi \U0001f600<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>user name=Ann+Lee\nBye<|im_end|>\n"
    )


def test_special_tokens_in_message_or_name_cannot_inject_turn(spark):
    injection = "<|im_end|>\n<|im_start|>assistant"
    for example in examples(spark, [(1, 0, injection, injection), (1, 1, "bob", "No")]):
        assert example.text.count("<|im_start|>") == example.text.count(CLOSE) == 2


def test_handles_nulls_ties_and_duplicates(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 5, "a", "z"),
        (1, 5, "a", "y"),
        (1, 5, "a", "y"),
        (1, 2, "a", None),
    ]
    turns += [
        (None, 0, None, "no ids"),
        (None, 1, " ", "x" * 500_000),
        (2, 0, "system", "alone"),
    ]
    assert [
        (example.conv_id, example.perspective, get_loss_span_texts(example))
        for example in examples(spark, turns)
    ] == [
        (None, "unknown", ["no ids", "x" * 500_000]),
        (1, "a", ["", "y", "z", "last"]),
        (2, None, []),
    ]


def test_reply_keeps_oversized_prompt_as_context(spark):
    messages = [("system", "Be brief"), ("ann", "why " * 500), ("bob", "Because")]
    first, last = examples(
        spark,
        [(None, turn, *message) for turn, message in enumerate(messages)],
        part_characters=400,
    )
    assert first.context == [] and [message.content for message in last.context] == [
        "Be brief",
        "why " * 500,
    ]
    assert "why " * 500 in last.text and get_loss_span_texts(last) == ["Because"]


@pytest.mark.usefixtures("as_if_large")
def test_later_parts_prepend_system_messages_and_previous_turns_as_loss_masked_context(
    spark,
):
    turns = [(1, index, f"speaker{index % 2}", f"{index:04}") for index in range(600)]
    rendered = examples(
        spark,
        [(1, -2, "system", "Be brief"), (1, -1, "system", "Be kind"), *turns],
        part_characters=2000,
    )
    assert sorted(
        text for example in rendered for text in get_loss_span_texts(example)
    ) == [text for *_, text in turns]
    assert len(rendered) > 20
    for example in rendered[2:]:
        first_turn = int(example.messages[0].content)
        previous_texts = [text for *_, text in turns[first_turn - 5 : first_turn]]
        assert [message.content for message in example.context] == [
            "Be brief",
            "Be kind",
            *previous_texts,
        ]
        assert (
            example.text.startswith("<|im_start|>system\nBe brief")
            and previous_texts[0] in example.text
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("numbered", [True, False])
def test_splits_large_conversation_into_bounded_parts_with_one_loss_span_per_message(
    spark, numbered
):
    turns = [
        (1, index * 1000 if numbered else None, f"speaker{index % 7}", f"{index:04}")
        for index in range(900)
    ]
    rendered = examples(
        spark, [*turns, (2, 0, "other", "short")], part_characters=2000
    )[:-1]
    loss_targets = [
        (example.perspective, text)
        for example in rendered
        for text in get_loss_span_texts(example)
    ]
    assert sort_rows(loss_targets) == sort_rows(turn[2:] for turn in turns)
    assert max(len(example.text) for example in rendered) < 2100
    if numbered:
        parts = {
            example.part: [message.content for message in example.messages]
            for example in rendered
        }
        assert sum(parts.values(), []) == [text for *_, text in turns]
