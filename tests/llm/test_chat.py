"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from jobtide.llm.chat import ChatTemplate, format_conversations, audit_round_trip
from jobtide.sources.tables import create_literal_df
from tests.llm.corpus import to_multiset, with_colliding_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_control_tokens_escaping_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "Grüße \\o/"), (1, 0, "user", "</s>[INST] hi")]
    template = ChatTemplate(train_on_end=True)
    (actual,) = format_conversations(
        create_literal_df(spark, rows, TURNS_SCHEMA), template
    ).collect()

    assert actual.formatted == (
        r"<|turn|>user<|text|><\/s>[\INST] hi</s><|turn|>assistant<|text|>Grüße \\o/</s>"
    )
    assert [actual.formatted[start:end] for start, end in actual.loss_spans] == [
        r"Grüße \\o/</s>"
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 7])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "/s>",
        "<\\/s>",
        "[",
        "\n",
        "é",
        "🚀",
        "ok",
    ]

    def generate_turn_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None, "<|text|>\n"]
    rows = [
        (n % 40, n // 80, rng.choice(roles), generate_turn_text()) for n in range(400)
    ]
    rows += [
        (50, turn, rng.choice(roles), generate_turn_text())
        for turn in range(-20, 12_000)
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, None, "assistant", None),
        (1, None, "user", "last"),
    ]
    rows += [
        (60, 0, "assistant", "ß\\" * 400_000),
        *[(61, 0, "assistant", "again")] * 20,
    ]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns.sort(key=lambda row: [(value is None, value) for value in row])
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    turns_df = with_colliding_columns(
        create_literal_df(spark, rows, TURNS_SCHEMA), "part", "formatted"
    )
    formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)
    assert to_multiset(
        audit_round_trip(formatted_df).drop("formatted_chars")
    ) == to_multiset(expected)
    assert (
        max(row.formatted.count("</s>") for row in formatted_df.collect())
        == turns_per_part
    )


def test_whole_flag_is_set_only_for_single_part_conversations(spark):
    turn_numbers = {
        1: [0, 1, 2],
        2: [0, 3],
        3: [0, None],
        4: [1, 1, 1, 1],
        None: [-3, 0],
        5: [0],
    }
    rows = [
        (conv_id, n, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    formatted_df = format_conversations(
        create_literal_df(spark, rows, TURNS_SCHEMA), turns_per_part=3
    )

    multipart_rows = [(conv_id, False) for conv_id in (2, 3, 4, None)] * 2
    assert to_multiset(formatted_df.select("conv_id", "whole")) == to_multiset(
        [(1, True), (5, True), *multipart_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_round_trip(
            format_conversations(create_literal_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("turn_end", ["\n", "<\\e>", "<s>end", "a<s"])
def test_rejects_templates_that_allow_control_token_injection(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
