"""Test chat formatting against expected strings and by round-tripping. All turns are synthetic."""

import random

import pytest

from tallymart.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_conversations
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_span_texts(row):
    return [
        DEFAULT_TEMPLATE.unescape(row.text[span.start : span.stop])
        for span in row.loss_spans
    ]


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    df = make_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "ü\\</s>"), (1, 0, "user", "🙂")]
    )
    (row,) = format_conversations(df).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>🙂<|im_end|>"
        "<|im_start|>assistant<|im_sep|>ü\\\\<\\/s><|im_end|>"
    )
    assert (row.n_turns, [tuple(span) for span in row.loss_spans]) == (2, [(68, 76)])


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "\\",
        "<",
        "|>",
        "<\\/s>",
        "\n",
        "é",
        "assistant",
    ]
    adversarial_texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(300)]
    texts = [*EDGE_CASE_TEXTS, *adversarial_texts, prose(0, 100_000)]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>tool"]
    rows = [
        (i % 37 or None, i, rng.choice(roles), text) for i, text in enumerate(texts)
    ]
    formatted = format_conversations(
        make_df(spark, TURN_SCHEMA, rows).repartition(4)
    ).collect()
    assert len(formatted) == 37
    for row in formatted:
        turns = [
            (role or "", text or "")
            for key, _, role, text in rows
            if key == row.conv_id
        ]
        assert DEFAULT_TEMPLATE.parse(row.text) == turns
        assert get_loss_span_texts(row) == [
            text for role, text in turns if role == "assistant"
        ]
        assert sum(map(row.text.count, DEFAULT_TEMPLATE.controls)) == 3 * row.n_turns


def test_orders_tied_duplicate_and_null_turns_deterministically(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, "user", "z"),
        (1, 0, "user", "a"),
    ]
    df = make_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS block", "3 AS place"
    )
    (row,) = format_conversations(df).collect()
    assert [text for _, text in DEFAULT_TEMPLATE.parse(row.text)] == [
        "z",
        "a",
        "a",
        "b",
    ]
    assert format_conversations(df.limit(0)).collect() == []


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, min(i, 250), "assistant", f"{i:03d}") for i in range(400)]
    parts_df = format_conversations(
        make_df(spark, TURN_SCHEMA, rows), turns_per_part=32
    ).orderBy("part")
    parts = parts_df.collect()
    assert max(row.n_turns for row in parts) == 32
    assert [text for row in parts for text in get_loss_span_texts(row)] == [
        row[3] for row in rows
    ]


@pytest.mark.parametrize("marker", ["#", "##", "a\\b", "<s>x"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_end=marker)
