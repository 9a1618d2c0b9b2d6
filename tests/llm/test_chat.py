"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    turns_to_events,
)

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
MARKER_INJECTION_TEXTS = st.lists(
    st.sampled_from(["<turn>", "</turn>", "<text>", "\\", "<", "/turn>", "\n", "é😀"])
).map("".join)


@given(st.lists(st.tuples(MARKER_INJECTION_TEXTS, MARKER_INJECTION_TEXTS)))
def test_template_prevents_turn_marker_injection(messages):
    assert (
        list(
            TEMPLATE.read(
                "".join(
                    part for message in messages for part in TEMPLATE.render(*message)
                )
            )
        )
        == messages
    )


def test_markers_that_could_overlap_are_rejected():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<end>")


def test_event_replay_produces_final_messages(frame):
    events = [
        (0, 1, "message", "user", "Helo"),
        (1, 2, "delta", "assistant", "Wh"),
        (1, 3, "delta", None, "at?"),
        (0, 4, "edit", None, "Hello"),
        (1, 5, "regenerate", None, None),
        (1, 6, "delta", None, "Hi 😀"),
        (1, 6, "delta", None, "Hi 😀"),
        (1, 7, "delta", None, "</turn>"),
        (2, 8, None, "user", "oops"),
        (2, 9, "delete", None, None),
        (3, 10, "typing", "user", None),
    ]
    (row,) = format_conversations(
        frame([(1, *event) for event in events[::-1]], EVENTS_SCHEMA).repartition(3)
    ).collect()
    assert (
        row.text
        == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi 😀<\\/turn></turn>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Hi 😀<\\/turn>"
    ]


def compute_expected_audit(messages):
    loss_text = "".join(text for role, text in messages if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    return (
        len(messages),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_edge_case_turns_round_trip_exactly(frame):
    long_text = "\\<text>" * 300_000
    rows = [
        *(
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
        ),
        *(
            (1, -300, None, None),
            (None, 0, "assistant", ""),
            (2, 0, "assistant", long_text),
            (2, 1, "assistant", "ü"),
        ),
    ]
    turns_df = frame(rows, TURNS_SCHEMA).withColumn("kind", F.lit("delete"))
    events_df = turns_to_events(turns_df).withColumn("segment", F.lit("clash"))
    assert {
        row[0]: tuple(row[1:5])
        for row in audit_conversations(format_conversations(events_df)).collect()
    } == {
        1: compute_expected_audit(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        2: compute_expected_audit([("assistant", long_text), ("assistant", "ü")]),
        None: compute_expected_audit([("assistant", "")]),
    }


def test_large_conversation_is_split_into_segments(frame):
    messages = [
        (("user", "assistant")[turn % 2], f"line {turn}") for turn in range(5000)
    ]
    segments_df = format_conversations(
        turns_to_events(
            frame(
                [(1, i, *message) for i, message in enumerate(messages)], TURNS_SCHEMA
            )
        )
    )
    assert segments_df.count() == 20
    assert tuple(
        audit_conversations(segments_df).first()[1:5]
    ) == compute_expected_audit(messages)


def test_empty_table(frame):
    assert (
        audit_conversations(format_conversations(frame([], EVENTS_SCHEMA))).collect()
        == []
    )
