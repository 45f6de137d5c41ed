"""Tests for replaying and rendering chat event logs. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetbook.llm.chat import format_chats, digest_rendered_chats
from streetbook.llm.templates import ChatTemplate
from tests.helpers import assert_same_rows
from tests.llm.made_up import table

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [*TEMPLATE.controls, "\\", "<", "|", "<|im_", "end|>", "/s>", "\n", "a"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    turns=st.lists(
        st.tuples(ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY), max_size=3
    )
)
def test_escaping_prevents_turn_injection_via_role_or_text(turns):
    assert (
        list(TEMPLATE.parse("".join("".join(TEMPLATE.render(*turn)) for turn in turns)))
        == turns
    )
    assert not any(
        control in TEMPLATE.escape(text)
        for _, text in turns
        for control in TEMPLATE.controls
    )


def test_template_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError):
        ChatTemplate(closing="##")


def test_applies_out_of_order_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 1, 0, "message", "user", "Helo"),
        (1, 1, 2, 1, "delta", "assistant", "A first "),
        (1, 1, 2, 2, "delta", None, "try"),
        (1, 0, 1, 3, "edit", None, "Hello </s>"),
        (1, 1, 2, 4, "regenerate", None, None),
        *[(1, 1, 2, 5, "delta", None, "😀 ha")] * 2,
        (1, 1, 2, 6, "delta", None, "😀 ha"),
        (1, 1, 2, 7, "thumbs_up", "user", "ignored"),
        (1, 2, 3, 8, "message", "user", "Never mind"),
        (1, 2, 3, 9, "delete", None, None),
        (2, 0, 1, 0, None, None, None),
        (None, None, None, None, "message", None, None),
    ]
    random.Random(1).shuffle(events)
    rendered = {
        row.conv_id: row
        for row in format_chats(table(spark, EVENT_SCHEMA, events)).collect()
    }
    assert {conv_id: row.text for conv_id, row in rendered.items()} == {
        1: r"<|im_start|>user<|im_sep|>Hello <\/s><|im_end|><|im_start|>assistant<|im_sep|>😀 ha😀 ha<|im_end|>",
        None: "<|im_start|><|im_sep|><|im_end|>",
    }
    assert [rendered[1].text[start:end] for start, end in rendered[1].loss_spans] == [
        "😀 ha😀 ha"
    ]


def test_long_conversation_round_trips_through_size_bounded_rows(spark):
    turns = [
        (("user", "assistant")[n % 2], f"\\{n} [INST]" * (20_000 if n == 7 else 1))
        for n in range(-300, 1000)
    ]
    events = [(1, n, 0, 0, "message", *turn) for n, turn in enumerate(turns, -300)]
    rendered_df = format_chats(table(spark, EVENT_SCHEMA, events), part_chars=4000)
    assert rendered_df.filter("length(text) > 4100").count() == 1
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    assert_same_rows(
        digest_rendered_chats(rendered_df).drop("formatted_chars"),
        [(1, 1300, digests[0], len(assistant_text), digests[1])],
    )
    assert digest_rendered_chats(format_chats(table(spark, EVENT_SCHEMA, []))).isEmpty()
