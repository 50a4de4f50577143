"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally.errors import InvalidInputError
from termtally.llm.chat import audit_conversations, format_conversations
from termtally.llm.chat_template import (
    CONTROL_STRINGS,
    START,
    escape,
    parse_turns,
    render_turn,
)
from tests.support import assert_rows, create_df

adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\a\n", "/s>", "INST]", "s>"])
).map("".join)


def create_event_log_df(spark, events):
    schema = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
    events_df = create_df(
        spark, schema, random.Random(1).sample(events, len(events))
    ).repartition(2)
    return events_df.withColumns(
        dict.fromkeys(["part", "piece", "loss_spans"], F.lit("extra"))
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_escaping_prevents_control_string_injection(turns):
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )
    assert (
        list(
            parse_turns(
                START + "".join(chunk for turn in turns for chunk in render_turn(*turn))
            )
        )
        == turns
    )


def test_ordinary_text_is_not_escaped():
    assert escape(r"if a[i] <s: print('\n</p>')") == r"if a[i] <s: print('\n</p>')"


@pytest.mark.parametrize(
    "formatted",
    ["<s>[INST]open", "<s>[INST]a</s>", "<s>x[INST]a[/INST]", "[SYS]a[/SYS]x"],
)
def test_rejects_malformed_conversations(formatted):
    with pytest.raises(InvalidInputError):
        list(parse_turns(formatted))


def test_merges_events_into_final_messages(spark):
    events = [
        (1, 0, 1, 0, "start", "user", "What is 2+3?"),
        (1, 0, 1, 1, "edit", None, "What is 2+2? 🙂"),
        (1, 1, 2, 2, "start", "assistant", None),
        (1, 1, 2, 3, "delta", None, "Five"),
        (1, 1, 2, 4, "regenerate", None, None),
        (1, 1, 2, 5, "delta", None, "Fo"),
        (1, 1, 2, 5, "delta", None, "Fo"),
        (1, 1, 2, 6, "rating", None, "good"),
        (1, 1, 2, 7, None, None, "?"),
        (1, 1, 2, None, "delta", None, "ur</s>"),
        (1, 2, 3, 8, "start", "user", "oops"),
        (1, 2, 3, 9, "delete", None, None),
        (1, 2, 3, 10, "delta", None, "late"),
        (1, 2, None, 11, "start", "tool", ""),
        (2, 0, 1, 0, "delta", None, "b"),
        (2, 0, 1, 0, "delta", None, "a"),
        (None, 0, 1, 0, "delete", None, None),
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(create_event_log_df(spark, events)).collect()
    }
    assert {conv_id: row.text for conv_id, row in actual.items()} == {
        1: r"<s>[INST]What is 2+2? 🙂[/INST][REPLY]Four<\/s></s>[ROLE]tool[TEXT][/ROLE]",
        2: "<s>[ROLE][TEXT]ab[/ROLE]",
        None: "<s>",
    }
    assert [actual[1].text[start:end] for start, end in actual[1].loss_spans] == [
        r"Four<\/s>"
    ]


def test_large_conversation_is_split_and_round_trips(spark):
    turns = [
        (("user", "assistant")[i % 2], f"[INST]é{i} " * (50_000 if i == 7 else i % 5))
        for i in range(3000)
    ]
    events = [
        (5, i if i < 2999 else None, 0, 0, "start", *turn)
        for i, turn in enumerate(turns)
    ]
    formatted = format_conversations(create_event_log_df(spark, events))
    lengths = [len(row.text) for row in formatted.collect()]
    assert len(lengths) == 5
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert_rows(
        audit_conversations(formatted),
        [(5, 3000, digests[0], len(loss_text), digests[1], sum(lengths))],
    )


def naive_messages(events):
    """Yield the final role and text of each message, replaying from its last start, edit or regenerate event."""
    for key in sorted({event[:2] for event in events}):
        history = [
            event[3:]
            for event in sorted(set(events), key=lambda event: event[2])
            if event[:2] == key
        ]
        current = history[
            max(
                (
                    i
                    for i, event in enumerate(history)
                    if event[0] in ("start", "edit", "regenerate")
                ),
                default=0,
            ) :
        ]
        content_events = [
            event for event in history if event[0] not in ("delete", "rating")
        ]
        if content_events and all(kind != "delete" for kind, _, _ in current):
            role = ["", *(role for _, role, _ in content_events if role)][-1]
            yield role, "".join(
                text or "" for kind, _, text in current if kind != "rating"
            )


@pytest.mark.parametrize(("first_turn", "sizes"), [(0, ()), (1021, ()), (-3, (2, 30))])
def test_random_logs_match_reference_across_turn_offsets_and_row_sizes(
    spark, first_turn, sizes
):
    rng = random.Random(2)
    kinds = ["start", "edit", "regenerate", "delete", "rating", *["delta"] * 4]

    def generate_event(seq):
        content = rng.choice(["user", "assistant", None]), rng.choice(
            ["a", "</s>", "é 🙂", "[/IN", "ST]", None]
        )
        return rng.randrange(6), rng.randrange(2), seq, rng.choice(kinds), *content

    logs = {
        conv_id: rng.choices(
            [generate_event(seq) for seq in range(60)], k=2 * conv_id + 1
        )
        for conv_id in range(40)
    }
    events = [
        (conv_id, first_turn + turn, *rest)
        for conv_id, log in logs.items()
        for turn, *rest in log
    ]
    rows = sorted(
        format_conversations(create_event_log_df(spark, events), *sizes).collect()
    )
    for conv_id, log in logs.items():
        conv_rows, messages = [row for row in rows if row.conv_id == conv_id], list(
            naive_messages(log)
        )
        assert "".join(row.text for row in conv_rows) == START + "".join(
            "".join(render_turn(*turn)) for turn in messages
        )
        loss_texts = [
            row.text[start:end] for row in conv_rows for start, end in row.loss_spans
        ]
        assert loss_texts == [
            escape(text) for role, text in messages if role == "assistant"
        ]


def test_empty_log_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(create_event_log_df(spark, []))
        ).collect()
        == []
    )
