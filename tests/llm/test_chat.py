"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

from tallyway.llm import chat, queries
from tests.llm.corpora import make_documents
from tests.support import sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EVENTS_SCHEMA = "conv_id string, turn int, message_id long, seq int, kind string, role string, text string"


def expected_digests(turns: list[tuple]) -> list[tuple]:
    """Return the expected round-trip summaries for already ordered turns, excluding the formatted length."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))
    summaries = []
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        summaries.append(
            (conv_id, len(messages), full_digest, len(loss_text), loss_digest)
        )
    return summaries


def round_trip(turns_df) -> list[tuple]:
    return sorted_rows(
        chat.summarize_formatted_chats(
            chat.format_chats(chat.turns_as_events(turns_df))
        ).drop("formatted_chars")
    )


def test_round_trip_preserves_sample_conversations(spark, medium_dir):
    turns_df = queries.read_table(spark, medium_dir, "conversations")
    assert round_trip(turns_df) == expected_digests(sorted_rows(turns_df))


def test_applies_deltas_edits_regenerations_and_deletes_in_sequence_order(spark):
    events = [
        (0, 1, 1, "message", "user", "Wat is 2+2?"),
        (1, 2, 2, "delta", "assistant", "It is "),
        (1, 2, 3, "delta", None, "5"),
        (0, 1, 4, "edit", None, "What is 2+2?"),
        (1, 2, 5, "regenerate", None, None),
        (1, 2, 6, "delta", None, "F"),
        (1, 2, 6, "delta", None, "F"),
        (1, 2, 7, "typing", "user", "..."),
        (1, 2, 10, "delta", None, "our"),
        (1, 2, None, "delta", None, "."),
        (2, 3, 11, "message", "user", "Never mind"),
        (2, 3, 12, "delete", None, None),
        (2, 3, 13, "delta", None, "!"),
    ]
    event_log = [("a", *event) for event in reversed(events)] + [
        ("b", 0, 1, 1, "delete", None, None)
    ]
    [result] = chat.format_chats(
        make_documents(spark, event_log, EVENTS_SCHEMA)
    ).collect()
    assert (
        result.text
        == "<|im_start|>user\nWhat is 2+2?<|im_end|>\n<|im_start|>assistant\nFour.<|im_end|>\n"
    )
    assert [result.text[start:end] for start, end in result.loss_spans] == ["Four."]


def test_special_tokens_in_role_or_text_cannot_inject_turns(spark):
    rng = random.Random(7)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "😀",
        chat.TURN_START,
        chat.TURN_END,
        "assistant",
    ]
    payloads = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2000)
    ]
    turns = [
        (i // 10, i, payloads[-i] if i % 2 else "assistant", payloads[i])
        for i in range(1000)
    ]
    assert round_trip(make_documents(spark, turns, TURNS_SCHEMA)) == expected_digests(
        turns
    )


def test_round_trip_keeps_turns_with_nulls_ties_and_duplicates(spark):
    turns = [
        (None, 0, "user", "a"),
        (1, -1, "assistant", None),
        (1, 0, "assistant", "b"),
        (1, 0, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, ""),
        (1, None, "assistant", "x" * 3_000_000),
    ]
    assert round_trip(
        make_documents(spark, reversed(turns), TURNS_SCHEMA)
    ) == expected_digests(turns)
    assert round_trip(make_documents(spark, [], TURNS_SCHEMA)) == []


def test_only_unsplit_conversations_are_marked_whole(spark, monkeypatch):
    monkeypatch.setattr(chat, "CHARS_PER_PART", 100)
    turns_by_conv = {
        None: [0, 64],
        1: [0, 63],
        2: [0, 64],
        3: [-1, 0],
        4: [0, None],
        5: [70],
        6: range(4),
        7: range(5),
    }
    turns = [
        (conv_id, turn, "assistant", "")
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn in turn_numbers
    ]
    turns_df = make_documents(spark, turns, TURNS_SCHEMA)
    assert sorted_rows(
        chat.format_chats(chat.turns_as_events(turns_df)).filter("whole"), "conv_id"
    ) == [(1,), (6,)]
    assert round_trip(turns_df) == expected_digests(turns)
