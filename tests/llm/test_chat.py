"""Test chat formatting against a sequential replay of the event log. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from featurekiln.llm import jobs
from featurekiln.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    to_event_log,
    audit_chats,
    compact_events,
    format_chats,
)
from tests.comparison import assert_same_rows, load_table, get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, create_df

EVENT_LOG_SCHEMA = "conv_id bigint, seq bigint, turn bigint, message_id bigint, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def replay_events(events: list[tuple]) -> list[tuple]:
    texts, roles, deleted = {}, {}, set()
    for conv_id, _, turn, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        key = conv_id, turn, message_id
        roles[key] = role or roles.get(key, "")
        if kind in ("edit", "regenerate"):
            for stale_key in [
                other_key
                for other_key in texts
                if other_key[0] == conv_id and other_key[1] > turn
            ]:
                del texts[stale_key]
                deleted.discard(stale_key)
        texts[key] = (texts.get(key, "") if kind == "delta" else "") + (text or "")
        if kind != "delta":
            deleted = deleted | {key} if kind == "delete" else deleted - {key}
    return [
        (*key, roles[key], text) for key, text in texts.items() if key not in deleted
    ]


def expected_audit(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (2**63 if turn is None else turn, role or "", text or "")
        )
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        assistant_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        audits.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return audits


def test_deltas_edits_and_regenerations_resolve_to_latest_branch(spark):
    events = [
        (1, 1, 0, 0, "message", "user", "Helo"),
        (1, 2, 1, 0, "delta", "assistant", "Pardon?"),
        (1, 3, 2, 0, "message", "user", "Never mind"),
        (1, 4, 0, 0, "edit", None, "Hello"),
        (1, 5, 1, 0, "delta", None, "Go away"),
        (1, 6, 1, 0, "regenerate", None, None),
        (1, 7, 1, 0, "delta", None, "Hi </"),
        (1, 8, 1, 0, "delta", None, "s>!"),
        (1, 9, 1, 0, "typing", None, "..."),
        (1, None, 1, 0, "delta", None, "lost"),
    ]
    (row,) = format_chats(create_df(spark, events[::-1], EVENT_LOG_SCHEMA)).collect()
    assert (
        row.formatted
        == "<|role|>user<|text|>Hello</s><|role|>assistant<|text|>Hi <␛/s>!</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Hi <␛/s>!"]


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_compaction_matches_event_replay(either, turns_per_part):
    rng = random.Random(turns_per_part)
    events = [
        (
            rng.choice([None, *range(40)]),
            seq,
            rng.randrange(-3, 9),
            rng.choice([None, 0]),
            rng.choices(EVENT_KINDS, [4, 12, 1, 1, 1])[0],
            rng.choice([None, "user", "assistant"]),
            rng.choice([None, f"{seq};"]),
        )
        for seq in range(2000)
    ]
    compacted_df = compact_events(
        create_df(either, events + events[::3], EVENT_LOG_SCHEMA), turns_per_part
    )
    assert_same_rows(compacted_df.drop("part", "n_parts"), replay_events(events))


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "$.", ("<<s>", "<s>"), "\\")],
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        template.escape,
        "<",
        "[",
        "/s>",
        "s>",
        "$1",
        "\n",
        "🙂",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)
    ]
    rows = [
        (
            i % 50,
            i,
            rng.choice(["assistant", "user", None, rng.choice(adversarial_texts)]),
            text,
        )
        for i, text in enumerate([*adversarial_texts, *EDGE_CASE_TEXTS])
    ]
    rows += [
        *rows[:20],
        (0, None, "assistant", "last"),
        (0, 0, "assistant", "tied"),
        (None, 0, "user", "no id"),
    ]
    turns_df = create_df(
        spark, [(*row, "mine") for row in rows], f"{TURNS_SCHEMA}, kind string"
    )
    parts_df = format_chats(to_event_log(turns_df), template).checkpoint()
    assert_same_rows(
        audit_chats(parts_df, template).drop("formatted_chars"), expected_audit(rows)
    )
    for part in parts_df.collect():
        assert {part.formatted.count(marker) for marker in template.marks} == {
            part.n_turns
        } and "<s>" not in part.formatted


def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [(7, turn, "assistant", f"answer {turn}") for turn in range(1000)]
    parts = (
        format_chats(
            to_event_log(create_df(spark, rows, TURNS_SCHEMA)), turns_per_part=100
        )
        .orderBy("part")
        .collect()
    )
    assert [(part.part, part.n_parts, part.n_turns) for part in parts] == [
        (part, 10, 100) for part in range(10)
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert (
        audit_chats(format_chats(create_df(spark, [], EVENT_LOG_SCHEMA))).count() == 0
    )


@pytest.mark.parametrize(
    "marks", [("<a>", "<b>", "##"), ("<a>", "<a>", "<c>"), ("<a>", "\n", "<c>")]
)
def test_template_rejects_ambiguous_markers(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_job_formats_all_turns_with_one_shuffle_and_no_python_udfs(spark, small_dir):
    parts_df = jobs.formatted_chats(spark, small_dir)
    assert get_physical_plan(parts_df).count("Exchange hashpartitioning") == 1
    assert "Python" not in get_physical_plan(
        parts_df
    ) and "Arrow" not in get_physical_plan(parts_df)
    assert parts_df.toPandas().n_turns.sum() == len(
        load_table(small_dir, "conversations")
    )
