"""Convert chat event logs to training text with a loss mask, using only built-in DataFrame functions.

A log has one row per event: ``conv_id``, a ``seq`` of any orderable type, the ``turn`` of the affected message, a
``message_id`` that identifies the message within its turn, the event's ``kind``, a ``role`` and a ``text``. Kinds:

- 'message' sets a message's text, and 'delta' appends to it;
- 'edit' and 'regenerate' overwrite the text and start a new branch, invalidating the existing content of later turns;
- 'delete' removes the message until it is set again.

Each conversation is split into parts covering a fixed range of turns, so a very long one is distributed across tasks.
The texts are shuffled once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    lag,
    last,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from featurekiln.functions.values import as_column, fill_null, integer_divide
from featurekiln.llm.corpus import sanitize_text, stage
from featurekiln.operators.joins import join_table

BRANCHING_KINDS = ["edit", "regenerate"]
EVENT_KINDS = ["message", "delta", "delete", *BRANCHING_KINDS]
TURNS_PER_PART = 256
MAX_TURN = 2**63 - 1
PART_KEYS = ["conv_id", "part", "n_parts"]
MESSAGE_KEYS = [*PART_KEYS, "turn", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, and other ``reserved`` strings that a tokenizer might interpret as control tokens.

    Inside roles and texts, the ``escape`` character is doubled and is inserted after the first character of every
    delimiter and reserved string. This prevents text from injecting a turn and keeps the escaping reversible.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "The escape must be one character, and control strings two or more other ones."
            )
        for (i, delimiter), (j, other) in product(enumerate(self.marks), repeat=2):
            if (i != j and delimiter in other) or any(
                other.startswith(delimiter[k:]) for k in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"The marks {delimiter!r} and {other!r} overlap, so turns could not be told apart."
                )

    @property
    def marks(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.marks, *self.reserved

    def escaped(self, text: Column | str) -> Column:
        doubled = replace(text, lit(self.escape), lit(self.escape * 2))
        control_pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(
            doubled, f"(?s)(?={control_pattern}).", "$0\\" + self.escape
        )

    def unescaped(self, text: Column | str) -> Column:
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def turns_of(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of structs with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            fields = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                self.unescaped(split_part(fields, lit(self.text_start), lit(i)))
                for i in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column | str, spans: Column | str) -> Column:
        """Return the unescaped text of the loss spans, concatenated without a separator."""
        span_texts = transform(
            spans,
            lambda span: as_column(formatted).substr(span["start"] + 1, span["length"]),
        )
        return self.unescaped(array_join(span_texts, ""))


def _assign_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, ``n_parts`` and ``branched``, the ``seq`` of the latest branching event in any earlier part.

    The text column is not read, and the joined lookup table only needs entries for multi-part conversations.
    """
    bucketed = events.withColumn("range", integer_divide("turn", turns_per_part))
    conv_window = Window.partitionBy("conv_id").orderBy("range")
    full_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parts = (
        bucketed.groupBy("conv_id", "range")
        .agg(F.max("branch").alias("branch"))
        .select(
            "conv_id",
            "range",
            (row_number().over(conv_window) - 1).alias("part"),
            count("*").over(full_window).alias("n_parts"),
            F.max("branch")
            .over(conv_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("branched"),
        )
    )
    joined = join_table(
        bucketed,
        stage(parts.filter("n_parts > 1")),
        ["conv_id", "range"],
        match_nulls=True,
    )
    return joined.withColumns(
        {"part": fill_null("part", 0), "n_parts": fill_null("n_parts", 1)}
    ).drop("range")


def compact_events(
    event_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final messages: ``conv_id``, ``part``, ``n_parts``, ``turn``, ``message_id``, ``role``, ``text``.

    A message takes the last non-null role among its events. Null roles and texts become empty strings, a null turn
    sorts last, and null ids are treated as regular keys. Events with a null ``seq`` or an unknown kind are ignored.
    A message's events are deduplicated on ``seq``, keeping the first by kind, role and text, so redelivery is
    idempotent. Deltas do not require a preceding event that creates the message. Other columns are ignored, and an
    empty log returns no rows.
    """
    events = event_log.filter(
        col("kind").isin(EVENT_KINDS) & col("seq").isNotNull()
    ).select(
        "conv_id",
        "seq",
        fill_null(col("turn").cast("bigint"), MAX_TURN).alias("turn"),
        "message_id",
        "kind",
        make_valid_utf8("role").alias("role"),
        sanitize_text("text").alias("text"),
        when(col("kind").isin(BRANCHING_KINDS), col("seq")).alias("branch"),
    )
    part_window = Window.partitionBy(*PART_KEYS).orderBy("turn")
    message_window = Window.partitionBy(*MESSAGE_KEYS).orderBy(
        "seq", "kind", "role", "text"
    )
    full_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    branch_seq = F.max("branch").over(
        part_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    reset_seq = F.max(when(col("kind") != "delta", col("seq"))).over(full_window)
    messages = (
        _assign_parts(events, turns_per_part)
        .repartition(*PART_KEYS)
        .withColumns(
            {
                "branched": greatest("branched", branch_seq),
                "previous": lag("seq").over(message_window),
            }
        )
        .filter("previous IS NULL OR seq > previous")
        .withColumns(
            {
                "since": greatest("branched", reset_seq),
                "role": last("role", ignorenulls=True).over(full_window),
            }
        )
        .filter("since IS NULL OR seq >= since")
        .groupBy(*MESSAGE_KEYS, fill_null("role", "").alias("role"))
        .agg(
            array_join(
                sort_array(collect_list(struct("seq", "text")))["text"], ""
            ).alias("text"),
            bool_or(col("kind") == "delete").alias("is_deleted"),
        )
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render compacted messages as one row per part, with ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of one text from a trained role.
    Messages in the same turn are ordered by role and text. A part without messages produces no row.
    """
    header = concat(
        lit(template.turn_start), template.escaped("role"), lit(template.text_start)
    )
    escaped = messages.withColumns({"head": header, "body": template.escaped("text")})
    window = (
        Window.partitionBy(*PART_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(length("head") + length("body") + len(template.turn_end)).over(
        window
    )
    turn = struct(
        (end_offset - len(template.turn_end) - length("body"))
        .cast("int")
        .alias("start"),
        length("body").alias("length"),
        col("role").isin(list(template.trained_roles)).alias("is_trained"),
        concat("head", "body", lit(template.turn_end)).alias("formatted"),
    )
    parts = escaped.select(*PART_KEYS, turn.alias("turn")).groupBy(*PART_KEYS)
    trained_turns = F.filter("turns", lambda turn: turn["is_trained"])
    return parts.agg(sort_array(collect_list("turn")).alias("turns")).select(
        *PART_KEYS,
        size("turns").cast("bigint").alias("n_turns"),
        array_join(col("turns")["formatted"], "").alias("formatted"),
        transform(
            trained_turns, lambda turn: turn.dropFields("is_trained", "formatted")
        ).alias("loss_spans"),
    )


def format_chats(
    event_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compact an event log and render it without truncation. See ``compact_events`` and ``render_messages``."""
    return render_messages(compact_events(event_log, turns_per_part), template)


def to_event_log(turns: DataFrame) -> DataFrame:
    """Convert a materialized table of final turns (``conv_id``, ``turn``, ``role``, ``text``) to 'message' events."""
    event_columns = {
        "seq": lit(0),
        "message_id": monotonically_increasing_id(),
        "kind": lit("message"),
    }
    return turns.select("conv_id", "turn", "role", "text").withColumns(event_columns)


def merge_conversation_parts(
    parts: DataFrame, text_cols: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge parts into one row per conversation, concatenating ``text_cols`` in order and summing ``count_cols``.

    Only multi-part conversations are shuffled. Each must fit in a single row, so prefer unmerged parts where possible.
    """
    text_aggs = [
        array_join(sort_array(collect_list(struct("part", name)))[name], "")
        for name in text_cols
    ]
    merged = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(*text_aggs, *map(F.sum, count_cols))
    )
    return (
        parts.filter("n_parts = 1")
        .select("conv_id", *text_cols, *count_cols)
        .union(merged)
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse rendered parts and return each conversation's size metrics and the hashes of its turns and trained text."""
    turns = parts.withColumn("turns", template.turns_of("formatted"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed = turns.select(
        *PART_KEYS,
        array_join(lines, "").alias("listing"),
        template.trained_text("formatted", "loss_spans").alias("trained"),
        size("turns").cast("bigint").alias("n_turns"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return merge_conversation_parts(
        parsed, ["listing", "trained"], ["n_turns", "formatted_chars"]
    ).select(
        "conv_id",
        "n_turns",
        sha2("listing", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
