"""Build training text from chat logs by reducing events to final messages and rendering them with a loss mask.

Logs follow ``EVENT_SCHEMA``. A message is keyed by ``conv_id``, ``turn`` (its position in the conversation) and
``message_id`` within that turn. Its events are applied in ``seq`` order according to their ``kind``:

- ``message`` sets the initial text, ``edit`` replaces it, and ``regenerate`` restarts the message;
- ``delta`` appends a streamed chunk;
- ``delete`` removes the message and discards later deltas until one of the first three kinds restores it.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit, struct

from inkledger.llm.frames import (
    map_rows,
    map_values,
    pack_columns,
    unpack_columns,
    limit_arrow_batch_size,
    sanitize_text,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_LAST_SECTION = (1 << 63) - 1


def escape(text: str) -> str:
    """Escape all control tokens by inserting a backslash into each ``<|``, including already escaped occurrences."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def _partition_and_sort_events(events: DataFrame, section_turns: int) -> DataFrame:
    """Partition events by conversation and section, then sort. Sections spread long conversations across tasks."""
    turn = col("turn").cast("long")
    section = coalesce(
        call_function("div", turn, lit(section_turns)), lit(_LAST_SECTION)
    )
    text_cols = [sanitize_text(name).alias(name) for name in ("kind", "role", "text")]
    sort_cols = [col(name).asc_nulls_last() for name in ("turn", "message_id", "seq")]
    return (
        events.select(
            "conv_id",
            section.alias("section"),
            turn.alias("turn"),
            "message_id",
            "seq",
            *text_cols,
        )
        .filter(col("kind").isin("message", "edit", "regenerate", "delta", "delete"))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", *sort_cols, "kind", "role", "text")
    )


def _reduce_events(events: Iterable[dict]) -> Iterator[dict]:
    """Reduce sorted events to final messages, holding only one message in memory at a time."""
    for _, message_events in groupby(
        events, itemgetter("conv_id", "turn", "message_id")
    ):
        role = ""
        chunks = []
        deleted = False
        last_seq = None
        for event in message_events:
            if event["seq"] is not None and event["seq"] == last_seq:
                continue
            last_seq = event["seq"]
            role = event["role"] or role
            if event["kind"] != "delta":
                chunks, deleted = [], event["kind"] == "delete"
            chunks.append(event["text"])
        if not deleted:
            yield event | {"role": role, "text": "".join(chunks)}


def _render_part(
    messages: Iterator[dict], max_chars: int, learn_turn_end: bool
) -> dict | None:
    """Render messages until the text reaches ``max_chars``. Return None if no messages remain."""
    turns, spans, length = [], [], 0
    for message in messages:
        header = f"{TURN_START}{quote(message['role'])}\n"
        body = escape(message["text"])
        if message["role"] == "assistant":
            start = length + len(header)
            spans.append(
                {
                    "start": start,
                    "end": start + len(body) + learn_turn_end * len(TURN_END),
                }
            )
        turns.append(f"{header}{body}{TURN_END}\n")
        length += len(turns[-1])
        if length >= max_chars:
            break
    return (
        {"n_turns": len(turns), "text": "".join(turns), "loss_spans": spans}
        if turns
        else None
    )


def _columns_to_ddl(events: DataFrame, *column_names: str) -> str:
    return ", ".join(
        f"{name} {dtype}" for name, dtype in events.select(*column_names).dtypes
    )


def get_final_messages(events: DataFrame, *, section_turns: int = 1024) -> DataFrame:
    """Return the ``conv_id``, ``turn``, ``message_id``, ``role`` and final ``text`` of each non-deleted message.

    Events may arrive in any order. They are deduplicated by message and non-null ``seq``, keeping the first by kind,
    role and text, so redelivery is idempotent. Null ids, turns and sequence numbers are valid and sort last. Null text
    is treated as empty, and unknown kinds are ignored. The role is the last non-empty one, or empty if there is none.
    No other columns are read.
    """
    schema = f"{_columns_to_ddl(events, 'conv_id')}, turn long, {_columns_to_ddl(events, 'message_id')}, role string, text string"
    return map_rows(
        _partition_and_sort_events(events, section_turns), _reduce_events, schema
    )


def format_chats(
    events: DataFrame,
    *,
    section_turns: int = 1024,
    max_chars: int = 4_000_000,
    learn_turn_end: bool = False,
) -> DataFrame:
    """Render each conversation's final messages as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``, using a single shuffle.

    Events are reduced as in ``get_final_messages``. Text is escaped and roles are percent-encoded to prevent turn
    injection. ``loss_spans`` holds the ``start`` and ``end`` offsets, in code points, of each assistant message. With
    ``learn_turn_end``, the spans include the end marker.

    A conversation usually produces one row. To bound task and value sizes, a new ``section`` starts every
    ``section_turns`` turns, with a separate one for null turns. Within a section, a new ``part`` starts after
    ``max_chars``. Messages are never split, and concatenating the text in section and part order reconstructs the
    conversation. Conversations with no messages produce no rows.
    """

    def render_partition(sorted_events: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), messages in groupby(
            _reduce_events(sorted_events), itemgetter("conv_id", "section")
        ):
            part_index = 0
            while part := _render_part(messages, max_chars, learn_turn_end):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part_index,
                    **part,
                }
                part_index += 1

    part_schema = "section long, part int, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
    return map_rows(
        _partition_and_sort_events(events, section_turns),
        render_partition,
        f"{_columns_to_ddl(events, 'conv_id')}, {part_schema}",
    )


def _parse_rendered_chat(rendered: dict) -> dict:
    text = rendered["text"]
    spans = rendered["loss_spans"] or []
    return {
        "turns": [
            {"role": unquote(role), "text": unescape(body)}
            for role, body in _TURN_PATTERN.findall(text)
        ],
        "loss_texts": [unescape(text[span["start"] : span["end"]]) for span in spans],
    }


def parse_turns(formatted_df: DataFrame) -> DataFrame:
    """Parse rendered chats, adding ``turns`` (``role`` and ``text``) and ``loss_texts`` (the unescaped loss spans)."""
    limit_arrow_batch_size(formatted_df.sparkSession)
    result_ddl = "struct<turns: array<struct<role: string, text: string>>, loss_texts: array<string>>"
    rendered = struct(sanitize_text("text").alias("text"), "loss_spans")
    packed_df = pack_columns(
        formatted_df,
        parsed=map_values(rendered, lambda: _parse_rendered_chat, result_ddl),
    )
    return unpack_columns(
        packed_df, turns=col("parsed.turns"), loss_texts=col("parsed.loss_texts")
    )
