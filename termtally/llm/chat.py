"""Convert a chat service's event log into training text with a loss mask.

The log schema is ``conv_id, turn, message_id, seq, kind, role, text``. The first three columns identify a message and
order it within its conversation, and ``seq`` orders the events of that message. The event kinds are:

==============  ============================================================
``start``       creates the message, with its role and optional initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the text so far and restarts from its own, if any
``delete``      deletes the message, unless it is later edited or restarted
==============  ============================================================

The log is shuffled once, by conversation and turn range, and sorted by Spark. Each task streams its partition and
buffers only one message and one output row at a time, so a conversation of any size is distributed across tasks and
fits in memory.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.chat_template import (
    START,
    TRAINED_ROLE,
    parse_turns,
    render_turn,
    unescape,
)
from termtally.llm.tasks import Columns, map_batches
from termtally.sources.tables import require_columns

TURNS_PER_PART = 1024
CHARS_PER_ROW = 1 << 18

_ROWS_PER_BATCH = 128
_REPLACING_KINDS = ("start", "edit", "regenerate")
_FORMATTED_SCHEMA = "conv_id bigint, part bigint, piece int, text string, loss_spans array<struct<start: int, end: int>>"
_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""


class Event(NamedTuple):
    """A log row, or a marker for a conversation's first part. A marker has the ``opening`` text and a null kind."""

    conv_id: int | None
    part: int
    opening: str | None
    turn: int | None
    message_id: int | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str | None


def replay_message_events(events: Iterable[Event]) -> tuple[str, str] | None:
    """Return a message's final role and text from its ordered events, or None if it was deleted or never created."""
    role = ""
    chunks = []
    exists = False
    is_deleted = False
    for event, _ in groupby(events):
        if event.kind in _REPLACING_KINDS:
            chunks, is_deleted = [], False
        if event.kind in (*_REPLACING_KINDS, "delta"):
            role, exists = event.role or role, True
            chunks.append(event.text or "")
        is_deleted |= event.kind == "delete"
    return (role, "".join(chunks)) if exists and not is_deleted else None


def _render_chunks(
    prefix: str, messages: Iterable[tuple[str, str]], n_chars: int
) -> Iterator[tuple[str, list[tuple]]]:
    """Render whole turns into chunks of about ``n_chars``, and yield each with the spans of its assistant text."""
    segments = [prefix]
    loss_spans = []
    length = len(prefix)
    for role, text in messages:
        opening, body, closing = render_turn(role, text)
        if role == TRAINED_ROLE:
            loss_spans.append(
                (length + len(opening), length + len(opening) + len(body))
            )
        segments += opening, body, closing
        length += len(opening) + len(body) + len(closing)
        if length >= n_chars:
            yield "".join(segments), loss_spans
            segments, loss_spans, length = [], [], 0
    if length:
        yield "".join(segments), loss_spans


def _map_rows(
    transform: Callable[[Iterator], Iterator], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    return (
        list(zip(*results)) for results in batched(transform(rows), _ROWS_PER_BATCH)
    )


def _format_rows(chars_per_row: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, events in groupby(map(Event._make, rows), attrgetter("conv_id", "part")):
        first_event = next(events)
        by_message = groupby(
            chain([first_event], events), attrgetter("turn", "message_id")
        )
        messages = filter(
            None,
            (replay_message_events(message_events) for _, message_events in by_message),
        )
        for piece, formatted in enumerate(
            _render_chunks(first_event.opening or "", messages, chars_per_row)
        ):
            yield *key, piece, *formatted


def format_conversations(
    log: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    chars_per_row: int = CHARS_PER_ROW,
) -> DataFrame:
    """Render each conversation's final messages in the chat template as ``conv_id, part, piece, text, loss_spans``.

    Concatenate a conversation's rows in ``part, piece`` order to get its full text. A new row starts, on a turn
    boundary, every ``turns_per_part`` turn numbers and after ``chars_per_row`` characters. Both settings only bound
    memory and do not affect the concatenated text. Loss spans are end-exclusive code point offsets into their row's
    ``text``, and cover exactly the escaped assistant text.

    Duplicate events are applied once, and events with an unknown or null kind are ignored. Null text is treated as
    empty, as is a role that no event sets. Null turns, message ids and sequence numbers sort last, ties are broken by
    kind, role and text, and rows with a null ``conv_id`` form one conversation. Extra columns are ignored, and an empty
    log returns no rows.
    """
    int_cols = ("conv_id", "turn", "message_id", "seq")
    str_cols = ("kind", "role", "text")
    require_columns(log, dict.fromkeys((*int_cols, *str_cols)))
    typed_df = log.select(
        *(
            F.col(name).cast("bigint" if name in int_cols else "string")
            for name in (*int_cols, *str_cols)
        )
    )
    part = F.coalesce(F.expr(f"turn div {turns_per_part:d}"), F.lit((1 << 63) - 1))
    events_df = typed_df.withColumn("part", part)
    markers_df = events_df.groupBy("conv_id").agg(
        F.min("part").alias("part"), F.lit(START).alias("opening")
    )
    combined_df = events_df.unionByName(markers_df, allowMissingColumns=True).select(
        *Event._fields
    )
    sorted_df = combined_df.repartition("conv_id", "part").sortWithinPartitions(
        *map(F.asc_nulls_last, Event._fields)
    )
    return map_batches(
        sorted_df,
        partial(_map_rows, partial(_format_rows, chars_per_row)),
        _FORMATTED_SCHEMA,
    )


def _digest_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, loss_spans in conv_rows:
            for role, text in parse_turns(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted rows and compute counts and checksums for each conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. ``turns_sha256`` hashes each
    parsed turn's role and text, each followed by a line feed. ``loss_sha256`` hashes the unescaped text in the loss
    spans. SHA-256 is sequential, so each conversation is streamed row by row through a single task.
    """
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_batches(
        sorted_df.select("conv_id", "text", "loss_spans"),
        partial(_map_rows, _digest_conversations),
        _DIGESTS_SCHEMA,
    )
