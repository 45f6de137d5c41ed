"""Build training texts from the event logs of a chat service.

The log is partitioned by conversation, sorted by sequence, resolved into final messages and rendered, in one shuffle
and one streaming pass. Very long conversations are split into sections that are rendered by separate tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetbook.llm.execution import TEXT, map_batches, split_batches
from streetbook.llm.templates import ChatTemplate

_RENDERED_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_BATCH_ROWS = 128


class Event(NamedTuple):
    """A row of the sorted event log."""

    conv_id: int | None
    section: int | None
    turn: int | None
    message_id: int | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 256,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render ``conv_id, turn, message_id, seq, kind, role, text`` events as training texts.

    See :func:`resolve_message` for the event kinds. Messages are ordered by ``turn``, then ``message_id``, and their
    events by ``seq``, then kind, role and text. Nulls sort last and compare equal. A null text or role is treated as
    empty. Other columns are ignored.

    Returns ``conv_id, section, part, n_turns, text`` and ``loss_spans``, the code point ranges of ``text`` to train on.
    Most conversations fit in one row. Longer ones span several, ordered by ``section`` (``section_turns`` turns each)
    and ``part`` (closed once it reaches ``part_chars`` characters, never mid-turn). A conversation with no remaining
    messages produces no rows.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_events in groupby(
            (Event(**row) for row in rows), attrgetter("conv_id", "section")
        ):
            messages = filter(
                None,
                (
                    resolve_message(group)
                    for _, group in groupby(
                        section_events, attrgetter("turn", "message_id")
                    )
                ),
            )
            for part, rendered in enumerate(
                _render_parts(messages, template, part_chars)
            ):
                yield {"conv_id": conv_id, "section": section, "part": part, **rendered}

    event_log = events.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn DIV {section_turns} AS section",
        *(f"bigint({name}) AS {name}" for name in ("turn", "message_id", "seq")),
        *(f"make_valid_utf8(string({name})) AS {name}" for name in ("kind", "role")),
        f"{TEXT} AS text",
    )
    sorted_log = event_log.repartition("conv_id", "section").sortWithinPartitions(
        *map(asc_nulls_last, Event._fields)
    )
    return _map_partition_rows(sorted_log, render_partition, _RENDERED_SCHEMA)


def resolve_message(events: Iterable[Event]) -> tuple[str, str] | None:
    """Replay a message's events and return its final role and text, or ``None`` if it is deleted or was never written.

    ``message``, ``edit`` and ``regenerate`` replace the text, ``delta`` appends to it, and ``delete`` marks the message
    as deleted until its text is next replaced. Other kinds are ignored. Events delivered more than once are
    deduplicated. The last non-empty role is used.
    """
    role, chunks, is_deleted = "", [], False
    for event, _ in groupby(events):
        match event.kind:
            case "message" | "edit" | "regenerate":
                chunks, is_deleted = [event.text], False
            case "delta":
                chunks.append(event.text)
            case "delete":
                is_deleted = True
            case _:
                continue
        role = event.role or role
    return (role, "".join(chunks)) if chunks and not is_deleted else None


def digest_rendered_chats(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_chats` and hash each conversation to verify that nothing was lost or added.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. Hashing is sequential, so one task streams a conversation's rows.
    """

    def digest_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for part in parts:
                counts["formatted_chars"] += len(part["text"])
                for role, text in template.parse(part["text"]):
                    counts["n_turns"] += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in part["loss_spans"]:
                    loss_text = template.unescape(
                        part["text"][span["start"] : span["end"]]
                    )
                    counts["loss_chars"] += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **counts,
            }

    sort_keys = map(asc_nulls_last, ("conv_id", "section", "part"))
    return _map_partition_rows(
        rendered.repartition("conv_id").sortWithinPartitions(*sort_keys),
        digest_partition,
        _DIGEST_SCHEMA,
    )


def _render_parts(
    messages: Iterable[tuple[str, str]], template: ChatTemplate, part_chars: int
) -> Iterator[dict]:
    turns, spans, size = [], [], 0
    for role, text in messages:
        prefix, body, suffix = template.render(role, text)
        if role in template.trained_roles:
            spans.append(
                {"start": size + len(prefix), "end": size + len(prefix) + len(body)}
            )
        turns.append(prefix + body + suffix)
        size += len(turns[-1])
        if size >= part_chars:
            yield {"n_turns": len(turns), "text": "".join(turns), "loss_spans": spans}
            turns, spans, size = [], [], 0
    if turns:
        yield {"n_turns": len(turns), "text": "".join(turns), "loss_spans": spans}


def _map_partition_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Stream each partition through a row generator, buffering only a small batch of input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for results in batched(transform(rows), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return map_batches(df, transform_batches, schema)
