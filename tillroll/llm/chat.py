"""Convert a chat event log into training text with a loss mask.

An event has `conv_id`, `turn`, `seq`, `kind`, `role` and `text`. Within a turn, events are applied in `seq` order:

| kind | effect |
| --- | --- |
| `message` (or null) | adds a message to the turn |
| `delta` | appends streamed text to the turn's last message |
| `edit` | replaces the text of that message |
| `regenerate` | replaces all of the turn's messages with a new one |
| `delete` | removes the last message |

The log is partitioned by conversation and turn range, sorted, and replayed as it streams through each task.
A very large conversation is therefore distributed across many tasks and emitted as consecutive segments.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.corpus import Corpus
from tillroll.validation import require_positive_int

# Soft limit: an output row ends after the first message that takes it over this length.
MAX_PART_CHARS = 1 << 20
SEGMENTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Event(NamedTuple):
    conv_id: int | None
    segment: int | None
    turn: int | None
    seq: int | None
    kind: str
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each message as `turn_start`, role, `role_end`, text, `turn_end` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after each marker's first character.
    The escaping is reversible and leaves no marker intact, so message text cannot inject a turn.
    """

    turn_start: str = "<turn>"
    role_end: str = "<text>"
    turn_end: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self._markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self._markers
        ):
            raise ValueError(
                "a marker needs two characters and no backslash, and must not overlap any marker"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self._markers:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a message."""
        return (
            self.turn_start + self.escape(role) + self.role_end,
            self.escape(text),
            self.turn_end + "\n",
        )

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text and yield the role and text of each message."""
        for message in formatted.split(self.turn_end + "\n")[:-1]:
            role, _, text = message.removeprefix(self.turn_start).partition(
                self.role_end
            )
            yield self.unescape(role), self.unescape(text)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed messages (`conv_id`, `turn`, `role`, `text`) to an event log with one message per row."""
    messages = _select_columns(turns, "conv_id", "turn", "role", "text")
    return messages.withColumns(
        {"seq": F.lit(None).cast("long"), "kind": F.lit("message")}
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Render the final messages as `text`, with `loss_spans` (code points, end-exclusive) marking what to train on.

    A typical conversation produces one row. A long one produces several, to be read in order of `segment`
    (nulls last) and `part`. A null role or text is treated as empty, a null turn sorts last, a null `seq` sorts
    first, and all null `conv_id` values form one conversation. Ties are broken by kind, role and text. Identical
    events with the same `seq` are deduplicated; those without `seq` are all applied. A delta or edit with no
    existing message creates one. Unknown kinds and extra columns are ignored. A conversation with no messages
    produces no rows.
    """
    require_positive_int("turns_per_segment", turns_per_segment)
    return (
        _select_columns(events, "conv_id", "turn", "seq", "kind", "role", "text")
        .selectExpr(
            "bigint(conv_id)",
            f"turn div {turns_per_segment}",
            "bigint(turn)",
            "bigint(seq)",
            "coalesce(kind, 'message')",
            "make_valid_utf8(coalesce(role, ''))",
            "make_valid_utf8(coalesce(text, ''))",
        )
        .toDF(*Event._fields)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(*Event._fields)
        .mapInArrow(
            partial(_format_partition, template), from_arrow_schema(SEGMENTS_SCHEMA)
        )
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of formatted conversations for reconciliation with the input.

    `turns_sha256` covers each role and text, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text under the loss mask. Hashing is sequential, so one task streams through all
    segments of a conversation, holding one batch in memory at a time.
    """
    return (
        segments.select(*SEGMENTS_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("segment"), "part")
        .mapInArrow(
            partial(_audit_partition, template), from_arrow_schema(AUDIT_SCHEMA)
        )
    )


def replay_turn_events(events: Iterable[Event]) -> list[tuple[str, str]]:
    """Replay the sorted events of one turn and return the role and text of each resulting message."""
    messages: list[tuple[str, list[str]]] = []
    previous = None
    for event in events:
        if event == previous and event.seq is not None:
            continue
        previous = event
        replacement = event.role or (messages[-1][0] if messages else ""), [event.text]
        match event.kind:
            case "delta" if messages:
                messages[-1][1].append(event.text)
            case "message" | "delta":
                messages.append((event.role, [event.text]))
            case "edit":
                messages[-1:] = [replacement]
            case "regenerate":
                messages = [replacement]
            case "delete":
                del messages[-1:]
    return [(role, "".join(fragments)) for role, fragments in messages]


def _select_columns(df: DataFrame, *columns: str) -> DataFrame:
    return Corpus(df, **{name: name for name in columns}).rows.select(*columns)


def _format_partition(
    template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_chars = [], 0
    for key, events in groupby(
        map(Event._make, _rows(batches)), attrgetter("conv_id", "segment")
    ):
        messages = (
            message
            for _, turn in groupby(events, attrgetter("turn"))
            for message in replay_turn_events(turn)
        )
        for part, (text, spans) in enumerate(_render_messages(messages, template)):
            rows.append((*key, part, text, spans))
            if (n_chars := n_chars + len(text)) > MAX_PART_CHARS:
                yield _to_record_batch(rows, SEGMENTS_SCHEMA)
                rows, n_chars = [], 0
    yield _to_record_batch(rows, SEGMENTS_SCHEMA)


def _render_messages(
    messages: Iterable[tuple[str, str]], template: ChatTemplate
) -> Iterator[tuple[str, list]]:
    fragments, spans, length = [], [], 0
    for role, text in messages:
        prefix, body, suffix = template.render(role, text)
        if role in template.loss_roles:
            spans.append((length + len(prefix), length + len(prefix) + len(body)))
        fragments += prefix, body, suffix
        if (length := length + len(prefix) + len(body) + len(suffix)) > MAX_PART_CHARS:
            yield "".join(fragments), spans
            fragments, spans, length = [], [], 0
    if fragments:
        yield "".join(fragments), spans


def _audit_partition(
    template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    audits = (
        (conv_id, *_audit_conversation(rows, template))
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0])
    )
    while batch_rows := list(islice(audits, 10_000)):
        yield _to_record_batch(batch_rows, AUDIT_SCHEMA)


def _audit_conversation(
    rows: Iterable[tuple], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for *_, formatted, spans in rows:
        formatted_chars += len(formatted)
        for role, text in template.read(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
