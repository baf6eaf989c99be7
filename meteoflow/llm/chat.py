"""Conversation records of many layouts, turned into one marked-up training format.

A record's layout is recognised by a fingerprint of its nested field paths, which selects a
declarative mapping to canonical turns. Turns are then written between control strings.
Control strings inside texts are escaped reversibly, and the assistant's text is marked as
the part that training loss covers.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


class Source(NamedTuple):
    """Where a layout keeps turns: the list ``items`` (empty: the record itself), then the
    field with the text and either the field with the role or a fixed role."""

    items: str
    text: str
    role_field: str = ""
    role: str = ""


# Known layouts: the sources of turns, in order. Field paths follow from the sources.
LAYOUTS = (
    (Source("messages", "content", role_field="role"),),
    (Source("conversations", "value", role_field="from"),),
    (Source("", "prompt", role="user"), Source("", "completion", role="assistant")),
    (Source("", "prompt", role="user"),),
    (Source("", "completion", role="assistant"),),
    (Source("", "instruction", role="user"), Source("", "output", role="assistant")),
    (Source("", "system", role="system"), Source("", "instruction", role="user"), Source("", "output", role="assistant")),
    (Source("", "instruction", role="user"),),
    (Source("", "output", role="assistant"),),
)
# Fields that describe a record or turn but hold none of its text; layouts are told without them.
DESCRIPTIVE = {"id", "conversation_id", "turn_id", "source", "dataset", "lang", "language", "license", "model", "score", "timestamp", "created_at"}
# Role names of other layouts and what they are called here.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves in a parsed record, but for descriptive fields; list items share one path."""
    if isinstance(value, dict):
        return set().union(*[field_paths(item, f"{path}.{name}") for name, item in value.items() if name not in DESCRIPTIVE])
    if isinstance(value, list):
        return set().union(*[field_paths(item, f"{path}[]") for item in value])
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _paths(sources: tuple[Source, ...]) -> set[str]:
    names = [(source.items, name) for source in sources for name in (source.text, source.role_field) if name]
    return {f".{items}[].{name}" if items else f".{name}" for items, name in names}


MAPPINGS = {fingerprint(_paths(sources)): sources for sources in LAYOUTS}


def turns_of(record: str | None) -> list[tuple[str | None, str]]:
    """(role, text) of every turn in a JSON record; (None, record) if its layout is unknown."""
    try:
        parsed = json.loads(record or "")
    except ValueError:
        return [(None, record or "")]
    sources = MAPPINGS.get(fingerprint(field_paths(parsed)))
    if sources is None:
        return [(None, record or "")]
    found = []
    for source in sources:
        for item in parsed[source.items] if source.items else [parsed]:
            role = item.get(source.role_field) if source.role_field else source.role
            text = item.get(source.text)
            found.append((ROLE_NAMES.get(role, role or ""), "" if text is None else str(text)))
    return found


def canonical_turns(records: DataFrame) -> DataFrame:
    """One row (conv_id, turn, place, role, text) per turn of ``records`` (conv_id, turn, record).

    ``record`` is JSON text in any known layout; ``place`` numbers the turns within it. A
    record of an unknown layout, NULL or no JSON gives one row with a NULL role and the
    record as text. Missing roles and texts are empty.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (conv_id, turn, place, role, text)
                for conv_id, turn, record in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "turn", "record")])
                for place, (role, text) in enumerate(turns_of(record))
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "place", "role", "text"])

    return records.select("conv_id", "turn", "record").mapInArrow(read, "conv_id long, turn long, place int, role string, text string")


def escaped(text: Column) -> Column:
    """``text`` without control strings: each ``<`` with backslashes before ``|`` gains a backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add to each of ``turns`` (role, text) its formatted text and loss span.

    The formatted texts of a conversation's turns, one after the other, are its training
    text. loss_start and loss_length, in characters, bound what the loss covers; they are
    zero for other roles.
    """
    role, text = (escaped(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    trained = lambda value: F.when(F.col("role") == TRAINED_ROLE, value).otherwise(0)
    return turns.withColumns(
        {
            "formatted": F.concat(head, text, F.lit(END)),
            "loss_start": trained(F.length(head)),
            "loss_length": trained(F.length(text)),
        }
    )


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text = formatted.removeprefix(TURN).removesuffix(END).split(TEXT)
    return unescaped(role), unescaped(text)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, length: int) -> None:
        role, text = read_turn(formatted)
        trained = unescaped(formatted[start : start + length])
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(trained.encode())
        self.turns += 1
        self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its formatted turns in order.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each followed by a
    line feed), loss_chars, loss_sha256 (all text under the loss spans) and formatted_chars.
    Turns stream through sorted partitions, so even a very long conversation needs no more
    memory than one batch. Turns with equal numbers are ordered by place, role and text.
    """
    fields = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [field.split()[0] for field in fields.split(", ")]

    def batch_of(digests: list[_Digest]) -> pa.RecordBatch:
        columns = zip(*[digest.row() for digest in digests])
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_length")]
            for conv_id, *turn in zip(*columns):
                if current is None or conv_id != current.conv_id:
                    done += [current] if current else []
                    current = _Digest(conv_id)
                current.add(*turn)
            if done:
                yield batch_of(done)
        if current:
            yield batch_of([current])

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "place", "role", "text")
        .select("conv_id", "formatted", "loss_start", "loss_length")
        .mapInArrow(fold, fields)
    )
