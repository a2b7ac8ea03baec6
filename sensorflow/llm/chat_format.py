"""Conversations as training text: marked turns, with a loss flag for each piece of text.

A declarative template says which roles may follow each other, which roles are learned, and which
control strings mark a turn.  A finite-state machine over the roles checks the order of turns and emits
segments; joined, the segments of a conversation are its formatted text.  Control strings that occur
inside a role or text are escaped reversibly, so the turns can be read back from the formatted text.

Conversations stream through tasks in the order of their turns: memory holds one Arrow batch, however
long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import ship_package


@dataclass(frozen=True)
class ChatTemplate:
    """The marks before a turn's role, before its text and after its text, further control strings, the
    roles whose text is learned, and the roles that may come after each role (and at the start).

    The first character of a control string must not occur in the rest of any control string.
    """

    turn: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"
    others: tuple[str, ...] = ("<s>",)
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    @cached_property
    def _parts(self) -> tuple[str, str]:
        controls = (self.turn, self.text, self.end, *self.others)
        return ("[" + "".join(re.escape(c[0]) for c in controls) + "]",
                "(?:" + "|".join(re.escape(c[1:]) for c in controls) + ")")

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of each control string, escaped ones included."""
        first, rest = self._parts
        return re.sub(rf"({first})(\\*{rest})", r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        first, rest = self._parts
        return re.sub(rf"({first})\\(\\*{rest})", r"\1\2", text)

    def marks(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, (self.turn, self.text, self.end))) + ")")


SEGMENTS = "conv_id long, seq long, turn long, text string, loss boolean, in_order boolean"
AUDIT = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
         "formatted_chars long, in_order boolean")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of all conversations: ``conv_id, seq, turn, text, loss, in_order``.

    ``turns`` has ``conv_id, turn, role, text``; rows are taken by ``turn``, then role and text, so
    repeated turns stay and are formatted as often as they come.  Null roles and texts are empty, a null
    ``conv_id`` is a conversation of its own.  ``in_order`` turns false from the first turn whose role may
    not follow the one before it; such conversations are formatted all the same, for the caller to drop.
    Other columns are ignored; no rows give no rows.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("seq", pa.int64()), ("turn", pa.int64()), ("text", pa.string()),
                        ("loss", pa.bool_()), ("in_order", pa.bool_())])

    def segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversation, seq, state, in_order = object(), 0, "start", True
        for conv_id, turn, role, text in rows:
            if conv_id != conversation:
                conversation, seq, state, in_order = conv_id, 0, "start", True
            role, text = role or "", text or ""
            in_order = in_order and role in template.follows.get(state, ())
            state = role
            for piece, loss in ((template.turn + template.escape(role) + template.text, False),
                                (template.escape(text), role in template.learned), (template.end, False)):
                if piece:
                    yield conv_id, seq, turn, piece, loss, in_order
                    seq += 1

    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(lambda batches: _batches(segments(_rows(batches)), schema), SEGMENTS)


def audit_segments(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read every conversation back from its formatted text and summarise what was found.

    Per conversation: the number of turns, a SHA-256 over role, newline, text, newline of each turn, the
    length and SHA-256 of all learned text, the length of the formatted text, and whether all roles came
    in order.
    """
    ship_package(segments.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("in_order", pa.bool_())])

    def audits(rows: Iterator[tuple]) -> Iterator[tuple]:
        marks, conversation, found = template.marks(), object(), None
        for conv_id, text, loss, in_order in rows:
            if conv_id != conversation:
                if found:
                    yield found.row(conversation)
                conversation, found = conv_id, _Audit()
            found.add(text, loss, in_order, marks, template)
        if found:
            yield found.row(conversation)

    ordered = (segments.repartition("conv_id").sortWithinPartitions("conv_id", "seq")
               .select("conv_id", "text", "loss", "in_order"))
    return ordered.mapInArrow(lambda batches: _batches(audits(_rows(batches)), schema), AUDIT)


class _Audit:
    """What has been read of one conversation."""

    def __init__(self):
        self.turns, self.chars, self.loss_chars, self.in_order = 0, 0, 0, True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: bool, in_order: bool, marks: re.Pattern, template: ChatTemplate) -> None:
        self.chars += len(text)
        self.in_order = in_order
        for piece in marks.split(text):
            if piece == template.turn:
                self.turns += 1
            elif piece in (template.text, template.end):
                self.all.update(b"\n")
            elif piece:
                plain = template.unescape(piece)
                self.all.update(plain.encode())
                if loss:
                    self.loss.update(plain.encode())
                    self.loss_chars += len(plain)

    def row(self, conv_id: int | None) -> tuple:
        return (conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.in_order)
