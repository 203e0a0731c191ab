"""Chats as training text with a loss mask.

A turn is written as ``<s>[INST]role[/INST]text</s>``.  Role and text escape the
characters that begin a control string, so none can occur inside them, and
unescaping gives back what was there.  Turns are assembled by the column: numpy
computes the length of every part and byte, the running sum of lengths says
where each goes, and headers and contents are copied into one buffer that
becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.columns import text_bytes, text_portions

HEADER, HEADER_END, TURN_END = b"<s>[INST]", b"[/INST]", b"</s>"

# The first is escaped so that the others can be read back.
ESCAPES = {b"&": b"&amp;", b"<": b"&lt;", b"[": b"&#91;"}

ASSISTANT = "assistant"

FORMATTED = ("conv_id long, turn long, formatted string, loss_start int, loss_end int")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long")


def _escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column with escapes written out, and the offsets of its values."""
    data, offsets = text_bytes(column)
    sizes = np.ones(len(data), dtype=np.int64)
    places = {}
    for character, escape in ESCAPES.items():
        places[escape] = np.flatnonzero(data == character[0])
        sizes[places[escape]] = len(escape)
    if not any(map(len, places.values())):
        return data, offsets
    begins = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(begins[-1], dtype=np.uint8)
    out[begins[:-1]] = data
    for escape, at in places.items():
        for i, byte in enumerate(escape):
            out[begins[at] + i] = byte
    return out, begins[offsets]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted turns, and where in each (in bytes) its text starts and ends."""
    rows = len(roles)
    constant = lambda part: (np.frombuffer(part * rows, dtype=np.uint8),
                             np.arange(rows + 1) * len(part))
    parts = [constant(HEADER), _escaped(roles), constant(HEADER_END), _escaped(texts),
             constant(TURN_END)]
    lengths = np.array([np.diff(offsets) for _, offsets in parts])
    within = np.cumsum(lengths, axis=0)
    ends = np.cumsum(within[-1])
    starts = ends - within[-1]
    out = np.empty(int(ends[-1]) if rows else 0, dtype=np.uint8)
    for (data, offsets), before, length in zip(parts, within - lengths, lengths):
        out[np.repeat(starts + before - offsets[:-1], length) + np.arange(len(data))] = data
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(out))
    return formatted.cast(pa.string()), within[2], within[3]


def format_turns(turns: DataFrame) -> DataFrame:
    """Every turn (``conv_id``, ``turn``, ``role``, ``text``) as training text.

    ``loss_start`` and ``loss_end`` are the bytes of ``formatted`` that the loss
    counts: an assistant's text, and nothing for other roles.  A conversation is
    its turns in order, one after the other.  Turns are formatted where they
    lie, so a long conversation spreads over many tasks.

    A null role or text is empty; a null ``conv_id`` or ``turn`` stays null.
    Repeated rows are turns of their own, and other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_portions(batch.column(3)):
                ids, numbers, roles, _ = batch.slice(first, len(texts)).columns
                formatted, start, stop = assemble(roles, texts)
                counted = np.array([role == ASSISTANT for role in roles.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [ids, numbers, formatted, pa.array(start.astype(np.int32)),
                     pa.array(np.where(counted, stop, start).astype(np.int32))],
                    ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(write, FORMATTED)


def unescape(text: str) -> str:
    for character, escape in reversed(ESCAPES.items()):
        text = text.replace(escape.decode(), character.decode())
    return text


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = formatted[len(HEADER):-len(TURN_END)].split(HEADER_END.decode(), 1)
    return unescape(role), unescape(text)


class _Conversation:
    """Running digests of one conversation, so that it never lies in memory whole."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: str) -> None:
        role, text = read_turn(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(loss.encode())
        self.turns += 1
        self.loss_chars += len(loss)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What ``format_turns`` wrote, read back: one row of counts and digests per
    conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover all text that the loss counts.
    Turns with the same number are read in the order of their text.  Rows
    without a ``conv_id`` form one conversation.  Turns stream through their
    task in order, whatever the length of a conversation.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            ids, _, texts, starts, ends = (c.to_pylist() for c in batch.columns)
            for conv_id, text, start, end in zip(ids, texts, starts, ends):
                if current is None or conv_id != current.conv_id:
                    if current:
                        rows.append(current.row())
                    current = _Conversation(conv_id)
                loss = text.encode()[start:end].decode() if end > start else ""
                current.add(text, unescape(loss))
            if rows:
                yield _digests(rows)
                rows = []
        if current:
            yield _digests([current.row()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(read, DIGESTS)


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = [c.split() for c in DIGESTS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), columns)],
        [name for name, _ in columns])
