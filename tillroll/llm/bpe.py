"""Byte-level BPE through a sentencepiece model written from a rank table.

A byte-level vocabulary is a list of byte strings in merge order.  Written as a
sentencepiece BPE model, each byte becomes one character and each entry scores
its negative rank, so sentencepiece merges in the same order.  Texts are split
by the vocabulary's own pattern first, and each match is encoded on its own.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How the texts for this vocabulary are split before any merge.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Byte b is written as the character this far above it: letters that
# sentencepiece gives no meaning of its own.
BYTE_CHARACTERS = 0x100

# Matches whose ids a worker remembers (about 200 bytes each).
REMEMBERED_MATCHES = 350_000


def byte_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


_TO_CHARACTERS = {b: BYTE_CHARACTERS + b for b in range(256)}


def ranked_entries(table: str) -> list[bytes]:
    """The vocabulary in rank order, from lines of a base64 entry and its rank."""
    ranked = sorted((int(rank), base64.b64decode(entry))
                    for entry, rank in map(str.split, filter(str.strip, table.splitlines())))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [entry for _, entry in ranked]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a small non-negative integer or a float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks.

    One more piece follows the vocabulary: the unknown piece that every model
    must have.  No text reaches it, since all single bytes are in a byte-level
    vocabulary.
    """
    text, score, kind = 1, 2, 3  # fields of a piece
    pieces = [_field(text, byte_characters(entry).encode()) + _field(score, -float(rank))
              for rank, entry in enumerate(vocabulary)]
    pieces.append(_field(text, b"<unk>") + _field(score, 0.0) + _field(kind, 2))
    model_type, bpe, vocab_size, unk_id, no_id = 3, 2, 4, 40, (1 << 64) - 1
    trainer = (_field(model_type, bpe) + _field(vocab_size, len(pieces))
               + _field(unk_id, len(vocabulary))
               + b"".join(_field(other_id, no_id) for other_id in (41, 42, 43)))
    name, dummy_prefix, extra_spaces, escape_spaces = 1, 3, 4, 5
    normalizer = (_field(name, b"identity") + _field(dummy_prefix, 0)
                  + _field(extra_spaces, 0) + _field(escape_spaces, 0))
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes texts to ids (little-endian unsigned 32-bit) and ids to bytes."""

    def __init__(self, vocabulary: tuple[bytes, ...]):
        import regex
        import sentencepiece

        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(list(vocabulary)))
        self._entries = vocabulary
        self._ids: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        matches = self._matches(text)
        ids = self._ids
        new = list({m for m in matches if m not in ids})
        if new:
            encoded = self._model.encode([byte_characters(m.encode()) for m in new], num_threads=1)
            found = {m: np.array(e, dtype="<u4").tobytes() for m, e in zip(new, encoded)}
            if len(ids) < REMEMBERED_MATCHES:
                ids.update(found)
            else:
                ids = {m: found[m] if m in found else ids[m] for m in matches}
        return b"".join([ids[m] for m in matches])

    def decode(self, ids: bytes) -> bytes:
        entries = self._entries
        return b"".join([entries[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


@lru_cache(maxsize=2)
def byte_bpe(vocabulary: tuple[bytes, ...]) -> ByteBpe:
    """One model a Python worker, kept from task to task with its matches."""
    return ByteBpe(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``, a binary column of
    little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Rows that repeat an id or have none are
    encoded like any other.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_bpe(shared.value)
        for batch in batches:
            for part in _small(batch):
                ids = [model.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """The inverse of ``encode_documents``: ``doc_id``, the ``ids`` and the bytes
    they stand for, as ``decoded``; null ids decode to null."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_bpe(shared.value)
        for batch in batches:
            for part in _small(batch):
                decoded = [None if ids is None else model.decode(ids)
                           for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def _small(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))
