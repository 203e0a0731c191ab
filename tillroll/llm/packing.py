"""Pack tokenised documents into fixed windows with next to no padding.

Each task tokenises its documents and packs them in batches of some thousand.
A document fills as many whole windows as it can; what is left of it, its
remainder, is combined with others.  The remainders of a batch form a
histogram of lengths, and every shallow combination of up to three lengths
that fills a window is a pattern.  Non-negative least squares finds how often
to repeat each pattern so that together they use up the histogram.  The counts
are rounded down, the remainders they call for are placed, and those left over
are packed greedily: cut to fill the gaps, then laid end to end.

Packing inside the tasks needs no shuffle, so no document, source or length
can overload a task, and a lost task is simply packed again.  Only what a task has
left over in the end, less than a window, is packed with that of other tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import text_bytes, text_portions
from tillroll.llm.staging import staged
from tillroll.llm.tokens import byte_class, run_hashes, runs

WINDOW = 2048
END_OF_DOCUMENT = 1

# Remainder lengths are counted in steps of this many tokens.
LENGTH_STEP = 16

# A batch is packed once it holds this many documents or tokens.
BATCH_DOCUMENTS = 8192
BATCH_TOKENS = 8_000_000

# Texts are tokenised in portions of about this many bytes, and a worker remembers up
# to so many bytes of words and their ids.
PORTION_BYTES = 2 << 20
REMEMBERED_BYTES = 20 << 20

# Words given to the tokenizer at a time, in runs of a thousand.
WORDS_AT_ONCE = 16_000

WORD = ~byte_class(b" \t\n")

# Splits a run of words inside one tokenizer call; a word that holds it is
# tokenised on its own.
WORD_MARK = "\x7f"

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

# What a task can't pack has no sequence yet, but its ids and the number of the task.
PACKED = f"{PIECES}, ids binary, task long"

# What so many tasks leave over, under a window each, is packed together.
TASKS_TOGETHER = 1024


class WordTokenizer:
    """Token ids of whole columns of texts.

    Works for tokenizers that drop white space before they look at words: the
    ids of a text are then those of its words in turn, and words repeat.  Each
    distinct word of a column is tokenised once, and the ids of the first words
    seen are remembered.  Words are told apart by 64-bit hashes.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        (self._mark,) = self._tokenizer.encode(WORD_MARK, add_special_tokens=False).ids
        self._hashes = np.empty(0, dtype=np.uint64)
        self._ids, self._first = np.empty(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        found = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            joined = [f" {WORD_MARK} ".join(["" if WORD_MARK in w else w for w in words[i:i + 1000]])
                      for i in range(first, min(len(words), first + WORDS_AT_ONCE), 1000)]
            for encoded in encode(joined, add_special_tokens=False):
                ids = np.array(encoded.ids, dtype="<u4")
                ends = np.flatnonzero(ids == self._mark)
                found += [part[1:] if i else part for i, part in enumerate(np.split(ids, ends))]
        alone = [i for i, w in enumerate(words) if WORD_MARK in w]
        for i, encoded in zip(alone, encode([words[i] for i in alone], add_special_tokens=False)):
            found[i] = np.array(encoded.ids, dtype="<u4")
        return found

    def _with(self, hashes: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The remembered words and these ones: sorted hashes, all ids, and where those
        of each word begin and end."""
        found = self._encode_words(words)
        many = np.concatenate([np.diff(self._first), np.array([len(ids) for ids in found], dtype=np.int64)])
        ids = np.concatenate([self._ids, *found])
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes)
        places = _ranges((np.cumsum(many) - many)[order], many[order])
        return hashes[order], ids[places], np.append(0, np.cumsum(many[order]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the offsets of the texts in them."""
        data, offsets = text_bytes(texts)
        starts, ends = runs(WORD[data], offsets)
        distinct, first, word = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        known, ids, begin = self._hashes, self._ids, self._first
        new = np.flatnonzero(~np.isin(distinct, known, assume_unique=True))
        if len(new):
            buffer = data.tobytes()
            words = [buffer[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            known, ids, begin = self._with(distinct[new], words)
            if ids.nbytes + known.nbytes + begin.nbytes <= REMEMBERED_BYTES:
                self._hashes, self._ids, self._first = known, ids, begin
        place = np.searchsorted(known, distinct)[word]
        many = begin[place + 1] - begin[place] if len(place) else np.empty(0, dtype=np.int64)
        ends_of_words = np.append(0, np.cumsum(many))
        return ids[_ranges(begin[place], many)], ends_of_words[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer a Python worker, kept from task to task with its words."""
    return WordTokenizer(definition)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, in a row."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


@lru_cache(maxsize=4)
def fill_patterns(bins: int) -> np.ndarray:
    """Every combination of one to three bin numbers that adds up to ``bins``,
    as a matrix: how often each pattern (column) uses each bin (row)."""
    columns = [(bins,)]
    columns += [(a, bins - a) for a in range(1, bins // 2 + 1)]
    columns += [(a, b, bins - a - b) for a in range(1, bins // 3 + 1)
                for b in range(a, (bins - a) // 2 + 1)]
    uses = np.zeros((bins + 1, len(columns)))
    for j, column in enumerate(columns):
        for b in column:
            uses[b, j] += 1
    return uses


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that makes ``a @ x`` close to ``b`` in the least-squares sense, by
    projected gradient steps with momentum."""
    x = y = np.zeros(a.shape[1])
    rate, momentum = 1.0 / np.linalg.norm(a @ a.T, 2), 1.0
    for _ in range(steps):
        following = np.maximum(0, y - rate * (a.T @ (a @ y - b)))
        next_momentum = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        y = following + (momentum - 1) / next_momentum * (following - x)
        x, momentum = following, next_momentum
    return x


Piece = tuple[int, int, int]


def plan_windows(lengths: np.ndarray, window: int = WINDOW,
                 step: int = LENGTH_STEP) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences that hold documents of these ``lengths`` whole or in pieces.

    Returns a list of sequences, each a list of pieces (document, start, length)
    laid end to end, and the pieces left over, which together don't fill another
    sequence.  Every token lies in exactly one piece.
    """
    sequences = [[(doc, at, window)] for doc, n in enumerate(lengths.tolist())
                 for at in range(0, n - window + 1, window)]
    left = lengths % window
    bins = -(-left // step)
    by_bin: dict[int, list[int]] = {}
    for doc in np.argsort(left, kind="stable").tolist():
        if left[doc]:
            by_bin.setdefault(int(bins[doc]), []).append(doc)
    uses = fill_patterns(window // step)
    histogram = np.bincount(bins[left > 0], minlength=len(uses)).astype(float)
    repeats = np.floor(non_negative_least_squares(uses, histogram) + 1e-6).astype(int)
    remainder = lambda doc: (doc, int(lengths[doc] - left[doc]), int(left[doc]))
    open_sequences = []
    for j in np.argsort(-repeats, kind="stable"):
        pattern = [b for b in np.flatnonzero(uses[:, j]).tolist() for _ in range(int(uses[b, j]))]
        for _ in range(repeats[j]):
            if any(len(by_bin.get(b, ())) < uses[b, j] for b in pattern):
                break
            open_sequences.append([remainder(by_bin[b].pop()) for b in pattern])
    rest = [remainder(doc) for docs in by_bin.values() for doc in docs]
    rest.sort(key=lambda piece: piece[2])

    spare = sum(piece[2] for piece in rest)
    while open_sequences:
        sequence = open_sequences.pop()
        room = window - sum(piece[2] for piece in sequence)
        while spare < room and open_sequences:  # take another sequence apart to fill this one
            spare += sum(piece[2] for piece in open_sequences[0])
            rest += open_sequences.pop(0)
        if spare < room:
            rest += sequence
            spare += window - room
            break
        _fill(sequence, room, rest)
        spare -= room
        sequences.append(sequence)
    for _ in range(spare // window):
        sequences.append([])
        _fill(sequences[-1], window, rest)
    return sequences, rest


def _fill(sequence: list[Piece], room: int, rest: list[Piece]) -> None:
    """Move up to ``room`` tokens from the last of the ``rest`` to a sequence."""
    while room and rest:
        doc, start, length = rest.pop()
        taken = min(room, length)
        sequence.append((doc, start, taken))
        if taken < length:
            rest.append((doc, start + taken, length - taken))
        room -= taken


def falling_sequences(rest: list[Piece], window: int = WINDOW) -> list[list[Piece]]:
    """The last pieces of all, in sequences of falling powers of two, without padding."""
    sequences, tokens = [], sum(piece[2] for piece in rest)
    while tokens:
        size = min(window, 1 << (tokens.bit_length() - 1))
        sequences.append([])
        _fill(sequences[-1], size, rest)
        tokens -= size
    return sequences


@dataclass(frozen=True)
class Stretch:
    """A run of a document's token ids, and the tokens before it and in all.  A part shares
    the memory of the whole."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    def part(self, start: int, length: int) -> Stretch:
        ids = memoryview(self.ids)[4 * start:4 * (start + length)]
        return Stretch(self.doc_id, self.start + start, self.doc_tokens, ids)

    def alone(self) -> Stretch:
        """The same with memory of its own."""
        return Stretch(self.doc_id, self.start, self.doc_tokens, bytes(self.ids))

    def row(self) -> tuple:
        return self.doc_id, self.start, len(self.ids) // 4, zlib.crc32(self.ids), self.doc_tokens


def _plan(stretches: list[Stretch], window: int) -> tuple[list[list[Stretch]], list[Stretch]]:
    """Full sequences of parts of the stretches, and the parts left over."""
    sequences, rest = plan_windows(np.array([len(s.ids) // 4 for s in stretches], dtype=np.int64), window)
    return ([[stretches[i].part(start, length) for i, start, length in sequence] for sequence in sequences],
            [stretches[i].part(start, length).alone() for i, start, length in rest])


def _rows(sequences: list[list[Stretch]], first: int) -> list[tuple]:
    """A row per piece, sequences numbered from ``first`` on."""
    rows = []
    for number, sequence in enumerate(sequences, first):
        offsets = accumulate((len(piece.ids) // 4 for piece in sequence), initial=0)
        rows += [(*piece.row(), number, offset) for piece, offset in zip(sequence, offsets)]
    return rows


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names, kinds = zip(*[column.split() for column in schema.split(", ")])
    kinds = [pa.binary() if kind == "binary" else pa.int64() for kind in kinds]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], list(names))


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of ``window`` tokens.

    ``definition`` is the JSON text of a word tokenizer.
    One row per piece: its document, the tokens of the document before it
    (``start``), its ``length``, a checksum of its ids, the document's tokens,
    and the sequence and offset where it lies.  A document's tokens are those
    of its text and one end mark.  All sequences are full but for a few of
    falling powers of two, once for a thousand tasks.

    A null or empty text is a document of the end mark alone.  Rows that repeat
    an id are packed as documents of their own; a null id stays null.  No rows
    give no pieces.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(shared.value)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        task = TaskContext.get().partitionId()
        sequence = task << 40
        waiting, size = [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, portion in text_portions(batch.column(1), PORTION_BYTES):
                ids, offsets = tokenize(portion)
                for doc_id, a, b in zip(doc_ids[first:first + len(portion)], offsets[:-1].tolist(), offsets[1:].tolist()):
                    waiting.append(Stretch(doc_id, 0, b - a + 1, ids[a:b].tobytes() + end))
                    size += b - a + 1
                    if len(waiting) >= BATCH_DOCUMENTS or size >= BATCH_TOKENS:
                        packed, waiting = _plan(waiting, window)
                        size = sum(len(s.ids) // 4 for s in waiting)
                        yield from _table([(*row, None, None) for row in _rows(packed, sequence)], PACKED).to_batches()
                        sequence += len(packed)
                        del packed  # or its ids would stay until the next batch is packed
        packed, waiting = _plan(waiting, window)
        yield from _table([(*row, None, None) for row in _rows(packed, sequence)]
                          + [(*s.row(), None, None, s.ids, task) for s in waiting], PACKED).to_batches()

    def pack_rest(group: tuple, rest: pa.Table) -> pa.Table:
        rows = sorted(rest.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist(),
                      key=lambda r: (r["doc_id"] is None, r["doc_id"], r["start"], r["ids"]))
        stretches = [Stretch(**row) for row in rows]
        packed, waiting = _plan(stretches, window)
        last = falling_sequences([(i, 0, len(s.ids) // 4) for i, s in enumerate(waiting)], window)
        packed += [[waiting[i].part(start, length) for i, start, length in sequence] for sequence in last]
        return _table(_rows(packed, (1 << 62) + (group[0].as_py() << 32)), PIECES)

    pieces = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED), "pieces")
    rest = pieces.where("task is not null").groupBy((F.col("task") / TASKS_TOGETHER).cast("long").alias("tasks"))
    return pieces.where("task is null").drop("ids", "task").unionByName(rest.applyInArrow(pack_rest, PIECES))
