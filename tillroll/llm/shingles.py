"""Distinct word shingles of texts, hashed column by column in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillroll.llm.columns import PORTION_BYTES, text_bytes

SHINGLE_WORDS = 5

BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2 to the 64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    ones = np.ones(count, dtype=np.uint64)
    up, down = ones * BASE, ones * inverse
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each start and end, from one running sum."""
    up, down = _powers(1 << max(PORTION_BYTES.bit_length(), len(data).bit_length()))
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=running[1:])
    return mixed((running[ends] - running[starts]) * down[starts])


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, sorted within each text, and the
    offsets of the texts in them.  Best called with a portion of a column.

    Words are runs of characters other than ASCII white space, A-Z counting as
    a-z.  A text with fewer words than a shingle has all its words as one
    shingle; a text without words, or a null, has none.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    space = (data == 32) | ((data >= 9) & (data <= 13))
    filled = np.diff(offsets) > 0
    before = np.concatenate([[True], space[:-1]])
    before[offsets[:-1][filled]] = True
    after = np.concatenate([space[1:], [True]])
    after[offsets[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    first = np.searchsorted(starts, offsets)  # each text's first word
    words = np.concatenate([_word_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    place = np.arange(len(starts))
    last = np.repeat(first[1:], np.diff(first))
    shingles = np.zeros(len(starts), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = shingles * BASE + np.where(place + k < last, words[k:k + len(starts)], np.uint64(0))
    shingles = mixed(shingles)
    found, counts = [], np.zeros(len(texts), dtype=np.int64)
    for text, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            found.append(np.unique(shingles[a:max(a + 1, b - SHINGLE_WORDS + 1)]))
            counts[text] = len(found[-1])
    return (np.concatenate(found) if found else np.empty(0, dtype=np.uint64),
            np.concatenate([[0], np.cumsum(counts)]))
