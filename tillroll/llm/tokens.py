"""Runs of bytes in a column of texts, found and hashed in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

from tillroll.llm.shingles import mixed

# Longer runs are hashed one by one.
VECTORISED_BYTES = 64

# Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def byte_class(members: bytes | list[int]) -> np.ndarray:
    """A table that says of each byte whether it is one of ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of bytes that are ``inside``; no run goes
    on from one text into the next."""
    if not len(inside):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins, goes_on = inside.copy(), np.append(inside[1:], False)
    begins[1:] &= ~inside[:-1]
    begins[firsts] = inside[firsts]
    goes_on[firsts[1:] - 1] = False
    return np.flatnonzero(begins), np.flatnonzero(inside & ~goes_on) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               seeds: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, its length and its seed."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = mixed(lengths.astype(np.uint64) + np.asarray(seeds, dtype=np.uint64))
    long = np.flatnonzero(lengths > VECTORISED_BYTES)
    for i in long.tolist():
        hashes[i] ^= np.uint64(xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes()))
    rest = np.flatnonzero(lengths <= VECTORISED_BYTES) if len(long) else np.arange(len(starts))
    for done in range(0, VECTORISED_BYTES, 8):
        rest = rest[lengths[rest] > done] if done else rest
        if not len(rest):
            break
        part = eight[starts[rest] + done] & _FIRST_BYTES[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mixed(hashes[rest] ^ part)
    return hashes
