"""String columns as bytes and offsets, for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in portions of about this many bytes.  Arrays over a portion take
# many times that, and a worker keeps most of the memory that it once had.
PORTION_BYTES = 1 << 18


def text_offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Where each text begins in the buffer of its column, and where the last ends."""
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its values in them; a null
    is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = text_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_portions(texts: pa.Array, size: int = PORTION_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of at least one text and about ``size`` bytes, each with its first row."""
    texts = texts.cast(pa.large_string())
    offsets = text_offsets(texts) if len(texts) else []
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size))
        end = min(len(texts), max(first + 1, end))
        yield first, texts.slice(first, end - first)
        first = end
    # Arrow would otherwise hold on to the memory of earlier batches.
    pa.default_memory_pool().release_unused()
