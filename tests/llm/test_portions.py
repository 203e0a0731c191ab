"""Memory that text steps take in a worker."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tillroll.llm.columns import text_portions
from tillroll.llm.shingles import distinct_shingles


def test_shingles_of_a_long_column_take_little_memory():
    texts = pa.array([f"{i} " + "some words of a text " * 100 for i in range(2000)])
    distinct_shingles(pa.array(["one long text " * 300_000]))
    tracemalloc.start()
    try:
        for _, portion in text_portions(texts):
            distinct_shingles(portion)
        kept, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 30 << 20 and kept < 10 << 20
