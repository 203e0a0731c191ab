"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ITEMS = "item_id int, text string, score string"
DOCS = "doc_id long, text string, rank int, bag string"


def best_documents(docs, items):
    """(item_id, rank, doc_id, score) of the ten best documents of each item."""
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counts = [(doc_id, terms) for doc_id, terms in counts if terms]
    holding = Counter(term for _, terms in counts for term in terms)
    total = sum(sum(terms.values()) for _, terms in counts)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(TERM.findall((text or "").translate(LOWER)))
    found = set()
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, own in counts:
            m = 10 + 90 * sum(own.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in terms if t in own)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)}
    return found


def _found(docs, items):
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in search.search(docs, items).collect()}


@pytest.fixture(scope="module")
def rows():
    words = random.Random(5)
    some = ["The", "the", "été", "ÉTÉ", "x1", "well-known", "of", "tion\x00", "a_b", "rare", "𝄞"]
    docs = [" ".join(words.choice(some[:4 + i % 8]) for _ in range(1 + i % 37)) for i in range(300)]
    # Two texts are repeated often, so that their classes hold more documents than a query returns.
    docs += ["rare of the"] * 40 + ["RARE, of: the!"] * 15 + [None, "", " .;", "of " * 30_000, "alone"]
    docs = [(1000 - i, text, 1, "x") for i, text in enumerate(docs)]
    items = [(1, "the rare", None), (2, "of Of OF été", None), (3, None, None), (4, "unheard", None), (5, "alone", None),
             (1, "tion", None), (None, "x1 𝄞", None), (7, "rare of the", "s")]
    return [*docs, docs[3], (None, "rare rare rare", 1, "x")], items


def test_best_documents_equal_scoring_all(spark, rows):
    docs, items = rows
    expected = best_documents([row[:2] for row in docs], [row[:2] for row in items])
    assert _found(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)) == expected


def test_many_items_are_searched_in_several_passes(spark, rows, monkeypatch):
    docs, items = (spark.createDataFrame(part, kind) for part, kind in zip(rows, (DOCS, ITEMS)))
    at_once = _found(docs, items)
    monkeypatch.setattr(search, "QUERY_BYTES", 20)
    assert _found(docs, items) == at_once


def test_nothing_to_search(spark, rows):
    docs, items = (spark.createDataFrame(part, kind) for part, kind in zip(rows, (DOCS, ITEMS)))
    for some, wanted in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text is null"), items)):
        found = search.search(some, wanted)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.isEmpty()
