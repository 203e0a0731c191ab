"""Phrases against a plain version that counts and scores all of them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import phrases

DOCS = "doc_id long, text string, lang string, score int, word string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def best_phrases(docs, top):
    """(lang, rank, phrase, a, l, r, n, score) of the best phrases of each language."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        scored = {}
        for phrase, a in of.items():
            if len(phrase) > 1 and a >= 10:
                cuts = [(1_000_000 * a * a // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored[phrase] = (-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]])
        contained = {part for phrase in scored if len(phrase) == 3 for part in (phrase[:2], phrase[1:])
                     if 100 * of[phrase] >= 50 * of[part]}
        for rank, (score, a, phrase, l, r) in enumerate(sorted(v for p, v in scored.items() if p not in contained)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def _found(docs):
    return sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(docs).collect())


@pytest.fixture(scope="module")
def rows():
    words = random.Random(9)
    some = [f"{a}{b}" for a in "Tthéx" for b in "aeio|𝄞"]
    texts = []
    for _ in range(400):
        text = [words.choice(some[:words.choice([3, 8, 30])]) for _ in range(words.randrange(60))]
        if words.random() < 0.4:
            text[5:5] = ["new", "york", "city"] if words.random() < 0.7 else ["York\tCity"]
        texts.append("".join(word + words.choice([" ", " ", " ", " ", "  ", ", ", "\n", ". "]) for word in text))
    texts += [None, "", " \t\n", "!?", "a", "same same same same " * 50, "y" * 70_000 + " z"]
    rows = [(i, text, ("en", "fr", None, "en")[i % 4], 1, "w") for i, text in enumerate(texts)]
    return [*rows, *rows[:30], (None, "new york", "xx", None, None)]


@pytest.mark.parametrize(("top", "first_wave"), [(2000, 6000), (5, 6)])
def test_phrases_equal_counting_all(spark, rows, monkeypatch, top, first_wave):
    monkeypatch.setattr(phrases, "TOP", top)
    monkeypatch.setattr(phrases, "FIRST_WAVE", first_wave)
    expected = best_phrases([row[1:3] for row in rows], top)
    assert len({lang for lang, *_ in expected}) == 3
    assert _found(spark.createDataFrame(rows, DOCS).repartition(4)) == expected


def test_languages_take_as_many_waves_as_they_need(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "TOP", 40)
    monkeypatch.setattr(phrases, "FIRST_WAVE", 2)
    monkeypatch.setattr(phrases, "WIDER", 5)
    assert _found(spark.createDataFrame(rows, DOCS)) == best_phrases([row[1:3] for row in rows], 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 4_000_000_007
    found = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.score("a", "l", "r")).first()[0]
    assert found == 1_000_000 * a * a // (left * right)


def test_no_rows_give_no_phrases(spark, rows):
    assert _found(spark.createDataFrame(rows[:1], DOCS).limit(0)) == []
