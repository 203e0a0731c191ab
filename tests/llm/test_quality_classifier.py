"""The quality classifier on texts and labels made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import classifier

DOCS = "doc_id long, text string, label int, slot string"
LABELS = "doc_id long, quality int, text string"


@pytest.fixture(scope="module")
def tables(spark):
    words = random.Random(4)
    some = [words.choice(["th", "an", "re"]) + words.choice(["ing", "ou", "ed", "ly"]) for _ in range(12)]
    docs, labels = [], []
    for i in range(900):
        text = [words.choice(some) for _ in range(words.randrange(15, 80))]
        good = i % 3 > 0
        if not good:
            text = [[word + "$$$", word.upper() + "!!", f"{word} {word} {word}"][i // 3 % 3] for word in text]
        docs.append((i, " ".join(text), 1, "s"))
        labels.append((i, int(good), "x"))
    docs += [(900, None, 1, "s"), (901, "", 1, "s"), (902, "an " * 100_000, 1, "s"), docs[1], (None, "thing", 1, "s")]
    labels += [(900, 1, None), (903, None, None), (None, 0, None), labels[2]]
    return spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)


def test_held_out_documents_are_told_apart(spark, tables):
    docs, labels = tables
    model = classifier.train_quality_model(docs, labels, F.col("doc_id") % 5 != 0)
    rows = docs.select("doc_id", classifier.quality_of(model, spark)("text").alias("score")).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in rows if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean(held) > 0.97


def test_without_both_labels_every_score_is_a_half(spark, tables):
    docs, labels = tables
    for some, known in ((docs, labels.where("quality = 1")), (docs, labels.limit(0)), (docs.limit(0), labels)):
        model = classifier.train_quality_model(some, known, F.lit(True))
        assert model is None
        assert {r[0] for r in docs.select(classifier.quality_of(model, spark)("text")).collect()} == {0.5}


def test_contexts_are_summed_within_each_text():
    texts = pa.array(["ab cd", None, "ef 12 ef ef", ""])
    slots, offsets = classifier.token_slots(texts)
    assert offsets.tolist() == [0, 2, 2, 6, 6] and slots[4] == slots[5] == classifier.AGAIN != slots[2]
    dimensions, signs = classifier.index_vectors()
    expected = np.zeros((classifier.SLOTS, classifier.DIMENSIONS))
    for first, last in zip(offsets[:-1], offsets[1:]):
        for i in range(first, last):
            for j in range(max(first, i - classifier.REACH), min(last, i + classifier.REACH + 1)):
                if i != j:
                    np.add.at(expected[slots[i]], dimensions[slots[j]], signs[slots[j]])
    found = classifier.context_sums(slots, offsets, dimensions, signs)
    assert np.array_equal(found[:, :-1], expected) and found[:, -1].sum() == len(slots)
