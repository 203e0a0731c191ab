"""The corpus pipeline on odd rows, made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    words = random.Random(3)
    syllables = {"en": ["the", "ing", "tion", "ou"], "de": ["ung", "sch", "der", "zu"]}
    rows = []
    for i in range(160):
        lang = ("en", "de")[i % 2]
        text = " ".join("".join(words.choices(syllables[lang], k=words.randrange(1, 5))) for _ in range(120))
        rows.append((i, text, lang, f"src{i % 4}", len(text)))
    secret = "password=abcdefgh12"
    rows += [(200, rows[0][1], "en", "src1", rows[0][4]), (201, f"{rows[2][1]} {secret}", "en", "src1", None),
             (202, None, "en", None, None), (203, "", None, "src1", 0), (204, "!! " * 3000, "de", "src1", 9000), rows[7],
             (None, rows[3][1] + " ende", None, None, None)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), scratch)
        assert empty.columns == docs.columns and empty.count() == 0
    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    kept = set(pieces.doc_id.dropna().astype(int))
    assert not kept & {200, 202, 203, 204}
    assert len(kept & set(range(160))) >= 150
    whole = pieces[pieces.start == 0]
    assert pieces.length.sum() == whole.doc_tokens.sum()
