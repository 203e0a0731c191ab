"""One function per job: (spark, tables folder) to the job's full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (bpe, classifier, language, minhash, packing, phrases, pii, quality, search, secrets,
                          urls, vectors)
from tillroll.llm.staging import staged

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; its folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row per piece."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def byte_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    vocabulary = bpe.ranked_entries(tokenizer_file(BYTE_RANKS))
    encoded = bpe.encode_documents(_table(spark, sf_dir, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids is held out
    from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = held_out_from_learning("doc_id")
    model = language.train_language_model(docs, ~held_out)
    found = language.language_of(model, spark)("text")
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))


def held_out_from_learning(doc_id: str) -> Column:
    """Whether a document is kept for measuring accuracy; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans of the four
    main kinds, and all spans."""
    found = pii.find_personal_data(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    counts = [_count_of("spans", kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(base), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def _count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and failure bits of every document, and whether the base
    and the current policy keep it."""
    ledger = staged(quality.rule_ledger(_table(spark, sf_dir, "documents")), "quality-ledger")
    return ledger.select(
        "doc_id", *quality.MEASURES, "failures",
        quality.fails_policy(quality.POLICIES["base"]).alias("base_failed"),
        (~quality.fails_policy(quality.POLICIES[quality.CURRENT_POLICY])).alias("kept"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the spans of the base kinds,
    all spans, and how many look live."""
    found = secrets.scan_secrets(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = [_count_of("spans", kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(base), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its host's standing."""
    return urls.judge_pages(_table(spark, sf_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of each is kept."""
    return vectors.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document; the smallest id of each is kept."""
    return minhash.near_duplicates(_table(spark, sf_dir, "documents"))


# A document is predicted to be good from this probability on.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from labels; a fifth of the ids
    is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = classifier.train_quality_model(docs, _table(spark, sf_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), classifier.quality_of(model, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def item_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))
