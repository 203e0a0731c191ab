"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, its predecessor's
documents and the folder of tables, and returns documents with the same columns;
the last returns the packed pieces.  ``run`` writes each result as Parquet to the
shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, minhash, packing, quality, secrets
from tillroll.llm.jobs import WORD_TOKENIZER, tokenizer_file
from tillroll.llm.staging import staged


def _rows_where(docs: DataFrame, judged: DataFrame, keep) -> DataFrame:
    """Rows of ``docs`` carried through ``judged`` as column ``row`` for which ``keep`` holds."""
    return judged.where(keep).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with confidence.  Null and empty texts go;
    repeated rows are judged alike."""
    model = language.train_language_model(docs, F.lit(True))
    found = language.language_of(model, spark)("text")
    return _rows_where(docs, docs.select(F.struct("*").alias("row"), found.alias("found")), F.col("found.accepted"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy.  Null and empty texts have no words
    and go; repeated rows are judged alike."""
    ledger = quality.rule_ledger(docs.select("text", F.struct("*").alias("row")), "row")
    # Spark moves no filter below a row number.  It would otherwise spell out every
    # step of the ledger inside the filter, again for each use.
    numbered = ledger.select("row", "failures", F.monotonically_increasing_id().alias("number"))
    passes = ~quality.fails_policy(quality.POLICIES[quality.CURRENT_POLICY])
    return _rows_where(docs, numbered, passes & (F.col("number") >= 0))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.  Texts without words and rows without
    an id stay; so do rows that repeat the id that is kept."""
    dropped = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, live secrets replaced by a mark.  Null texts stay null."""
    return secrets.redact_live_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, a row per piece.  A null text is an end mark alone."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_live_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
