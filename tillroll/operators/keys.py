"""Surrogate keys and positions.

Numbering rows 1..n in a global order is the one place where a naive Spark
plan collapses into a single task (``row_number()`` over an unpartitioned
window).  ``sequence_numbers`` instead cuts the order column into quantile
buckets whose bounds are fixed literals, counts rows per bucket, turns the
counts into offsets over that small table, and numbers rows inside each
bucket.  Bucket bounds are literals in the plan, so recomputing a lost
partition gives the same numbers.

Rows in line order need neither a shuffle nor a sort: ``number_lines`` works on one
bit per line.
"""

from __future__ import annotations

import re

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import scratch_path

# Buckets per shuffle partition when numbering rows; more buckets than
# partitions evens out the hash placement of buckets.
BUCKETS_PER_PARTITION = 4


def default_buckets(spark) -> int:
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _bucket_bounds(df: DataFrame, order: str, n_buckets: int) -> list[float]:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(order, probs, 1.0 / (4 * n_buckets))
    return sorted(set(float(b) for b in bounds))


def sequence_numbers(df: DataFrame, order: str, id_col: str = "id", start: int = 1,
                     n_buckets: int | None = None, bounds: list[float] | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ascending ``order``.

    ``order`` must be a non-null numeric column with unique values, such as
    a line number.  Work is spread over ``n_buckets`` range buckets; only the
    per-bucket counts (one row per bucket) pass through a single task.
    Bucket ``bounds`` observed earlier save the pass that finds them.
    """
    numbered = running_total(df, order, F.lit(1), "_running", n_buckets=n_buckets, bounds=bounds)
    return numbered.withColumn(id_col, (F.col("_running") + F.lit(start - 1)).cast("long")) \
        .drop("_running")


def running_total(df: DataFrame, order: str, weight, out_col: str,
                  n_buckets: int | None = None, bounds: list[float] | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows up to and including
    this one in ascending ``order`` (unique, non-null, numeric)."""
    if bounds is None:
        if n_buckets is None:
            n_buckets = default_buckets(df.sparkSession)
        bounds = _bucket_bounds(df, order, n_buckets) if n_buckets > 1 else []
    if bounds:
        splits = [float("-inf")] + bounds + [float("inf")]
        bucketizer = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket_d")
        bucketed = bucketizer.transform(df.withColumn("_order_d", F.col(order).cast("double")))
        bucketed = bucketed.withColumn("_bucket", F.col("_bucket_d").cast("int")) \
            .drop("_order_d", "_bucket_d")
    else:
        bucketed = df.withColumn("_bucket", F.lit(0))

    bucketed = bucketed.withColumn("_weight", weight)

    # One row per bucket: a bounded table, so one task and a broadcast are safe.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("_bucket").agg(F.sum("_weight").alias("_n"))
               .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy("_bucket").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (bucketed.join(F.broadcast(offsets), "_bucket")
                .withColumn(out_col, F.col("_offset") + F.sum("_weight").over(within)))
    return numbered.drop("_bucket", "_offset", "_weight")


# Up to so many words of 64 lines are sent to all tasks; more are joined by shuffling.
WORDS_SENT = 1 << 22


def line_words(df: DataFrame, line: str) -> DataFrame:
    """The whole numbers in the column ``line`` as bits, 64 neighbours to a row (``word``,
    ``bits``), written to the shared scratch folder."""
    known = df.select(F.col(line).cast("long").alias("line")).where("line is not null")
    words = known.groupBy(F.expr("shiftright(line, 6)").alias("word")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(line & 63 as int)))").alias("bits"))
    return stage(words, scratch_path(df.sparkSession, "lines"))


def with_words(df: DataFrame, words: DataFrame, line: str) -> DataFrame:
    """Add the row of ``words`` that each ``line`` falls into, and ``bit``, its place there;
    rows without one are dropped."""
    if words.count() <= WORDS_SENT:
        words = F.broadcast(words)
    number = F.col(line).cast("long")
    return df.join(words, F.shiftright(number, 6) == F.col("word")) \
        .withColumn("bit", number.bitwiseAND(63).cast("int"))


def number_lines(df: DataFrame, line: str, id_col: str = "id", start: int = 1) -> DataFrame:
    """``sequence_numbers`` in the order of a line number: a line's id is the number of
    lines up to it, counted from ``line_words``, so no whole row is shuffled or sorted."""
    words = running_total(line_words(df, line), "word", F.bit_count("bits"), "upto")
    words = stage(words, scratch_path(df.sparkSession, "line-counts"))
    later = F.expr("bit_count(bits) - bit_count(bits & shiftrightunsigned(-1L, 63 - bit))")
    return with_words(df, words, line) \
        .withColumn(id_col, (F.col("upto") - later + (start - 1)).cast("long")).select(*df.columns, id_col)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a shared folder) and read it back.

    Used to cut lineage in multi-step jobs: later steps read the written
    files instead of recomputing upstream shuffles, and a lost executor
    does not force a rerun of the steps before.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def positions_in_order(df: DataFrame, order: list, position: str = "position",
                       scratch: str | None = None) -> DataFrame:
    """Add a 1-based ``position`` following a total ``order`` of the rows.

    The rows are sorted by Spark (range partitioning spreads the sort over
    all tasks) and written to a shared scratch folder, one file per sorted
    partition.  Reading them back, every file split is counted; a running
    sum over the per-split counts, ordered by part number and byte offset,
    gives each split its first position, and a row's place inside its split
    gives the rest.  Only the per-split counts meet in one task.
    """
    spark = df.sparkSession
    path = scratch or scratch_path(spark, "positions")
    df.orderBy(*order).write.mode("errorifexists").parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    unnamed = [f for f in written.inputFiles()
               if not re.search(r"/part-\d+-.*-c\d+[.][^/]*$", f)]
    if unnamed:
        raise RuntimeError(f"sorted output files without a part number: {unnamed[:3]}")
    rows = written.select(
        "*",
        F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("long").alias("_part"),
        F.regexp_extract(F.col("_metadata.file_name"), r"-c(\d+)[.]", 1).cast("long").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    split_keys = ["_part", "_file", "_block"]
    before = Window.orderBy(*split_keys).rowsBetween(Window.unboundedPreceding, -1)
    splits = (rows.groupBy(*split_keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq"))
              .select(*split_keys, "_first_seq",
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    numbered = rows.join(F.broadcast(splits), split_keys).withColumn(
        position, (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).cast("long"))
    return numbered.select(*df.columns, position)
