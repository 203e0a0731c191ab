"""Exact summary statistics computed without gathering values in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import running_total


def _value_at(rank: int):
    """The distinct value whose rank range [_from, _upto) holds 0-based ``rank``."""
    inside = (F.col("_from") <= rank) & (F.col("_upto") > rank)
    return F.max(F.when(inside, F.col("_v")))


def exact_quantiles(values: DataFrame, col: str, probs: list[float], n: int) -> DataFrame:
    """Quantiles at position (n-1)q of the ``n`` sorted non-null values of ``col``,
    interpolated linearly between neighbours.

    Values are reduced to distinct values with their counts (combined on the
    map side, so repeated values cost nothing), a distributed running count
    gives each distinct value its range of ranks, and one aggregate picks
    the values at the two ranks around each position.  One row with columns
    ``q0``, ``q1``, ...; all null when ``n`` is 0.
    """
    if n == 0:
        return values.sparkSession.range(1).select(
            *[F.lit(None).cast("double").alias(f"q{i}") for i in range(len(probs))])
    v = values.select(F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = v.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counts, "_v", F.col("_c"), "_upto") \
        .withColumn("_from", F.col("_upto") - F.col("_c"))
    quantiles = []
    for i, q in enumerate(probs):
        pos = (n - 1) * q
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        low, high = _value_at(lo), _value_at(hi)
        quantiles.append((low + (high - low) * F.lit(pos - lo)).alias(f"q{i}"))
    return ranked.agg(*quantiles)


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: count, mean, sample deviation (null below two values),
    minimum, quartiles and maximum of the non-null values.

    The simple statistics of all columns come from one aggregate; the
    quartiles of each column from ``exact_quantiles``.
    """
    stats = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        stats += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                  F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                  F.max(x).alias(f"max{i}")]
    basic = df.agg(*stats).first()
    parts = []
    for i, c in enumerate(cols):
        n = int(basic[f"n{i}"])
        quart = exact_quantiles(df, c, [0.25, 0.5, 0.75], n)
        parts.append(quart.select(
            F.lit(c).alias("column_name"),
            F.lit(n).cast("long").alias("n"),
            F.lit(basic[f"mean{i}"]).cast("double").alias("mean"),
            F.lit(basic[f"std{i}"]).cast("double").alias("std"),
            F.lit(basic[f"min{i}"]).cast("double").alias("min"),
            F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
            F.lit(basic[f"max{i}"]).cast("double").alias("max")))
    return reduce(DataFrame.unionByName, parts)
