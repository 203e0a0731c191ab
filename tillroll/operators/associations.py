"""Which customers, times, places and products go together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import star_join
from tillroll.operators.keys import stage
from tillroll.sources.warehouse import StarSchema

ATTRIBUTES = {
    "customer": ["cust_id"],
    "date": ["month_name", "is_weekend"],
    "location": ["loc_name"],
    "product": ["prod_name", "category"],
}

LEAST_TOGETHER = 3


def attribute_pairs() -> list[tuple[str, str]]:
    """Every two attributes of different dimensions."""
    return [(a, b) for first, second in combinations(ATTRIBUTES.values(), 2) for a in first for b in second]


def dimension_associations(wh: StarSchema, scratch: str, least_together: int = LEAST_TOGETHER) -> DataFrame:
    """How often two values of different dimensions meet in a fact, against what chance
    would give if they had nothing to do with each other.

    Within a pair of attributes only facts with both values count.  ``lift`` is the count
    over the expected one, ``deviation`` their difference over its square root.  The facts
    are counted once; what each value counts for alone is summed from those counts.
    """
    pair = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute_a"), F.col(a).cast("string").alias("value_a"),
                 F.lit(b).alias("attribute_b"), F.col(b).cast("string").alias("value_b"))
        for a, b in attribute_pairs()]))
    first, second = ["attribute_a", "value_a", "attribute_b"], ["attribute_a", "attribute_b", "value_b"]
    counts = star_join(wh).select(pair.alias("pair")).select("pair.*") \
        .where("value_a is not null and value_b is not null") \
        .groupBy("attribute_a", "value_a", "attribute_b", "value_b").agg(F.count(F.lit(1)).alias("n_both"))
    counts = stage(counts, f"{scratch}/counts")
    with_a = counts.groupBy(*first).agg(F.sum("n_both").alias("n_a"))
    with_b = counts.groupBy(*second).agg(F.sum("n_both").alias("n_b"))
    # One row per pair of attributes.
    of_pair = F.broadcast(counts.groupBy("attribute_a", "attribute_b").agg(F.sum("n_both").alias("n")))
    expected = F.col("n_a").cast("double") * F.col("n_b") / F.col("n")
    return counts.where(F.col("n_both") >= least_together) \
        .join(with_a, first).join(with_b, second).join(of_pair, ["attribute_a", "attribute_b"]) \
        .withColumn("expected", expected).select(
            "attribute_a", "value_a", "attribute_b", "value_b", "n_both", "expected",
            (F.col("n_both") / F.col("expected")).alias("lift"),
            ((F.col("n_both") - F.col("expected")) / F.sqrt("expected")).alias("deviation"))
