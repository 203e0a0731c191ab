"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every linked id.

    ``links`` holds pairs ``a``, ``b``; direction, repeats and self-links don't
    matter.  In every round each id points its larger neighbours, then its
    smaller ones, to the smallest id that it knows, until all links of a
    component are a star around its smallest id.  The rounds grow with the
    logarithm of the longest path.  Per id only a minimum is gathered, so ids
    with very many links are reduced within the tasks that hold them.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = staged(links.select(larger.alias("a"), smaller.alias("b")).where("a <> b").distinct(), "links")
    before = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        outward = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b")) \
            .where("a <> b").distinct()
        hubs = outward.groupBy("a").agg(F.min("b").alias("hub"))
        inward = outward.join(hubs, "a").select(F.explode(F.array(
            F.struct("a", F.col("hub").alias("b")), F.struct(F.col("b").alias("a"), F.col("hub").alias("b"))))
            .alias("edge")).select("edge.*").where("a <> b").distinct()
        edges = staged(inward, "links")
        now = _summary(edges)
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _summary(edges: DataFrame):
    """Count and checksum, equal for equal sets of edges."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
