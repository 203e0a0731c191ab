"""Customer segments by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import stage
from tillroll.operators.reports import customer_totals
from tillroll.operators.visits import customer_recency
from tillroll.sources.warehouse import StarSchema

SEGMENTS = 5
FEATURES = ["f_recency", "f_frequency", "f_value"]

# Clusterings tried until no segment is empty.
TRIES = 10


def customer_features(wh: StarSchema) -> DataFrame:
    """Customers with a dated basket, their three measures, and the same as features
    scaled to mean 0 and deviation 1; a constant measure is 0."""
    measures = customer_recency(wh).where("last_date is not null").select("cust_id", "days_since_last").join(
        customer_totals(wh).select("cust_id", F.col("num_trans").alias("n_baskets"), "total_sales"), "cust_id")
    raw = {"f_recency": F.col("days_since_last").cast("double"), "f_frequency": F.log1p("n_baskets"),
           "f_value": F.log1p(F.greatest("total_sales", F.lit(0.0)))}
    rows = measures.withColumns(raw)
    scale = rows.agg(*[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.mean), ("sd", F.stddev_pop))])
    scale = scale.first()
    # Rounding lets sums in another order give equal features.
    return rows.withColumns({c: F.round((F.col(c) - F.lit(scale[f"mean_{c}"])) / F.lit(scale[f"sd_{c}"]), 9)
                             if (scale[f"sd_{c}"] or 0) > 1e-12 else F.lit(0.0) for c in FEATURES})


def _clustered(points: DataFrame) -> DataFrame:
    """``points`` with the ``cluster`` of each: k-means run until no point moves.

    It starts from chosen spread-out points, then, should that leave a cluster empty,
    from random ones.
    """
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    for attempt in range(TRIES):
        means = KMeans(k=SEGMENTS, maxIter=300, tol=0.0, seed=attempt + 1, weightCol="n", predictionCol="cluster",
                       initMode="random" if attempt else "k-means||")
        found = means.fit(vectors).transform(vectors).drop("features")
        if found.select("cluster").distinct().count() == SEGMENTS:
            return found
    raise RuntimeError(f"no clustering with {SEGMENTS} segments found")


def customer_segments(wh: StarSchema, scratch: str) -> DataFrame:
    """Each customer's ``segment``, 1 having the highest average sales, beside the three
    measures.

    Distinct feature values are clustered, weighted by their customers, so equal
    customers share a segment.  With no more distinct values than segments, each is a
    segment of its own.
    """
    customers = stage(customer_features(wh), f"{scratch}/customer_features")
    points = stage(customers.groupBy(*FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")), f"{scratch}/points")
    if points.count() <= SEGMENTS:
        clusters = points.withColumn("cluster", F.row_number().over(Window.orderBy(*FEATURES)))
    else:
        clusters = _clustered(points)
    placed = customers.join(clusters.drop("n"), FEATURES)
    averages = placed.groupBy("cluster").agg(F.mean("total_sales").alias("average"))  # a row per segment
    numbers = averages.select("cluster", F.row_number().over(Window.orderBy(F.desc("average"), "cluster")).alias("segment"))
    return placed.join(numbers, "cluster").select("cust_id", "segment", "days_since_last", "n_baskets", "total_sales")
