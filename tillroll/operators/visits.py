"""What customers do from visit to visit: rules, recency and retention.

A busy customer may hold a tenth of all facts but has at most one visit a day, so
facts are reduced to distinct visits before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import basket_totals
from tillroll.operators.keys import stage
from tillroll.sources.warehouse import StarSchema

LEAST_STEPS = 3
RECENT_DAYS = 90


def next_visit_rules(wh: StarSchema, scratch: str, least_steps: int = LEAST_STEPS) -> DataFrame:
    """For pairs of items, how often a customer who buys ``item`` buys ``next_item`` on the
    next visit: ``n_steps``, ``support``, ``confidence`` and ``lift``.

    A visit is a customer's day; two visits that follow each other are a step.  Facts
    without a customer or a date are left out; a visit without named items still counts.
    """
    names = wh.products.groupBy(F.col("id").alias("prod_id")).agg(F.min("prod_name").alias("item"))
    visits = wh.facts.where("cust_id is not null and trans_date is not null").join(names, "prod_id", "left") \
        .groupBy("cust_id", "trans_date").agg(F.collect_set("item").alias("items"))
    following = F.lead("items").over(Window.partitionBy("cust_id").orderBy("trans_date"))
    steps = stage(visits.select("items", following.alias("next_items")).where("next_items is not null"), f"{scratch}/steps")
    n_all = steps.count()
    before = steps.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n_before"))
    after = steps.select(F.explode("next_items").alias("next_item")).groupBy("next_item") \
        .agg(F.count(F.lit(1)).alias("n_after"))
    pairs = steps.select(F.explode("items").alias("item"), "next_items") \
        .select("item", F.explode("next_items").alias("next_item")) \
        .groupBy("item", "next_item").agg(F.count(F.lit(1)).alias("n_steps")).where(F.col("n_steps") >= least_steps)
    confidence = F.col("n_steps") / F.col("n_before")
    return pairs.join(before, "item").join(after, "next_item").select(
        "item", "next_item", "n_steps", (F.col("n_steps") / F.lit(n_all)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_after") / F.lit(n_all))).alias("lift"))


def customer_recency(wh: StarSchema, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Each customer's last basket date, the days since then up to the last sale of all,
    and how many baskets lie in the last ``recent_days`` days."""
    last = wh.facts.agg(F.max("trans_date")).first()[0]
    day = F.col("trans_date")
    recent = F.datediff(F.lit(last).cast("date"), day) < recent_days
    return basket_totals(wh).where("cust_id is not null").groupBy("cust_id").agg(
        F.max(day).alias("last_date"), F.count_if(recent).alias("n_baskets_90d")).select(
        "cust_id", "last_date", F.datediff(F.lit(last).cast("date"), "last_date").alias("days_since_last"), "n_baskets_90d")


def customer_retention(facts: DataFrame) -> DataFrame:
    """How many of each month's new customers buy again in every later month, and for how
    much; facts without a customer or a date are left out."""
    month = F.trunc("trans_date", "month")
    bought = facts.where("cust_id is not null and trans_date is not null").groupBy("cust_id", month.alias("month")) \
        .agg(F.sum("total_spent").alias("spent"))
    cohorts = bought.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_id"))) \
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    active = cohorts.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("spent").alias("spent"), F.max("month").alias("month"))
    # From here on there is at most one row per pair of months.
    last = F.max("month").over(Window.partitionBy())
    every = active.withColumn("last", last).where("months_since = 0").select(
        "cohort_month", F.col("n_active").alias("n_customers"),
        F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    n_active = F.coalesce("n_active", F.lit(0))
    return every.join(active.drop("month"), ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "n_customers", n_active.cast("long").alias("n_active"),
        (n_active / F.col("n_customers")).alias("retention"),
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("total_sales"))
