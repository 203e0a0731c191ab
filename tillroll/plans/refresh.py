"""Sales reports that follow the loads of new facts.

Every load leaves summaries that add up: items per basket and per day, baskets and
revenue per customer, baskets per location, and item pairs.  The reports are made from
the summaries of all loads, so the facts of earlier loads are never read again.

A basket may arrive in several loads.  Its earlier items are looked up in the summaries,
in the load's range of dates only, and the load then records what it changes: a basket
counts where it first appears, and pairs are the pairs afterwards less those before.
Sums don't depend on order, so neither the order of loads nor how facts are divided
among them changes a report.

A load counts once it is noted as finished, after all of its summaries are written.
Loads must come one at a time, and the calendar, products and locations must stay as
they were, since summaries hold their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, reports
from tillroll.operators.document import SECTIONS, report_document, save_document
from tillroll.operators.keys import stage
from tillroll.session import path_exists, run_together, scratch_path
from tillroll.sources.warehouse import StarSchema, load_folder

BASKET = ["cust_id", "trans_date", "loc_name"]

BASKET_ITEMS = ("cust_id string, trans_date date, loc_name string, item string, "
                "n long, first_id long, spent decimal(38,10)")

SUMMARIES = {
    "basket_items": BASKET_ITEMS,
    "earlier_items": BASKET_ITEMS,
    "day_items": "trans_date date, item string, n long, first_id long, spent decimal(38,10)",
    "customers": "cust_id string, month_name string, n_baskets long, spent decimal(38,10)",
    "places": "loc_name string, qtr int, n_baskets long",
    "pairs": "item_a string, item_b string, pair_count long",
}


def _summary_path(folder: str, load_key: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{load_folder(load_key)}/{name}"


def _write(df: DataFrame, folder: str, load_key: str, name: str) -> None:
    df.to(df.sparkSession.createDataFrame([], SUMMARIES[name]).schema) \
        .write.mode("overwrite").parquet(_summary_path(folder, load_key, name))


def _read(spark: SparkSession, folder: str, loads: list[str], name: str) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], SUMMARIES[name])
    return spark.read.schema(SUMMARIES[name]).parquet(*[_summary_path(folder, key, name) for key in loads])


def finished_loads(spark: SparkSession, folder: str) -> list[str]:
    """The keys of the loads that the reports in ``folder`` cover."""
    path = f"{folder.rstrip('/')}/finished"
    if not path_exists(spark, path):
        return []
    return sorted({row.load_key for row in spark.read.schema("load_key string").parquet(path).collect()})


def _note_finished(spark: SparkSession, folder: str, load_key: str) -> None:
    spark.createDataFrame([(load_key,)], "load_key string").write.mode("append").parquet(f"{folder.rstrip('/')}/finished")


def _basket_items(wh: StarSchema) -> DataFrame:
    """Items per basket; a fact without a known product is an item without a name."""
    facts = wh.facts.select("id", "cust_id", "trans_date", "loc_id", "prod_id", "total_spent")
    named = baskets.left_lookup(facts, baskets.location_names(wh), "loc_id", "_loc_key")
    named = baskets.left_lookup(named, baskets.product_names(wh), "prod_id", "_prod_key")
    return named.groupBy(*BASKET, F.col("prod_name").alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"), F.sum("total_spent").alias("spent"))


def _earlier_items(new: DataFrame, stored: DataFrame) -> DataFrame:
    """What earlier loads hold of the baskets in ``new``."""
    days = new.agg(F.min("trans_date").alias("first"), F.max("trans_date").alias("last")).first()
    # Files are sorted by date, so the scan skips what lies outside the load's dates.
    near = stored.where(F.col("trans_date").isNull() | F.col("trans_date").between(days["first"], days["last"]))
    touched = new.select(*[F.col(c).alias(f"new_{c}") for c in BASKET]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in BASKET]
    return near.join(touched, same, "left_semi")


def _pair_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """How much the load changes the count of each item pair."""
    def pairs(items: DataFrame, sign: int) -> DataFrame:
        # Moved by basket, rows are in place for both counting items and pairing them.
        counts = items.where("item is not null").repartition(*BASKET).groupBy(*BASKET, "item").agg(F.sum("n").alias("n"))
        return baskets.weighted_pairs(counts, BASKET).withColumn("weight", F.col("weight") * sign)

    changes = pairs(new.unionByName(earlier), 1).unionByName(pairs(earlier, -1))
    return changes.groupBy("item_a", "item_b").agg(F.sum("weight").alias("pair_count")).where("pair_count != 0")


def summarise_load(spark: SparkSession, wh: StarSchema, load_key: str, folder: str) -> None:
    """Write the summaries of the facts in ``wh``, which are those of one new load."""
    finished = finished_loads(spark, folder)
    items = _basket_items(wh).sortWithinPartitions("trans_date")
    _write(items, folder, load_key, "basket_items")
    new = _read(spark, folder, [load_key], "basket_items")
    _write(_earlier_items(new, _read(spark, folder, finished, "basket_items")), folder, load_key, "earlier_items")
    earlier = _read(spark, folder, [load_key], "earlier_items")

    both = new.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", F.lit(False)))
    counted = both.groupBy(*BASKET).agg(
        F.sum(F.when(F.col("is_new"), F.col("spent"))).alias("spent"), F.bool_and("is_new").alias("is_new"))
    # Customers and places are both counted from the baskets.
    counted = stage(counted, scratch_path(spark, "load-baskets"))
    dated = baskets.left_lookup(counted, baskets.date_attributes(wh), "trans_date", "_date_key")
    n_baskets = F.count_if(F.col("is_new") & F.col("trans_date").isNotNull()).alias("n_baskets")
    summaries = {
        "day_items": new.groupBy("trans_date", "item").agg(
            F.sum("n").alias("n"), F.min("first_id").alias("first_id"), F.sum("spent").alias("spent")),
        "customers": dated.where("cust_id is not null").groupBy("cust_id", "month_name").agg(
            n_baskets, F.sum("spent").alias("spent")),
        "places": dated.where("loc_name is not null and qtr is not null").groupBy("loc_name", "qtr").agg(n_baskets),
        "pairs": _pair_changes(new, earlier),
    }
    run_together({name: (lambda n=name: _write(summaries[n], folder, load_key, n)) for name in summaries})


def reports_of_loads(spark: SparkSession, wh: StarSchema, loads: list[str], folder: str) -> dict[str, DataFrame]:
    """The eight reports, by title, over the summaries of ``loads``."""
    def read(name: str) -> DataFrame:
        return _read(spark, folder, loads, name)

    days = baskets.left_lookup(read("day_items"), baskets.date_attributes(wh), "trans_date", "_date_key")
    in_month = days.where("month_name is not null")
    # At most one row per month name.
    first_days = in_month.groupBy("month_name").agg(F.min("trans_date").alias("trans_date"))
    on_first_days = in_month.join(F.broadcast(first_days), ["month_name", "trans_date"])
    top_items = on_first_days.groupBy("month_name", "item").agg(
        F.sum("n").alias("n"), F.min("first_id").alias("first_id")) \
        .groupBy("month_name").agg(F.min_by("item", F.struct(-F.col("n"), "first_id")).alias("most_purchased_item"))
    customers = read("customers")
    totals = customers.groupBy("cust_id").agg(
        reports.revenue("spent").alias("total_sales"), F.sum("n_baskets").alias("num_trans"))
    frames = [
        read("pairs").groupBy("item_a", "item_b").agg(F.sum("pair_count").alias("pair_count")).where("pair_count > 2"),
        top_items,
        read("places").groupBy("loc_name", "qtr").agg(F.sum("n_baskets").alias("n_baskets")),
        in_month.where("fy is not null").groupBy("fy", "month_name").agg(reports.revenue("spent").alias("total_sales")),
        days.where("fy is not null").groupBy("fy").agg(reports.revenue("spent").alias("total_sales")),
        customers.where("month_name is not null").groupBy("month_name", "cust_id").agg(
            F.sum("n_baskets").alias("n_baskets")),
        days.where("qtr is not null").groupBy("qtr").agg(F.count_distinct("trans_date").alias("n_days")),
        reports.top_customers(totals),
    ]
    return {title: frame for (title, *_), frame in zip(SECTIONS, frames)}


def refresh_sales_reports(spark: SparkSession, wh: StarSchema, load_key: str, folder: str) -> DataFrame:
    """Add one load to the reports kept in ``folder`` and save them anew as one document.

    The facts of ``wh`` are those of the load alone, and ``load_key`` names it.  A load
    that comes again adds nothing; after a stop, running the load again gives the
    reports of one finished run.
    """
    if load_key not in finished_loads(spark, folder):
        summarise_load(spark, wh, load_key, folder)
        _note_finished(spark, folder, load_key)
    document = report_document(reports_of_loads(spark, wh, finished_loads(spark, folder), folder))
    return save_document(document, f"{folder.rstrip('/')}/document.parquet")
