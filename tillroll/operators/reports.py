"""Basket and sales reports over the star schema.

Revenue is summed as exact decimals and turned into a double only at the
end, so the partitioning of the data cannot change a total; because the
sum is exact, revenue per group is summed straight from fact rows rather
than from basket rows.  Basket counts come from distinct basket keys.
None of these reports builds item arrays except ``monthly_item_lists``,
whose result is an array per month by definition.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import date_attributes, date_product_join, left_lookup, location_names, star_join
from tillroll.operators.stats import describe_columns
from tillroll.sources.warehouse import StarSchema


def revenue(col: str = "total_spent") -> F.Column:
    """Sum of a decimal column as double; an all-null group gives 0."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("double")


def _facts_with_dates(wh: StarSchema, cols: list[str]) -> DataFrame:
    return left_lookup(wh.facts.select(*cols), date_attributes(wh), "trans_date", "_date_key")


def _basket_rows(wh: StarSchema) -> DataFrame:
    """Facts with the basket key (customer, date, location name) and date attributes."""
    facts = wh.facts.select("cust_id", "trans_date", "loc_id", "total_spent")
    with_loc = left_lookup(facts, location_names(wh), "loc_id", "_loc_key")
    return left_lookup(with_loc, date_attributes(wh), "trans_date", "_date_key")


def sales_by_fy(wh: StarSchema) -> DataFrame:
    """Revenue per fiscal year."""
    rows = _facts_with_dates(wh, ["trans_date", "total_spent"])
    return (rows.filter(F.col("fy").isNotNull()).groupBy("fy")
            .agg(revenue().alias("total_sales")))


def sales_by_fy_month(wh: StarSchema) -> DataFrame:
    """Revenue per fiscal year and month name."""
    rows = _facts_with_dates(wh, ["trans_date", "total_spent"])
    return (rows.filter(F.col("fy").isNotNull() & F.col("month_name").isNotNull())
            .groupBy("fy", "month_name").agg(revenue().alias("total_sales")))


def baskets_by_location_quarter(wh: StarSchema) -> DataFrame:
    """Customer baskets per location and calendar quarter, years pooled."""
    rows = _basket_rows(wh).filter(F.col("loc_name").isNotNull() & F.col("qtr").isNotNull())
    baskets = rows.select("loc_name", "qtr", "cust_id", "trans_date").distinct()
    return baskets.groupBy("loc_name", "qtr").agg(F.count(F.lit(1)).alias("n_baskets"))


def baskets_by_month_customer(wh: StarSchema) -> DataFrame:
    """Customer baskets per month name and customer, years pooled."""
    rows = _basket_rows(wh).filter(F.col("month_name").isNotNull() & F.col("cust_id").isNotNull())
    baskets = rows.select("month_name", "cust_id", "trans_date", "loc_name").distinct()
    return baskets.groupBy("month_name", "cust_id").agg(F.count(F.lit(1)).alias("n_baskets"))


def trading_days_by_quarter(wh: StarSchema) -> DataFrame:
    """Days with a sale per calendar quarter, years pooled."""
    days = wh.facts.select("trans_date").distinct()
    with_dates = left_lookup(days, date_attributes(wh), "trans_date", "_date_key")
    return (with_dates.filter(F.col("qtr").isNotNull()).groupBy("qtr")
            .agg(F.count(F.lit(1)).alias("n_days")))


def customer_totals(wh: StarSchema) -> DataFrame:
    """Revenue and number of dated baskets per customer."""
    facts = wh.facts.select("cust_id", "trans_date", "loc_id", "total_spent") \
        .filter(F.col("cust_id").isNotNull())
    with_loc = left_lookup(facts, location_names(wh), "loc_id", "_loc_key")
    baskets = with_loc.groupBy("cust_id", "trans_date", "loc_name").agg(
        F.sum("total_spent").alias("basket_sales"))
    return baskets.groupBy("cust_id").agg(
        revenue("basket_sales").alias("total_sales"),
        F.count("trans_date").cast("long").alias("num_trans"))


def top_customers(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties go to the lower id."""
    order = [F.col("total_sales").desc(), F.col("cust_id").asc()]
    top = totals.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def monthly_item_lists(daily: DataFrame) -> DataFrame:
    """Per month name, the daily item lists in date order, years pooled."""
    days = daily.filter(F.col("month_name").isNotNull())
    grouped = days.groupBy("month_name").agg(
        F.array_sort(F.collect_list(F.struct("trans_date", "items"))).alias("_days"))
    return grouped.select("month_name", F.transform("_days", lambda d: d["items"]).alias("items"))


def _mode_per_month(entries: DataFrame) -> DataFrame:
    """Most frequent entry per month name; ties to the entry met first, by date and id.

    Entries are counted per day with a hash aggregate; only its small result is
    compared by date and id.
    """
    per_day = entries.groupBy("month_name", "trans_date", "prod_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id"))
    counts = per_day.groupBy("month_name", "prod_name").agg(
        F.sum("_n").alias("_n"), F.min(F.struct("trans_date", "_id")).alias("_first"))
    return counts.groupBy("month_name").agg(
        F.min_by("prod_name", F.struct((-F.col("_n")).alias("_neg"), F.col("_first")))
        .alias("most_purchased_item"))


def _first_days(wh: StarSchema) -> DataFrame:
    """The earliest day with a sale of each month name, at most twelve rows."""
    days = left_lookup(wh.facts.select("trans_date").distinct(), date_attributes(wh), "trans_date", "_date_key")
    return days.filter(F.col("month_name").isNotNull()).groupBy("month_name") \
        .agg(F.min("trans_date").alias("trans_date")).select("trans_date")


def monthly_top_item(wh: StarSchema) -> DataFrame:
    """Per month name, the most frequent item on the earliest day with that month name."""
    facts = wh.facts.join(F.broadcast(_first_days(wh)), "trans_date", "left_semi")
    return monthly_top_item_whole_month(replace(wh, facts=facts))


def monthly_top_item_whole_month(wh: StarSchema) -> DataFrame:
    """Per month name, the most frequent item over all days with that month name."""
    rows = date_product_join(wh).filter(F.col("month_name").isNotNull())
    return _mode_per_month(rows)


def profile_describe(baskets: DataFrame) -> DataFrame:
    """Summary statistics of the numeric basket columns."""
    return describe_columns(baskets, ["qtr", "fy", "total_quantity", "total_sales"])


def ordered_report(report: DataFrame, keys: list[str]) -> DataFrame:
    """A report sorted by its group keys for display or export."""
    return report.orderBy(*keys)


def revenue_by_category_fy(wh: StarSchema) -> DataFrame:
    """Revenue, units and sold lines per product category and fiscal year."""
    facts = wh.facts.select("trans_date", "prod_id", "quantity", "total_spent")
    rows = left_lookup(_facts_with_products(wh, facts), date_attributes(wh), "trans_date", "_date_key")
    return (rows.filter(F.col("category").isNotNull() & F.col("fy").isNotNull())
            .groupBy("category", "fy")
            .agg(revenue().alias("total_sales"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
                 F.count(F.lit(1)).cast("long").alias("n_lines")))


def _facts_with_products(wh: StarSchema, facts: DataFrame) -> DataFrame:
    from tillroll.operators.baskets import product_names

    return left_lookup(facts, product_names(wh), "prod_id", "_prod_key")


def basket_size_distribution(wh: StarSchema) -> DataFrame:
    """Number of customer baskets per basket size (entries, repeats and
    missing products counted)."""
    facts = wh.facts.select("cust_id", "trans_date", "loc_id")
    rows = left_lookup(facts, location_names(wh), "loc_id", "_loc_key")
    sizes = rows.groupBy("cust_id", "trans_date", "loc_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_entries"))
    return sizes.groupBy("n_entries").agg(F.count(F.lit(1)).cast("long").alias("n_baskets"))


def monthly_item_entries(wh: StarSchema) -> DataFrame:
    """The long form of ``monthly_item_lists``: one row per month name, sale
    day and entry, with the fact id giving the entry's place in its day.

    Holds the same content as the per-month arrays in rows of fixed size, so
    it can be written, filtered and joined at any data size.
    """
    rows = date_product_join(wh).filter(F.col("month_name").isNotNull())
    return rows.select("month_name", "trans_date", F.col("id").alias("fact_id"),
                       F.col("prod_name").alias("item"))


def weekend_share_by_category(wh: StarSchema) -> DataFrame:
    """Revenue per fiscal year and category, what of it was sold on weekends, and the share;
    facts without a fiscal year or category are left out."""
    rows = star_join(wh).where("fy is not null and category is not null")
    weekend = F.sum(F.when(F.col("is_weekend"), F.col("total_spent")))
    sums = rows.groupBy("fy", "category").agg(
        F.coalesce(F.sum("total_spent").cast("double"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(weekend.cast("double"), F.lit(0.0)).alias("weekend_sales"))
    return sums.withColumn("weekend_share", F.when(F.col("total_sales") != 0, F.col("weekend_sales") / F.col("total_sales")))
