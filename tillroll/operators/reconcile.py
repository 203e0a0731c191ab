"""Comparing the sale lines of an export with those of a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_text
from tillroll.schema import MONEY
from tillroll.sources.warehouse import StarSchema

LINE_COLUMNS = ["cust_id", "trans_date", "item", "location", "quantity", "price_per_unit", "total_spent"]


def expected_lines(accepted: DataFrame) -> DataFrame:
    """The sale lines that the loadable rows of an export give, with the numbers of the
    fact table's types."""
    return accepted.select(
        F.col("customer_id").alias("cust_id"), F.col("transaction_date").alias("trans_date"), "item", "location",
        F.col("quantity").try_cast("int").alias("quantity"), F.col("price_per_unit").try_cast(MONEY).alias("price_per_unit"),
        F.col("total_spent").try_cast(MONEY).alias("total_spent"))


def stored_lines(wh: StarSchema) -> DataFrame:
    """The sale lines of a warehouse, with the cleaned names of their products and
    locations; a key without a dimension row has none."""
    items = wh.products.groupBy(F.col("id").alias("prod_id")).agg(F.min("prod_name").alias("item"))
    places = wh.locations.groupBy(F.col("id").alias("loc_id")).agg(F.min("name").alias("location"))
    named = wh.facts.join(items, "prod_id", "left").join(places, "loc_id", "left")
    return named.withColumns({c: normalize_text(F.col(c)) for c in ("cust_id", "item", "location")}).select(*LINE_COLUMNS)


def line_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct line that doesn't occur equally often on both sides, with
    ``n_expected`` and ``n_stored``.

    Both sides are counted in one aggregate over their union, so equal nulls meet and
    a line repeated a million times costs one row per input partition.
    """
    sides = expected.select(*LINE_COLUMNS, F.lit(1).alias("e"), F.lit(0).alias("s")).unionByName(
        stored.select(*LINE_COLUMNS, F.lit(0).alias("e"), F.lit(1).alias("s")))
    counts = sides.groupBy(*LINE_COLUMNS).agg(F.sum("e").alias("n_expected"), F.sum("s").alias("n_stored"))
    return counts.where("n_expected <> n_stored")
