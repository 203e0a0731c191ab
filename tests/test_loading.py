"""Writing, checking, resetting and incrementally loading a star schema."""

from __future__ import annotations

import datetime
import glob

import pytest
from pyspark.sql import functions as F
from tillroll.plans import reference_sql as sql
from tillroll.operators import warehouse
from tillroll.schema import (DIM_CUSTOMERS, DIM_DATES, DIM_LOCATIONS, DIM_PRODUCTS, FACT_SALES, WAREHOUSE_SCHEMAS,
                             )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_key_checks_find_planted_violations(spark):
    customers = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "id string")
    dates = spark.createDataFrame([], WAREHOUSE_SCHEMAS["wh_dates"])
    products = spark.createDataFrame([(1, "x", "c")], WAREHOUSE_SCHEMAS["wh_products"])
    locations = spark.createDataFrame([(1, "online")], WAREHOUSE_SCHEMAS["wh_locations"])
    facts = spark.createDataFrame(
        [(1, "a", None, 1, 1, 1, None, None), (2, "zz", None, 9, None, 1, None, None)],
        WAREHOUSE_SCHEMAS[FACT_SALES])
    tables = {"wh_customers": customers, "wh_dates": dates, "wh_products": products,
              "wh_locations": locations, FACT_SALES: facts}
    pk = {(r.table_name, r.key_value, r.n) for r in warehouse.all_primary_key_violations(tables).collect()}
    assert pk == {("wh_customers", "a", 2), ("wh_customers", None, 1)}
    fk = {(r.fact_id, r.relation, r.key_value)
          for r in warehouse.foreign_key_violations(facts, tables).collect()}
    assert fk == {(2, "customer", "zz"), (2, "product", "9")}


LOADABLE = ("line_no long, customer_id string, transaction_date date, item string, category string, "
            "location string, quantity double")


def test_dimension_members_keep_missing_categories_and_the_first_line(spark):
    day, later = datetime.date(2024, 1, 31), datetime.date(2024, 2, 1)
    rows = spark.createDataFrame([
        (7, "c1", day, "tea", None, "online", 1.0), (5, "c1", day, "tea", None, "in-store", 1.0),
        (5, "c1", day, "tea", None, "in-store", 1.0), (3, "c2", later, "tea", "drinks", "online", 2.0)], LOADABLE)
    members = {name: sorted(map(tuple, df.collect()), key=repr) for name, df in warehouse.dimension_members(rows).items()}
    assert members == {DIM_CUSTOMERS: [("c1", 5), ("c2", 3)], DIM_DATES: [(day, 5), (later, 3)],
                       DIM_PRODUCTS: [("tea", "drinks", 3), ("tea", None, 5)],
                       DIM_LOCATIONS: [("in-store", 5), ("online", 3)]}
    assert all(df.isEmpty() for df in warehouse.dimension_members(rows.limit(0)).values())
