"""Small hand-made cases: float equality, null keys in baskets, ties at the
cut, and empty input through the whole pipeline."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, reports
from tillroll.plans import pipelines
from tillroll.schema import RAW_SCHEMA, WAREHOUSE_SCHEMAS
from tillroll.sources.raw import map_missing_tokens
from tillroll.sources.warehouse import StarSchema


def test_total_check_is_exact_on_doubles(spark):
    df = spark.createDataFrame([(1, 0.1, 3.0, 0.3), (2, 0.5, 3.0, 1.5), (3, None, 3.0, 1.5)],
                               "line_no long, price_per_unit double, quantity double, total_spent double")
    got = {r.line_no: r.total_is_correct for r in cleaning.flag_total_correct(df).collect()}
    assert got == {1: False, 2: True, 3: False}


def _star(spark, facts, products):
    return StarSchema(
        facts=spark.createDataFrame(facts, WAREHOUSE_SCHEMAS["wh_fact_sales"]),
        customers=spark.createDataFrame([], "id string"),
        dates=spark.createDataFrame([(datetime.date(2024, 5, 4), True, "May", 2, 24)],
                                    WAREHOUSE_SCHEMAS["wh_dates"]),
        products=spark.createDataFrame(products, WAREHOUSE_SCHEMAS["wh_products"]),
        locations=spark.createDataFrame([(1, "online")], WAREHOUSE_SCHEMAS["wh_locations"]),
    )


def test_null_product_keeps_aligned_nulls(spark):
    day = datetime.date(2024, 5, 4)
    facts = [(1, "c1", day, 1, 1, 2, Decimal("1.5"), Decimal("3")),
             (2, "c1", day, None, 1, 1, None, None),
             (3, "c1", day, 99, 1, 1, Decimal("2"), Decimal("2"))]
    star = _star(spark, facts, [(1, "a", "food")])
    (row,) = baskets.customer_baskets(star).collect()
    assert row.items == ["a", None, None] and row.item_cats == ["food", None, None]
    assert row.total_quantity == 4 and row.total_sales == Decimal("5")
    (day_row,) = baskets.daily_baskets(star).collect()
    assert day_row.items == ["a", None, None]


def test_top_customers_break_a_tie_at_the_cut_by_id(spark):
    rows = [(f"c{i:02d}", float(100 - i), 1) for i in range(9)]
    rows += [("c20", 50.0, 1), ("c10", 50.0, 1), ("c15", 50.0, 1)]
    totals = spark.createDataFrame(rows, "cust_id string, total_sales double, num_trans long")
    got = [(r.cust_id, r.position) for r in reports.top_customers(totals, 10).orderBy("position").collect()]
    assert got[-1] == ("c10", 10) and len(got) == 10


def test_empty_export_gives_empty_results(spark, scratch):
    raw = map_missing_tokens(spark.createDataFrame([], RAW_SCHEMA))
    clean = pipelines.clean_sales(raw)
    assert clean.count() == 0
    star, rejects = pipelines.build_star(clean, f"{scratch}/stage")
    assert star.facts.count() == 0 and rejects.count() == 0
    assert reports.customer_totals(star).count() == 0
    assert baskets.pair_counts(star).count() == 0
    assert baskets.top_pairs(baskets.pair_counts(star), 3, f"{scratch}/ranked").count() == 0
    assert cleaning.count_invalid_totals(clean).first().n_invalid == 0
    from tillroll.operators import profiling

    columns = profiling.profile_columns(raw).collect()
    assert len(columns) == 11 and all(r.n_rows == 0 and r.n_non_null == 0 for r in columns)
    assert all(r.n_distinct == 0 for r in profiling.profile_cardinality(raw).collect())
    assert reports.profile_describe(baskets.basket_totals(star)).filter("n = 0").count() == 4


def test_all_null_column_is_profiled(spark):
    from tillroll.operators import profiling

    rows = [(i, f"T{i}") + (None,) * 10 for i in range(1, 4)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    card = {r.column_name: r.n_distinct for r in profiling.profile_cardinality(raw).collect()}
    assert card["transaction_id"] == 3 and card["item"] == 0
    values = profiling.profile_values(raw).filter(F.col("column_name") == "item").collect()
    assert [(v.value, v.first_seen) for v in values] == [(None, 1)]
