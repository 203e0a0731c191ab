"""An eleven-row CSV export whose every answer is worked out by hand.

The rows are made up for the test.  They cover: a repeated id, an id that
differs only in case and padding, a missing discount, a row with three
nulls, a row that is not a donor, junk and wrong prices, a fractional
quantity, a product name under two categories and one basket holding the
same item three times.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, reports
from tillroll.plans import pipelines
from tillroll.sources.raw import read_raw_sales_csv

EDGE_CSV = """Transaction ID,Customer ID,Category,Item,Price Per Unit,Quantity,Total Spent,Payment Method,Location,Transaction Date,Discount Applied
T1,C1,Food,A,5,2,10,Cash,Online,2022-10-31,True
T1,C2,Food,B,8,1,8,Cash,Online,2022-10-31,True
t1, C1,Food,A,5,1,5,Cash,ONLINE ,2022-10-31,
T2,C1,Food,NA,,2,16,Cash,Online,2022-10-31,
T3,C1,Food,,5,,,Cash,Online,2022-10-31,False
T4,C2,Food,Z,8,1,8,,In-store,2022-11-05,False
T5,C1,Food,B,oops,1,8,Cash,Online,2022-10-31,False
T6,C2,Food,C,9,2.5,20,Cash,In-store,2022-11-05,False
T7,C2,Drink,C,3,1,3,Cash,Online,2023-10-01,False
T8,C2,Drink,C,3,1,3,Cash,Online,2023-10-01,False
T9,C2,Drink,C,3,1,3,Cash,Online,2023-10-01,False
"""


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    raw = read_raw_sales_csv(spark, path)
    clean = pipelines.clean_sales(raw)
    star, rejects = pipelines.build_star(clean, str(folder / "stage"))
    return raw, clean, star, rejects


def test_csv_lines_are_numbered_in_file_order(built):
    raw = built[0]
    rows = raw.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 12))
    assert rows[2].customer_id == " C1" and rows[3].item is None and rows[3].price_per_unit is None


def test_cleaning_keeps_drops_repairs_and_imputes(built):
    clean = {r.line_no: r for r in built[1].collect()}
    assert sorted(clean) == [1, 3, 4, 6, 7, 8, 9, 10, 11]
    assert clean[3].transaction_id == "t1" and clean[3].discount_applied is False
    assert clean[4].price_per_unit == 8.0 and clean[4].item == "b"
    assert clean[1].fy == 22 and clean[6].fy == 23 and clean[6].qtr == 4 and clean[6].is_weekend
    assert clean[7].price_per_unit == 8.0 and clean[8].price_per_unit == 8.0


def test_dimensions_and_facts(built):
    star = built[2]
    products = sorted((r.id, r.prod_name, r.category) for r in star.products.collect())
    assert products == [(1, "a", "food"), (2, "b", "food"), (3, "z", "food"), (4, "c", "food"),
                        (5, "c", "drink")]
    facts = {r.id: r for r in star.facts.collect()}
    fact_8 = [f for f in facts.values() if f.total_spent == 20][0]
    assert fact_8.prod_id == 5 and fact_8.quantity == 2
    assert sorted(facts) == list(range(1, 10))


def test_baskets_pairs_and_reports(built):
    star = built[2]
    got = {(r.cust_id, str(r.trans_date), r.loc_name): (r.items, r.total_quantity, float(r.total_sales))
           for r in baskets.customer_baskets(star).collect()}
    assert got == {
        ("c1", "2022-10-31", "online"): (["a", "a", "b", "b"], 6, 39.0),
        ("c2", "2022-11-05", "in-store"): (["z", "c"], 3, 28.0),
        ("c2", "2023-10-01", "online"): (["c", "c", "c"], 3, 9.0),
    }
    pairs = {(r.item_a, r.item_b): r.pair_count for r in baskets.pair_counts(star).collect()}
    assert pairs == {("a", "b"): 4, ("c", "c"): 3, ("a", "a"): 1, ("b", "b"): 1, ("c", "z"): 1}
    top = [(r.item_a, r.item_b, r.pair_count, r.position)
           for r in baskets.top_pairs(baskets.pair_counts(star), 3).orderBy("position").collect()]
    assert top == [("a", "b", 4, 1), ("c", "c", 3, 2)]
    first_day = {r.month_name: r.most_purchased_item for r in reports.monthly_top_item(star).collect()}
    assert first_day == {"October": "a", "November": "z"}
    whole = {r.month_name: r.most_purchased_item
             for r in reports.monthly_top_item_whole_month(star).collect()}
    assert whole["October"] == "c"
    assert {r.fy: r.total_sales for r in reports.sales_by_fy(star).collect()} == {22: 39.0, 23: 37.0}
    assert {(r.loc_name, r.qtr): r.n_baskets
            for r in reports.baskets_by_location_quarter(star).collect()} == {("in-store", 4): 1,
                                                                              ("online", 4): 2}
    assert [(r.qtr, r.n_days) for r in reports.trading_days_by_quarter(star).collect()] == [(4, 3)]
    top_c = [(r.cust_id, r.total_sales, r.num_trans, r.position)
             for r in reports.top_customers(reports.customer_totals(star)).orderBy("position").collect()]
    assert top_c == [("c1", 39.0, 1, 1), ("c2", 37.0, 2, 2)]


def test_basket_item_pairs_count_every_position_pair(built):
    star = built[2]
    pairs = baskets.basket_item_pairs(baskets.customer_baskets(star))
    sizes = baskets.customer_baskets(star).select(F.size("items").alias("n")).collect()
    assert pairs.count() == sum(r.n * (r.n - 1) // 2 for r in sizes)
