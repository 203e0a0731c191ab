"""Mining operators against brute force over small baskets built here."""

from __future__ import annotations

import datetime
import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from conftest import tables_dir
from tillroll.operators import baskets
from tillroll.sources.warehouse import StarSchema
from tillroll.schema import WAREHOUSE_SCHEMAS


def _star(spark, basket_items):
    """A star schema with one customer basket per entry of ``basket_items``."""
    names = sorted({i for b in basket_items for i in b if i is not None})
    prod_id = {n: k + 1 for k, n in enumerate(names)}
    facts, fid = [], 0
    for b, items in enumerate(basket_items):
        for item in items:
            fid += 1
            facts.append((fid, f"c{b % 3}", datetime.date(2024, 1, 1 + b), prod_id.get(item),
                          1, 1, None, None))
    return StarSchema(
        facts=spark.createDataFrame(facts, WAREHOUSE_SCHEMAS["wh_fact_sales"]),
        customers=spark.createDataFrame([(f"c{i}",) for i in range(3)], "id string"),
        dates=spark.createDataFrame([], WAREHOUSE_SCHEMAS["wh_dates"]),
        products=spark.createDataFrame([(v, k, "x") for k, v in prod_id.items()],
                                       WAREHOUSE_SCHEMAS["wh_products"]),
        locations=spark.createDataFrame([(1, "online")], WAREHOUSE_SCHEMAS["wh_locations"]),
    )


BASKETS = [["a", "b", "c"], ["a", "b"], ["a", "b", "c", "a"], ["b", "c"], ["a", "c", None],
           ["d"], ["a", "b", "c"], ["a", "b", "d"], [None], ["c", "c"]]


def test_pair_counts_match_all_combinations(spark):
    star = _star(spark, BASKETS)
    want = Counter()
    for b in BASKETS:
        want.update(itertools.combinations(sorted(i for i in b if i is not None), 2))
    got = {(r.item_a, r.item_b): r.pair_count for r in baskets.pair_counts(star).collect()}
    assert got == dict(want)


def test_estimated_distinct_counts_stay_within_five_percent(spark):
    from tillroll.plans import jobs

    folder = tables_dir("sf0.01")
    exact = {r.column_name: r.n_distinct for r in jobs.profile_cardinality(spark, folder).collect()}
    approx = {r.column_name: r.n_distinct
              for r in jobs.approx_profile_cardinality(spark, folder).collect()}
    assert set(approx) == set(exact)
    for column, n in exact.items():
        assert abs(approx[column] - n) <= 0.05 * n, column
