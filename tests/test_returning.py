"""The return probabilities against each customer's own share of periods with a visit."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import tables_dir
from tillroll.operators.returning import return_probability
from tillroll.plans import jobs
from tillroll.schema import FACT_SALES, WAREHOUSE_SCHEMAS
from tillroll.sources.warehouse import read_star_schema


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_estimates_are_about_as_good_as_the_plain_share(spark, size):
    facts = read_star_schema(spark, tables_dir(size)).facts
    days = defaultdict(set)
    for customer, day in facts.where("cust_id is not null and trans_date is not null") \
            .select("cust_id", "trans_date").distinct().collect():
        days[customer].add(day)
    cut = max(map(max, days.values())) - datetime.timedelta(30)
    rows = {r.cust_id: r for r in jobs.return_probability(spark, tables_dir(size)).collect()}
    assert set(rows) == set(days) and all(0 <= r.p_next <= 1 for r in rows.values())
    error = plain = 0
    for customer, visits in days.items():
        known, row = [(cut - day).days // 30 for day in visits if day <= cut], rows[customer]
        if not known:
            assert row.p_test is None and row.returned is None
            continue
        assert row.returned == (max(visits) > cut) and 0 <= row.p_test <= 1
        error += (row.p_test - row.returned) ** 2
        plain += (len(set(known)) / (max(known) + 1) - row.returned) ** 2
    print(size, error / plain)
    assert error <= 1.1 * plain


def test_the_test_estimate_knows_nothing_of_later_visits(spark, scratch):
    facts = read_star_schema(spark, tables_dir("sf0.001")).facts
    last = facts.selectExpr("max(trans_date)").first()[0]
    fewer = facts.where(f"trans_date <= date'{last}' - interval 30 days or trans_date = date'{last}'")
    found, again = ({r.cust_id: r.p_test for r in return_probability(f, f"{scratch}/{i}").collect() if r.p_test is not None}
                    for i, f in enumerate((facts, fewer)))
    assert found.keys() == again.keys() and all(abs(found[c] - again[c]) < 1e-6 for c in found)


def test_no_facts_and_only_new_customers(spark, scratch):
    schema = WAREHOUSE_SCHEMAS[FACT_SALES]
    assert return_probability(spark.createDataFrame([], schema), f"{scratch}/none").count() == 0
    day = datetime.date(2024, 5, 1)
    facts = [(i, name, day, 1, 1, 1, None, None) for i, name in enumerate(["a", "a", "b", None])]
    rows = return_probability(spark.createDataFrame(facts, schema), f"{scratch}/new").collect()
    assert sorted((r.cust_id, r.returned, r.p_test) for r in rows) == [("a", None, None), ("b", None, None)]
    assert all(0 < r.p_next < 1 for r in rows)


def test_something_was_observed_in_the_session_before(spark, scratch):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.max("id").alias("last")).collect()
    assert seen.get == {"last": 2}
    schema = WAREHOUSE_SCHEMAS[FACT_SALES]
    start = datetime.date(2024, 1, 1)
    facts = [(c * 10 + i, f"c{c}", start + datetime.timedelta(30 * i + c), 1, 1, 1, None, None)
             for c in range(6) for i in range(0, 8, c % 3 + 1)]
    rows = return_probability(spark.createDataFrame(facts, schema), f"{scratch}/observed").collect()
    assert len(rows) == 6 and all(0 < r.p_next < 1 for r in rows)
