"""Segments and forecasts against what they promise, worked out in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import tables_dir
from tillroll.operators import forecast, segments
from tillroll.plans import jobs
from tillroll.schema import WAREHOUSE_SCHEMAS
from tillroll.sources.warehouse import read_star_schema


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_customers_lie_nearest_to_their_own_segment(spark, size):
    rows = jobs.customer_segments(spark, tables_dir(size)).collect()
    features = np.array([(r.days_since_last, math.log1p(r.n_baskets), math.log1p(max(0, r.total_sales))) for r in rows])
    features = (features - features.mean(axis=0)) / np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    own = np.array([r.segment for r in rows])
    assert set(own) == {1, 2, 3, 4, 5}
    means = np.array([features[own == s].mean(axis=0) for s in range(1, 6)])
    distance = np.linalg.norm(features[:, None] - means, axis=2)
    assert np.mean(distance[np.arange(len(own)), own - 1] > distance.min(axis=1) + 1e-9) <= 0.01
    sales = [np.mean([r.total_sales for r in rows if r.segment == s]) for s in range(1, 6)]
    assert sales == sorted(sales, reverse=True)


def test_fewer_distinct_customers_than_segments(spark, scratch):
    wh = read_star_schema(spark, tables_dir("sf0.001"))
    first = wh.facts.where("cust_id is not null and trans_date is not null and total_spent > 0").first()
    facts = [(i, name, first.trans_date, 1, 1, 1, first.total_spent * spent, first.total_spent * spent)
             for i, (name, spent) in enumerate([("a", 1), ("b", 1), ("c", 2)])]
    wh.facts = spark.createDataFrame(facts, WAREHOUSE_SCHEMAS["wh_fact_sales"])
    found = {r.cust_id: r.segment for r in segments.customer_segments(wh, scratch).collect()}
    assert found == {"a": 2, "b": 2, "c": 1}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_are_about_as_good_as_last_years_average(spark, size):
    wh = read_star_schema(spark, tables_dir(size))
    names = {r.id: r.prod_name for r in wh.products.collect()}
    sold = [(names.get(r.prod_id), r.trans_date, r.quantity)
            for r in wh.facts.where("trans_date is not null").select("prod_id", "trans_date", "quantity").collect()]
    sold = [row for row in sold if row[0] is not None]
    last = max(day for _, day, _ in sold)
    units = defaultdict(int)
    for item, day, quantity in sold:
        units[item, -((last - day).days // 7)] += quantity
    rows = jobs.demand_forecast(spark, tables_dir(size)).collect()
    assert sorted((r.item, r.week) for r in rows) == sorted((item, w) for item in {i for i, *_ in sold} for w in range(-3, 5))
    tested = [r for r in rows if r.week <= 0]
    assert all(r.actual == units[r.item, r.week] and (last - r.week_start).days == 6 - 7 * r.week for r in tested)
    average = {r.item: sum(units[r.item, w] for w in range(-55, -3)) / 52 for r in tested}
    assert sum((r.forecast - r.actual) ** 2 for r in tested) <= 1.1 * sum((average[r.item] - r.actual) ** 2 for r in tested)


def test_test_weeks_have_no_part_in_their_forecast(spark, scratch):
    wh = read_star_schema(spark, tables_dir("sf0.001"))
    last = wh.facts.selectExpr("max(trans_date)").first()[0]
    changed = read_star_schema(spark, tables_dir("sf0.001"))
    changed.facts = wh.facts.withColumn("quantity", forecast.F.expr(
        f"case when datediff(date'{last}', trans_date) < 28 then quantity * 50 else quantity end").cast("int"))
    before, after = ({(r.item, r.week): r.forecast for r in forecast.demand_forecast(w, f"{scratch}/{i}").collect() if r.week <= 0}
                     for i, w in enumerate((wh, changed)))
    assert before == pytest.approx(after)
