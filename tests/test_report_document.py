"""The saved report document, and reports that follow the loads of facts."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from test_plans import plan_text
from tillroll.plans import jobs, pipelines, refresh
from tillroll.sources.warehouse import read_star_schema


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_document_is_saved_in_reading_order(spark, scratch):
    path = f"{scratch}/document"
    for _ in range(2):
        jobs.sales_report_document(spark, tables_dir("sf0.001"), path)
    found = spark.read.parquet(path).withColumn("part", F.col("_metadata.file_name")) \
        .withColumn("row", F.monotonically_increasing_id()).collect()
    places = [(r.section, r.position) for r in sorted(found, key=lambda r: (r.part, r.row))]
    assert places == sorted(set(places))
    assert {section for section, _ in places} == set(range(1, 9))


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 2, 0, 1)])
def test_loads_in_any_order_give_the_reports_of_all_facts(spark, scratch, order):
    folder = tables_dir("sf0.001")
    wh = read_star_schema(spark, folder)
    for load in order:
        part = replace(wh, facts=wh.facts.where(F.col("id") % 3 == load))
        found = refresh.refresh_sales_reports(spark, part, str(load), f"{scratch}/reports")
    assert _rows(found) == _rows(jobs.sales_report_document(spark, folder, f"{scratch}/whole"))


@pytest.mark.parametrize("stopped_in", ["_note_finished", "save_document", "_pair_changes"])
def test_a_load_that_was_stopped_can_run_again(spark, scratch, monkeypatch, stopped_in):
    wh = read_star_schema(spark, tables_dir("sf0.001"))
    wh.facts = wh.facts.where("id % 20 = 0")
    halves = [replace(wh, facts=wh.facts.where(F.col("id") % 40 == rest)) for rest in (0, 20)]
    expected = _rows(refresh.refresh_sales_reports(spark, wh, "all", f"{scratch}/whole"))
    refresh.refresh_sales_reports(spark, halves[0], "a", f"{scratch}/reports")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, stopped_in, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_sales_reports(spark, halves[1], "b", f"{scratch}/reports")
    assert _rows(refresh.refresh_sales_reports(spark, halves[1], "b", f"{scratch}/reports")) == expected


def test_a_load_without_facts_changes_nothing(spark, scratch):
    wh = read_star_schema(spark, tables_dir("sf0.001"))
    nothing = replace(wh, facts=wh.facts.where("false"))
    assert refresh.refresh_sales_reports(spark, nothing, "first", scratch).count() == 0
    some = replace(wh, facts=wh.facts.where("id % 20 = 0 or cust_id is null or trans_date is null"))
    before = _rows(refresh.refresh_sales_reports(spark, some, "some", scratch))
    assert before and _rows(refresh.refresh_sales_reports(spark, nothing, "last", scratch)) == before


def test_missing_keys_and_repeated_facts_count_as_in_one_document(spark, scratch):
    wh = read_star_schema(spark, tables_dir("sf0.001"))
    facts = wh.facts.where("id % 5 = 0")
    # Made up for the test: facts without a customer, date or place, and some that come twice.
    for column, n in (("cust_id", 3), ("trans_date", 7), ("loc_id", 11)):
        facts = facts.withColumn(column, F.when(F.col("id") % n != 0, F.col(column)))
    wh.facts = facts.unionByName(facts.where("id % 13 = 0"))
    for load in (0, 1):
        part = replace(wh, facts=wh.facts.where(F.col("id") % 2 == load))
        found = refresh.refresh_sales_reports(spark, part, str(load), f"{scratch}/reports")
    assert _rows(found) == _rows(pipelines.save_report_document(wh, f"{scratch}/whole"))


def test_basket_items_are_moved_once_to_be_counted_and_paired(spark):
    items = spark.createDataFrame([], refresh.BASKET_ITEMS)
    plan = plan_text(refresh._pair_changes(items.where("n > 0"), items.where("n > 1")))
    moves = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    # Items afterwards, items before, and the changes of each pair.
    assert len(moves) == 3
