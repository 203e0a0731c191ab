"""Physical plans stay inside the JVM and never pair every row with every row."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import tables_dir
from tillroll.plans import jobs, pipelines

JOBS = ["clean_raw_sales", "load_rejects", "customer_baskets", "daily_baskets", "pair_counts",
        "customer_totals", "sales_by_fy_month", "baskets_by_month_customer",
        "warehouse_integrity_check", "foreign_key_violations", "profile_values",
        "profile_cardinality", "association_rules", "item_recommendations", "monthly_top_item"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_rows_and_no_all_pairs(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_fact_joins_broadcast_dimensions(spark):
    plan = plan_text(jobs.customer_baskets(spark, tables_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 3
    # Facts reach the basket aggregate without a shuffle of their own join.
    assert "SortMergeJoin" not in plan


def test_reports_read_only_needed_columns(spark):
    plan = plan_text(jobs.sales_by_fy(spark, tables_dir("sf0.001")))
    fact_scan = [line for line in plan.splitlines()
                 if line.startswith("ReadSchema") and "total_spent" in line]
    assert fact_scan
    for unused in ("cust_id", "prod_id", "loc_id", "quantity", "price_per_unit"):
        assert unused not in fact_scan[0]
    assert "PushedFilters: [IsNotNull(trans_date)]" in plan


def test_recommendations_keep_the_candidates_of_a_customer_in_place(spark):
    plan = plan_text(jobs.item_recommendations(spark, tables_dir("sf0.001")))
    # Only what customers bought is moved, not the many more candidates joined to it.
    moved = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert moved and not any("candidate" in line for line in moved)


def test_dimensions_are_built_without_reading_all_loadable_rows_again(spark, scratch):
    clean = pipelines.clean_sales(jobs.read_raw_sales(spark, tables_dir("sf0.001")), f"{scratch}/clean")
    star, _ = pipelines.build_star(clean, f"{scratch}/star")
    assert any("/cleaned/" in path for path in star.facts.inputFiles())
    for dimension in (star.customers, star.dates, star.products, star.locations):
        assert not any("/cleaned/" in path for path in dimension.inputFiles())
