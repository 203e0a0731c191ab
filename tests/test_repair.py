"""Repairing a stored star schema, a stop halfway included."""

from __future__ import annotations

import datetime

import pytest

from conftest import tables_dir
from tillroll.operators import warehouse
from tillroll.plans import repair
from tillroll.schema import FACT_SALES, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from tillroll.sources.warehouse import overwrite_table, read_star_schema, read_table

DAY, LATE = datetime.date(2024, 11, 2), datetime.date(2024, 2, 5)

ROWS = {
    "wh_customers": [("a",), (" A",), ("a",), ("b",)],
    "wh_dates": [(DAY, False, None, 1, 99)],
    "wh_products": [(1, "Pie", "Food"), (5, " pie ", "food"), (3, "pie", "toys"), (4, None, "food"), (6, None, " Food")],
    "wh_locations": [(1, "online"), (4, "online "), (2, "shop")],
    "wh_fact_sales": [(1, "A ", DAY, 1, 1, 1, None, None), (2, "c", LATE, 3, 4, 1, None, None),
                      (3, None, None, None, None, 1, None, None), (4, "b", DAY, 9, 7, 1, None, None), (5, "b", DAY, 4, 2, 1, None, None)],
}


def _store(spark, folder):
    for name, rows in ROWS.items():
        overwrite_table(spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name]), folder, name)


def _stored(spark, folder):
    return {name: sorted(map(tuple, read_table(spark, folder, name).collect()), key=repr) for name in WAREHOUSE_TABLES}


def _problems(spark, folder):
    tables = read_star_schema(spark, folder).tables()
    return (warehouse.all_primary_key_violations(tables).count(), warehouse.foreign_key_violations(tables[FACT_SALES], tables).count(),
            warehouse.fiscal_calendar_mismatches(tables["wh_dates"]).count())


def test_members_are_merged_and_facts_follow(spark, scratch):
    _store(spark, scratch)
    facts = {r.id: (r.cust_id, r.prod_id, r.loc_id) for r in repair.repair_warehouse(spark, scratch).collect()}
    assert facts == {1: ("a", 5, 4), 2: ("c", 3, 4), 3: (None, None, None), 4: ("b", None, None), 5: ("b", 6, 2)}
    tables = _stored(spark, scratch)
    assert tables["wh_customers"] == [("a",), ("b",), ("c",)]
    assert tables["wh_dates"] == [(DAY, True, "November", 4, 25), (LATE, False, "February", 1, 24)]
    assert tables["wh_products"] == [(3, "pie", "toys"), (5, "pie", "food"), (6, None, "food")]
    assert tables["wh_locations"] == [(2, "shop"), (4, "online")]
    assert sorted(map(tuple, repair.lost_keys(spark, scratch).collect())) == [(4, "location", 7), (4, "product", 9)]
    assert _problems(spark, scratch) == (0, 0, 0)
    repair.repair_warehouse(spark, scratch)
    assert _stored(spark, scratch) == tables


@pytest.mark.parametrize("writes", [2, 7])
def test_a_rerun_after_a_stop_gives_the_tables_of_one_run(spark, scratch, monkeypatch, writes):
    _store(spark, f"{scratch}/clean")
    _store(spark, f"{scratch}/stopped")
    repair.repair_warehouse(spark, f"{scratch}/clean")
    done = []

    def stops(df, namespace, name):
        if len(done) == writes:
            raise OSError("stopped")
        done.append(name)
        overwrite_table(df, namespace, name)

    with monkeypatch.context() as patch:
        patch.setattr(repair, "overwrite_table", stops)
        with pytest.raises(OSError):
            repair.repair_warehouse(spark, f"{scratch}/stopped")
    repair.repair_warehouse(spark, f"{scratch}/stopped")
    assert _stored(spark, f"{scratch}/stopped") == _stored(spark, f"{scratch}/clean")


def test_odd_tables_keep_every_fact(spark, scratch):
    wh = read_star_schema(spark, tables_dir("odd"))
    star, _ = repair.repaired_star(wh, scratch)
    assert star.facts.count() == wh.facts.count()
    dims = {name: df for name, df in star.tables().items() if name != FACT_SALES}
    assert warehouse.all_primary_key_violations(dims).isEmpty()
    assert warehouse.foreign_key_violations(star.facts, star.tables()).isEmpty()
