"""Forgetting customers: one untraceable id each, in all tables, whatever stops."""

from __future__ import annotations

import datetime
import glob
import re

import duckdb
import pytest
from tillroll.plans import forget, repair
from tillroll.schema import DIM_CUSTOMERS, FACT_SALES, RAW_SCHEMA, WAREHOUSE_SCHEMAS
from tillroll.sources.warehouse import overwrite_table, read_table, table_path

DAY = datetime.date(2024, 11, 2)
FACTS = ["C_7", "c_7 ", "c_7-x", "c_8", None, "c_9"]
CUSTOMERS = ["c_7", " C_7", "c_7-x", "c_8", None]
RAW = ["c_7", "\tC_7", "c_10 ", None, "c_7-x"]
REQUESTS = ["C_7", "c_7", "c_10", "c_11", None]


def _store(spark, folder):
    facts = [(i, c, DAY, 1, 1, 1, None, None) for i, c in enumerate(FACTS)]
    overwrite_table(spark.createDataFrame(facts, WAREHOUSE_SCHEMAS[FACT_SALES]), folder, FACT_SALES)
    overwrite_table(spark.createDataFrame([(c,) for c in CUSTOMERS], WAREHOUSE_SCHEMAS[DIM_CUSTOMERS]), folder, DIM_CUSTOMERS)
    raw = [(i, f"t{i}", c, *[None] * 9) for i, c in enumerate(RAW)]
    spark.createDataFrame(raw, RAW_SCHEMA).write.parquet(table_path(folder, forget.RAW_SALES))


def _forget(spark, folder):
    asked = spark.createDataFrame([(c,) for c in REQUESTS], "id string")
    return sorted(map(tuple, forget.forget_customers(spark, folder, asked).select("id", "cust_id", "forgotten").collect()))


def _check(spark, folder, facts):
    new = facts[0][1]
    assert re.fullmatch("[a-z]{10}", new)
    assert facts == [(0, new, True), (1, new, True), (2, "c_7-x", False), (3, "c_8", False), (4, None, False), (5, "c_9", False)]
    customers = [r.id for r in read_table(spark, folder, DIM_CUSTOMERS).collect()]
    assert sorted(customers, key=str) == sorted([new, new, "c_7-x", "c_8", None], key=str)
    raw = [r.customer_id for r in spark.read.parquet(table_path(folder, forget.RAW_SALES)).orderBy("line_no").collect()]
    assert raw[:2] == [new, new] and raw[3:] == [None, "c_7-x"] and re.fullmatch("[a-z]{10}", raw[2]) and raw[2] != new


def _texts(folder):
    """All text in all Parquet files of a folder, however deep."""
    found = set()
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        if not glob.glob(f"{path}/*"):
            for row in duckdb.read_parquet(path).fetchall():
                found |= {v.strip().lower() for v in row if isinstance(v, str)}
    return found


def test_every_spelling_gets_one_id_and_no_trace_stays(spark, scratch):
    _store(spark, scratch)
    repair.repair_warehouse(spark, scratch)
    found = _forget(spark, scratch)
    assert [row[2] for row in found] == [True, True, False, False, False, False]
    assert not _texts(scratch) & {"c_7", "c_10"}
    assert _forget(spark, scratch) == found


@pytest.mark.parametrize("writes", [1, 4])
def test_a_rerun_after_a_stop_gives_one_id_in_all_tables(spark, scratch, monkeypatch, writes):
    _store(spark, scratch)
    write, done = forget._write, []

    def stops(df, namespace, name):
        if len(done) >= writes:
            raise OSError("stopped")
        done.append(name)
        write(df, namespace, name)

    with monkeypatch.context() as patch:
        patch.setattr(forget, "_write", stops)
        with pytest.raises(OSError):
            _forget(spark, scratch)
    _check(spark, scratch, _forget(spark, scratch))
    assert not _texts(scratch) & {"c_7", "c_10"}


def test_ids_that_are_taken_or_drawn_twice_are_drawn_again(spark, scratch):
    asked = spark.createDataFrame([(f"c{i}",) for i in range(6)], "old_id string")
    taken = spark.createDataFrame([("aaa",), ("bab",)], "id string")
    found = forget.random_ids(asked, taken, scratch, letters="ab", length=3).collect()
    assert sorted(r.old_id for r in found) == [f"c{i}" for i in range(6)]
    assert {r.new_id for r in found} == {"aab", "aba", "abb", "baa", "bba", "bbb"}
