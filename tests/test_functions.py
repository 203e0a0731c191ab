"""Scalar expressions and small generic operators."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tillroll.functions import calendar, text
from tillroll.operators.baskets import most_frequent_item


def test_text_parsing(spark):
    rows = [("\\xa0 12.5\\t", "2023-02-30", " Yes ", "\\tONLINE\\xa0"),
            ("1e3", "2023-02-28", "n", "In-Store"),
            ("$12.5", "31/12/2023", "maybe", "   "),
            ("1d", " 2024-01-05 ", None, None)]
    rows = [tuple(v.encode().decode("unicode_escape") if v else v for v in r) for r in rows]
    df = spark.createDataFrame(rows, "n string, d string, f string, t string")
    got = df.select(text.parse_decimal_number(F.col("n")).alias("n"),
                    text.parse_iso_date(F.col("d")).alias("d"),
                    text.parse_flag(F.col("f")).alias("f"),
                    text.normalize_text(F.col("t")).alias("t")).collect()
    assert [tuple(r) for r in got] == [
        (12.5, None, True, "online"),
        (1000.0, datetime.date(2023, 2, 28), False, "in-store"),
        (None, None, None, ""),
        (None, datetime.date(2024, 1, 5), None, None),
    ]


def test_fiscal_calendar(spark):
    days = [datetime.date(2021, 10, 31), datetime.date(2021, 11, 1), datetime.date(1999, 11, 30),
            datetime.date(2022, 11, 5)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = calendar.with_calendar(df, "d").collect()
    assert [(r.month_name, r.fy, r.qtr, r.is_weekend) for r in got] == [
        ("October", 21, 4, True), ("November", 22, 4, False), ("November", 0, 4, False),
        ("November", 23, 4, True)]


def test_most_frequent_item_ties_and_empty(spark):
    df = spark.createDataFrame([("g1", ["b", "a", "a", "b"]), ("g1", ["c"]), ("g2", []),
                                ("g3", [None, None, "x"])], "k string, xs array<string>")
    got = {r.k: r.item for r in most_frequent_item(df, ["k"], "xs").collect()}
    assert got == {"g1": "b", "g2": None, "g3": None}


def test_profile_table_sections(spark):
    from tillroll.operators.profiling import profile_table
    from tillroll.schema import RAW_SCHEMA

    rows = [(i, f"T{i}") + (None,) * 10 for i in range(1, 8)]
    sections = profile_table(spark.createDataFrame(rows, RAW_SCHEMA))
    assert set(sections) == {"head_rows", "columns", "cardinality", "values", "null_rows"}
    assert sections["head_rows"].count() == 5
    assert sections["null_rows"].filter("column_name = 'transaction_id'").first().n_rows == 7


def test_date_keys_and_ordered_outputs(spark):
    from tillroll.operators.baskets import ordered_baskets
    from tillroll.operators.reports import ordered_report

    df = spark.createDataFrame(
        [("c2", datetime.datetime(2024, 3, 1, 17, 5), None), ("c1", None, "online"),
         ("c1", datetime.datetime(2024, 1, 9, 8, 0), "in-store"), (None, None, None)],
        "cust_id string, ts timestamp, loc_name string")
    keyed = df.select("cust_id", calendar.date_key(F.col("ts")).alias("trans_date"),
                      calendar.date_key_text(F.col("ts")).alias("text"), "loc_name")
    rows = ordered_baskets(keyed, ["cust_id", "trans_date", "loc_name"]).collect()
    assert [(r.cust_id, r.trans_date, r.text) for r in rows] == [
        ("c1", datetime.date(2024, 1, 9), "09-01-2024"), ("c1", None, None),
        ("c2", datetime.date(2024, 3, 1), "01-03-2024"), (None, None, None)]
    report = spark.createDataFrame([(2, "b"), (1, "z"), (1, "a")], "qtr int, k string")
    assert [tuple(r) for r in ordered_report(report, ["qtr", "k"]).collect()] == [
        (1, "a"), (1, "z"), (2, "b")]
