"""Line numbers of a CSV export survive Spark splitting the file."""

from __future__ import annotations

import csv
import os
import random

from tillroll.schema import RAW_TEXT_COLUMNS
from tillroll.sources.raw import CSV_HEADERS, read_csv_exports, read_raw_sales_csv


def test_line_numbers_follow_the_file_across_splits(spark, tmp_path):
    rng = random.Random(5)
    path = os.path.join(tmp_path, "export.csv")
    lines = []
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(list(CSV_HEADERS))
        for i in range(20_000):
            # Made-up rows; every fourth cell of some rows is a missing token.
            row = [f"TXN_{i:09d}", f"CUST_{rng.randint(0, 99):05d}", "Bakery", f"BAK-{i % 60:03d}",
                   str(rng.randint(1, 30)), str(rng.randint(1, 9)), "NA" if i % 4 == 0 else "12",
                   "Cash", "Online", "2023-01-05", "" if i % 7 == 0 else "True"]
            writer.writerow(row)
            lines.append(row)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 4
        got = {r.line_no: r for r in read_raw_sales_csv(spark, path, multi_line=False).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(got) == list(range(1, len(lines) + 1))
    for n, row in enumerate(lines, 1):
        expected = [None if v in ("NA", "") else v for v in row]
        assert [got[n][c] for c in RAW_TEXT_COLUMNS] == expected


def test_quoted_line_breaks_stay_inside_values(spark, tmp_path):
    path = os.path.join(tmp_path, "export.csv")
    rows = [["T1", "C1", "Bakery", "A", "1", "1", "1", "Cash", "ONLINE \n", "2023-01-05", "True"],
            ["T2", "C1", "Bakery", "B", "2", "1", "2", "Cash", "\tIN-STORE", "2023-01-05", ""],
            ["T3", "C2", "Dairy", "C", "3", "1", "3", "Card", "Online", "2023-01-06", "False"]]
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(list(CSV_HEADERS))
        writer.writerows(rows)
    got = read_raw_sales_csv(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3]
    assert [r.location for r in got] == ["ONLINE \n", "\tIN-STORE", "Online"]
    assert got[1].discount_applied is None


def test_quotes_commas_and_reordered_headers(spark, tmp_path):
    path = os.path.join(tmp_path, "export.csv")
    headers = list(CSV_HEADERS)
    headers[0], headers[1] = headers[1], headers[0]
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(headers)
        writer.writerow(["C1", "T1", "Bakery", 'Bread "Old", sliced', "1", "1", "1", "Cash", "Online", "2023-01-05", "True"])
    row = read_raw_sales_csv(spark, path).first()
    assert (row.transaction_id, row.customer_id, row.item, row.quantity) == ("T1", "C1", 'Bread "Old", sliced', "1")


def test_exports_are_parsed_once(spark, tmp_path):
    for name, headers in (("a", list(CSV_HEADERS)), ("b", list(CSV_HEADERS)[::-1])):
        with open(os.path.join(tmp_path, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([headers, [f"{name} {h}" for h in headers], ["NA"] * len(headers)])
    rows = read_csv_exports(spark, str(tmp_path))
    assert "csv" not in rows._jdf.queryExecution().optimizedPlan().toString().lower()
    got = sorted((r.file[-5], r.row_no, r.transaction_id, r.discount_applied) for r in rows.collect())
    assert got[0] == ("a", 1, "a Transaction ID", "a Discount Applied") and got[1] == ("a", 2, None, None)
    assert got[2] == ("b", 1, "b Transaction ID", "b Discount Applied") and len(got) == 4
