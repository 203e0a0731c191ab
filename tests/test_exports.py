"""Headed CSV exports of differing column order, and rows ordered over several files."""

from __future__ import annotations

import os

import pytest
from tillroll.sources.raw import CSV_HEADERS, ordered_across_files, read_csv_exports


def _write(folder, name, headers, rows):
    def cell(value):
        value = value or ""
        return '"' + value.replace('"', '""') + '"' if set(value) & set(',"\n\r') else value

    lines = [",".join(headers)] + [",".join(cell(row.get(h)) for h in headers) for row in rows]
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")


def _row(number, **changes):
    row = dict(zip(CSV_HEADERS, [f"T{number}", f"C{number % 3}", "Food", f"pie {number % 4}", "2", "3", "6", "Cash", "Online",
                                 "2024-03-05", "True"]))
    return row | {h: changes[c] for h, c in CSV_HEADERS.items() if c in changes}


def test_columns_are_found_by_each_files_header(spark, scratch):
    rows = [_row(i, item=item) for i, item in enumerate(['a, "b"', " two\nlines\r\n", "NA", None, "é\t"])]
    _write(scratch, "one.csv", list(CSV_HEADERS), rows)
    _write(scratch, "two.csv", ["Extra", *reversed(CSV_HEADERS)], [row | {"Extra": "x"} for row in [*rows, rows[0]]])
    _write(scratch, "none.csv", list(CSV_HEADERS), [])
    found = {}
    for r in read_csv_exports(spark, scratch).orderBy("file", "row_no").collect():
        found.setdefault(os.path.basename(r.file), []).append((r.row_no, r.item, r.transaction_id, r.discount_applied))
    expected = [(i + 1, item, f"T{i}", "True") for i, item in enumerate(['a, "b"', " two\nlines\r\n", None, None, "é\t"])]
    assert found == {"one.csv": expected, "two.csv": [*expected, (6, *expected[0][1:])]}


def test_a_file_without_a_header_fails(spark, scratch):
    _write(scratch, "one.csv", list(CSV_HEADERS), [_row(1)])
    _write(scratch, "two.csv", list(CSV_HEADERS)[1:], [_row(2)])
    with pytest.raises(ValueError, match="Transaction ID"):
        read_csv_exports(spark, scratch)


def test_files_that_count_their_own_lines_follow_each_other(spark):
    rows = [(2, 1, "c"), (1, 2, "b"), (1, 1, "a"), (2, 7, "d")]
    placed = ordered_across_files(spark.createDataFrame(rows, "file int, line int, value string"), ["file"], "line")
    assert [r.value for r in placed.orderBy("line_no").collect()] == list("abcd")
    assert placed.select("line_no").distinct().count() == 4
