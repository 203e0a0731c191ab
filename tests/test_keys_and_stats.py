"""Distributed numbering, ranking and exact quantiles against brute force."""

from __future__ import annotations

import contextlib
import io
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators.keys import number_lines, positions_in_order, running_total, sequence_numbers
from tillroll.operators.stats import describe_columns, exact_quantiles


def test_sequence_numbers_are_dense_ranks(spark):
    rng = random.Random(7)
    orders = rng.sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(o,) for o in orders], "o long").repartition(7)
    got = {r.o: r.id for r in sequence_numbers(df, "o", "id", start=11, n_buckets=13).collect()}
    assert got == {o: i + 11 for i, o in enumerate(sorted(orders))}


def test_sequence_numbers_of_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "o long")
    assert sequence_numbers(empty, "o").count() == 0
    one = spark.createDataFrame([(5,)], "o long")
    assert [r.id for r in sequence_numbers(one, "o").collect()] == [1]


def test_running_total_with_weights(spark):
    rows = [(i, i % 4) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "o long, w long")
    got = {r.o: r.t for r in running_total(df, "o", F.col("w"), "t", n_buckets=5).collect()}
    acc, want = 0, {}
    for o, w in rows:
        acc += w
        want[o] = acc
    assert got == want


def test_positions_follow_a_mixed_order(spark, scratch):
    rng = random.Random(3)
    rows = [(rng.randint(1, 5), f"k{rng.randint(0, 999):03d}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "c long, k string, u long").repartition(5)
    order = [F.col("c").desc(), F.col("k"), F.col("u")]
    got = {r.u: r.position for r in positions_in_order(df, order, scratch=f"{scratch}/p").collect()}
    want = {u: i + 1 for i, (c, k, u) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1], r[2])))}
    assert got == want


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(11)
    # Many ties and a few distinct values.
    values = [rng.choice([1.0, 2.0, 2.0, 3.5, 10.0]) for _ in range(997)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.25, 0.5, 0.75]
    row = exact_quantiles(df, "v", probs, 997).first()
    want = np.percentile([v for v in values if v is not None], [25, 50, 75])
    assert [row.q0, row.q1, row.q2] == list(want)


def test_describe_handles_empty_and_single_values(spark):
    df = spark.createDataFrame([(None, 4.0)], "a double, b double")
    rows = {r.column_name: r for r in describe_columns(df, ["a", "b"]).collect()}
    assert rows["a"].n == 0 and rows["a"].mean is None and rows["a"].p50 is None
    assert rows["b"].n == 1 and rows["b"].std is None and rows["b"].p25 == 4.0


def test_positions_survive_several_files_per_sorted_partition(spark, scratch):
    rows = [(i % 7, f"k{(i * 7919) % 1000:04d}", i) for i in range(1500)]
    df = spark.createDataFrame(rows, "c long, k string, u long").repartition(3)
    order = [F.col("c"), F.col("k").desc(), F.col("u")]
    previous = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "97")
    try:
        got = {r.u: r.position for r in positions_in_order(df, order, scratch=f"{scratch}/p").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", previous)
    ranked = sorted(rows, key=lambda r: (r[0], [-ord(ch) for ch in r[1]], r[2]))
    assert got == {u: i + 1 for i, (_c, _k, u) in enumerate(ranked)}


def test_lines_are_numbered_in_order_without_moving_rows(spark):
    rng = random.Random(5)
    lines = [-130, -64, -63, -1, 0, 63, 64, 1 << 40] + rng.sample(range(200, 9000), 3000)
    df = spark.createDataFrame([(n, "x") for n in lines], "line long, text string").repartition(5)
    numbered = number_lines(df, "line", start=11)
    assert {r.line: r.id for r in numbered.collect()} == {n: i + 11 for i, n in enumerate(sorted(lines))}
    assert number_lines(df.limit(0), "line").count() == 0
    rows = number_lines(df.coalesce(1).where("line > 5000"), "line")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rows.explain()
    assert "hashpartitioning" not in out.getvalue() and "Sort" not in out.getvalue()
