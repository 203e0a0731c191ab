"""Hot keys: a third of the rows on one key must not change results or
force a whole-group step."""

from __future__ import annotations

import contextlib
import datetime
import io
import itertools
import random
from collections import Counter

from tillroll.operators import baskets
from tillroll.operators.cleaning import dedup_first
from tillroll.plans.pipelines import impute_step
from tillroll.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS, WAREHOUSE_SCHEMAS
from tillroll.sources.warehouse import StarSchema


def test_dedup_with_a_third_of_rows_on_one_id_and_a_third_null(spark):
    rows = []
    for n in range(1, 3001):
        tid = None if n % 3 == 0 else ("TXN_HOT" if n % 3 == 1 else f"TXN_{n:06d}")
        rows.append((n, tid) + tuple(f"v{n}" for _ in RAW_TEXT_COLUMNS[1:]))
    df = spark.createDataFrame(rows, RAW_SCHEMA).repartition(6)
    kept = dedup_first(df, ["transaction_id"], "line_no")
    got = sorted(r.line_no for r in kept.collect())
    assert got == sorted([1, 3] + [n for n in range(1, 3001) if n % 3 == 2])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        kept.explain()
    assert "Window" not in out.getvalue()


def test_pair_counts_of_one_huge_basket(spark):
    rng = random.Random(1)
    entries = [f"item_{rng.randint(0, 49):02d}" for _ in range(2000)]
    small = [["item_01", "item_02"], ["item_02", "item_02", "item_03"]]
    names = sorted(set(entries) | {i for b in small for i in b})
    prod = {n: k + 1 for k, n in enumerate(names)}
    facts, fid = [], 0
    for b, items in enumerate([entries] + small):
        for item in items:
            fid += 1
            facts.append((fid, "hot" if b == 0 else f"c{b}", datetime.date(2024, 5, 1), prod[item],
                          1, 1, None, None))
    star = StarSchema(
        facts=spark.createDataFrame(facts, WAREHOUSE_SCHEMAS["wh_fact_sales"]).repartition(8),
        customers=spark.createDataFrame([("hot",)], "id string"),
        dates=spark.createDataFrame([], WAREHOUSE_SCHEMAS["wh_dates"]),
        products=spark.createDataFrame([(v, k, "x") for k, v in prod.items()],
                                       WAREHOUSE_SCHEMAS["wh_products"]),
        locations=spark.createDataFrame([(1, "online")], WAREHOUSE_SCHEMAS["wh_locations"]),
    )
    want = Counter()
    for items in [entries] + small:
        want.update(itertools.combinations(sorted(items), 2))
    got = {(r.item_a, r.item_b): r.pair_count for r in baskets.pair_counts(star).collect()}
    assert got == dict(want)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedup_of_large_inputs_shuffles_no_whole_rows(spark):
    lines = [-65, -64, -1, 0, 63, 64, 127, 128, 1 << 40]
    rows = [(n, f"T{i % 6}") + ("x",) * len(RAW_TEXT_COLUMNS[1:]) for i, n in enumerate(lines)]
    rows.append((None, "without a line") + ("x",) * len(RAW_TEXT_COLUMNS[1:]))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # no input counts as small
    try:
        kept = dedup_first(spark.createDataFrame(rows, "line_no long, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)))
        assert sorted(r.line_no for r in kept.collect()) == lines[:6]
        assert "hashpartitioning" not in _plan(kept)
    finally:
        spark.conf.set(threshold, before)


def test_imputing_items_reads_deduplicated_rows_once_written(spark):
    rows = [(n, f"T{n}", "c", "food", item, "2", "1", "2", "cash", "online", "2024-05-01", "True")
            for n, item in enumerate(["bread", None, "milk"])]
    filled = impute_step(spark.createDataFrame(rows, RAW_SCHEMA))
    assert sorted((r.line_no, r.item) for r in filled.collect()) == [(0, "bread"), (1, "bread"), (2, "milk")]
    # The donors, the rows to fill and the others come from files.
    assert "transaction_id" in _plan(filled) and "ExistingRDD" not in _plan(filled)
