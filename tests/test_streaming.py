"""Streams over files that arrive in order give the batch results, across restarts."""

from __future__ import annotations

from conftest import tables_dir
from tillroll.operators import reports
from tillroll.plans import jobs
from tillroll.schema import FACT_SALES, RAW_SCHEMA
from tillroll.sources.warehouse import read_star_schema
from tillroll.streaming import dedup, revenue


def _write_parts(df, order, folder, cuts):
    edges = [None] + cuts + [None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.filter(df[order] > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(df[order] <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part_{i}")


def test_stream_dedup_matches_batch_across_a_restart(spark, scratch):
    source = tables_dir("sf0.001")
    raw = spark.read.parquet(f"{source}/shop_transactions.parquet")
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_parts(raw.filter("line_no <= 2000"), "line_no", src, [1000])
    dedup.start_transaction_dedup(spark, f"{src}/*", sink, ckpt).awaitTermination()
    raw.filter("line_no > 2000").coalesce(1).write.parquet(f"{src}/part_9")
    dedup.start_transaction_dedup(spark, f"{src}/*", sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in dedup.emitted_rows(spark, sink).collect())
    want = sorted(tuple(r) for r in jobs.dedup_first_transaction(spark, source).collect())
    assert got == want


def test_old_ids_stay_out_of_later_batches(spark, scratch):
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    parts = [[(1, "a"), (2, None), (3, "a")], [(4, "a"), (5, None)], [(6, "b"), (7, "a"), (8, "b"), (9, "NA")]]
    for i, part in enumerate(parts):
        rows = [(line, key, *[None] * 10) for line, key in part]
        spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{src}/part_{i}")
        dedup.start_transaction_dedup(spark, f"{src}/*", sink, ckpt).awaitTermination()
    found = dedup.emitted_rows(spark, sink).select("line_no", "transaction_id").collect()
    assert sorted(map(tuple, found)) == [(1, "a"), (2, None), (6, "b")]


def test_stream_revenue_matches_batch(spark, scratch):
    source = tables_dir("sf0.001")
    facts = spark.read.parquet(f"{source}/{FACT_SALES}.parquet")
    star = read_star_schema(spark, source)
    src, result, ckpt = f"{scratch}/in", f"{scratch}/res", f"{scratch}/ckpt"
    _write_parts(facts, "id", src, [1000, 2000])
    revenue.start_revenue_by_fy_month(spark, f"{src}/*", star.dates, result, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in revenue.current_revenue(spark, result).collect())
    want = sorted(tuple(r) for r in reports.sales_by_fy_month(star).collect())
    assert got == want
