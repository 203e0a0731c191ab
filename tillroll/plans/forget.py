"""Forgetting customers: their sales stay, under ids that nobody can trace.

Every requested customer gets one random id, which takes the place of the old one, in
any spelling, in all stored tables.  As in a repair, the new tables are first written
beside the stored ones, so that a stop halfway leaves no customer under two ids.

Afterwards nothing in the warehouse's folder leads from a new id to the old one.  Copies
of earlier states are emptied too, since a fact's own id would lead from there to here.
Intermediate rows below ``spark.checkpoint.dir`` and reports saved elsewhere are not
touched.
"""

from __future__ import annotations

import secrets
import string
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_text
from tillroll.operators.keys import stage
from tillroll.plans.changes import COMPLETE, FINISHED, note_state, open_change
from tillroll.plans.loading import (CORRECTIONS, LEDGER_SCHEMA, QUARANTINE, LoadError, files_key,
                                    read_ledger, record_load)
from tillroll.plans.repair import REPAIRS
from tillroll.schema import DIM_CUSTOMERS, FACT_SALES, MAX_CUSTOMER_ID
from tillroll.session import matching_paths, path_exists, run_together
from tillroll.sources.raw import read_raw_sales
from tillroll.sources.warehouse import read_table, table_path

FORGOTTEN = "_forgotten"

# The raw export, where the warehouse's folder holds it.
RAW_SALES = "shop_transactions"

CUSTOMER_COLUMNS = {FACT_SALES: "cust_id", DIM_CUSTOMERS: "id", RAW_SALES: "customer_id", QUARANTINE: "customer_id"}


def _path(namespace: str, name: str) -> str:
    return f"{namespace.rstrip('/')}/{QUARANTINE}" if name == QUARANTINE else table_path(namespace, name)


def _stored_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """The stored tables that hold customer ids, rejected rows with their ``load``."""
    tables = {name: read_table(spark, namespace, name) for name in (FACT_SALES, DIM_CUSTOMERS)}
    if path_exists(spark, _path(namespace, RAW_SALES)):
        tables[RAW_SALES] = spark.read.parquet(_path(namespace, RAW_SALES))
    if matching_paths(spark, f"{_path(namespace, QUARANTINE)}/load=*"):
        rejects = spark.read.option("basePath", _path(namespace, QUARANTINE))
        folders = f"{_path(namespace, QUARANTINE)}/load=*"
        columns = rejects.parquet(folders).drop("load").schema
        tables[QUARANTINE] = rejects.schema(columns.add("load", "string")).parquet(folders)
    return tables


def _write(df: DataFrame, namespace: str, name: str) -> None:
    writer = df.write.mode("overwrite")
    (writer.partitionBy("load") if name == QUARANTINE else writer).parquet(_path(namespace, name))


def random_ids(asked: DataFrame, taken: DataFrame, scratch: str, letters: str = string.ascii_lowercase,
               length: int = MAX_CUSTOMER_ID) -> DataFrame:
    """A random ``new_id`` for every distinct ``old_id``, none of them in ``taken`` (``id``).

    The operating system draws the letters, so no seed in a plan or a log tells them.  Ids
    that are taken or drawn twice are drawn again.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = ["".join(secrets.choice(letters) for _ in range(length)) for _ in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(drawn, pa.string())], ["old_id", "new_id"])

    found, left = [], asked
    while not left.isEmpty():
        drawn = stage(left.mapInArrow(draw, "old_id string, new_id string"), f"{scratch}/drawn-{len(found)}")
        used = reduce(DataFrame.unionByName, [taken] + [ids.select(F.col("new_id").alias("id")) for ids in found])
        free = drawn.groupBy("new_id").agg(F.min("old_id").alias("old_id")) \
            .join(used, F.col("new_id") == F.col("id"), "left_anti").select("old_id", "new_id")
        found.append(stage(free, f"{scratch}/free-{len(found)}"))
        left = left.join(found[-1], "old_id", "left_anti")
    return reduce(DataFrame.unionByName, found) if found else asked.withColumn("new_id", F.lit(None).cast("string"))


def _replaced(df: DataFrame, column: str, new_ids: DataFrame) -> DataFrame:
    known = df.join(new_ids, normalize_text(F.col(column)) == F.col("old_id"), "left")
    return known.withColumn(column, F.coalesce("new_id", column)).select(*df.columns)


def _prepare(spark: SparkSession, namespace: str, requests: DataFrame) -> str | None:
    """Write all tables with new ids beside the stored ones and return the change's
    name, or None if no stored id agrees with a request."""
    change = uuid.uuid4().hex[:12]
    folder = f"{namespace.rstrip('/')}/{FORGOTTEN}/{change}"
    tables = _stored_tables(spark, namespace)
    wanted = requests.select(normalize_text(F.col("id")).alias("id")).where("id is not null").distinct()
    stored = reduce(DataFrame.unionByName, [
        df.select(normalize_text(F.col(CUSTOMER_COLUMNS[name])).alias("id")).distinct() for name, df in tables.items()])
    stored = stage(stored.where("id is not null").distinct(), f"{folder}/steps/stored")
    asked = stage(wanted.join(stored, "id", "left_semi").withColumnRenamed("id", "old_id"), f"{folder}/steps/asked")
    if asked.isEmpty():
        return None
    new_ids = random_ids(asked, stored.unionByName(wanted), f"{folder}/steps")
    changed = {name: _replaced(df, CUSTOMER_COLUMNS[name], new_ids) for name, df in tables.items()}
    # In the old order, neighbours would tell who was who.
    changed[DIM_CUSTOMERS] = changed[DIM_CUSTOMERS].repartitionByRange("id").sortWithinPartitions("id")
    given = new_ids.select(F.col("new_id").alias("id")).repartitionByRange("id").sortWithinPartitions("id")
    loads = spark.createDataFrame([], LEDGER_SCHEMA)
    if RAW_SALES in tables:
        load_key = files_key(spark, read_raw_sales(spark, _path(namespace, RAW_SALES)))
        loads = read_ledger(spark, namespace).where(F.col("load_key") == load_key)
    run_together({name: (lambda n=name: _write(changed[n], folder, n)) for name in changed}
                 | {"given": lambda: given.write.parquet(f"{folder}/given"),
                    "loads": lambda: loads.write.parquet(f"{folder}/loads")})
    note_state(spark, f"{namespace.rstrip('/')}/{FORGOTTEN}/log", change, COMPLETE)
    return change


def _put_in_place(spark: SparkSession, namespace: str, change: str) -> None:
    folder = f"{namespace.rstrip('/')}/{FORGOTTEN}/{change}"
    for name, df in _stored_tables(spark, folder).items():
        _write(df, namespace, name)
    # The rewritten export is still the one that was loaded.
    for load in spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/loads").collect():
        load_key = files_key(spark, read_raw_sales(spark, _path(namespace, RAW_SALES)))
        record_load(spark, namespace, load_key, load["first_id"], load["n_facts"])
    note_state(spark, f"{namespace.rstrip('/')}/{FORGOTTEN}/log", change, FINISHED)


def _empty_copies(spark: SparkSession, namespace: str) -> None:
    """Empty what finished changes left behind: their steps and copies of tables."""
    for changes in (FORGOTTEN, REPAIRS, CORRECTIONS):
        folder = f"{namespace.rstrip('/')}/{changes}/*"
        for pattern in [f"{folder}/steps", *(_path(folder, name) for name in CUSTOMER_COLUMNS)]:
            for path in matching_paths(spark, pattern):
                spark.createDataFrame([], "id string").write.mode("overwrite").parquet(path)


def forget_customers(spark: SparkSession, namespace: str, requests: DataFrame) -> DataFrame:
    """Give the requested customers (``id``) untraceable ids in all tables of ``namespace``:
    facts, customers, rejected rows and, if it lies there too, the raw export.

    Ids agree if they are equal once lower-cased and stripped.  Null requests, repeated
    ones and those for unknown customers do nothing; null ids stay null, and no table
    gains or loses a row.  After a stop, run it again: customers who have their new id
    keep it.  A repair or correction that was stopped has to be finished first.

    Returns the stored facts and whether each one's customer is ``forgotten``.
    """
    root = namespace.rstrip("/")
    for changes in (f"{REPAIRS}/log", f"{CORRECTIONS}/log"):
        if open_change(spark, f"{root}/{changes}"):
            raise LoadError(f"a change in {root}/{changes} was stopped; run it again first")
    stopped = open_change(spark, f"{root}/{FORGOTTEN}/log")
    if stopped:
        _put_in_place(spark, namespace, stopped)
    change = _prepare(spark, namespace, requests)
    if change:
        _put_in_place(spark, namespace, change)
    _empty_copies(spark, namespace)
    facts = read_table(spark, namespace, FACT_SALES)
    if not matching_paths(spark, f"{root}/{FORGOTTEN}/*/given"):
        return facts.withColumn("forgotten", F.lit(False))
    given = spark.read.schema("id string").parquet(f"{root}/{FORGOTTEN}/*/given") \
        .select(F.col("id").alias("given_id")).distinct()
    return facts.join(given, facts["cust_id"] == given["given_id"], "left") \
        .select(*facts.columns, F.col("given_id").isNotNull().alias("forgotten"))
