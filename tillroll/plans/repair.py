"""Bringing a stored star schema back to its declared keys.

Loads that ran twice, hand-made rows and deleted members leave a warehouse with
repeated members and facts that point nowhere.  A repair merges members that are
the same after cleaning, adds customers and dates that only the facts know, and
points every fact to what is left.

Spark has no transaction across tables, so a repair first writes all repaired
tables to a folder of its own and notes that they are complete.  Only then does it
replace the stored tables.  A rerun after a stop before the note starts afresh from
tables that nobody has touched; one after a stop later copies the same tables again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_text
from tillroll.operators import warehouse
from tillroll.operators.keys import stage
from tillroll.plans.changes import COMPLETE, FINISHED, note_state, open_change
from tillroll.plans.loading import check_star
from tillroll.schema import FACT_SALES, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from tillroll.session import path_exists, run_together
from tillroll.sources.warehouse import StarSchema, overwrite_table, read_star_schema, read_table

REPAIRS = "_repairs"
LOST_KEYS = "lost_keys"
LOST_KEYS_SCHEMA = "fact_id bigint, relation string, old_key int"


def _merged(dim: DataFrame, text_columns: list[str]) -> DataFrame:
    """The members of a dimension with cleaned text, ``id`` being the largest of each
    member's ids, and ``old_id`` for every id it had.

    An id that several rows share goes to the first of them in text order.
    """
    cleaned = dim.where("id is not null").select("id", F.struct(
        *[normalize_text(F.col(c)).alias(c) for c in text_columns]).alias("member"))
    rows = cleaned.groupBy("id").agg(F.min("member").alias("member"))
    largest = rows.groupBy("member").agg(F.max("id").alias("id"))
    return rows.withColumnRenamed("id", "old_id").join(largest, "member").select("old_id", "id", "member.*")


def _members(merged: DataFrame) -> DataFrame:
    return merged.where("old_id = id").drop("old_id")


def repaired_star(wh: StarSchema, scratch: str) -> tuple[StarSchema, DataFrame]:
    """The five tables as their keys demand, and the product and location keys that
    facts lost because no dimension row has them (``fact_id``, ``relation``, ``old_key``).

    Text is lower-cased and stripped.  Members that then agree are one, with the
    largest of their ids.  No fact is dropped; null keys stay null.  Every date gets
    its calendar attributes anew.
    """
    products = stage(_merged(wh.products, ["prod_name", "category"]), f"{scratch}/merged_products")
    locations = stage(_merged(wh.locations, ["name"]), f"{scratch}/merged_locations")
    facts = wh.facts.withColumn("cust_id", normalize_text(F.col("cust_id"))) \
        .withColumnsRenamed({"prod_id": "old_prod", "loc_id": "old_loc"}) \
        .join(products.select(F.col("old_id").alias("old_prod"), F.col("id").alias("prod_id")), "old_prod", "left") \
        .join(locations.select(F.col("old_id").alias("old_loc"), F.col("id").alias("loc_id")), "old_loc", "left")
    facts = stage(facts, f"{scratch}/repointed_facts")
    lost = [facts.where(f"{old} is not null and {new} is null").select(
        F.col("id").alias("fact_id"), F.lit(relation).alias("relation"), F.col(old).alias("old_key"))
        for relation, old, new in (("product", "old_prod", "prod_id"), ("location", "old_loc", "loc_id"))]
    # Distinct values of the facts first: a customer with a tenth of the rows is one row.
    customers = facts.select(F.col("cust_id").alias("id")).distinct().unionByName(
        wh.customers.select(normalize_text(F.col("id")).alias("id"))).where("id is not null").distinct()
    days = facts.select(F.col("trans_date").alias("transaction_date")).distinct().unionByName(
        wh.dates.select(F.col("trans_date").alias("transaction_date"))).where("transaction_date is not null")
    star = StarSchema(facts=facts.select(*WAREHOUSE_SCHEMAS[FACT_SALES].names), customers=customers,
                      dates=warehouse.dim_dates(days), products=_members(products), locations=_members(locations))
    return star, lost[0].unionByName(lost[1])


def _folder(namespace: str, repair: str) -> str:
    return f"{namespace.rstrip('/')}/{REPAIRS}/{repair}"


def repair_warehouse(spark: SparkSession, namespace: str) -> DataFrame:
    """Repair the star schema stored in ``namespace`` and return its facts.

    Nothing is replaced unless the repaired tables pass the key checks.  A rerun
    after a stop gives the tables of one clean run, and repairing repaired tables
    changes nothing.  ``lost_keys`` tells which facts lost a key.
    """
    log = _folder(namespace, "log")
    repair = open_change(spark, log)
    if repair is None:
        repair = uuid.uuid4().hex[:12]
        folder = _folder(namespace, repair)
        star, lost = repaired_star(read_star_schema(spark, namespace), f"{folder}/steps")
        tables = star.tables()
        run_together({name: (lambda n=name: overwrite_table(tables[n], folder, n)) for name in WAREHOUSE_TABLES}
                     | {LOST_KEYS: lambda: lost.write.parquet(f"{folder}/{LOST_KEYS}")})
        check_star(read_star_schema(spark, folder))
        note_state(spark, log, repair, COMPLETE)
    folder = _folder(namespace, repair)
    for name in WAREHOUSE_TABLES:
        overwrite_table(read_table(spark, folder, name), namespace, name)
    note_state(spark, log, repair, FINISHED)
    return read_table(spark, namespace, FACT_SALES)


def lost_keys(spark: SparkSession, namespace: str) -> DataFrame:
    """``fact_id``, ``relation`` and ``old_key`` of every key that repairs had to drop."""
    if not path_exists(spark, _folder(namespace, "log")):
        return spark.createDataFrame([], LOST_KEYS_SCHEMA)
    return spark.read.schema(LOST_KEYS_SCHEMA).parquet(_folder(namespace, f"*/{LOST_KEYS}"))
