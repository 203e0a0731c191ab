"""Writing tables to and reading query results from a relational database.

Writes go out in parallel batches, one connection per task; reads of a
whole table can be split into ranges of a numeric key so that every task
reads its own slice.  The database driver must be on the cluster's class
path; the URL, user and password come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table`` over ``url`` in batches of ``batch_size`` rows per task."""
    options = dict(properties or {})
    options["batchsize"] = str(batch_size)
    df.write.mode(mode).jdbc(url, table, properties=options)


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a SQL query."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of the numeric ``key``."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def roundtrip_facts(spark: SparkSession, facts: DataFrame, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Write fact rows to a database table and read them back with a query.

    Money columns are read back as decimal(28,10) and ids, dates and
    quantities with their fact-table types, so the result compares equal
    to the rows written.
    """
    write_jdbc(facts, url, table, properties, mode="overwrite")
    query = (f"SELECT id, cust_id, trans_date, prod_id, loc_id, quantity, price_per_unit, "
             f"total_spent FROM {table}")
    back = read_jdbc_query(spark, url, query, properties)
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in facts.schema.fields])
