"""Star-schema tables stored as Parquet folders.

A warehouse is a folder (the namespace); table ``t`` lives in
``<namespace>/t.parquet``.  Tables are read with their declared schema, so
an emptied table still reads with all its columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import path_exists
from tillroll.schema import (DIM_CUSTOMERS, DIM_DATES, DIM_LOCATIONS, DIM_PRODUCTS,
                             FACT_SALES, WAREHOUSE_SCHEMAS)


def table_path(namespace: str, name: str) -> str:
    return f"{namespace.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    """Whether the table has been written."""
    return path_exists(spark, table_path(namespace, name))


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (S8, table scan)."""
    schema = WAREHOUSE_SCHEMAS[name]
    if not table_exists(spark, namespace, name):
        return spark.createDataFrame([], schema)
    # Facts lie in a folder per load below the table's own.
    return spark.read.schema(schema).option("recursiveFileLookup", name == FACT_SALES) \
        .parquet(table_path(namespace, name))


@dataclass
class StarSchema:
    """The five tables of the star schema as DataFrames."""

    facts: DataFrame
    customers: DataFrame
    dates: DataFrame
    products: DataFrame
    locations: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            DIM_CUSTOMERS: self.customers,
            DIM_DATES: self.dates,
            DIM_PRODUCTS: self.products,
            DIM_LOCATIONS: self.locations,
            FACT_SALES: self.facts,
        }


def read_star_schema(spark: SparkSession, namespace: str) -> StarSchema:
    """Read the five stored tables of a warehouse namespace."""
    return StarSchema(
        facts=read_table(spark, namespace, FACT_SALES),
        customers=read_table(spark, namespace, DIM_CUSTOMERS),
        dates=read_table(spark, namespace, DIM_DATES),
        products=read_table(spark, namespace, DIM_PRODUCTS),
        locations=read_table(spark, namespace, DIM_LOCATIONS),
    )


def append_table(df: DataFrame, namespace: str, name: str) -> None:
    """Append rows to a stored table, cast to the table's schema."""
    schema = WAREHOUSE_SCHEMAS[name]
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .write.mode("append").parquet(table_path(namespace, name))


def load_folder(load_key: str) -> str:
    """The folder, below the fact table's, that holds the facts of one load."""
    return f"load-{load_key}"


def write_load(facts: DataFrame, namespace: str, load_key: str) -> None:
    """Write the facts of one load, in place of what an earlier run of it left."""
    schema = WAREHOUSE_SCHEMAS[FACT_SALES]
    facts.select(*[facts[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .write.mode("overwrite").parquet(f"{table_path(namespace, FACT_SALES)}/{load_folder(load_key)}")


def read_load(spark: SparkSession, namespace: str, load_key: str) -> DataFrame:
    """The facts of one finished load."""
    return spark.read.schema(WAREHOUSE_SCHEMAS[FACT_SALES]) \
        .parquet(f"{table_path(namespace, FACT_SALES)}/{load_folder(load_key)}")


def overwrite_table(df: DataFrame, namespace: str, name: str) -> None:
    """Replace a stored table's rows, keeping its schema."""
    schema = WAREHOUSE_SCHEMAS[name]
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .write.mode("overwrite").parquet(table_path(namespace, name))
