"""Profiles of a flat table: shape, types, non-null and distinct counts, values.

Every profile is a DataFrame.  Per-column measures come from one
aggregate over the table, or from its long form (one row per cell) grouped
by column and value, which spreads work by value instead of giving one
task a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import any_null
from tillroll.schema import LINE_NO, RAW_TEXT_COLUMNS


def rows_with_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with at least one null among ``cols``."""
    return df.filter(any_null(cols or RAW_TEXT_COLUMNS))


def head_rows(df: DataFrame, n: int = 5, order: str = LINE_NO) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position."""
    top = df.orderBy(order).limit(n)
    # At most n rows reach this window.
    return top.withColumn("position", F.row_number().over(Window.orderBy(order)).cast("int"))


def profile_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: 0-based position, name, type, row count and non-null count."""
    cols = cols or RAW_TEXT_COLUMNS
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types[c]).alias("data_type"), F.col(f"_nn{i}").alias("n_non_null"))
        for i, c in enumerate(cols)])
    return counts.select(F.col("_rows"), F.inline(entries)).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("_rows").cast("long").alias("n_rows"), F.col("n_non_null").cast("long"))


def long_form(df: DataFrame, cols: list[str] | None = None, order: str = LINE_NO) -> DataFrame:
    """One row per cell: (order, column_name, value as text)."""
    cols = cols or RAW_TEXT_COLUMNS
    ids = [order] if order in df.columns else []
    text = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return text.unpivot(ids, cols, "column_name", "value")


def profile_cardinality(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: the exact number of distinct non-null values.

    One aggregate with a distinct count per column; Spark expands each row
    once per column and deduplicates (column, value) pairs with map-side
    combining before counting.
    """
    cols = cols or RAW_TEXT_COLUMNS
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"_d{i}").cast("long").alias("n_distinct"))
                        for i, c in enumerate(cols)])
    return counts.select(F.inline(entries))


def approx_profile_cardinality(df: DataFrame, cols: list[str] | None = None,
                               rsd: float = 0.01) -> DataFrame:
    """Per column: a HyperLogLog++ estimate of the distinct non-null values.

    With relative standard deviation ``rsd`` = 1%, an estimate stays within
    5% of the exact count with overwhelming probability; the whole profile
    is one pass with fixed-size sketches.
    """
    cols = cols or RAW_TEXT_COLUMNS
    est = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}")
                   for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"_d{i}").cast("long").alias("n_distinct"))
                        for i, c in enumerate(cols)])
    return est.select(F.inline(entries))


def profile_values(df: DataFrame, cols: list[str] | None = None, order: str = LINE_NO) -> DataFrame:
    """Per column, every distinct value (null included) with its first position."""
    cells = long_form(df, cols, order)
    return cells.groupBy("column_name", "value").agg(F.min(order).alias("first_seen"))


def profile_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The column profile of the rows that have a null."""
    return profile_columns(rows_with_nulls(df, cols), cols)


def profile_sections(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Column profile with distinct counts, for all rows and for rows with nulls."""
    cols = cols or RAW_TEXT_COLUMNS
    parts = []
    for section, rows in (("all", df), ("with_nulls", rows_with_nulls(df, cols))):
        prof = profile_columns(rows, cols).join(profile_cardinality(rows, cols), "column_name")
        parts.append(prof.select(F.lit(section).alias("section"), "position", "column_name",
                                 "data_type", "n_rows", "n_non_null", "n_distinct"))
    return parts[0].unionByName(parts[1])


def profile_table(df: DataFrame, cols: list[str] | None = None, order: str = LINE_NO,
                  n_head: int = 5) -> dict[str, DataFrame]:
    """Every profile of one table, by section name, as lazy DataFrames."""
    cols = cols or RAW_TEXT_COLUMNS
    return {
        "head_rows": head_rows(df, n_head, order),
        "columns": profile_columns(df, cols),
        "cardinality": profile_cardinality(df, cols),
        "values": profile_values(df, cols, order),
        "null_rows": profile_null_rows(df, cols),
    }
