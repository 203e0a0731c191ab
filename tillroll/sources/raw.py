"""Reading the raw sales export.

The export is read with a declared all-text schema: no type is inferred, so
every cell arrives exactly as written and the cleaning steps decide how to
parse it.  Cells equal to a missing-value token become null.  ``line_no``
keeps the position of each line in the file, which later steps use as
"first in the file".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_token
from tillroll.operators.keys import stage
from tillroll.schema import LINE_NO, NA_TOKENS, RAW_SCHEMA, RAW_TEXT_COLUMNS
from tillroll.session import scratch_path

# Header of each column in a CSV export, in file order.
CSV_HEADERS = {
    "Transaction ID": "transaction_id",
    "Customer ID": "customer_id",
    "Category": "category",
    "Item": "item",
    "Price Per Unit": "price_per_unit",
    "Quantity": "quantity",
    "Total Spent": "total_spent",
    "Payment Method": "payment_method",
    "Location": "location",
    "Transaction Date": "transaction_date",
    "Discount Applied": "discount_applied",
}


def map_missing_tokens(df: DataFrame, na_tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Turn missing-value tokens in the eleven text columns into nulls."""
    return df.select(
        LINE_NO,
        *[null_if_token(F.col(c), na_tokens).alias(c) for c in RAW_TEXT_COLUMNS],
    )


def read_raw_sales(spark: SparkSession, path: str, na_tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Read a Parquet copy of the export: ``line_no`` plus eleven text columns."""
    return map_missing_tokens(spark.read.schema(RAW_SCHEMA).parquet(path), na_tokens)


def read_raw_sales_csv(spark: SparkSession, path: str, na_tokens: list[str] = NA_TOKENS,
                       headers: dict[str, str] = CSV_HEADERS, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export as text and number its records in file order.

    A record's number is the number of records before it in the input,
    counted without collecting anything: each file split gets its row count,
    the splits are ordered by (file, byte offset), and a running sum over
    that small per-split table gives every split its first number.

    Columns are found by their header, in any order; files read together must
    have the same order, or reading fails.  A quote inside a value is doubled.

    Values may hold quoted line breaks (padded text does), so records are
    parsed across lines by default; each file is then read whole by one
    task.  ``multi_line=False`` lets Spark split large files, for exports
    known to have no line breaks inside values.
    """
    scan = (spark.read.option("header", "true")
            .option("enforceSchema", "false")
            .option("escape", '"')
            .option("multiLine", "true" if multi_line else "false")
            .option("mode", "PERMISSIVE")
            .csv(path))
    rows = scan.select(
        *[F.col(f"`{h}`").alias(c) for h, c in headers.items()],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = rows.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq"))
    # One row per file split: bounded by the input's file layout, not its rows.
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_block", "_first_seq",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    numbered = rows.join(F.broadcast(splits), ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).cast("long").alias(LINE_NO),
        *RAW_TEXT_COLUMNS,
    )
    return map_missing_tokens(numbered, na_tokens)


# Columns that a CSV export may have in all; the eleven known ones may be any of them.
WIDEST_EXPORT = 64


def read_csv_exports(spark: SparkSession, path: str, na_tokens: list[str] = NA_TOKENS,
                     headers: dict[str, str] = CSV_HEADERS) -> DataFrame:
    """Read headed CSV exports whose columns may stand in another order in every file.

    Returns ``file`` (its path), ``row_no`` (the record's place in the file, from 1) and
    the eleven text columns exactly as written, missing-value tokens as null.  Values
    may be quoted and hold line breaks; a quote inside is doubled.  Columns are found
    by each file's own header and others are ignored.  A file without one of the
    eleven headers fails the read; an empty file has no records.

    A file is parsed by one task, since only its beginning tells which line breaks end
    a record; many files are read side by side.  The parsed records are written once to
    the shared scratch folder, since headers, order and values are each read from them.
    """
    cells = [f"c{i}" for i in range(WIDEST_EXPORT)]
    records = (spark.read.schema(", ".join(f"{c} string" for c in cells)).option("header", "false")
               .option("escape", '"').option("multiLine", "true").option("recursiveFileLookup", "true").csv(path)
               .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"),
                       F.monotonically_increasing_id().alias("seq")))
    records = stage(records, scratch_path(spark, "csv-records"))
    # A row per file.
    places = records.groupBy("file").agg(F.min("seq").alias("header_seq"))
    headed = records.join(F.broadcast(places.select(F.col("header_seq").alias("seq"))), "seq")
    firsts = stage(headed.select("file", F.col("cells").alias("header"), F.col("seq").alias("header_seq")),
                   scratch_path(spark, "csv-headers"))
    lacking = firsts.withColumn("missing", F.array_except(F.array(*map(F.lit, headers)), "header")) \
        .where(F.size("missing") > 0).select("file", "missing").first()
    if lacking:
        raise ValueError(f"{lacking['file']} lacks the headers {lacking['missing']}")
    # Headers are looked for once a file, not once a record.
    found = firsts.select(F.col("file"), "header_seq", *[
        F.array_position("header", F.lit(header)).cast("int").alias(f"{column}_place") for header, column in headers.items()])
    cells_named = records.join(F.broadcast(found), "file").where("seq > header_seq").select(
        "file", (F.col("seq") - F.col("header_seq")).alias("row_no"),
        *[F.element_at("cells", F.col(f"{column}_place")).alias(column) for column in headers.values()])
    return cells_named.select("file", "row_no", *[null_if_token(F.col(c), na_tokens).alias(c) for c in headers.values()])


# Lines that one file may have when rows are ordered by file and then by line.
LINES_PER_FILE = 1 << 36


def ordered_across_files(rows: DataFrame, file_order: list, line: str) -> DataFrame:
    """Add ``line_no``, one position over several files that each count their own lines.

    Rows are ordered by ``file_order`` and within a file by ``line``.  Only one row per
    file is put in order.
    """
    key = F.struct(*file_order)
    files = rows.select(key.alias("_file")).distinct() \
        .select("_file", F.row_number().over(Window.orderBy("_file")).alias("_place"))
    placed = rows.withColumn("_file", key).join(F.broadcast(files), "_file")
    return placed.withColumn(LINE_NO, (F.col("_place") - 1) * F.lit(LINES_PER_FILE) + F.col(line)).drop("_file", "_place")
