"""The sales reports as one document: a row per report row, in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.keys import positions_in_order

# Per report: title, its columns for label_1 and label_2, for n and for total_sales, and the
# number that comes before the labels in its order.
SECTIONS = [
    ("Top Pairings", ("item_a", "item_b"), "pair_count", None, "-pair_count"),
    ("Item Count by Month", ("month_name", "most_purchased_item"), None, None, None),
    ("Products by Locations and Quarter", ("loc_name", "qtr"), "n_baskets", None, None),
    ("Sales by FY and Month", ("fy", "month_name"), None, "total_sales", None),
    ("Sales by Fiscal Year", ("fy", None), None, "total_sales", None),
    ("Sales by Customer and Month", ("month_name", "cust_id"), "n_baskets", None, None),
    ("Sales by Quarter", ("qtr", None), "n_days", None, None),
    ("Top Customers", ("cust_id", None), "num_trans", "total_sales", "position"),
]

COLUMNS = ["section", "title", "position", "label_1", "label_2", "n", "total_sales"]


def _section(number: int, report: DataFrame) -> DataFrame:
    title, labels, n, total_sales, rank = SECTIONS[number - 1]

    def column(name: str | None, kind: str) -> F.Column:
        return (F.expr(name) if name else F.lit(None)).cast(kind)

    def value(label: str | None) -> F.Column:
        """Numbers sort by value; text has none."""
        text = label is None or isinstance(report.schema[label].dataType, StringType)
        return column(None if text else label, "long")

    return report.select(
        F.lit(number).alias("section"), F.lit(title).alias("title"), column(rank, "long").alias("rank"),
        value(labels[0]).alias("value_1"), column(labels[0], "string").alias("label_1"),
        value(labels[1]).alias("value_2"), column(labels[1], "string").alias("label_2"),
        column(n, "long").alias("n"), column(total_sales, "double").alias("total_sales"))


def report_document(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of the eight reports, given by title, with their section and their
    position in it.

    Pairs go by falling count and customers by rank; all other reports are sorted by
    their labels.  Sections are sorted and numbered together by all tasks, since pairs
    and customers have no upper bound.
    """
    rows = None
    for number, (title, *_) in enumerate(SECTIONS, 1):
        section = _section(number, reports[title])
        rows = section if rows is None else rows.unionByName(section)
    order = ["section", "rank", "value_1", "label_1", "value_2", "label_2"]
    placed = positions_in_order(rows, [F.col(c).asc() for c in order], "place")
    # One row per section.
    starts = placed.groupBy("section").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(starts), "section") \
        .withColumn("position", F.col("place") - F.col("first") + 1).select(*COLUMNS)


def save_document(document: DataFrame, path: str) -> DataFrame:
    """Save a document with its sections in order, in place of the earlier one; returns
    the saved rows."""
    document.orderBy("section", "position").write.mode("overwrite").parquet(path)
    return document.sparkSession.read.schema(document.schema).parquet(path)
