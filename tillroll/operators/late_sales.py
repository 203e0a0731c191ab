"""What late sales lines change in months that had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import fiscal_year
from tillroll.operators.keys import stage
from tillroll.operators.reports import revenue
from tillroll.schema import LINE_NO, MONEY


def late_sales_by_month(accepted: DataFrame, scratch: str) -> DataFrame:
    """Revenue per calendar month when the month closed and now, with its late lines.

    Lines arrive by line number, and a month closes with the first line of any later
    month.  That line is the smallest of the later months' first lines, so no line is
    put in order: only the months are, one row each.
    """
    month = F.trunc("transaction_date", "month").alias("month_start")
    lines = stage(accepted.select(LINE_NO, month, F.col("total_spent").try_cast(MONEY).alias("spent")), f"{scratch}/lines")
    later = Window.orderBy("month_start").rowsBetween(1, Window.unboundedFollowing)
    months = lines.groupBy("month_start").agg(F.min(LINE_NO).alias("first_line")) \
        .select("month_start", F.min("first_line").over(later).alias("closing_line"))
    late = F.coalesce(F.col(LINE_NO) > F.col("closing_line"), F.lit(False))
    return lines.join(F.broadcast(months), "month_start").withColumn("late", late).groupBy("month_start").agg(
        F.count_if("late").alias("n_late"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("spent"))), F.lit(0)).cast("double").alias("sales_at_close"),
        revenue("spent").alias("sales_now")) \
        .select("month_start", fiscal_year(F.col("month_start")).alias("fy"), "n_late", "sales_at_close", "sales_now")
