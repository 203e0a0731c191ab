"""Calendar attributes of a sale date.

The fiscal year starts in November: November and December belong to the
next fiscal year.  It is kept as two digits, so 2000 becomes 0.  The
quarter is the calendar quarter, not a fiscal one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FISCAL_YEAR_START_MONTH = 11


def month_name(date: Column) -> Column:
    """Full English month name, such as ``October``."""
    return F.date_format(date, "MMMM")


def fiscal_year(date: Column, start_month: int = FISCAL_YEAR_START_MONTH) -> Column:
    """Two-digit fiscal year; months from ``start_month`` on count to the next year."""
    shift = (F.month(date) >= start_month).cast("int") if start_month > 1 else F.lit(0)
    return ((F.year(date) + shift) % 100).cast("int")


def quarter(date: Column) -> Column:
    """Calendar quarter 1-4."""
    return F.quarter(date).cast("int")


def is_weekend(date: Column) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(date).isin(1, 7)


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add month_name, fy, qtr and is_weekend for ``date_col``; null date, null attributes."""
    d = F.col(date_col)
    return df.select(
        "*",
        month_name(d).alias("month_name"),
        fiscal_year(d).alias("fy"),
        quarter(d).alias("qtr"),
        is_weekend(d).alias("is_weekend"),
    )


def date_key(ts: Column) -> Column:
    """The calendar day of a timestamp as a date (the time of day dropped)."""
    return F.to_date(ts)


def date_key_text(ts: Column) -> Column:
    """The calendar day of a timestamp as ``dd-MM-yyyy`` text."""
    return F.date_format(ts, "dd-MM-yyyy")
