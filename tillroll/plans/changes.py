"""A log of changes that replace stored tables, so that a stop halfway can be made good.

A change first writes its tables beside the stored ones and is then complete; once they
have taken the stored tables' place, it is finished.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.session import path_exists

COMPLETE, FINISHED = "complete", "finished"
LOG_SCHEMA = "change string, state string"


def note_state(spark: SparkSession, log: str, change: str, state: str) -> None:
    """Note in ``log`` that a change is complete or finished."""
    spark.createDataFrame([(change, state)], LOG_SCHEMA).write.mode("append").parquet(log)


def open_change(spark: SparkSession, log: str) -> str | None:
    """A change that is complete but may not be in place everywhere."""
    if not path_exists(spark, log):
        return None
    states = spark.read.schema(LOG_SCHEMA).parquet(log)
    found = states.groupBy("change").agg(F.bool_or(F.col("state") == FINISHED).alias("done")).where("not done").first()
    return found["change"] if found else None
