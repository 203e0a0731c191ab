"""Revenue per fiscal year and month, kept up to date as facts arrive.

The running sums live in Spark's checkpointed state store, so a restarted
query neither double counts nor misses a fact.  Each trigger replaces the
result table with the complete, current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schema import FACT_SALES, WAREHOUSE_SCHEMAS
from tillroll.streaming.files import batch_limit


def start_revenue_by_fy_month(spark: SparkSession, facts_dir: str, dates: DataFrame,
                              result_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the running revenue query over fact files arriving in ``facts_dir``."""
    facts = (spark.readStream.schema(WAREHOUSE_SCHEMAS[FACT_SALES])
             .options(**batch_limit(files_per_batch)).parquet(facts_dir))
    calendar = dates.select(F.col("trans_date").alias("_day"), "fy", "month_name")
    joined = facts.join(calendar, facts["trans_date"] == calendar["_day"], "left")
    sums = (joined.filter(F.col("fy").isNotNull() & F.col("month_name").isNotNull())
            .groupBy("fy", "month_name").agg(F.sum("total_spent").alias("_sum")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("fy", "month_name",
                     F.coalesce(F.col("_sum"), F.lit(0)).cast("double").alias("total_sales")) \
            .write.mode("overwrite").parquet(result_dir)

    writer = (sums.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_revenue(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.schema("fy int, month_name string, total_sales double").parquet(result_dir)
