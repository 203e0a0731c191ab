"""Streaming deduplication of raw sales rows by transaction id.

Files of the raw export arrive in a folder in line order.  Spark's state store keeps
the first row of every id, that with the smallest line_no, so a batch looks up only its
own ids, however many came before.  Rows of an id are reduced within the tasks that read
them; an id with a third of all rows costs one row per task.

A batch tells the first row of each id in it, old ids included.  Since later files hold
later lines, the old ones are those up to the last line that was emitted before.  Each
batch writes its rows and that line under its own partition; a batch that is replayed
after a stop overwrites exactly its own output: no row is emitted twice and none is lost.

The state grows with the distinct ids.  For more than fit in memory, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.schema import LINE_NO, RAW_SCHEMA
from tillroll.session import path_exists
from tillroll.sources.raw import map_missing_tokens
from tillroll.streaming.files import batch_limit

BATCH = "batch_id"


def _last_line(spark: SparkSession, sink_dir: str, batch_id: int) -> int | None:
    """The last line that the batches up to ``batch_id`` emitted."""
    path = f"{sink_dir}/last_lines/{BATCH}={batch_id}"
    return spark.read.schema(f"{LINE_NO} long").parquet(path).first()[0] if path_exists(spark, path) else None


def start_transaction_dedup(spark: SparkSession, source_dir: str, sink_dir: str,
                            checkpoint_dir: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the deduplicating stream from ``source_dir`` into ``sink_dir``."""
    rows = map_missing_tokens(
        spark.readStream.schema(RAW_SCHEMA).options(**batch_limit(files_per_batch))
        .parquet(source_dir))
    firsts = rows.groupBy(F.col("transaction_id").alias("id")) \
        .agg(F.min(F.struct(*RAW_SCHEMA.names)).alias("first")).select("first.*")

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = _last_line(session, sink_dir, batch_id - 1)
        out = f"{sink_dir}/rows/{BATCH}={batch_id}"
        fresh = batch if before is None else batch.where(F.col(LINE_NO) > before)
        fresh.write.mode("overwrite").parquet(out)
        last = session.read.schema(RAW_SCHEMA).parquet(out).agg(F.max(LINE_NO)).first()[0]
        session.createDataFrame([(before if last is None else last,)], f"{LINE_NO} long") \
            .write.mode("overwrite").parquet(f"{sink_dir}/last_lines/{BATCH}={batch_id}")

    writer = firsts.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All rows the stream has emitted so far."""
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField(BATCH, T.LongType(), True)])
    return spark.read.schema(schema).parquet(f"{sink_dir}/rows").drop(BATCH)
