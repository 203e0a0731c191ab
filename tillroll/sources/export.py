"""Saving titled result sets (reports, profile sections) as Parquet folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_together


def folder_name(title: str) -> str:
    """A file-system-safe folder name for a report title."""
    return re.sub(r"[^0-9a-z]+", "_", title.lower()).strip("_")


def save_titled(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str,
                run_at: str | None = None) -> DataFrame:
    """Write each frame to ``<out_dir>/<folder>.parquet``, replacing earlier output,
    then write a manifest of titles and row counts; return the manifest.

    With ``run_at`` every saved row carries that run time.  Row counts are
    read back from the written files, so the manifest describes what was
    saved.  The frames are written concurrently, as independent jobs.
    """
    out = out_dir.rstrip("/")

    def save(title: str, df: DataFrame):
        def write() -> int:
            path = f"{out}/{folder_name(title)}.parquet"
            stamped = df.withColumn("run_at", F.lit(run_at).cast("timestamp")) if run_at else df
            stamped.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path).count()
        return write

    counts = run_together({title: save(title, df) for title, df in frames.items()})
    entries = [(title, counts[title]) for title in frames]
    manifest = spark.createDataFrame(entries, "title string, n_rows bigint")
    manifest.write.mode("overwrite").parquet(f"{out}/manifest.parquet")
    return spark.read.schema(manifest.schema).parquet(f"{out}/manifest.parquet")
