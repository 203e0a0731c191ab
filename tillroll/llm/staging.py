"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.keys import stage
from tillroll.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so that
    later steps neither compute it again nor depend on lost executors."""
    return stage(df, scratch_path(df.sparkSession, name))
