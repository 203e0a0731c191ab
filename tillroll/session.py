"""Spark session helpers and the shared scratch area.

Jobs that must cut lineage or stage intermediate tables write below the
folder that the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, so staged data survives the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "tillroll", cores: int = 8, shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session sized for tests and single-machine runs.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    turns joins whose measured side is small into broadcast joins and
    splits skewed join partitions at run time.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get(CHECKPOINT_CONF, None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset.

    A cluster names its shared folder in ``spark.checkpoint.dir``; only a
    session without that setting (a test or a laptop run) gets a fresh
    local folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def run_together(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from several driver threads at once.

    Spark schedules jobs submitted from different threads side by side, so
    small jobs that each use a few tasks fill the cluster together instead
    of one after another.  ``tasks`` maps names to functions without
    arguments; returns their results under the same names.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it
    (local, HDFS or an object store), without reading it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob pattern, whatever file system serves it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(jvm_path) or []]


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A key for a set of input files from their paths, sizes and modification
    times, read from file-system metadata (no data is read)."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for path in sorted(paths):
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        status = jvm_path.getFileSystem(conf).getFileStatus(jvm_path)
        digest.update(f"{path}|{status.getLen()}|{status.getModificationTime()}\n".encode())
    return digest.hexdigest()[:32]
