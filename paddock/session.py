"""Session helpers: a local session for tests and scripts, the shared checkpoint folder, and jobs that run together."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "paddock") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, UI off)."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("PADDOCK_DRIVER_MEMORY", "16g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir``; a fallback is set only where the cluster names none
    (local runs and tests).
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


SCAN_TASKS = "spark.sql.files.minPartitionNum"


def split_scans(spark: SparkSession) -> None:
    """Read files in several tasks for each core, unless the session sets a number.

    By default Spark plans about one task for each core and often one or two more, for which all other
    cores then wait. That is long where each row is a whole document to parse.
    """
    if spark.conf.get(SCAN_TASKS, None) is None:
        spark.conf.set(SCAN_TASKS, str(4 * spark.sparkContext.defaultParallelism))


EMPTY_CHECKPOINT = "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart"


def accept_begun_checkpoints(spark: SparkSession) -> None:
    """Let a stream start that was killed while it wrote its first offsets, unless the session decides otherwise.

    Such a stop leaves a temporary file in the checkpoint, for which Spark would refuse every later start.
    """
    if spark.conf.get(EMPTY_CHECKPOINT, None) is None:
        spark.conf.set(EMPTY_CHECKPOINT, "false")


def run_together(steps: Sequence[Callable[[], None]]) -> None:
    """Run independent steps at the same time, so that the last tasks of one leave no core idle.

    All steps come to an end before the error of a failed one is raised.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        started = [pool.submit(step) for step in steps]
    for step in started:
        step.result()


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds anything besides hidden and metadata entries.

    Uses the Hadoop file system of the path, so it works for local folders, HDFS and object
    stores alike.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return any(not status.getPath().getName().startswith(("_", ".")) for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
