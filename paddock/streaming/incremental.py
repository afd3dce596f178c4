"""Incremental change application: keep the fact and the dimensions current run by run.

Each observation table is read as a stream; ``foreachBatch`` applies a micro-batch to the stored
target and rewrites only the key buckets it touched (dynamic partition overwrite):

``append_observations`` appends a batch to a bucketed observation store (partition
``bucket``/``batch_id``, overwritten on replay), and ``recompute_history`` computes every touched bucket
of the target anew from the store. A late observation can so split a version that was compacted
before it arrived, and a bucket lost by a stop in the middle of a write comes back when the batch is
replayed.

Keys outside the touched buckets are never read.

The cost of a batch follows the size of the touched buckets, so the bucket count should grow
with the tables. A micro-batch is read once, to store it; every later step reads the store. No bucket is
computed from itself, so histories are written straight to the target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import layout
from paddock.session import accept_begun_checkpoints, has_data

BATCH_ID = "batch_id"


def _in_touched(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a stored table in the buckets of ``batch``; other buckets' folders are not read."""
    touched = [row[0] for row in batch.select(layout.BUCKET).distinct().collect()]
    return table.where(F.col(layout.BUCKET).isin(touched))


def append_observations(batch: DataFrame, batch_id: int, store_path: str, keys: Sequence[str],
                        n_buckets: int) -> DataFrame:
    """Append a batch to a bucketed observation store; a replayed batch id replaces itself.

    Returns the stored rows of the batch. A hot key can fill one bucket, which is then written by several tasks.
    """
    rows = layout.with_bucket(batch, keys, n_buckets).withColumn(BATCH_ID, F.lit(batch_id))
    (
        rows.hint("rebalance", F.col(layout.BUCKET)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(layout.BUCKET, BATCH_ID)
        .parquet(store_path)
    )
    return batch.sparkSession.read.schema(rows.schema).parquet(store_path).where(F.col(BATCH_ID) == batch_id)


def recompute_history(spark: SparkSession, batch_rows: DataFrame, store_path: str, target_path: str,
                      build: Callable[[DataFrame], DataFrame], sort_by: Sequence[str]) -> None:
    """Rebuild the history of the buckets the batch touched from all their observations."""
    observations = _in_touched(spark.read.parquet(store_path), batch_rows).drop(BATCH_ID)
    layout.write_buckets(build(observations), target_path, sort_by, touched_only=True)


def history_from_store(spark: SparkSession, store_path: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Any history variant (for example a tracked one) computed from the whole observation store."""
    return build(spark.read.parquet(store_path).drop(BATCH_ID, layout.BUCKET))


def start_stream(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None]):
    """Start applying every new micro-batch of ``stream`` with ``apply``; stops when nothing is new."""
    accept_begun_checkpoints(stream.sparkSession)
    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_stream(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None], name: str = "") -> None:
    start_stream(stream, checkpoint, apply).awaitTermination()
