"""Explicit keyed layouts: a table split into ``n`` hash buckets of a key, one folder per bucket.

A row's bucket is ``pmod(xxhash64(key...), n)``: stable across runs, so a key never moves, and a
later update can rewrite just the touched buckets with dynamic partition overwrite, leaving all
other folders alone. ``n`` is a parameter and should grow with the table so that one bucket
stays a few hundred megabytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "bucket"
WHOLE = "whole"  # the only partition of a table that is always replaced whole


def bucket_of(cols: Sequence[str], n: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n)).cast("int")


def with_bucket(df: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(cols, n))


def write_buckets(df: DataFrame, path: str, sort_by: Sequence[str], touched_only: bool = False) -> None:
    """Write a frame that has a ``bucket`` column, one folder per bucket, rows sorted by ``sort_by``.

    With ``touched_only`` only the buckets present in ``df`` are replaced (dynamic partition
    overwrite); otherwise the whole table is replaced.
    """
    writer = (
        df.repartition(BUCKET)
        .sortWithinPartitions(BUCKET, *sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if touched_only else "static")
        .partitionBy(BUCKET)
    )
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table by ``df``. Its old rows stay until the new ones are written in full."""
    (
        df.withColumn(WHOLE, F.lit(0)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(WHOLE)
        .parquet(path)
    )
