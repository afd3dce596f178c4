"""A reproducible shuffle of documents into equal shards, where every place can be computed.

Rows are numbered in the order of doc_id, and a keyed Feistel network permutes the numbers. The
network works on a power of two of at least as many numbers; a result outside the table is put
through it again until it falls inside (cycle walking), which keeps the permutation exact. A row's
new number gives its shard and its slot there, so a reader can find any row, or the row in any
slot, without looking at the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.hashing import mix

ROUNDS = 6


def permute(numbers: np.ndarray, rows: int, seed: int = 0, backwards: bool = False) -> np.ndarray:
    """The keyed permutation of 0 ... rows - 1, or its inverse."""
    half = np.uint64(max(1, (max(rows, 2) - 1).bit_length() + 1 >> 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [seed * ROUNDS + r for r in range(ROUNDS)]
    result = np.asarray(numbers, dtype=np.uint64).copy()
    walking = np.arange(len(result))
    while len(walking):
        left, right = result[walking] >> half, result[walking] & mask
        if backwards:
            for key in reversed(keys):
                left, right = right ^ (mix(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right, key) & mask)
        result[walking] = (left << half) | right
        walking = walking[result[walking] >= rows]
    return result.astype(np.int64)


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``row``, from 0 without gaps, in the order of the given columns.

    Every partition of the sorted table counts its own rows; only the counts are added up. The
    sorted table is written to the checkpoint folder so that both steps see the same partitions.
    """
    spark: SparkSession = rows.sparkSession
    placed = (
        rows.orderBy(*order).checkpoint()
        .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    counts = {r["_part"]: r["count"] for r in placed.groupBy("_part").count().collect()}
    before = np.cumsum([0, *(counts.get(p, 0) for p in range(max(counts, default=0)))]).tolist()
    firsts = spark.createDataFrame(list(enumerate(before)), "_part int, _before long")
    return placed.join(F.broadcast(firsts), "_part").withColumn("row", F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def shard(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Adds shard and slot to numbered rows: shard sizes differ by one at most, slots have no gaps."""
    total = rows.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = rows.withColumn("_place", place("row"))
    return placed.withColumns({
        "shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long"),
    }).drop("_place")
