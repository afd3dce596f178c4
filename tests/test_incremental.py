"""How micro-batches are read and applied: once, on all cores, and without one task taking a whole hot key."""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.session import SCAN_TASKS
from paddock.streaming import incremental, ingest


def _stored(spark, path, rows):
    rows.write.parquet(path)
    return spark.readStream.schema(rows.schema).parquet(path)


def test_micro_batches_are_not_kept_in_memory(spark, tmp_path):
    kept = []
    stream = _stored(spark, str(tmp_path / "in"), spark.range(10))
    incremental.run_stream(stream, str(tmp_path / "ck"), lambda batch, _: kept.append(batch.storageLevel.useMemory))
    assert kept == [False]


def test_a_hot_key_is_stored_by_several_tasks(spark, tmp_path):
    store = str(tmp_path / "store")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        batch = spark.range(0, 200_000, 1, 8).select(F.lit("team").alias("key"), F.xxhash64("id").alias("value"))
        stored = incremental.append_observations(batch, 0, store, ["key"], 4)
    finally:
        spark.conf.set(size, before)
    assert stored.select(F.input_file_name()).distinct().count() > 1
    assert stored.select("key", "value").exceptAll(batch).isEmpty() and stored.count() == 200_000


def test_a_batch_rebuilds_only_its_own_buckets(spark, tmp_path):
    store, target = str(tmp_path / "store"), str(tmp_path / "target")

    def build(rows):
        return rows.groupBy("bucket", "key").agg(F.max("value").alias("value"))

    built = []
    for number, keys in enumerate([["a", "b", "c", "d"], ["a"]]):
        batch = spark.createDataFrame([(key, number) for key in keys], "key string, value int")
        rows = incremental.append_observations(batch, number, store, ["key"], 64)
        incremental.recompute_history(spark, rows, store, target, lambda r: built.append(r.count()) or build(r), ["key"])
    assert built == [4, 2]
    assert {tuple(r) for r in spark.read.parquet(target).select("key", "value").collect()} == {("a", 1), ("b", 0), ("c", 0), ("d", 0)}


def test_resolved_documents_are_parsed_by_several_tasks_for_each_core(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "DOCUMENTS_PER_FILE", 5)
    log, reads = str(tmp_path / "log"), str(tmp_path / "reads")
    stamp = dt.datetime(2026, 3, 1, 12)
    writes = [(n, f"{n}.json", stamp, 2, "{}", stamp.date()) for n in range(200)]  # made up for the test
    spark.createDataFrame(writes, ingest.WRITE_LOG_SCHEMA).coalesce(1).write.parquet(log)
    before = spark.conf.get(SCAN_TASKS, None)
    spark.conf.unset(SCAN_TASKS)
    try:
        ingest.resolve_write_log(spark, log, reads, str(tmp_path / "ck"))
        raw = ingest.raw_stream_from_write_log(spark, reads)
        ingest.await_all([ingest.start_sink(raw, str(tmp_path), str(tmp_path / "checkpoints"), "raw_race")])
    finally:
        spark.conf.unset(SCAN_TASKS)
        if before is not None:
            spark.conf.set(SCAN_TASKS, before)
    parts = [name for name in os.listdir(tmp_path / "raw_race") if name.endswith(".parquet")]
    assert len(parts) >= 3 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(str(tmp_path / "raw_race")).count() == 200


def test_a_delivery_is_applied_to_all_tables_at_the_same_time(spark, tmp_path, monkeypatch):
    together = threading.Barrier(len(jobs.INCREMENTAL_TABLES), timeout=20)
    monkeypatch.setattr(jobs, "table_applier", lambda *_: lambda rows, batch_id: together.wait())
    jobs.apply_observations(spark, str(tmp_path), {source: None for source, *_ in jobs.INCREMENTAL_TABLES.values()}, 0)
    assert not together.broken
