"""Incremental ingest: landed files to the seven raw-zone tables, each an appending stream.

A run starts every stream with ``trigger(availableNow=True)``: it processes what is new since
its checkpoint, in micro-batches bounded by a file count, and stops. Streams run in dependency
order, each with its own checkpoint and a Parquet file sink, whose commit log makes every sink
exactly-once: a run stopped part way is repaired by the next run.

    raw_race --+--> race_raw_quarantined
               +--> race_results_valid --+--> race_results_unnested
                                         +--> race_drivers
                                         +--> race_teams      (deduplicated, watermark on load time)
                                         +--> race_circuits

The raw stream has two sources:

* ``raw_stream_from_directory``: the files of a landing directory. A path is read the first time
  it is listed and never again, even when it is overwritten later.
* ``resolve_write_log`` + ``raw_stream_from_write_log``: a log of file writes delivered as
  Parquet files (with a ``delivery_day`` column). Each path is read once: on the first day it
  was written, with its last content of that day, as a daily run would have found it; the load
  time is the end of that day. Resolved paths are kept in a table, so the answer does not
  depend on how days are grouped into runs, provided whole days are delivered in day order.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.casts import utc_day_end
from paddock.operators.schema import declared, enforce
from paddock.plans import documents, flatten
from paddock.session import accept_begun_checkpoints, has_data, split_scans
from paddock.sources import landing

RAW_TABLES = [
    "raw_race", "race_raw_quarantined", "race_results_valid", "race_results_unnested",
    "race_drivers", "race_teams", "race_circuits",
]

# Declared columns of the four flattened tables, in order.
FLATTENED_DDL = {
    "race_results_unnested": (
        "source_path string, result_index int, season_year int, race_id string, driver_id string, "
        "team_id string, circuit_id string, race_name string, race_round int, race_date date, "
        "race_time string, driver_race_grid_position string, driver_race_final_position string, "
        "driver_race_points float, driver_race_fast_lap string, driver_race_gap_with_win_time string, "
        "source_file_load_date timestamp, load_date_time timestamp"
    ),
    "race_drivers": (
        "source_path string, result_index int, driver_id string, name string, surname string, "
        "short_name string, nationality string, birthday date, number int, race_date date, "
        "source_file_load_date timestamp, load_date_time timestamp"
    ),
    "race_teams": (
        "team_id string, name string, nationality string, first_appearance int, "
        "constructors_championships int, drivers_championships int, race_date date, load_date_time timestamp"
    ),
    "race_circuits": (
        "source_path string, circuit_id string, name string, city string, country string, length string, "
        "corners int, first_participation_year int, lap_record string, fastest_lap_driver_id string, "
        "fastest_lap_team_id string, fastest_lap_year int, race_date date, source_file_load_date timestamp, "
        "load_date_time timestamp"
    ),
}

WRITE_LOG_SCHEMA = "file_id bigint, path string, modified_at timestamp, size_bytes bigint, content string, delivery_day date"
TEAM_WATERMARK_DELAY = "1 hour"


def flattened(valid_wide: DataFrame) -> dict[str, DataFrame]:
    """The four flattened tables, checked against their declared schemas."""
    frames = {
        "race_results_unnested": flatten.race_results(valid_wide),
        "race_drivers": flatten.race_drivers(valid_wide),
        "race_teams": flatten.team_observations(valid_wide).select(*flatten.TEAM_TUPLE, "load_date_time"),
        "race_circuits": flatten.race_circuits(valid_wide),
    }
    return {name: enforce(df, declared(FLATTENED_DDL[name]), name) for name, df in frames.items()}


def raw_stream_from_directory(spark: SparkSession, landing_root: str, found: str, loaded_at: _dt.datetime | str | None,
                              max_files_per_trigger: int = 10_000, schema: T.StructType | None = None) -> DataFrame:
    split_scans(spark)
    listing = landing.stream_directory(spark, landing_root, found, max_files_per_trigger)
    return documents.raw_race_table(documents.raw_documents(listing, schema, loaded_at))


RESOLVED_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content string, delivery_day date"
DOCUMENTS_PER_FILE = 2000  # a file is read by one task, so larger ones would leave cores idle while the last are parsed


def resolve_write_log(spark: SparkSession, log_dir: str, reads_dir: str, checkpoint: str) -> None:
    """Stage one of the write-log replay: which write of each new path a daily run read.

    Everything delivered since the last run is resolved at once, without a file limit: a day's
    writes of one path can lie in several files, and its last one counts. The aggregate can spill,
    and the parsing after it is bounded (``raw_stream_from_write_log``). The log is reduced per path to the last write of its first delivery
    day (one aggregate, partial step before the shuffle, so a path written many times costs one
    row per map task), paths already resolved by earlier batches are dropped with an anti-join,
    and the rest is written to ``reads_dir/batch=<id>``; a replayed batch replaces its own
    folder. Empty writes are kept, so their paths count as read.
    """
    accept_begun_checkpoints(spark)
    log = (
        spark.readStream.schema(WRITE_LOG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(log_dir)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(
            F.col("delivery_day").alias("day"),
            (-F.unix_micros(F.col("modified_at"))).alias("neg_time"),
            (-F.col("file_id")).alias("neg_id"),
        )
        first = batch.where(F.col("path").endswith(landing.DOCUMENT_SUFFIX)).groupBy("path").agg(
            F.min(F.struct(order.alias("o"), "modified_at", "size_bytes", "content", "delivery_day")).alias("w")
        ).select("path", "w.modified_at", "w.size_bytes", "w.content", "w.delivery_day")
        if has_data(spark, reads_dir):
            seen = spark.read.parquet(reads_dir).where(F.col("batch") < batch_id).select("path")
            first = first.join(seen, "path", "left_anti")
        (
            first.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", DOCUMENTS_PER_FILE)
            .partitionBy("batch").parquet(reads_dir)
        )

    query = (
        log.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def raw_stream_from_write_log(spark: SparkSession, reads_dir: str, max_files_per_trigger: int = 10_000,
                              schema: T.StructType | None = None) -> DataFrame:
    """Stage two: the resolved reads as the raw stream, stamped with the end of their day."""
    bound_listing = landing.bound_listing_parallelism
    bound_listing(spark)
    split_scans(spark)
    reads = (
        spark.readStream.schema(RESOLVED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(reads_dir)
    )
    listing = reads.where(F.col("size_bytes") > 0).select(
        F.col("path").alias("source_path"),
        landing.file_name_of(F.col("path")).alias("source_file_name"),
        F.col("modified_at").alias("source_file_load_date"),
        F.col("content").alias("value"),
        utc_day_end(F.col("delivery_day")).alias("load_date_time"),
    )
    return documents.raw_race_table(documents.raw_documents(listing, schema))


def start_sink(df: DataFrame, table_root: str, checkpoint_root: str, name: str):
    """Start appending what is new in a stream to the table ``name``."""
    accept_begun_checkpoints(df.sparkSession)
    return (
        df.writeStream.format("parquet")
        .option("path", os.path.join(table_root, name))
        .option("checkpointLocation", os.path.join(checkpoint_root, name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def await_all(queries: list) -> None:
    """Wait for every query; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    except Exception:
        for query in queries:
            if query.isActive:
                query.stop()
        raise


def _read_stream(spark: SparkSession, table_root: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(os.path.join(table_root, name))


def fan_out(spark: SparkSession, raw_stream: DataFrame, table_root: str, checkpoint_root: str,
            loaded_at: _dt.datetime | str | None = None, only: set[str] | None = None) -> None:
    """Run the seven streams once each (availableNow), layer by layer.

    Streams of one layer read the same upstream sink and run concurrently; a layer starts when
    the one before it has finished. ``only`` limits the run to some sinks (their upstream sinks
    always run first).
    """
    wanted = set(only or RAW_TABLES)
    raw_schema = raw_stream.schema
    await_all([start_sink(raw_stream, table_root, checkpoint_root, "raw_race")])

    raw = _read_stream(spark, table_root, "raw_race", raw_schema)
    downstream = wanted & set(FLATTENED_DDL)
    layer = []
    if "race_raw_quarantined" in wanted:
        layer.append(start_sink(documents.quarantine_from_table(raw, loaded_at), table_root, checkpoint_root,
                                 "race_raw_quarantined"))
    valid = documents.valid_races_from_table(raw)
    valid_schema = valid.schema
    if "race_results_valid" in wanted or downstream:
        layer.append(start_sink(valid, table_root, checkpoint_root, "race_results_valid"))
    await_all(layer)
    if not downstream:
        return

    valid_stream = _read_stream(spark, table_root, "race_results_valid", valid_schema)
    layer = []
    for name, df in flattened(valid_stream).items():
        if name not in downstream:
            continue
        if name == "race_teams":
            df = df.withWatermark("load_date_time", TEAM_WATERMARK_DELAY).dropDuplicates(
                [*flatten.TEAM_TUPLE, "load_date_time"]
            )
        layer.append(start_sink(df, table_root, checkpoint_root, name))
    await_all(layer)
