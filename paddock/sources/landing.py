"""Landed files: where race documents come from.

Every reader here returns a *listing*: one row per landed document with

    source_path            path relative to the landing root
    source_file_name       last path segment
    source_file_load_date  file modification time
    value                  the whole text of the file

Three ways to get one:

* ``scan_directory`` / ``stream_directory`` read a landing directory: ``*.json`` at any depth,
  case-sensitive, one row per non-empty file, with its name and its modification time in
  milliseconds. The scan uses Spark's own file source. The stream has its folders listed and its
  files read by Spark's tasks, so the driver never holds a list of the files.
* ``landed_from_writes`` resolves a log of file writes (a storage inventory or change feed
  with path, time, size and text) into the files a reader would find on disk, keeping the
  writer's exact timestamps.
* ``read_json_lines`` reads bulk backfill files with one document per line, the source path
  in front of each line.

``land_files`` is the matching writer: it writes text files into a shared folder from the
executors, each under a temporary name first and then renamed, so that a reader never sees a
partial ``.json`` file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.casts import utc_date, utc_day_end
from paddock.session import has_data

LISTING_COLUMNS = ["source_path", "source_file_name", "source_file_load_date", "value"]
DOCUMENT_SUFFIX = ".json"
JSON_LINES_SEPARATOR = "\t"


def file_name_of(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def readable(path: Column, size_bytes: Column) -> Column:
    """A file the ingest reads: name ends in '.json' (case-sensitive) and it is not empty."""
    return path.endswith(DOCUMENT_SUFFIX) & (size_bytes > 0)


def files_on_disk(writes: DataFrame) -> DataFrame:
    """Per path, the write that is on disk: the greatest (modified_at, file_id).

    ``writes`` has file_id, path, modified_at, size_bytes, content. Aggregated with a partial
    (map-side) step, so a path written many times costs one row per map task before the shuffle.
    """
    latest = writes.groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id", "size_bytes", "content")).alias("w")
    )
    return latest.select("w.file_id", "path", "w.modified_at", "w.size_bytes", "w.content")


def landed_from_writes(writes: DataFrame) -> DataFrame:
    """The listing a directory reader would produce after all ``writes`` were applied."""
    on_disk = files_on_disk(writes)
    return on_disk.where(readable(F.col("path"), F.col("size_bytes"))).select(
        F.col("path").alias("source_path"),
        file_name_of(F.col("path")).alias("source_file_name"),
        F.col("modified_at").alias("source_file_load_date"),
        F.col("content").alias("value"),
    )


def file_selection(writes: DataFrame) -> DataFrame:
    """One row per write: is it the version on disk, and does the ingest read it."""
    winners = writes.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("w")).select(
        "path", F.col("w.file_id").alias("winner_id")
    )
    labelled = writes.join(winners, "path", "left")
    on_disk = F.col("file_id") == F.col("winner_id")
    return labelled.select(
        "file_id",
        "path",
        on_disk.alias("on_disk"),
        (on_disk & readable(F.col("path"), F.col("size_bytes"))).alias("read"),
    )


def first_reads(writes: DataFrame) -> DataFrame:
    """Per ``.json`` path, the write a daily incremental reader read: the last write of the first
    UTC day the path was written (it may be empty, in which case no document was read).

    One aggregate with a partial step: the least (day, -time, -file_id) per path.
    """
    day = utc_date(F.col("modified_at"))
    order = F.struct(
        day.alias("day"),
        (-F.unix_micros(F.col("modified_at").cast("timestamp"))).alias("neg_time"),
        (-F.col("file_id")).alias("neg_id"),
    )
    firsts = writes.where(F.col("path").endswith(DOCUMENT_SUFFIX)).groupBy("path").agg(
        F.min(F.struct(order.alias("o"), F.col("file_id"))).alias("w")
    )
    return firsts.select("path", F.col("w.file_id").alias("read_file_id"), F.col("w.o.day").alias("read_day"))


def daily_reads(writes: DataFrame) -> DataFrame:
    """Batch form of the daily replay: the listing that daily runs read, each row stamped with
    the end of the day it was read (``load_date_time``)."""
    reads = first_reads(writes).select("read_file_id", "read_day")
    rows = writes.join(reads, writes["file_id"] == reads["read_file_id"])
    end_of_day = utc_day_end(F.col("read_day"))
    return rows.where(F.col("size_bytes") > 0).select(
        F.col("path").alias("source_path"),
        file_name_of(F.col("path")).alias("source_file_name"),
        F.col("modified_at").alias("source_file_load_date"),
        F.col("content").alias("value"),
        end_of_day.alias("load_date_time"),
    )


def unread_writes(writes: DataFrame) -> DataFrame:
    """Non-empty ``.json`` writes that a daily incremental reader never read, because the path
    had been seen; ``same_content`` tells whether the text equals what was read for the path."""
    reads = first_reads(writes)
    read_text = writes.select(F.col("file_id").alias("read_file_id"), "size_bytes", "content").where(
        F.col("size_bytes") > 0
    ).select("read_file_id", F.col("content").alias("read_content"))
    resolved = reads.join(read_text, "read_file_id", "left")
    candidates = writes.where(readable(F.col("path"), F.col("size_bytes")))
    joined = candidates.join(resolved, "path", "left").where(
        F.col("read_file_id").isNull() | (F.col("file_id") != F.col("read_file_id"))
    )
    same = F.coalesce(F.col("content") == F.col("read_content"), F.lit(False))
    return joined.select("file_id", "path", "modified_at", same.alias("same_content"))


def _relative(file_path: Column, root: str) -> Column:
    root_uri = "file:" + os.path.abspath(root) if "://" not in root and not root.startswith("file:") else root
    prefix = root_uri.rstrip("/") + "/"
    alt = prefix.replace("file:/", "file:///", 1) if prefix.startswith("file:/") and not prefix.startswith("file:///") else prefix
    return F.when(file_path.startswith(prefix), F.substring(file_path, len(prefix) + 1, 1 << 30)).when(
        file_path.startswith(alt), F.substring(file_path, len(alt) + 1, 1 << 30)
    ).otherwise(file_path)


def _decoded(path: Column) -> Column:
    """A path as it is on disk: Spark's file metadata percent-encodes white space, '%' and the like, but not '+'."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _listing_from_text(df: DataFrame, root: str) -> DataFrame:
    return df.select(
        _relative(_decoded(F.col("_metadata.file_path")), root).alias("source_path"),
        _decoded(F.col("_metadata.file_name")).alias("source_file_name"),
        F.col("_metadata.file_modification_time").alias("source_file_load_date"),
        F.col("value"),
    )


def scan_directory(spark: SparkSession, root: str) -> DataFrame:
    """Batch listing of every non-empty ``*.json`` file under ``root``, at any depth."""
    text = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*" + DOCUMENT_SUFFIX)
    return _listing_from_text(text, root)


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def bound_listing_parallelism(spark: SparkSession) -> None:
    """Cap the tasks of Spark's parallel file listing unless the session sets it.

    A streaming file source lists the files of each micro-batch again; with the default cap of
    10,000 that is one tiny task per file. A few tasks per core keep the listing distributed
    without paying for thousands of tasks.
    """
    if spark.conf.get(LISTING_PARALLELISM, None) is None:
        spark.conf.set(LISTING_PARALLELISM, str(max(8, 4 * spark.sparkContext.defaultParallelism)))


ENTRY_SCHEMA = "path string, is_folder boolean, modified_ms bigint, size_bytes bigint"
FOUND_SCHEMA = "path string, modified_at timestamp, size_bytes bigint"
FILES_PER_LIST = 500
TEXTS_PER_BATCH = 100


def _uri(root: str) -> str:
    return root if ":/" in root else os.path.abspath(root)


def _hidden(name: str) -> bool:
    """Names that Spark's file sources skip, such as those of files still being written."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _list_folders(root: str):
    """Lists the files and folders directly in each folder; all paths are relative to ``root``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, top = fs.FileSystem.from_uri(root)
        for pdf in batches:
            for folder in pdf["path"]:
                place = os.path.join(top, folder) if folder else top
                entries = [e for e in system.get_file_info(fs.FileSelector(place)) if not _hidden(e.base_name)]
                folders = [e.type == fs.FileType.Directory for e in entries]
                yield pd.DataFrame({
                    "path": [os.path.join(folder, e.base_name) for e in entries],
                    "is_folder": folders,
                    "modified_ms": [0 if is_folder else e.mtime_ns // 1_000_000 for e, is_folder in zip(entries, folders)],
                    "size_bytes": [0 if is_folder else e.size for e, is_folder in zip(entries, folders)],
                })

    return run


def record_new_files(spark: SparkSession, root: str, found: str, files_per_list: int = FILES_PER_LIST) -> None:
    """Append to the table ``found`` every ``*.json`` file under ``root`` that it does not have yet.

    Folders are listed level by level, spread over the tasks. Empty files are recorded too, so their
    paths count as seen. After a stop in the middle of the write, the next call adds what is missing.
    """
    tasks = max(8, 4 * spark.sparkContext.defaultParallelism)
    folders = spark.createDataFrame([("",)], "path string")
    levels: list[DataFrame] = []
    while not levels or not folders.isEmpty():
        level = folders.repartition(tasks if levels else 1, "path").mapInPandas(_list_folders(_uri(root)), ENTRY_SCHEMA)
        levels.append(level.persist())
        folders = levels[-1].where("is_folder").select("path")
    files = reduce(DataFrame.unionByName, levels).where(~F.col("is_folder") & F.col("path").endswith(DOCUMENT_SUFFIX))
    new = files.select("path", F.timestamp_millis("modified_ms").alias("modified_at"), "size_bytes")
    known = has_data(spark, found)
    if known:
        new = new.join(spark.read.schema(FOUND_SCHEMA).parquet(found).select("path"), "path", "left_anti")
    if not known or not new.isEmpty():
        new.hint("rebalance").write.mode("append").option("maxRecordsPerFile", files_per_list).parquet(found)
    for level in levels:
        level.unpersist()


def _read_texts(root: str):
    """Adds the bytes of each file, a bounded number of files at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = fs.FileSystem.from_uri(root)

        def content(path: str) -> bytes:
            with system.open_input_stream(os.path.join(top, path), compression=None) as file:
                return file.read()

        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_BATCH):
                part = batch.slice(start, TEXTS_PER_BATCH)
                texts = pa.array([content(path) for path in part.column("path").to_pylist()], pa.binary())
                yield part.append_column("content", texts)

    return run


def stream_directory(spark: SparkSession, root: str, found: str, max_files_per_trigger: int = 10_000) -> DataFrame:
    """Streaming listing of the files landed up to this call; each micro-batch holds files not seen before.

    ``found`` is the table of all files seen so far; it belongs to the stream's checkpoint. A path that was
    seen is never read again, even when it is overwritten later.
    """
    bound_listing_parallelism(spark)
    files_per_list = min(FILES_PER_LIST, max_files_per_trigger)
    record_new_files(spark, root, found, files_per_list)
    files = (
        spark.readStream.schema(FOUND_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger // files_per_list)
        .parquet(found)
    )
    texts = files.where(F.col("size_bytes") > 0).mapInArrow(_read_texts(_uri(root)), FOUND_SCHEMA + ", content binary")
    return texts.select(
        F.col("path").alias("source_path"),
        file_name_of(F.col("path")).alias("source_file_name"),
        F.col("modified_at").alias("source_file_load_date"),
        F.col("content").cast("string").alias("value"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Listing from JSON Lines backfill files: each line is ``<source_path>\\t<document>``."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), JSON_LINES_SEPARATOR, 2)
    return lines.select(
        parts.getItem(0).alias("source_path"),
        file_name_of(parts.getItem(0)).alias("source_file_name"),
        F.col("_metadata.file_modification_time").alias("source_file_load_date"),
        parts.getItem(1).alias("value"),
    )


def write_json_lines(listing: DataFrame, path: str, lines_per_file: int = 10_000) -> None:
    """Write a listing as JSON Lines backfill files, line breaks in each text replaced by spaces."""
    flat = F.regexp_replace(F.col("value"), "[\r\n]", " ")
    (
        listing.select(F.concat(F.col("source_path"), F.lit(JSON_LINES_SEPARATOR), flat).alias("value"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", lines_per_file)
        .text(path)
    )


LAND_MANIFEST_SCHEMA = "path string, bytes bigint, written boolean"


def _land_partition(root: str, path_col: str, text_col: str, mtime_col: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out_path, out_bytes, out_written = [], [], []
            for rel, text, mtime in zip(
                pdf[path_col], pdf[text_col], pdf[mtime_col] if mtime_col else [None] * len(pdf)
            ):
                data = (text or "").encode("utf-8")
                target = os.path.join(root, rel)
                os.makedirs(os.path.dirname(target), exist_ok=True)
                tmp = os.path.join(os.path.dirname(target), f".{os.path.basename(target)}.{uuid.uuid4().hex}.tmp")
                with open(tmp, "wb") as fh:
                    fh.write(data)
                if mtime is not None and not pd.isna(mtime):
                    ns = int(pd.Timestamp(mtime).value)
                    os.utime(tmp, ns=(ns, ns))
                os.replace(tmp, target)
                out_path.append(rel)
                out_bytes.append(len(data))
                out_written.append(True)
            yield pd.DataFrame({"path": out_path, "bytes": out_bytes, "written": out_written})

    return run


def land_files(df: DataFrame, root: str, path_col: str = "path", text_col: str = "content",
               mtime_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Write each row's text to ``root/<path>`` from the executors; returns a manifest (lazy).

    Rows are spread by path so that two writes of one path never race in two tasks; within a
    task, rows are written in the order given, so the last one of a path wins.
    """
    cols = [path_col, text_col] + ([mtime_col] if mtime_col else [])
    spread = df.select(*cols)
    spread = spread.repartition(partitions, path_col) if partitions else spread.repartition(path_col)
    return spread.mapInPandas(_land_partition(root, path_col, text_col, mtime_col), LAND_MANIFEST_SCHEMA)
