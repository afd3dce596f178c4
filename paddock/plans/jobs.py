"""The three stored jobs and the chains that run them.

``ingest``     landed files -> the seven raw-zone tables (incremental, checkpointed streams)
``curate``     observation tables -> dim_drivers, dim_teams, dim_circuits (SCD2) and
               fact_race_results (SCD1), written with explicit bucket layouts
``summarize``  current dimensions and the fact -> the three stored summaries, overwritten
``full_run``   ingest, curate, summarize in order; the first failure stops the chain
``workflow``   fetch and land queued requests, then ``full_run`` over the whole landing folder

Every job returns one row per table it wrote: (table_name, rows after the run). Tables live
under ``table_root/<name>``; checkpoints under ``checkpoint_root/<name>``. Only one run may
write a table root at a time (``single_writer``).
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import fcntl
import os
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators import layout, scd
from paddock.plans import flatten, model, summaries
from paddock.session import has_data, run_together
from paddock.sources import fetch as fetching
from paddock.streaming import incremental
from paddock.streaming import ingest as streams

CURATED_TABLES = ["dim_drivers", "dim_teams", "dim_circuits", "fact_race_results"]
REJECTS = "rejected_rows"
SUMMARY_TABLES = ["driver_performance_summary", "team_performance_summary", "circuit_summary"]
DEFAULT_BUCKETS = 64


class RunInProgress(RuntimeError):
    pass


@contextlib.contextmanager
def single_writer(table_root: str) -> Iterator[None]:
    """Hold an exclusive lock on a file in ``table_root`` for the duration of a run.

    The operating system frees the lock when its process ends, so a killed run blocks nobody.
    """
    os.makedirs(table_root, exist_ok=True)
    with open(os.path.join(table_root, "_run.lock"), "a") as lock:
        try:
            fcntl.flock(lock, fcntl.LOCK_EX | fcntl.LOCK_NB)
        except BlockingIOError as exc:
            raise RunInProgress(f"another run holds {lock.name}") from exc
        yield


def table_path(table_root: str, name: str) -> str:
    return os.path.join(table_root, name)


def read_table(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_root, name)).drop(layout.WHOLE)


def table_counts(spark: SparkSession, table_root: str, names: list[str]) -> DataFrame:
    """(table_name, rows) per stored table; a table that was never written counts 0 rows."""
    parts = []
    for name in names:
        if has_data(spark, table_path(table_root, name)):
            counted = read_table(spark, table_root, name).agg(F.count(F.lit(1)).alias("rows"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest(spark: SparkSession, landing_root: str, table_root: str, checkpoint_root: str,
           loaded_at: _dt.datetime | str | None = None, schema: T.StructType | None = None,
           max_files_per_trigger: int = 10_000) -> DataFrame:
    """Read files landed since the last run and append them to the seven raw-zone tables."""
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    found = os.path.join(checkpoint_root, "landed_files")
    raw = streams.raw_stream_from_directory(spark, landing_root, found, stamp, max_files_per_trigger, schema)
    streams.fan_out(spark, raw, table_root, checkpoint_root, stamp)
    return table_counts(spark, table_root, streams.RAW_TABLES)


# Layout of each curated table: bucket keys and the sort within files.
CURATED_LAYOUT = {
    "dim_drivers": (["driver_id"], ["driver_id", "__START_AT"]),
    "dim_teams": (["team_id"], ["team_id", "__START_AT"]),
    "dim_circuits": (["circuit_id"], ["circuit_id", "__START_AT"]),
    "fact_race_results": (["race_id"], ["race_id", "driver_id"]),
}


def summary_frames(spark: SparkSession, table_root: str,
                   refreshed_at: _dt.datetime | str | None = None) -> dict[str, DataFrame]:
    fact = read_table(spark, table_root, "fact_race_results")
    drivers = read_table(spark, table_root, "dim_drivers")
    teams = read_table(spark, table_root, "dim_teams")
    circuits = read_table(spark, table_root, "dim_circuits")
    return {
        "driver_performance_summary": summaries.driver_summary(fact, drivers, teams, "numeric", refreshed_at),
        "team_performance_summary": summaries.team_summary(fact, teams, refreshed_at),
        "circuit_summary": summaries.circuit_summary(fact, circuits, refreshed_at),
    }


def summarize(spark: SparkSession, table_root: str, refreshed_at: _dt.datetime | str | None = None) -> DataFrame:
    """Overwrite the three stored summaries; all rows of one refresh carry one stamp.

    A summary keeps its old rows until its new ones are complete.
    """
    stamp = refreshed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    for name, df in summary_frames(spark, table_root, stamp).items():
        layout.replace_table(df, table_path(table_root, name))
    return table_counts(spark, table_root, SUMMARY_TABLES)


def run_chain(steps: list[tuple[str, Callable[[], DataFrame]]]) -> list[DataFrame]:
    """Run steps in order; an exception stops the chain and is raised with the step's name."""
    done = []
    for name, step in steps:
        try:
            counts = step()
            counts.count()
        except Exception as exc:
            raise RuntimeError(f"step {name!r} failed; later steps were not run") from exc
        done.append(counts)
    return done


def full_run(spark: SparkSession, landing_root: str, table_root: str, checkpoint_root: str,
             loaded_at: _dt.datetime | str | None = None, n_buckets: int = DEFAULT_BUCKETS,
             hold_lock: bool = True) -> DataFrame:
    """Ingest, curate and summarize, one writer at a time; returns counts of all 14 tables.

    Only files that no earlier run read are ingested, and only their rows are curated.
    """
    steps = [
        ("ingest", lambda: ingest(spark, landing_root, table_root, checkpoint_root, loaded_at)),
        ("curate", lambda: curate_incremental(spark, table_root, checkpoint_root, n_buckets)),
        ("summarize", lambda: summarize(spark, table_root, loaded_at)),
    ]
    if hold_lock:
        with single_writer(table_root):
            run_chain(steps)
    else:
        run_chain(steps)
    return table_counts(spark, table_root, streams.RAW_TABLES + CURATED_TABLES + SUMMARY_TABLES)


def fetch_and_land(spark: SparkSession, requests: DataFrame, transport: fetching.Transport, landing_root: str,
                   run_root: str, prefix: str = fetching.DEFAULT_PREFIX) -> DataFrame:
    """Fetch every queued request once, store the answers, land the successes.

    Answers are written to ``run_root/answers`` before landing, so no request is sent twice
    even when the manifest is read several times. Returns one row per request:
    request_id, url, status_code, ok, landed_path.
    """
    answers_path = os.path.join(run_root, "answers")
    fetching.fetch_documents(requests, transport).write.mode("overwrite").parquet(answers_path)
    return _landed(spark.read.parquet(answers_path), landing_root, run_root, prefix)


def _landed(answers: DataFrame, landing_root: str, run_root: str, prefix: str, *more: str) -> DataFrame:
    """Land the successful answers; per request, its answer and where it landed."""
    manifest_path = os.path.join(run_root, "manifest")
    fetching.land_documents(answers, landing_root, prefix).write.mode("overwrite").parquet(manifest_path)
    landed = answers.sparkSession.read.parquet(manifest_path).select("request_id", F.col("path").alias("landed_path"))
    return answers.join(landed, "request_id", "left").select("request_id", "url", *more, "status_code", "ok", "landed_path")


def fetch_with_retries(requests: DataFrame, transport: fetching.Transport, landing_root: str, run_root: str,
                       max_calls: int = 5, first_wait: float = 1.0, prefix: str = fetching.DEFAULT_PREFIX) -> DataFrame:
    """Fetch every queued request, repeating failed calls, and land each successful answer once.

    ``run_root`` keeps the calls of this set of requests, so a stopped run can be started again without
    repeating a call that was answered. Returns request_id, url, calls, status_code, ok, landed_path.
    """
    answers = fetching.fetch_with_retries(requests, transport, os.path.join(run_root, "calls"), max_calls, first_wait)
    return _landed(answers, landing_root, run_root, prefix, "calls")


def workflow(spark: SparkSession, requests: DataFrame, transport: fetching.Transport, landing_root: str,
             table_root: str, checkpoint_root: str, fetched_subdir: str = "fetched",
             loaded_at: _dt.datetime | str | None = None, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Fetch and land into ``landing_root/fetched_subdir``, then ingest, curate and summarize.

    The whole workflow holds the single-writer lock; each task starts only after the previous
    one succeeded, and nothing is retried.
    """
    run_root = os.path.join(checkpoint_root, "fetch_run")
    with single_writer(table_root):
        fetched = run_chain([(
            "fetch_and_land",
            lambda: fetch_and_land(spark, requests, transport, os.path.join(landing_root, fetched_subdir), run_root),
        )])[0]
        counts = full_run(spark, landing_root, table_root, checkpoint_root, loaded_at, n_buckets, hold_lock=False)
    landed_files = fetched.where(F.col("landed_path").isNotNull()).agg(
        F.count_distinct("landed_path").alias("rows")
    ).select(F.lit("landed_files").alias("table_name"), "rows")
    return landed_files.unionByName(counts)


def ingest_write_log(spark: SparkSession, log_dir: str, table_root: str, checkpoint_root: str,
                     schema: T.StructType | None = None, max_files_per_trigger: int = 1000,
                     only: set[str] | None = None) -> DataFrame:
    """Replay a delivered write log into the seven raw-zone tables, as daily runs would have read it.

    Whole days must be delivered in day order. ``max_files_per_trigger`` bounds the micro-batches that
    are parsed and never changes the result; ``only`` limits the run to some tables (see ``fan_out``).
    """
    reads_dir = os.path.join(checkpoint_root, "write_log_reads")
    streams.resolve_write_log(spark, log_dir, reads_dir, os.path.join(checkpoint_root, "write_log"))
    raw = streams.raw_stream_from_write_log(spark, reads_dir, max_files_per_trigger, schema)
    streams.fan_out(spark, raw, table_root, checkpoint_root, only=only)
    return table_counts(spark, table_root, streams.RAW_TABLES)


FACT_TIEBREAK = ["source_file_load_date", "source_path", "result_index"]


def _as_is(rows: DataFrame) -> DataFrame:
    return rows


def _stamped(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("load_date_time", "refreshed_at")


def latest_results(results: DataFrame) -> DataFrame:
    """The fact with the lineage columns that break ties: per race and driver the row loaded last."""
    return scd.scd1(results, ["race_id", "driver_id"], "refreshed_at", FACT_TIEBREAK, columns=results.columns)


# Per curated table: source table, bucket keys, builder, and the observation rows taken from a
# batch of the source.
INCREMENTAL_TABLES = {
    "fact_race_results": ("race_results_unnested", ["race_id"], latest_results, _stamped),
    "dim_drivers": ("race_drivers", ["driver_id"], model.dim_drivers, _as_is),
    "dim_teams": ("race_results_valid", ["team_id"], model.dim_teams, flatten.team_observations),
    "dim_circuits": ("race_circuits", ["circuit_id"], model.dim_circuits, _as_is),
}


def observation_store(table_root: str, dimension: str) -> str:
    return table_path(table_root, f"_{dimension}_observations")


def observation_stream(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    """A stored observation table read as a stream (its file-sink log lists committed files only)."""
    schema = read_table(spark, table_root, name).schema
    return spark.readStream.schema(schema).parquet(table_path(table_root, name))


def _bucketed(name: str, n_buckets: int) -> Callable[[DataFrame], DataFrame]:
    """Builds a curated table, with the bucket of every row, from observations."""
    _, keys, build, _ = INCREMENTAL_TABLES[name]
    return lambda observations: layout.with_bucket(build(observations.drop(layout.BUCKET)), keys, n_buckets)


def table_applier(spark: SparkSession, table_root: str, name: str, n_buckets: int = DEFAULT_BUCKETS,
                  store_only: bool = False) -> Callable[[DataFrame, int], None]:
    """Append a batch of observations to a table's store and rebuild the touched buckets from it.

    With ``store_only`` the table itself is left for the caller to rebuild.
    """
    _, keys, _, observe = INCREMENTAL_TABLES[name]
    store = observation_store(table_root, name)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = incremental.append_observations(observe(batch), batch_id, store, keys, n_buckets)
        if not store_only:
            incremental.recompute_history(spark, rows, store, table_path(table_root, name), _bucketed(name, n_buckets),
                                          CURATED_LAYOUT[name][1])
    return apply


def apply_observations(spark: SparkSession, table_root: str, frames: dict[str, DataFrame], batch_id: int,
                       n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply one delivery of observation rows (keyed by source table name) outside a stream."""
    run_together([
        partial(table_applier(spark, table_root, name, n_buckets), frames[source], batch_id)
        for name, (source, _, _, _) in INCREMENTAL_TABLES.items() if source in frames
    ])


def start_rejects(spark: SparkSession, table_root: str, checkpoint_root: str):
    """Start appending the observation rows that no dimension or fact can take to the table ``rejected_rows``.

    One stream over the four observation tables, so every rejected row is stored once, however
    often the job runs.
    """
    rejects = model.rejected_rows({name: observation_stream(spark, table_root, name) for name in model.REJECTABLE})
    return streams.start_sink(rejects, table_root, checkpoint_root, REJECTS)


def _rebuild(spark: SparkSession, table_root: str, name: str, n_buckets: int) -> None:
    store = observation_store(table_root, name)
    if has_data(spark, store):
        rows = _bucketed(name, n_buckets)(spark.read.parquet(store).drop(incremental.BATCH_ID))
        layout.write_buckets(rows, table_path(table_root, name), CURATED_LAYOUT[name][1], touched_only=True)


def _curate(spark: SparkSession, table_root: str, checkpoint_root: str, n_buckets: int, rebuild: bool) -> DataFrame:
    streams.await_all([
        incremental.start_stream(observation_stream(spark, table_root, source), os.path.join(checkpoint_root, f"curate_{name}"),
                                 table_applier(spark, table_root, name, n_buckets, store_only=rebuild))
        for name, (source, _, _, _) in INCREMENTAL_TABLES.items()
    ] + [start_rejects(spark, table_root, checkpoint_root)])
    if rebuild:
        run_together([partial(_rebuild, spark, table_root, name, n_buckets) for name in CURATED_LAYOUT])
    return table_counts(spark, table_root, CURATED_TABLES)


def curate(spark: SparkSession, table_root: str, checkpoint_root: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rebuild the dimensions and the fact from all observation rows.

    Rows with a NULL key or sequence go to ``rejected_rows``. Later calls of ``curate_incremental``
    carry on from the tables written here.
    """
    return _curate(spark, table_root, checkpoint_root, n_buckets, rebuild=True)


def curate_incremental(spark: SparkSession, table_root: str, checkpoint_root: str,
                       n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Apply the observation rows that arrived since the last run to the stored fact and dimensions.

    One stream per target and one for the rejected rows, each with its own checkpoint; they run concurrently. The stored fact keeps its lineage
    columns (path and array position) so that ties between a stored row and a new one are
    broken exactly as in one batch.
    """
    return _curate(spark, table_root, checkpoint_root, n_buckets, rebuild=False)


def flattened_schemas(valid_wide: DataFrame) -> list[tuple[str, int, str, str]]:
    """(table, ordinal, column, type) of the four flattened tables as they are written."""
    rows = []
    for name, df in streams.flattened(valid_wide).items():
        rows += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return rows
