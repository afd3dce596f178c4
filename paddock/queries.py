"""Ready-made questions over a folder of tables, each a function of (spark, tables_dir).

``tables_dir`` holds Parquet tables named ``<table>.parquet``: ``race_files`` (a log of file
writes into the landing directory: file_id, path, modified_at, size_bytes, content),
``fetch_requests``, ``api_responses`` and a generic ``events`` table for the SCD operators.
Every function reads whole tables and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import layout, scd
from paddock.plans import analysis, documents, flatten, history, jobs, model, summaries
from paddock.plans.race_run import RaceRun
from paddock.functions.rescue import race_document_schema
from paddock.sources import landing
from paddock.sources import fetch as fetching


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def race_run(spark: SparkSession, tables_dir: str) -> RaceRun:
    """One batch run over the landing directory that ``race_files`` describes."""
    return RaceRun(landing.landed_from_writes(table(spark, tables_dir, "race_files")))


# --- landed files and raw documents -------------------------------------------------------

def file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.file_selection(table(spark, tables_dir, "race_files"))


def raw_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = landing.landed_from_writes(table(spark, tables_dir, "race_files"))
    return documents.raw_race_view(documents.raw_documents(listing))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.quarantine(race_run(spark, tables_dir).raw).drop("load_date_time")


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.quarantine_report(race_run(spark, tables_dir).raw)


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantined = documents.quarantine(race_run(spark, tables_dir).raw)
    return analysis.replay_quarantine(quarantined, race_document_schema(points_type="double"))


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.duplicate_content(landing.landed_from_writes(table(spark, tables_dir, "race_files")))


def valid_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.valid_races(race_run(spark, tables_dir).valid_wide)


def latest_file_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.latest_file_per_race(documents.valid_races(race_run(spark, tables_dir).valid_wide))


def stream_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes that daily incremental ingest never read because their path had been seen."""
    return landing.unread_writes(table(spark, tables_dir, "race_files"))


def flattened_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns of the four flattened tables, taken from the checked plans over the data."""
    rows = jobs.flattened_schemas(race_run(spark, tables_dir).valid_wide)
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


# --- flattened observations ---------------------------------------------------------------

def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).results.select(*flatten.RESULT_COLUMNS)


def race_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).drivers.select(*flatten.DRIVER_COLUMNS)


def race_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).teams.select(*flatten.TEAM_TUPLE)


def race_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).circuits.select(*flatten.CIRCUIT_COLUMNS)


def late_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.late_observations(race_run(spark, tables_dir).drivers)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation row that the dimensions and the fact leave out, with its reason and origin."""
    run = race_run(spark, tables_dir)
    return model.rejected_rows({"race_drivers": run.drivers, "race_teams": run.teams, "race_circuits": run.circuits,
                                "race_results_unnested": run.results})


def scd_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.scd_rejects(rejected_rows(spark, tables_dir))


def result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.result_history(race_run(spark, tables_dir).valid_wide)


# --- dimensions and fact ------------------------------------------------------------------

def dim_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).dim_drivers


def dim_drivers_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_drivers(race_run(spark, tables_dir).drivers, track=model.DRIVER_ATTRS)


def dim_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).dim_teams


def dim_teams_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_teams(race_run(spark, tables_dir).team_rows, track=model.TEAM_ATTRS)


def dim_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).dim_circuits


def dim_circuits_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_circuits(race_run(spark, tables_dir).circuits, track=model.CIRCUIT_ATTRS)


def lap_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.lap_record_history(race_run(spark, tables_dir).circuits)


def current_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = race_run(spark, tables_dir)
    return model.current_dimensions(run.dim_drivers, run.dim_teams, run.dim_circuits)


def fact_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).fact


def unmatched_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = race_run(spark, tables_dir)
    return analysis.unmatched_facts(run.fact, run.dim_drivers, run.dim_teams, run.dim_circuits)


def mid_season_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.mid_season_transfers(race_run(spark, tables_dir).fact)


def missing_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.missing_rounds(documents.valid_races(race_run(spark, tables_dir).valid_wide))


def teammate_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.teammate_duels(race_run(spark, tables_dir).fact)


def keyed_layout_write(spark: SparkSession, tables_dir: str, path: str, n_buckets: int = 64) -> DataFrame:
    """Store the fact at ``path`` in ``n_buckets`` race_id buckets and read it back."""
    fact = layout.with_bucket(race_run(spark, tables_dir).fact, ["race_id"], n_buckets)
    layout.write_buckets(fact, path, ["race_id", "driver_id"])
    return spark.read.parquet(path).select("race_id", "driver_id", "driver_race_points", layout.BUCKET)


# --- summaries ----------------------------------------------------------------------------

def driver_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).driver_summary()


def driver_summary_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).driver_summary(best_order="text").drop("refreshed_at")


def team_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).team_summary()


def circuit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_run(spark, tables_dir).circuit_summary()


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.season_standings(race_run(spark, tables_dir).driver_summary())


def results_as_raced(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = race_run(spark, tables_dir)
    return summaries.results_as_raced(run.fact, run.dim_drivers, run.dim_teams, run.dim_circuits)


def championship_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = race_run(spark, tables_dir)
    return summaries.championship_by_round(run.fact, analysis.race_bases(documents.valid_races(run.valid_wide)))


def standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.standings(race_run(spark, tables_dir).driver_summary())


def driver_career(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = race_run(spark, tables_dir)
    return summaries.driver_career(run.fact, run.dim_drivers)


def circuit_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = race_run(spark, tables_dir)
    return summaries.circuit_winners(run.fact, run.dim_drivers, run.dim_teams, run.dim_circuits)


def fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.fetch_attempts(table(spark, tables_dir, "fetch_requests"), table(spark, tables_dir, "api_responses"))


# --- generic slowly changing dimensions over events ---------------------------------------

EVENT_TIEBREAK = ["event_id", "event_type", "value", "props"]
EVENT_COLUMNS = ["user_id", "event_type", "event_id", "value", "props"]


def event_day(ts):
    """History windows over events partition by (user, day), so one busy user spreads out."""
    return F.date_trunc("day", ts)


def scd1_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = table(spark, tables_dir, "events")
    return scd.scd1(events, ["user_id"], "ts", EVENT_TIEBREAK,
                    columns=["user_id", "event_id", "ts", "event_type", "value", "props"])


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = table(spark, tables_dir, "events")
    return scd.scd2(events, ["user_id"], "ts", EVENT_TIEBREAK, track=["event_type"], columns=EVENT_COLUMNS,
                    chunk_by=event_day)


def scd2_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = table(spark, tables_dir, "events")
    return scd.scd2(events, ["user_id"], "ts", EVENT_TIEBREAK, track=None, columns=EVENT_COLUMNS,
                    chunk_by=event_day)


def scd2_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.current(scd2_history(spark, tables_dir)).drop(scd.END)


# --- fetching -----------------------------------------------------------------------------

def fetch_live_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call the live results API for every queued request, spread over the executors."""
    requests = table(spark, tables_dir, "fetch_requests")
    fetched = fetching.fetch_documents(requests, fetching.http_transport(timeout_seconds=2.0))
    return fetched.select("request_id", "url", "sent", "status_code", "ok", "body_bytes", "error")


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

# Latest event per user: greatest (ts, event_id, event_type, value, props), NULLs lowest.
LATEST_EVENT_PER_USER_SQL = """
SELECT user_id, event_id, ts, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC,
         event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
"""

_KEPT_EVENTS = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC,
           event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1)
"""

# Event-type history per user: a version opens when event_type changes (NULL equals NULL).
EVENT_TYPE_HISTORY_SQL = _KEPT_EVENTS + """
, marked AS (
  SELECT *, lag(event_type) OVER w AS prev_type, row_number() OVER w AS pos
  FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY ts))
, versions AS (SELECT * FROM marked WHERE pos = 1 OR prev_type IS DISTINCT FROM event_type)
SELECT user_id, event_type, event_id, value, props, ts AS __START_AT,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS __END_AT
FROM versions
"""

# Every kept (user, ts) row is a version.
EVENT_ALL_VERSIONS_SQL = _KEPT_EVENTS + """
SELECT user_id, event_type, event_id, value, props, ts AS __START_AT,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS __END_AT
FROM kept
"""

OPEN_EVENT_VERSIONS_SQL = (
    "SELECT user_id, event_type, event_id, value, props, __START_AT FROM ("
    + EVENT_TYPE_HISTORY_SQL + ") WHERE __END_AT IS NULL"
)

# Per write: on disk (latest of its path) and read (on disk, '.json', not empty).
LANDING_FILE_SELECTION_SQL = """
SELECT file_id, path, rn = 1 AS on_disk, rn = 1 AND ends_with(path, '.json') AND size_bytes > 0 AS read
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn FROM race_files)
"""

# URL and last recorded answer per queued request.
REQUEST_STATUS_SQL = """
WITH last AS (
  SELECT request_id, status_code, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, status_code DESC NULLS LAST) AS rn
    FROM api_responses) WHERE rn = 1),
req AS (
  SELECT *, CASE WHEN round IS NOT NULL
           THEN regexp_replace(base_url, '/$', '') || '/' || season || '/' || round || '/race' END AS url
  FROM fetch_requests)
SELECT r.request_id, r.url, r.url IS NOT NULL AS sent,
       CAST(CASE WHEN r.url IS NOT NULL THEN l.status_code END AS INTEGER) AS status_code,
       coalesce(r.url IS NOT NULL AND l.status_code = 200, false) AS ok,
       CAST(CASE WHEN r.url IS NOT NULL THEN strlen(l.body) END AS BIGINT) AS body_bytes
FROM req r LEFT JOIN last l USING (request_id)
"""

# Non-empty .json writes never read by daily runs: not the last write of the path's first day.
UNREAD_WRITES_SQL = """
WITH j AS (SELECT * FROM race_files WHERE ends_with(path, '.json')),
f AS (
  SELECT path, file_id AS read_id, size_bytes AS read_size, content AS read_content FROM (
    SELECT *, row_number() OVER (PARTITION BY path
           ORDER BY CAST(timezone('UTC', modified_at) AS DATE), modified_at DESC, file_id DESC) AS rn
    FROM j) WHERE rn = 1)
SELECT j.file_id, j.path, j.modified_at,
       coalesce(f.read_size > 0 AND j.content = f.read_content, false) AS same_content
FROM j JOIN f USING (path) WHERE j.size_bytes > 0 AND j.file_id <> f.read_id
"""

# Read files whose text equals another read file's.
DUPLICATE_FILES_SQL = """
WITH disk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
                 FROM race_files)
  WHERE rn = 1 AND ends_with(path, '.json') AND size_bytes > 0),
g AS (SELECT content, count(*) AS group_size, min(path) AS group_first_path FROM disk
      GROUP BY content HAVING count(*) >= 2)
SELECT d.path AS source_path, g.group_first_path, g.group_size FROM disk d JOIN g USING (content)
"""

# Attempts, timeouts, final status and wait per queued request.
FETCH_ATTEMPTS_SQL = """
WITH a AS (
  SELECT request_id, count(*) AS attempts, count(*) FILTER (WHERE status_code IS NULL) AS timeouts,
         arg_max(status_code, attempt) AS final_status, arg_max(received_at, attempt) AS last_at
  FROM api_responses GROUP BY request_id)
SELECT r.request_id, r.series, r.season, r.round, coalesce(a.attempts, 0) AS attempts,
       coalesce(a.timeouts, 0) AS timeouts, a.final_status,
       (epoch_us(a.last_at) - epoch_us(r.requested_at)) / 1000000.0 AS seconds_to_final
FROM fetch_requests r LEFT JOIN a USING (request_id)
"""

REFERENCE_SQL: dict[str, str] = {
    "fetch_attempts": FETCH_ATTEMPTS_SQL,
    "scd1_latest": LATEST_EVENT_PER_USER_SQL,
    "incremental_scd1_events": LATEST_EVENT_PER_USER_SQL,
    "scd2_history": EVENT_TYPE_HISTORY_SQL,
    "incremental_scd2_events_late": EVENT_TYPE_HISTORY_SQL,
    "scd2_all_columns": EVENT_ALL_VERSIONS_SQL,
    "scd2_current": OPEN_EVENT_VERSIONS_SQL,
    "file_selection": LANDING_FILE_SELECTION_SQL,
    "fetch_documents": REQUEST_STATUS_SQL,
    "stream_overwrites": UNREAD_WRITES_SQL,
    "duplicate_content": DUPLICATE_FILES_SQL,
}
