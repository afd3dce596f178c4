"""Physical plans: pushed filters, no row-at-a-time Python, every window partitioned."""

from __future__ import annotations

import os

from paddock.operators import scd
from paddock.plans import summaries
from paddock.plans.race_run import RaceRun
from paddock.sources import landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_dimension_filter_reaches_the_scan(spark, tmp_path, sf001):
    events = spark.read.parquet(os.path.join(sf001, "events.parquet"))
    hist = scd.scd2(events, ["user_id"], "ts", ["event_id"], track=["event_type"], columns=["user_id", "event_type"])
    hist.write.parquet(str(tmp_path / "hist"))
    plan = _plan(scd.current(spark.read.parquet(str(tmp_path / "hist"))))
    assert "PushedFilters: [IsNull(__END_AT)]" in plan


def test_summary_plan_stays_in_the_jvm(spark, sf001):
    run = RaceRun(landing.landed_from_writes(spark.read.parquet(os.path.join(sf001, "race_files.parquet"))))
    plan = _plan(summaries.driver_summary(run.fact, run.dim_drivers, run.dim_teams))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("], [], [" not in w for w in windows)


def test_scan_reads_only_needed_columns(spark, sf001):
    writes = spark.read.parquet(os.path.join(sf001, "race_files.parquet"))
    plan = _plan(landing.file_selection(writes))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("content" not in s for s in schemas)


def test_summaries_shuffle_only_the_results_columns_they_read(spark, sf001):
    run = RaceRun(landing.landed_from_writes(spark.read.parquet(os.path.join(sf001, "race_files.parquet"))))
    assert "driver_race_fast_lap" in _plan(run.fact)
    assert "driver_race_fast_lap" not in _plan(run.driver_summary())
    assert "driver_race_fast_lap" not in _plan(run.team_summary())
    assert "driver_race_points" not in _plan(run.circuit_summary())
