"""Analyses over landed files and curated tables, checked against direct formulations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import golden
from paddock import queries as q
from paddock.plans import analysis
from paddock.plans.race_run import RaceRun


def test_late_observations_equal_one_window_per_driver(spark, sf001):
    rows = q.race_run(spark, sf001).drivers.where("driver_id IS NOT NULL AND race_date IS NOT NULL")
    w = Window.partitionBy("driver_id").orderBy(F.unix_micros("source_file_load_date")).rangeBetween(
        Window.unboundedPreceding, -1)
    plain = rows.withColumn("latest_before", F.max("race_date").over(w)).where("latest_before > race_date").select(
        "source_path", "result_index", "driver_id", "race_date", "latest_before")
    split = q.late_observations(spark, sf001)
    assert split.count() > 0
    assert sorted(plain.collect()) == sorted(split.collect())


def test_duplicate_content_groups_identical_texts(spark):
    t = dt.datetime(2025, 1, 1)
    listing = spark.createDataFrame(
        [("b.json", "b.json", t, "{}"), ("a.json", "a.json", t, "{}"), ("c.json", "c.json", t, "{ }"),
         ("d.json", "d.json", t, "{}")],
        "source_path string, source_file_name string, source_file_load_date timestamp, value string")
    got = {r.source_path: (r.group_first_path, r.group_size) for r in analysis.duplicate_content(listing).collect()}
    assert got == {"a.json": ("a.json", 3), "b.json": ("a.json", 3), "d.json": ("a.json", 3)}


@pytest.fixture(scope="module")
def run(spark):
    return RaceRun(spark.createDataFrame(golden.listing_rows(), golden.LISTING_SCHEMA))


def test_mid_season_transfer(run):
    got = [(r.season_year, r.driver_id, list(r.teams), r.races) for r in analysis.mid_season_transfers(run.fact).collect()]
    assert got == [(2024, "d2", ["t1", "t2"], 2)]


def test_no_unmatched_facts_when_every_key_is_current(run):
    assert analysis.unmatched_facts(run.fact, run.dim_drivers, run.dim_teams, run.dim_circuits).count() == 0


def test_unmatched_fact_names_the_missing_dimensions(spark, run):
    no_teams = run.dim_teams.where("team_id = 't1'")
    got = {(r.race_id, r.driver_id): list(r.missing)
           for r in analysis.unmatched_facts(run.fact, run.dim_drivers, no_teams, run.dim_circuits).collect()}
    assert got == {("r1", "d3"): ["team"], ("r2", "d2"): ["team"], ("r2", "d3"): ["team"], ("r3", "d3"): ["team"]}


def test_quarantine_report_shares(spark, sf001):
    report = q.quarantine_report(spark, sf001)
    raw = q.race_run(spark, sf001).raw
    assert report.agg(F.sum("files")).first()[0] == raw.where("reason IS NOT NULL").count()
    assert report.where("share <= 0 OR share > 1").count() == 0


def test_circuit_winners(run):
    from paddock.plans import summaries

    got = sorted((r.circuit_id, r.race_id, r.driver_id, r.team_name)
                 for r in summaries.circuit_winners(run.fact, run.dim_drivers, run.dim_teams, run.dim_circuits).collect())
    assert got == [("c1", "r1", "d1", "Alpha Works"), ("c2", "r2", "d2", "Beta")]
