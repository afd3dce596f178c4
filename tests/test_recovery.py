"""Quarantined documents that come back, and the rejected rows that the curate jobs keep."""

from __future__ import annotations

import copy
import json
import os

import pytest
from pyspark.sql import functions as F

from paddock.functions.rescue import parse_with_rescue
from paddock.plans import jobs, model, recovery


def _document(race: str, drivers: dict[str, float | int], date: str | None = "2025-03-01") -> dict:
    """A made-up race document with one result for each driver."""
    results = [{"position": str(i), "points": points, "driver": {"driverId": driver, "name": driver}, "team": {"teamId": "t", "teamName": "T"}}
               for i, (driver, points) in enumerate(drivers.items(), 1)]
    return {"season": 2025, "races": {"raceId": race, "date": date, "round": "1", "circuit": [{"circuitId": "c", "circuitName": "C"}], "results": results}}


def _land(root: str, name: str, document: dict | str, time: int) -> None:
    os.makedirs(root, exist_ok=True)
    path = os.path.join(root, f"{name}.json")
    with open(path, "w") as file:
        file.write(document if isinstance(document, str) else json.dumps(document))
    os.utime(path, (time, time))


def test_new_keys_are_ignored_unless_they_look_misspelt(spark):
    new, misspelt, nested = (copy.deepcopy(_document("r", {"a": 1})) for _ in range(3))
    new["sprint"] = {"raceid": 1}
    new["races"]["results"][0]["penalty"] = 5
    misspelt["Season"] = 2025
    nested["races"]["results"][0]["driver"]["DRIVERID"] = "x"
    texts = [json.dumps(d) for d in (new, misspelt, nested)] + ['{"season": "x", "new": 1}']
    parsed = parse_with_rescue(spark.createDataFrame(enumerate(texts), "at int, value string"), new_keys=True).orderBy("at").collect()
    assert [r.reason for r in parsed] == [None, "unknown_field", "unknown_field", "type_mismatch"]
    assert [list(r.fields) for r in parsed] == [[], ["Season"], ["races.results[].driver.DRIVERID"], []]
    assert parsed[0].doc.races.raceId == "r"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """One run over seven files: valid, half points in between and after, a new key, a misspelt key, no date, no JSON."""
    base = tmp_path_factory.mktemp("recovery")
    landing, tables, checkpoints = (str(base / name) for name in ("landing", "tables", "checkpoints"))
    _land(landing, "old", _document("r1", {"a": 25, "b": 18}), 1_000)
    _land(landing, "half", _document("r1", {"a": 12.5, "b": 9}), 2_000)
    _land(landing, "newest", _document("r1", {"a": 26}), 3_000)
    _land(landing, "sprint", {**_document("r2", {"a": 7.5, None: 1}), "sprint": True}, 1_000)
    _land(landing, "misspelt", {**_document("r3", {"a": 1}), "Season": 2025}, 1_000)
    _land(landing, "undated", _document("r4", {"b": 3}, date=None), 1_000)
    _land(landing, "broken", '{"season": ', 1_000)
    jobs.full_run(spark, landing, tables, checkpoints, "2025-06-01 00:00:00")
    return landing, tables, checkpoints


def _fact(spark, tables: str) -> dict[tuple[str, str], float]:
    return {(r.race_id, r.driver_id): r.driver_race_points for r in jobs.read_table(spark, tables, "fact_race_results").collect()}


def _rejects(rows) -> dict[tuple[str, str], int]:
    return {(r.source_table, r.reason): r["rows"] for r in model.scd_rejects(rows).collect()}


def test_recovery_and_rejects(spark, stored):
    landing, tables, checkpoints = stored
    undated = {("race_drivers", "null_sequence"): 1, ("race_teams", "null_sequence"): 1, ("race_circuits", "null_sequence"): 1}
    assert _rejects(jobs.read_table(spark, tables, jobs.REJECTS)) == undated
    assert _fact(spark, tables) == {("r1", "a"): 26, ("r1", "b"): 18, ("r4", "b"): 3}

    assert recovery.recover(spark, tables) == 2
    expected = {("r1", "a"): 26, ("r1", "b"): 9, ("r2", "a"): 7.5, ("r4", "b"): 3}  # the newer valid document keeps its row
    assert _fact(spark, tables) == expected
    after = recovery.race_tables(spark, tables)
    assert {os.path.basename(r.source_path) for r in after["race_raw_quarantined"].collect()} == {"misspelt.json", "broken.json"}
    assert after["race_results_valid"].count() == 5 and after["race_results_unnested"].count() == 8
    nameless = {("race_drivers", "null_key"): 1, ("race_results", "null_key"): 1}
    assert _rejects(after[jobs.REJECTS]) == {**undated, **nameless}
    summary = jobs.read_table(spark, tables, "driver_performance_summary").where("driver_id = 'a'").first()
    assert (summary.races_entered, summary.total_points) == (2, 33.5)

    assert recovery.recover(spark, tables) == 0
    assert _fact(spark, tables) == expected

    # A full rebuild and a run without new files keep what was recovered, and every rejected row once.
    jobs.curate(spark, tables, checkpoints)
    assert _fact(spark, tables) == expected
    assert _rejects(jobs.read_table(spark, tables, jobs.REJECTS)) == undated

    _land(landing, "correction", _document("r2", {"a": 8}), 4_000)
    jobs.full_run(spark, landing, tables, checkpoints, "2025-06-02 00:00:00")
    assert _fact(spark, tables) == {**expected, ("r2", "a"): 8}


def test_a_failed_refresh_keeps_the_old_summary(spark, stored):
    _, tables, _ = stored
    path = jobs.table_path(tables, "kept_summary")
    jobs.layout.replace_table(spark.range(5), path)
    fails = spark.range(3).withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped on purpose")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped on purpose"):
        jobs.layout.replace_table(fails, path)
    assert jobs.read_table(spark, tables, "kept_summary").count() == 5
    jobs.layout.replace_table(spark.range(2), path)
    assert jobs.read_table(spark, tables, "kept_summary").columns == ["id"] and jobs.read_table(spark, tables, "kept_summary").count() == 2
