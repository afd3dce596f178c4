"""End to end over the golden fixture: a late race, a correction, a rename and a transfer."""

from __future__ import annotations

import pytest

import golden
from paddock.plans import model
from paddock.plans.race_run import RaceRun


@pytest.fixture(scope="module")
def run(spark):
    return RaceRun(spark.createDataFrame(golden.listing_rows(), golden.LISTING_SCHEMA))


def test_counts(run):
    assert run.raw.where("reason IS NULL").count() == 4
    assert run.raw.where("reason IS NOT NULL").count() == 0
    assert run.results.count() == 11
    assert run.drivers.count() == 11
    assert run.teams.count() == 8
    assert run.circuits.count() == 4
    assert run.fact.count() == 8


def test_versions(run):
    assert run.dim_drivers.count() == 8
    assert run.dim_teams.count() == 6
    assert run.dim_circuits.count() == 3
    assert model.dim_drivers(run.drivers, track=model.DRIVER_ATTRS).count() == 5
    assert model.dim_teams(run.team_rows, track=model.TEAM_ATTRS).count() == 3
    assert model.dim_circuits(run.circuits, track=model.CIRCUIT_ATTRS).count() == 3


def test_late_race_splits_history(run):
    tracked = model.dim_drivers(run.drivers, track=model.DRIVER_ATTRS).where("driver_id = 'd3'").orderBy("__START_AT")
    rows = [(r["number"], str(r["__START_AT"]), None if r["__END_AT"] is None else str(r["__END_AT"])) for r in tracked.collect()]
    assert rows == [(30, "2024-03-02", "2024-03-09"), (33, "2024-03-09", "2025-03-01"), (30, "2025-03-01", None)]


def test_driver_summary(run):
    numeric = {(r.season_year, r.driver_id, r.team_id): r for r in run.driver_summary().collect()}
    text = {(r.season_year, r.driver_id, r.team_id): r.best_finish_position
            for r in run.driver_summary(best_order="text").collect()}
    expected = {
        (2024, "d1", "t1"): (2, 1, 1, 25.0, 1.0, 1, "1"),
        (2024, "d2", "t1"): (1, 0, 0, 0.0, 11.0, 11, "11"),
        (2024, "d2", "t2"): (1, 1, 1, 25.0, 1.0, 1, "1"),
        (2024, "d3", "t2"): (2, 0, 1, 16.0, 6.5, 3, "10"),
        (2025, "d1", "t1"): (1, 0, 0, 12.0, 4.0, 4, "4"),
        (2025, "d3", "t2"): (1, 0, 1, 18.0, 2.0, 2, "2"),
    }
    assert set(numeric) == set(expected)
    for key, (races, wins, podiums, points, mean, best, best_text) in expected.items():
        r = numeric[key]
        assert (r.races_entered, r.wins, r.podiums, r.total_points, r.avg_finish_position, r.best_finish_position) == (
            races, wins, podiums, points, mean, best)
        assert text[key] == best_text


def test_team_summary(run):
    got = {r.team_id: (r.team_name, r.races_entered, r.wins, r.podiums, r.total_points, r.drivers_used)
           for r in run.team_summary().collect()}
    assert got == {"t1": ("Alpha Works", 3, 1, 1, 37.0, 2), "t2": ("Beta", 3, 1, 3, 59.0, 2)}


def test_circuit_summary(run):
    got = {r.circuit_id: (r.total_races_held, str(r.first_race_date), str(r.last_race_date), r.lap_record_time,
                          r.fastest_lap_driver_id) for r in run.circuit_summary().collect()}
    assert got == {
        "c1": (2, "2024-03-02", "2025-03-01", "1:30.000", "d2"),
        "c2": (1, "2024-03-09", "2024-03-09", "1:28.000", "d3"),
    }


def test_any_batch_order_gives_the_batch_result(spark):
    forward = RaceRun(spark.createDataFrame(golden.listing_rows("ACBD"), golden.LISTING_SCHEMA))
    backward = RaceRun(spark.createDataFrame(golden.listing_rows("DBCA"), golden.LISTING_SCHEMA))
    assert sorted(forward.dim_drivers.collect()) == sorted(backward.dim_drivers.collect())
    assert sorted(forward.fact.collect()) == sorted(backward.fact.collect())
