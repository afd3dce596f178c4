"""Classification history against a plain Python version."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from paddock import queries
from paddock.plans.history import result_history

SCHEMA = """source_path string, race_id string, source_file_load_date timestamp, results_nested array<struct<
    position: string, points: bigint, driver: struct<driverId: string>, team: struct<teamId: string>>>"""


def _versions(documents) -> set[tuple]:
    snapshots = defaultdict(dict)
    for d in sorted((d for d in documents if d.race_id is not None and d.results_nested), key=lambda d: d.source_path):
        states = {}
        for r in d.results_nested:
            if r.driver is not None and r.driver.driverId is not None:
                states[r.driver.driverId] = (r.position, r.points, r.team and r.team.teamId)
        snapshots[d.race_id][d.source_file_load_date] = states
    found = set()
    for race, by_time in snapshots.items():
        times = [*sorted(by_time), None]
        for driver in {driver for states in by_time.values() for driver in states}:
            start = None
            for time, following in zip(times, times[1:], strict=False):
                state = by_time[time].get(driver, "absent")
                start = time if start is None else start
                if following is None or by_time[following].get(driver, "absent") != state:
                    if state != "absent":
                        found.add((race, driver, *state, start, following))
                    start = None
    return found


def test_small_history(spark):
    def result(driver, position, points=1, team="t"):
        return position, points, (driver,), (team,)

    day = dt.datetime(2025, 5, 1)
    rows = [
        ("a", "r", day, [result("x", "1"), result("y", "2")]),
        ("b", "r", day + dt.timedelta(minutes=50), [result("y", "2"), result("x", "1")]),  # another order, same states
        ("c", "r", day + dt.timedelta(hours=3), [result("x", "1")]),  # y is taken out
        ("d", "r", day + dt.timedelta(hours=9), [result("x", "1", None), result("y", "2")]),
        ("e", "r", day + dt.timedelta(hours=9), [result("x", "3", None), result("x", "2", None), result("y", "2"), result(None, "9")]),  # same time
        ("f", "r", day + dt.timedelta(days=2), [result("x", "2", None), ("2", 1, ("y",), None)]),
        ("g", "r", day + dt.timedelta(days=3), []), ("h", None, day, [result("x", "1")]), ("i", "s", day, None), ("j", "q", day, [result(None, "1")]),
    ]
    valid = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in result_history(valid).collect()]
    assert len(found) == len(set(found)) == 5
    assert set(found) == _versions(valid.collect())


def test_history_of_landed_races(spark, sf001):
    found = [tuple(r) for r in queries.result_history(spark, sf001).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _versions(queries.race_run(spark, sf001).valid_wide.select("source_path", "race_id", "source_file_load_date", "results_nested").collect())
