"""Reports over small made-up facts and dimensions, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from paddock import queries
from paddock.functions.casts import strict_date, strict_int
from paddock.functions.rescue import parse_with_rescue, race_document_schema
from paddock.plans import analysis, jobs, summaries
from paddock.sources import landing


def test_season_standings_share_ranks(spark):
    rows = [(2024, "a", "A", 5.0), (2024, "a", "A", 7.0), (2024, "b", "B", 12.0), (2024, "c", "C", 1.0), (2024, "d", "D", None), (None, "a", "A", 1.0)]
    frame = spark.createDataFrame(rows, "season_year int, driver_id string, driver_name string, total_points double")
    got = {(r.season_year, r.driver_id): (r["rank"], r.total_points) for r in summaries.season_standings(frame).collect()}
    assert got == {(2024, "a"): (1, 12.0), (2024, "b"): (1, 12.0), (2024, "c"): (3, 1.0), (2024, "d"): (4, None), (None, "a"): (1, 1.0)}


def test_results_show_the_versions_of_race_day(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 10)]
    fact = spark.createDataFrame(
        [("r1", "a", 2024, day[2], "t", "c", "1", 5.0), ("r2", "a", 2024, day[5], "t", "c", "2", 4.0), ("r3", "a", 2024, None, "t", None, "3", 1.0)],
        "race_id string, driver_id string, season_year int, race_date date, team_id string, circuit_id string, "
        "driver_race_final_position string, driver_race_points double",
    )
    span = "__START_AT date, __END_AT date"
    drivers = spark.createDataFrame([("a", "Al", "X", 7, day[2], day[5]), ("a", "Al", "X", 9, day[5], None)],
                                    f"driver_id string, name string, surname string, number int, {span}")
    teams = spark.createDataFrame([("t", "Team", day[3], None)], f"team_id string, name string, {span}")
    circuits = spark.createDataFrame([("c", "Ring", "1:20", day[0], None)], f"circuit_id string, name string, lap_record string, {span}")
    got = {r.race_id: (r.driver_number, r.team_name, r.circuit_name) for r in summaries.results_as_raced(fact, drivers, teams, circuits).collect()}
    assert got == {"r1": (7, None, "Ring"), "r2": (9, "Team", "Ring"), "r3": (None, None, None)}


def test_versions_are_found_in_date_order(spark, sf001):
    """Against a comparison of every result with every version, on all races."""
    run = queries.race_run(spark, sf001)
    found = summaries.results_as_raced(run.fact, run.dim_drivers, run.dim_teams, run.dim_circuits).checkpoint()
    assert found.count() == run.fact.count()
    for dim, key, name, column in [(run.dim_drivers, "driver_id", "driver_number", "number"), (run.dim_teams, "team_id", "team_name", "name"),
                                   (run.dim_circuits, "circuit_id", "lap_record", "lap_record")]:
        version = dim.select(F.col(key).alias("k"), F.col("__START_AT").alias("a"), F.col("__END_AT").alias("b"), F.col(column).alias("v"))
        held = (F.col(key) == F.col("k")) & (F.col("a") <= F.col("race_date")) & (F.col("b").isNull() | (F.col("race_date") < F.col("b")))
        assert found.join(version, held, "left").where(~F.col(name).eqNullSafe(F.col("v"))).count() == 0
        assert found.where(F.col(name).isNotNull()).count() > 0


def test_championship_lists_drivers_who_miss_rounds(spark):
    url = "https://h.test/api/{}/2024/1/race"
    day = dt.datetime(2024, 1, 1)
    valid = spark.createDataFrame(
        [("r1", url.format("old"), day, "z"), ("r1", url.format("s"), day, "zz"), ("r2", url.format("s"), day, "b"),
         ("r3", url.format("s"), day, "c"), ("r4", "short", day, "d"), (None, url.format("s"), day, "e")],
        "race_id string, api_url string, source_file_load_date timestamp, source_path string")
    fact = spark.createDataFrame(
        [("r1", "a", 2024, 1, 5.0), ("r1", "b", 2024, 1, None), ("r2", "b", 2024, 3, 5.0), ("r3", "c", 2024, 3, 2.5),
         ("r4", "a", 2024, 4, 9.0), ("r2", "d", None, 3, 9.0), ("r2", "d", 2024, None, 9.0)],
        "race_id string, driver_id string, season_year int, race_round int, driver_race_points float")
    got = sorted(tuple(r)[2:] for r in summaries.championship_by_round(fact, analysis.race_bases(valid)).collect())
    assert got == [(1, "a", 5.0, 1, 0.0), (1, "b", 0.0, 2, 5.0), (3, "a", 5.0, 1, 0.0), (3, "b", 5.0, 1, 0.0), (3, "c", 2.5, 3, 2.5)]


def test_casts_refuse_a_final_line_break(spark):
    row = spark.createDataFrame([("1\n", "2024-03-02\n", "+7", "2024-03-02")], "a string, b string, c string, d string").select(
        strict_int(F.col("a")), strict_date(F.col("b")), strict_int(F.col("c")), strict_date(F.col("d"))).first()
    assert tuple(row) == (None, None, 7, dt.date(2024, 3, 2))


def test_only_a_number_may_stand_for_text(spark):
    texts = ['{"api": true}', '{"api": {"a": 1}}', '{"races": {"raceName": [1]}}', '{"races": {"results": [{"points": "NaN"}]}}', '{"api": 5}', '{"api": null}']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    for schema in (race_document_schema(), race_document_schema(points_type="double")):
        reasons = {r.i: r.reason for r in parse_with_rescue(frame, schema=schema).select("i", "reason").collect()}
        assert reasons == dict.fromkeys(range(4), "type_mismatch") | {4: None, 5: None}


def test_file_names_survive_ingest(spark, tmp_path):
    name = "racé x%+1.json"
    folder = tmp_path / "my landing"
    folder.mkdir()
    (folder / name).write_text("{}", encoding="utf-8")
    row = landing.scan_directory(spark, str(folder)).first()
    assert (row.source_path, row.source_file_name) == (name, name)


def test_a_days_last_write_counts_for_any_file_limit(spark, tmp_path):
    rows = [(i, "p.json", dt.datetime(2025, 1, 1, 8 + i), 13, '{"season": %d}' % i, dt.date(2025, 1, 1)) for i in range(4)]
    log = spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp, size_bytes long, content string, delivery_day date")
    log.repartitionByRange(4, "file_id").write.parquet(str(tmp_path / "log"))
    assert len([f for f in os.listdir(tmp_path / "log") if f.endswith(".parquet")]) > 1
    for limit in (1, 1000):
        root = str(tmp_path / f"tables{limit}")
        jobs.ingest_write_log(spark, str(tmp_path / "log"), root, str(tmp_path / f"ck{limit}"), max_files_per_trigger=limit, only={"raw_race"})
        assert [r.season for r in spark.read.parquet(root + "/raw_race").collect()] == [3]


def test_missing_rounds_lists_each_gap(spark):
    url = "https://h.test/api/s3/2023/{}/race"
    rows = [(url.format(n), 2023, n) for n in (2, 2, 3, 7)] + [(url.format(1), 2024, 1), ("a/b", 2023, 9), (url.format(9), None, 9), (None, 2023, 9)]
    valid = spark.createDataFrame(rows, "api_url string, season_year long, race_round int")
    base = "https://h.test/api/s3"
    assert sorted(tuple(r) for r in analysis.missing_rounds(valid).collect()) == [(base, 2023, 1, 1, 1), (base, 2023, 4, 6, 3)]


def test_teammate_duels_count_every_pair(spark):
    rows = [(2024, "r1", "t", "a", "1"), (2024, "r1", "t", "b", "2"), (2024, "r1", "t", "c", "NC"), (2024, "r2", "t", "b", "3"),
            (2024, "r2", "t", "a", "10"), (2024, "r2", "u", "c", "1"), (None, "r3", "t", "a", "1"), (None, "r3", "t", "b", "2")]
    fact = spark.createDataFrame(rows, "season_year int, race_id string, team_id string, driver_id string, driver_race_final_position string")
    got = sorted(tuple(r) for r in summaries.teammate_duels(fact).collect())
    assert got == [(2024, "t", "a", "b", 2, 1, 1), (2024, "t", "a", "c", 1, 0, 0), (2024, "t", "b", "c", 1, 0, 0)]
