"""Flatten valid race documents into the four observation tables.

All four read the stored valid table (``documents.valid_races_wide``), which keeps the circuit
and results arrays:

* ``race_results``   one row per element of ``results`` (0-based ``result_index``);
* ``race_drivers``   the driver attributes of every result, not deduplicated;
* ``team_observations`` the team attributes of every result, with lineage;
  ``race_teams`` their distinct tuples per race date and load;
* ``race_circuits``  element 0 of ``circuit`` for every valid document, even without results.

A null or empty ``results`` array gives no result, driver or team row. Every cast is strict
and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.casts import narrow_int, strict_date

RESULT_COLUMNS = [
    "source_path", "result_index", "season_year", "race_id", "driver_id", "team_id", "circuit_id",
    "race_name", "race_round", "race_date", "race_time", "driver_race_grid_position",
    "driver_race_final_position", "driver_race_points", "driver_race_fast_lap",
    "driver_race_gap_with_win_time", "source_file_load_date",
]
DRIVER_COLUMNS = [
    "source_path", "result_index", "driver_id", "name", "surname", "short_name", "nationality",
    "birthday", "number", "race_date", "source_file_load_date",
]
TEAM_TUPLE = [
    "team_id", "name", "nationality", "first_appearance", "constructors_championships",
    "drivers_championships", "race_date",
]
CIRCUIT_COLUMNS = [
    "source_path", "circuit_id", "name", "city", "country", "length", "corners",
    "first_participation_year", "lap_record", "fastest_lap_driver_id", "fastest_lap_team_id",
    "fastest_lap_year", "race_date", "source_file_load_date",
]


def _exploded(valid_wide: DataFrame, *keep: str) -> DataFrame:
    return valid_wide.select(
        *keep,
        F.posexplode("results_nested").alias("result_index", "r"),
    ).withColumn("result_index", F.col("result_index").cast("int"))


def race_results(valid_wide: DataFrame) -> DataFrame:
    """One row per result element with race header and the three foreign keys (+ load time)."""
    rows = _exploded(
        valid_wide, "source_path", "season_year", "race_id", "race_name", "race_round", "race_date",
        "race_time", "source_file_load_date", "load_date_time",
        F.get(F.col("circuit_nested"), 0).getField("circuitId").alias("circuit_id"),
    )
    r = F.col("r")
    return rows.select(
        "source_path",
        "result_index",
        narrow_int(F.col("season_year")).alias("season_year"),
        "race_id",
        r.driver.driverId.alias("driver_id"),
        r.team.teamId.alias("team_id"),
        "circuit_id",
        "race_name",
        "race_round",
        "race_date",
        "race_time",
        r.grid.alias("driver_race_grid_position"),
        r.position.alias("driver_race_final_position"),
        r.points.cast("float").alias("driver_race_points"),
        r.fastLap.alias("driver_race_fast_lap"),
        r.time.alias("driver_race_gap_with_win_time"),
        "source_file_load_date",
        "load_date_time",
    )


def race_drivers(valid_wide: DataFrame) -> DataFrame:
    """Driver attributes as observed in each race (+ load time)."""
    rows = _exploded(valid_wide, "source_path", "race_date", "source_file_load_date", "load_date_time")
    d = F.col("r.driver")
    return rows.select(
        "source_path",
        "result_index",
        d.driverId.alias("driver_id"),
        d.getField("name").alias("name"),
        d.surname.alias("surname"),
        d.shortName.alias("short_name"),
        d.nationality.alias("nationality"),
        strict_date(d.birthday).alias("birthday"),
        narrow_int(d.number).alias("number"),
        "race_date",
        "source_file_load_date",
        "load_date_time",
    )


def team_observations(valid_wide: DataFrame) -> DataFrame:
    """Team attributes of every result element, with lineage for tie-breaking."""
    rows = _exploded(valid_wide, "source_path", "race_date", "source_file_load_date", "load_date_time")
    t = F.col("r.team")
    return rows.select(
        t.teamId.alias("team_id"),
        t.teamName.alias("name"),
        t.nationality.alias("nationality"),
        narrow_int(t.firstAppareance).alias("first_appearance"),
        narrow_int(t.constructorsChampionships).alias("constructors_championships"),
        narrow_int(t.driversChampionships).alias("drivers_championships"),
        "race_date",
        "load_date_time",
        "source_file_load_date",
        "source_path",
        "result_index",
    )


def race_teams(valid_wide: DataFrame) -> DataFrame:
    """Distinct team tuples per race date and load time (lineage does not widen the tuple)."""
    return team_observations(valid_wide).select(*TEAM_TUPLE, "load_date_time").distinct()


def race_circuits(valid_wide: DataFrame) -> DataFrame:
    """Element 0 of the circuit array of every valid document (+ load time)."""
    c = F.get(F.col("circuit_nested"), 0)
    return valid_wide.select(
        "source_path",
        c.getField("circuitId").alias("circuit_id"),
        c.getField("circuitName").alias("name"),
        c.getField("city").alias("city"),
        c.getField("country").alias("country"),
        c.getField("circuitLength").alias("length"),
        narrow_int(c.getField("corners")).alias("corners"),
        narrow_int(c.getField("firstParticipationYear")).alias("first_participation_year"),
        c.getField("lapRecord").alias("lap_record"),
        c.getField("fastestLapDriverId").alias("fastest_lap_driver_id"),
        c.getField("fastestLapTeamId").alias("fastest_lap_team_id"),
        narrow_int(c.getField("fastestLapYear")).alias("fastest_lap_year"),
        "race_date",
        "source_file_load_date",
        "load_date_time",
    )
