"""The curated star schema: three history-keeping dimensions and the latest-state results fact.

Dimensions are sequenced by race date, so a race that arrives late takes its place in history;
the fact is sequenced by load time, so the most recently loaded document wins. Ties on the
sequence are broken by file time, then path, then position in the results array.

By default every kept row opens a version (``track=None``); pass ``track`` to keep compact
history that opens a version only on a change.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import scd
from paddock.operators.schema import declared

DRIVER_ATTRS = ["name", "surname", "short_name", "nationality", "birthday", "number"]
TEAM_ATTRS = ["name", "nationality", "first_appearance", "constructors_championships", "drivers_championships"]
CIRCUIT_ATTRS = [
    "name", "city", "country", "length", "corners", "first_participation_year", "lap_record",
    "fastest_lap_driver_id", "fastest_lap_team_id", "fastest_lap_year",
]
LAP_RECORD_ATTRS = ["lap_record", "fastest_lap_driver_id", "fastest_lap_team_id", "fastest_lap_year"]

FACT_COLUMNS = [
    "race_id", "driver_id", "season_year", "team_id", "circuit_id", "race_name", "race_round",
    "race_date", "race_time", "driver_race_grid_position", "driver_race_final_position",
    "driver_race_points", "driver_race_fast_lap", "driver_race_gap_with_win_time",
    "source_file_load_date", "refreshed_at",
]


def _lineage(df: DataFrame, *names: str) -> list[str]:
    return [n for n in names if n in df.columns]


def dim_drivers(race_drivers: DataFrame, track: Sequence[str] | None = None) -> DataFrame:
    """Driver history keyed by driver_id, in race-date order."""
    return scd.scd2(
        race_drivers, ["driver_id"], "race_date",
        tiebreak=_lineage(race_drivers, "load_date_time", "source_file_load_date", "source_path", "result_index"),
        track=track, columns=["driver_id", *DRIVER_ATTRS],
    )


def dim_teams(team_rows: DataFrame, track: Sequence[str] | None = None) -> DataFrame:
    """Team history keyed by team_id, in race-date order.

    ``team_rows`` are team observations with lineage (``flatten.team_observations``) or the
    stored distinct tuples (``flatten.race_teams``); without lineage, ties on a race date are
    broken by the tuple itself.
    """
    tiebreak = _lineage(team_rows, "load_date_time", "source_file_load_date", "source_path", "result_index")
    return scd.scd2(team_rows, ["team_id"], "race_date", tiebreak=tiebreak, track=track,
                    columns=["team_id", *TEAM_ATTRS])


def dim_circuits(race_circuits: DataFrame, track: Sequence[str] | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Circuit history keyed by circuit_id, in race-date order."""
    return scd.scd2(
        race_circuits, ["circuit_id"], "race_date",
        tiebreak=_lineage(race_circuits, "load_date_time", "source_file_load_date", "source_path"),
        track=track, columns=list(columns or ["circuit_id", *CIRCUIT_ATTRS]),
    )


def lap_record_history(race_circuits: DataFrame) -> DataFrame:
    """Circuit history that opens a version only when the lap record or its holder changes."""
    return dim_circuits(race_circuits, track=LAP_RECORD_ATTRS,
                        columns=["circuit_id", *LAP_RECORD_ATTRS, "name"])


def fact_race_results(race_results: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Latest result per (race_id, driver_id): greatest (load time, file time, path, index).

    Only ``columns`` and those that decide which result is the latest are shuffled.
    """
    src = race_results.withColumnRenamed("load_date_time", "refreshed_at")
    keys, tiebreak = ["race_id", "driver_id"], _lineage(src, "source_file_load_date", "source_path", "result_index")
    needed = {*keys, "refreshed_at", *tiebreak, *columns}
    return scd.scd1(src.select(*(c for c in src.columns if c in needed)), keys, "refreshed_at", tiebreak, columns)


# Keys and sequence of the target that each observation table feeds. The fact goes by load time, which is never null.
REJECTABLE = {
    "race_drivers": (["driver_id"], "race_date"),
    "race_teams": (["team_id"], "race_date"),
    "race_circuits": (["circuit_id"], "race_date"),
    "race_results_unnested": (["race_id", "driver_id"], None),
}
REJECTED_DDL = (
    "source_path string, result_index int, race_id string, driver_id string, team_id string, circuit_id string, "
    "name string, race_date date"
)


def rejected_rows(observations: dict[str, DataFrame]) -> DataFrame:
    """The observation rows that a null key or sequence keeps out of their target, with reason and origin.

    ``observations`` holds the tables named in ``REJECTABLE``; columns that a table lacks are null.
    """
    parts = []
    for table, (keys, sequence) in REJECTABLE.items():
        rows = scd.rejects(observations[table], keys, sequence)
        kept = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in declared(REJECTED_DDL).fields
        ]
        parts.append(rows.select(F.lit(table.removesuffix("_unnested")).alias("source_table"), "reason", *kept))
    return reduce(DataFrame.unionByName, parts)


def scd_rejects(rejected: DataFrame) -> DataFrame:
    """Counts of ``rejected_rows`` by table and reason."""
    return rejected.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rows"))


def current_dimensions(drivers: DataFrame, teams: DataFrame, circuits: DataFrame) -> DataFrame:
    """The open version of every driver, team and circuit."""
    def pick(dim: DataFrame, label: str, key: str) -> DataFrame:
        return scd.current(dim).select(
            F.lit(label).alias("dimension"), F.col(key).alias("key_id"), "name", F.col(scd.START).alias("since")
        )
    return pick(drivers, "drivers", "driver_id").unionByName(pick(teams, "teams", "team_id")).unionByName(
        pick(circuits, "circuits", "circuit_id")
    )
