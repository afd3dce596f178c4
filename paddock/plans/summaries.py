"""Driver, team and circuit summaries and the standings report.

Summaries join the fact to the *current* dimension rows with inner joins, so a fact whose key
has no open version is dropped (``analysis.unmatched_facts`` lists those). Names are the current
names for all history, and the team comes from the fact, so a mid-season transfer gives one
driver row per team.

Positions are text. ``finish_position`` reads one as an integer only when it is an optional sign
and digits; 'NC', 'DQ' and NULL count as entries but not in the mean or the best finish.
``best_order='text'`` takes the best finish as the least text instead, where '10' precedes '2'.

The fact is aggregated by its keys first, so hot drivers, teams and circuits are reduced before
any shuffle, and names are joined to the few rows that remain. The joins carry no hints: the current dimensions hold one row per key and are broadcast by the
planner when their measured size is under the broadcast threshold, shuffled otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.casts import strict_int
from paddock.operators.scd import as_of, current
from paddock.plans.documents import load_stamp


# The columns of the fact that each summary reads.
DRIVER_FACTS = ["season_year", "driver_id", "team_id", "race_id", "driver_race_final_position", "driver_race_points"]
TEAM_FACTS = ["team_id", "race_id", "driver_id", "driver_race_final_position", "driver_race_points"]
CIRCUIT_FACTS = ["circuit_id", "race_id", "race_date"]


def finish_position(c: Column) -> Column:
    return strict_int(c)


def _current_names(dim: DataFrame, key: str, alias: str) -> DataFrame:
    return current(dim).select(F.col(key), F.col("name").alias(alias))


def driver_summary(fact: DataFrame, dim_drivers: DataFrame, dim_teams: DataFrame,
                   best_order: str = "numeric", refreshed_at: _dt.datetime | str | None = None) -> DataFrame:
    """Per (season, driver, team): races, wins, podiums, points, mean and best finish."""
    pos = finish_position(F.col("driver_race_final_position"))
    facts = fact.select(*DRIVER_FACTS, pos.alias("pos"))
    if best_order == "text":
        best = F.min("driver_race_final_position")
    elif best_order == "numeric":
        best = F.min("pos")
    else:
        raise ValueError(f"best_order must be 'numeric' or 'text', not {best_order!r}")
    out = facts.groupBy("season_year", "driver_id", "team_id").agg(
        F.count_distinct("race_id").alias("races_entered"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos") <= 3).alias("podiums"),
        F.sum(F.col("driver_race_points").cast("double")).alias("total_points"),
        F.avg("pos").alias("avg_finish_position"),
        best.alias("best_finish_position"),
    )
    named = out.join(_current_names(dim_drivers, "driver_id", "driver_name"), "driver_id").join(
        _current_names(dim_teams, "team_id", "team_name"), "team_id"
    )
    out = named.select("season_year", "driver_id", "driver_name", "team_id", "team_name", *out.columns[3:])
    return out.withColumn("refreshed_at", load_stamp(refreshed_at))


def team_summary(fact: DataFrame, dim_teams: DataFrame, refreshed_at: _dt.datetime | str | None = None) -> DataFrame:
    """Per team over all seasons; wins and podiums are counted per car."""
    pos = finish_position(F.col("driver_race_final_position"))
    facts = fact.select("team_id", "race_id", "driver_id", "driver_race_points", pos.alias("pos"))
    out = facts.groupBy("team_id").agg(
        F.count_distinct("race_id").alias("races_entered"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos") <= 3).alias("podiums"),
        F.sum(F.col("driver_race_points").cast("double")).alias("total_points"),
        F.count_distinct("driver_id").alias("drivers_used"),
    )
    named = out.join(_current_names(dim_teams, "team_id", "team_name"), "team_id")
    out = named.select("team_id", "team_name", *out.columns[1:])
    return out.withColumn("refreshed_at", load_stamp(refreshed_at))


def circuit_summary(fact: DataFrame, dim_circuits: DataFrame,
                    refreshed_at: _dt.datetime | str | None = None) -> DataFrame:
    """Per current circuit: races held, first and last race date, current lap record and holder."""
    circuits = current(dim_circuits).select(
        "circuit_id", F.col("name").alias("circuit_name"), "city", "country",
        F.col("lap_record").alias("lap_record_time"), "fastest_lap_driver_id",
    )
    races = fact.groupBy("circuit_id").agg(
        F.count_distinct("race_id").alias("total_races_held"),
        F.min("race_date").alias("first_race_date"),
        F.max("race_date").alias("last_race_date"),
    )
    return circuits.join(races, "circuit_id").select(
        "circuit_id", "circuit_name", "city", "country", "total_races_held", "first_race_date",
        "last_race_date", "lap_record_time", "fastest_lap_driver_id",
    ).withColumn("refreshed_at", load_stamp(refreshed_at))


def standings(driver_summary_df: DataFrame) -> DataFrame:
    """Who scored the most points: every driver summary row, best first."""
    return driver_summary_df.select(
        "season_year", "driver_id", "team_id", "driver_name", "team_name", "wins", "podiums", "total_points"
    ).orderBy(F.col("total_points").desc_nulls_last(), "season_year", "driver_id", "team_id")


def season_standings(driver_summary_df: DataFrame) -> DataFrame:
    """Per season the drivers' ranks by points over all their teams.

    Equal points share a rank and the following ranks are skipped; drivers without any points
    value share the last one.
    """
    totals = driver_summary_df.groupBy("season_year", "driver_id").agg(
        F.min("driver_name").alias("driver_name"), F.sum("total_points").alias("total_points")
    )
    best_first = Window.partitionBy("season_year").orderBy(F.desc_nulls_last("total_points"))
    return totals.select("season_year", "driver_id", F.rank().over(best_first).alias("rank"), "driver_name", "total_points")


def results_as_raced(fact: DataFrame, dim_drivers: DataFrame, dim_teams: DataFrame, dim_circuits: DataFrame) -> DataFrame:
    """Every result with the driver, team and circuit attributes that held on race day.

    Each dimension adds its version valid on that day, or nulls where there is none.
    """
    fact_columns = [
        "race_id", "driver_id", "season_year", "race_date", "team_id", "circuit_id", "driver_race_final_position", "driver_race_points"
    ]
    rows = fact.select(*fact_columns)
    versions = [
        (dim_drivers, "driver_id", {"driver_name": "name", "driver_surname": "surname", "driver_number": "number"}),
        (dim_teams, "team_id", {"team_name": "name"}),
        (dim_circuits, "circuit_id", {"circuit_name": "name", "lap_record": "lap_record"}),
    ]
    for dim, key, names in versions:
        rows = rows.join(as_of(dim, key, rows, "race_date", names), [key, "race_date"], "left")
    return rows.select(*fact_columns, *(name for _, _, names in versions for name in names))


def driver_career(fact: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Per driver over all seasons and teams: races, wins, podiums, points and seasons active."""
    pos = finish_position(F.col("driver_race_final_position"))
    facts = fact.select("driver_id", "race_id", "season_year", "team_id", "driver_race_points", pos.alias("pos"))
    careers = facts.groupBy("driver_id").agg(
        F.count_distinct("race_id").alias("races_entered"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos") <= 3).alias("podiums"),
        F.sum(F.col("driver_race_points").cast("double")).alias("total_points"),
        F.count_distinct("season_year").alias("seasons"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count_distinct("team_id").alias("teams"),
    )
    named = careers.join(_current_names(dim_drivers, "driver_id", "driver_name"), "driver_id")
    return named.select("driver_id", "driver_name", *careers.columns[1:])


def circuit_winners(fact: DataFrame, dim_drivers: DataFrame, dim_teams: DataFrame,
                    dim_circuits: DataFrame) -> DataFrame:
    """Every race won at each current circuit: season, race, date, winner and team, current names.

    A race with two classified winners (a dead heat) gives two rows.
    """
    wins = fact.where(finish_position(F.col("driver_race_final_position")) == 1).select(
        "circuit_id", "season_year", "race_id", "race_date", "driver_id", "team_id"
    )
    circuits = current(dim_circuits).select("circuit_id", F.col("name").alias("circuit_name"))
    return (
        wins.join(circuits, "circuit_id")
        .join(_current_names(dim_drivers, "driver_id", "driver_name"), "driver_id", "left")
        .join(_current_names(dim_teams, "team_id", "team_name"), "team_id", "left")
        .select("circuit_id", "circuit_name", "season_year", "race_id", "race_date", "driver_id", "driver_name",
                "team_id", "team_name")
    )


def teammate_duels(fact: DataFrame) -> DataFrame:
    """Per season, team and pair of drivers: shared races, and how often each finished ahead."""
    race = ["season_year", "race_id", "team_id"]
    cars = fact.select(*race, "driver_id", finish_position(F.col("driver_race_final_position")).alias("pos"))
    first, second = (cars.withColumnsRenamed({"driver_id": f"driver_{x}", "pos": f"pos_{x}"}) for x in "ab")
    return first.join(second, race).where("driver_a < driver_b").groupBy("season_year", "team_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("pos_a") < F.col("pos_b")).alias("a_ahead"),
        F.count_if(F.col("pos_b") < F.col("pos_a")).alias("b_ahead"),
    )


def championship_by_round(fact: DataFrame, race_bases: DataFrame) -> DataFrame:
    """Every driver's points, rank and gap to the leader after each round of each championship.

    ``race_bases`` gives the API base of every race, which tells championships of one season apart. A
    driver is listed from their first round on, also after rounds they missed. Equal points share a rank.
    """
    championship = ["base_url", "season_year"]
    rows = fact.where(F.col("season_year").isNotNull() & F.col("race_round").isNotNull()).join(race_bases, "race_id")
    scored = rows.groupBy(*championship, "race_round", "driver_id").agg(
        F.sum(F.coalesce(F.col("driver_race_points").cast("double"), F.lit(0.0))).alias("scored")
    )
    entered = scored.groupBy(*championship, "driver_id").agg(F.min("race_round").alias("first_round"))
    rounds = scored.select(*championship, "race_round").distinct()
    listed = entered.join(rounds, championship).where("race_round >= first_round").drop("first_round")
    so_far = Window.partitionBy(*championship, "driver_id").orderBy("race_round")
    this_round = Window.partitionBy(*championship, "race_round")
    totals = listed.join(scored, [*championship, "race_round", "driver_id"], "left").withColumn(
        "points", F.sum(F.coalesce("scored", F.lit(0.0))).over(so_far)
    )
    return totals.select(
        *championship, "race_round", "driver_id", "points",
        F.rank().over(this_round.orderBy(F.desc("points"))).alias("rank"),
        (F.max("points").over(this_round) - F.col("points")).alias("gap"),
    )
