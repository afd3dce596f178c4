"""How the classification of a race changed from document to document.

Every valid document is a full snapshot of its race. ``result_history`` turns the snapshots into
versions per race and driver: a version lasts as long as consecutive snapshots show the driver in the
same position, with the same points, for the same team. A driver who is taken out of the
classification has no version for that time.

A race that is polled live sends thousands of snapshots, most of them equal in all that counts here.
Snapshots are first reduced to the times at which the classification changed, in windows over one
hour of one race, and only the changes are taken apart by driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators import scd

STATE = ["driver_race_final_position", "driver_race_points", "team_id"]


def _classification(valid_wide: DataFrame) -> DataFrame:
    """race_id, source_path, source_file_load_date and ``drivers``: the state of each driver, in the order of driver_id.

    Of several results of one driver the last counts.
    """
    rows = valid_wide.where(F.col("race_id").isNotNull() & (F.size("results_nested") > 0))
    named = F.filter("results_nested", lambda r: r["driver"]["driverId"].isNotNull())
    placed = F.transform(named, lambda r, i: F.struct(
        r["driver"]["driverId"].alias("driver_id"), i.alias("at"), r["position"].alias(STATE[0]),
        r["points"].cast("float").alias(STATE[1]), r["team"]["teamId"].alias(STATE[2])))
    rows = rows.select("race_id", "source_path", "source_file_load_date", F.array_sort(placed).alias("placed"))
    last = F.filter("placed", lambda d, i: ~F.coalesce(F.get("placed", i + 1)["driver_id"] == d["driver_id"], F.lit(False)))
    drivers = F.transform(last, lambda d: F.struct(d["driver_id"], *[d[c] for c in STATE]))
    return rows.select("race_id", "source_path", "source_file_load_date", drivers.alias("drivers"))


def result_history(valid_wide: DataFrame) -> DataFrame:
    """Versions (race_id, driver_id, position, points, team_id, valid_from, valid_to) of every classification.

    Documents without race_id or results take no part, nor do results without driver_id. Of
    snapshots with the same time the one with the greatest path counts. The versions with a null
    valid_to are the latest classification of each race.
    """
    snapshots = _classification(valid_wide).withColumn("digest", F.sha2(F.to_json("drivers"), 256))
    changes = scd.scd2(snapshots, ["race_id"], "source_file_load_date", ["source_path"], track=["digest"],
                       columns=["drivers", "digest"], chunk_by=lambda time: F.date_trunc("hour", time))
    rows = changes.select("race_id", F.inline("drivers"), scd.START, scd.END)
    by_driver = Window.partitionBy("race_id", "driver_id").orderBy(scd.START)
    goes_on = F.lag(scd.END).over(by_driver) == F.col(scd.START)
    for column in STATE:
        goes_on = goes_on & F.lag(column).over(by_driver).eqNullSafe(F.col(column))
    rows = rows.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("opens").over(by_driver))
    versions = rows.groupBy("race_id", "driver_id", "version").agg(
        *[F.first(c).alias(c) for c in STATE], F.min(scd.START).alias("valid_from"), F.max_by(scd.END, scd.START).alias("valid_to"))
    return versions.select("race_id", "driver_id", *STATE, "valid_from", "valid_to")
