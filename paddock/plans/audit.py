"""Compare the stored results with what the API answered last, and queue the races that are out of date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans import analysis, documents, flatten

COMPARED = {"position": "driver_race_final_position", "points": "driver_race_points", "team_id": "team_id"}


def answered_documents(answers: DataFrame) -> DataFrame:
    """The valid documents among API answers, as if each had been landed when it was received.

    ``answers`` has response_id, status_code, body and received_at. The answer's number, filled up with
    zeros, takes the place of the path, so that of answers received at one time the last counts.
    """
    number = F.lpad(F.col("response_id").cast("string"), 19, "0")
    listing = answers.where((F.col("status_code") == 200) & F.col("body").isNotNull()).select(
        number.alias("source_path"), number.alias("source_file_name"), F.col("received_at").alias("source_file_load_date"), F.col("body").alias("value")
    )
    return documents.valid_races_wide(documents.raw_documents(listing))


def last_answers(answered: DataFrame) -> DataFrame:
    """Per race, its last answered document: race_id, source_path, received_at and api_url."""
    last = F.max(F.struct("source_file_load_date", "source_path", "api_url"))
    return answered.where("race_id IS NOT NULL").groupBy("race_id").agg(last.alias("a")).select(
        "race_id", "a.source_path", F.col("a.source_file_load_date").alias("received_at"), "a.api_url"
    )


def differences(fact: DataFrame, answered: DataFrame) -> DataFrame:
    """One row per race and driver whose stored result differs from the race's last answered document.

    ``difference`` is 'missing' (not stored), 'surplus' (not answered) or 'changed'. ``stale`` tells whether the
    answer is later than everything stored for the race. Races without a valid answer are not compared.
    """
    last = last_answers(answered).select("race_id", "source_path", "received_at")
    values = [F.col(column).alias(name) for name, column in COMPARED.items()]
    rows = flatten.race_results(answered).where("driver_id IS NOT NULL").join(last, ["race_id", "source_path"])
    api = rows.groupBy("race_id", "driver_id").agg(F.max_by(F.struct(*values), "result_index").alias("api"))
    stored = fact.join(last, "race_id", "left_semi").select("race_id", "driver_id", F.struct(*values).alias("stored"))
    loaded = fact.groupBy("race_id").agg(F.max("source_file_load_date").alias("loaded"))
    stale = last.join(loaded, "race_id", "left").select("race_id", F.coalesce(F.col("received_at") > F.col("loaded"), F.lit(True)).alias("stale"))
    both = stored.join(api, ["race_id", "driver_id"], "full").withColumn(
        "difference",
        F.when(F.col("stored").isNull(), "missing").when(F.col("api").isNull(), "surplus").when(~F.col("stored").eqNullSafe(F.col("api")), "changed"),
    )
    sides = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in COMPARED for side in ("stored", "api")]
    return both.where(F.col("difference").isNotNull()).join(stale, "race_id").select("race_id", "driver_id", "difference", *sides, "stale")


def requests_for(stale_races: DataFrame, answered: DataFrame, requested_at: _dt.datetime) -> DataFrame:
    """One fetch request for each race in ``stale_races`` (race_id), at the URL of its last answered document.

    A race whose document names no such URL gets none.
    """
    races = last_answers(answered).join(stale_races.select("race_id").distinct(), "race_id")
    base = analysis.api_base(F.col("api_url"))
    part = F.split("api_url", "/")
    return races.where(base.isNotNull()).select(
        F.xxhash64("race_id", F.lit(requested_at)).alias("request_id"),
        F.element_at(F.split(base, "/"), -1).alias("series"),
        F.element_at(part, -3).alias("season"), F.element_at(part, -2).alias("round"),
        base.alias("base_url"), F.lit(requested_at).alias("requested_at"),
    )


def audit_results(fact: DataFrame, answers: DataFrame, queue_path: str, requested_at: _dt.datetime) -> DataFrame:
    """List every difference, and write one new fetch request per stale race to the new folder ``queue_path``."""
    answered = answered_documents(answers).checkpoint()
    found = differences(fact, answered).checkpoint()
    requests_for(found.where("stale"), answered, requested_at).write.parquet(queue_path)
    return found
