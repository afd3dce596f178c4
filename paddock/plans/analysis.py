"""Questions a data team asks of the landed files and the curated tables.

All are joins and aggregates over whole tables; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.casts import utc_date
from paddock.operators.scd import current
from paddock.functions.rescue import parse_with_rescue


def duplicate_content(listing: DataFrame) -> DataFrame:
    """Files whose text is identical to another read file's.

    Texts are equal if their SHA-256 digests and byte lengths are, so no text is shuffled.
    """
    content = [F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("n")]
    keyed = listing.select("source_path", *content)
    groups = keyed.groupBy("digest", "n").agg(
        F.min("source_path").alias("group_first_path"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return keyed.join(groups, ["digest", "n"]).select("source_path", "group_first_path", "group_size")


def latest_file_per_race(valid: DataFrame) -> DataFrame:
    """Per race_id, the current valid document: latest file time, then greatest path."""
    rows = valid.where(F.col("race_id").isNotNull())
    best = rows.groupBy("race_id").agg(
        F.max(F.struct("source_file_load_date", "source_path", "results_count")).alias("b"),
        F.count(F.lit(1)).alias("documents"),
    )
    return best.select(
        "race_id", "b.source_path", "b.source_file_load_date", "b.results_count", "documents"
    )


def late_observations(race_drivers: DataFrame) -> DataFrame:
    """Driver rows loaded after a later race of the same driver had been loaded.

    ``latest_before`` is the greatest race date among the driver's rows with a strictly smaller
    file time. A race date counts from its first load on, so each row is compared with one list
    per driver that holds the first load of each race date. The calendar bounds its length.
    """
    rows = race_drivers.where(F.col("driver_id").isNotNull() & F.col("race_date").isNotNull())
    firsts = rows.groupBy("driver_id", "race_date").agg(F.min("source_file_load_date").alias("loaded"))
    dates = firsts.groupBy("driver_id").agg(F.collect_list(F.struct("race_date", "loaded")).alias("dates"))
    before = F.filter("dates", lambda d: d["loaded"] < F.col("source_file_load_date"))
    return rows.join(dates, "driver_id").withColumn("latest_before", F.array_max(before)["race_date"]).where(
        F.col("latest_before") > F.col("race_date")
    ).select("source_path", "result_index", "driver_id", "race_date", "latest_before")


def api_base(url: Column) -> Column:
    """The part of a document's URL in front of its last three segments; NULL if it has fewer."""
    base = r"(?s)^(.*)/[^/]*/[^/]*/[^/]*\z"
    return F.when(url.rlike(base), F.regexp_extract(url, base, 1))


def race_bases(valid: DataFrame) -> DataFrame:
    """The API base of every race, from its current document. Races without one are left out."""
    current_url = F.max(F.struct("source_file_load_date", "source_path", "api_url"))["api_url"]
    bases = valid.where(F.col("race_id").isNotNull()).groupBy("race_id").agg(current_url.alias("api_url"))
    return bases.select("race_id", api_base(F.col("api_url")).alias("base_url")).where(F.col("base_url").isNotNull())


def missing_rounds(valid: DataFrame) -> DataFrame:
    """Runs of rounds without a valid document, up to the last known round of each season.

    A season belongs to the API base in front of the last three segments of ``api_url``.
    """
    held = valid.select(api_base(F.col("api_url")).alias("base_url"), "season_year", "race_round").where(
        F.col("base_url").isNotNull() & F.col("season_year").isNotNull() & (F.col("race_round") >= 1)
    ).distinct()
    previous = F.lag("race_round", 1, 0).over(Window.partitionBy("base_url", "season_year").orderBy("race_round"))
    gaps = held.withColumn("first_round", previous + 1).withColumn("last_round", F.col("race_round") - 1)
    return gaps.where(F.col("first_round") <= F.col("last_round")).select(
        "base_url", "season_year", "first_round", "last_round",
        (F.col("last_round") - F.col("first_round") + 1).cast("bigint").alias("rounds"),
    )


def mid_season_transfers(fact: DataFrame) -> DataFrame:
    """Drivers with at least two distinct teams in one season."""
    rows = fact.where(F.col("season_year").isNotNull() & F.col("team_id").isNotNull())
    out = rows.groupBy("season_year", "driver_id").agg(
        F.array_sort(F.collect_set("team_id")).alias("teams"),
        F.count_distinct("race_id").alias("races"),
    )
    return out.where(F.size("teams") >= 2)


def unmatched_facts(fact: DataFrame, dim_drivers: DataFrame, dim_teams: DataFrame,
                    dim_circuits: DataFrame) -> DataFrame:
    """Fact rows that a summary drops because a key has no current dimension row."""
    def keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
        return current(dim).select(F.col(key), F.lit(True).alias(flag))

    joined = (
        fact.select("race_id", "driver_id", "team_id", "circuit_id")
        .join(keys(dim_drivers, "driver_id", "has_driver"), "driver_id", "left")
        .join(keys(dim_teams, "team_id", "has_team"), "team_id", "left")
        .join(keys(dim_circuits, "circuit_id", "has_circuit"), "circuit_id", "left")
    )
    missing = F.filter(
        F.array(
            F.when(F.col("has_driver").isNull(), F.lit("driver")),
            F.when(F.col("has_team").isNull(), F.lit("team")),
            F.when(F.col("has_circuit").isNull(), F.lit("circuit")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("race_id", "driver_id", missing.alias("missing")).where(F.size("missing") > 0)


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Per UTC day of file time and reason: quarantined files and their share of that day's files."""
    day = utc_date(F.col("source_file_load_date"))
    per_day = raw.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("day_files"))
    bad = raw.where(F.col("reason").isNotNull()).groupBy(day.alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("files")
    )
    return bad.join(per_day, "day").select(
        "day", "reason", "files", (F.col("files") / F.col("day_files")).cast("double").alias("share")
    )


def replay_quarantine(quarantined: DataFrame, schema: T.StructType) -> DataFrame:
    """Re-parse quarantined payloads with another schema: which would now pass, and why not."""
    rows = quarantined.select("source_path", F.col("reason").alias("old_reason"), F.col("payload").alias("value"))
    reparsed = parse_with_rescue(rows, "value", schema)
    return reparsed.select("source_path", "old_reason", F.col("reason").alias("new_reason"))


def fetch_attempts(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per queued request: how many answers it got, the final status, and the wait until it.

    The final answer is the one with the greatest attempt. Answers to unknown requests are
    ignored; a request without answers has zero attempts and NULL status.
    """
    per_request = responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("attempt", "status_code", "received_at")).alias("last"),
        F.count_if(F.col("status_code").isNull()).alias("timeouts"),
    )
    joined = requests.select("request_id", "series", "season", "round", "requested_at").join(
        per_request, "request_id", "left"
    )
    wait = F.unix_micros(F.col("last.received_at")) - F.unix_micros(F.col("requested_at"))
    return joined.select(
        "request_id", "series", "season", "round",
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.col("timeouts"), F.lit(0)).alias("timeouts"),
        F.col("last.status_code").alias("final_status"),
        (wait / F.lit(1_000_000.0)).alias("seconds_to_final"),
    )
