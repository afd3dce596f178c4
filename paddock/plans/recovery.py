"""A way out of quarantine for documents that carry a race.

The ingest quarantines every document that does not fit the schema, also one with half points or a
field that the source has since added. ``recover`` judges quarantined documents again by
looser rules: points may be any number, and unknown keys are ignored unless they look like a misspelt
key of the schema. What fits now joins the observations, the dimensions, the fact and the summaries
as if it had fitted from the start: it keeps its file time and load time, so it displaces nothing newer.

The ingest tables only ever grow, because streams append to them. Recovered documents are kept in a
table of their own, and ``race_tables`` gives the seven ingest tables as they stand after
recovery: without these documents in quarantine, with them among the valid ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.rescue import race_document_schema
from paddock.plans import documents, jobs
from paddock.session import has_data
from paddock.streaming import ingest as streams

RECOVERED = "race_results_recovered"
RECOVERY = "recovery"


def recovered_documents(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The documents that earlier recoveries took out of quarantine; None if there are none."""
    if not has_data(spark, jobs.table_path(table_root, RECOVERED)):
        return None
    return jobs.read_table(spark, table_root, RECOVERED)


def quarantined(spark: SparkSession, table_root: str) -> DataFrame:
    """The documents that are still in quarantine."""
    rows = jobs.read_table(spark, table_root, "race_raw_quarantined")
    recovered = recovered_documents(spark, table_root)
    return rows if recovered is None else rows.join(recovered.select("source_path"), "source_path", "left_anti").select(rows.columns)


def judge_again(raw_race: DataFrame) -> DataFrame:
    """The quarantined rows of the raw table that fit by the looser rules, as valid documents."""
    listing = raw_race.where(F.col("_rescued_data").isNotNull()).select(
        "source_path", "source_file_name", "source_file_load_date", F.col("_rescued_data.payload").alias("value"), "load_date_time")
    return documents.valid_races_wide(documents.raw_documents(listing, race_document_schema("double"), new_keys=True))


def race_tables(spark: SparkSession, table_root: str) -> dict[str, DataFrame]:
    """Quarantine, valid documents, the four observation tables and the rejected rows after all recoveries."""
    names = [name for name in [*streams.RAW_TABLES, jobs.REJECTS] if name != "raw_race"]
    tables = {name: jobs.read_table(spark, table_root, name) for name in names}
    recovered = recovered_documents(spark, table_root)
    if recovered is None:
        return tables
    recovered = recovered.drop(RECOVERY)
    added = {"race_results_valid": recovered, **streams.flattened(recovered)}
    added[jobs.REJECTS] = jobs.model.rejected_rows(added)
    valid = tables["race_results_valid"]
    tables["race_results_valid"] = valid.withColumn("results_nested", F.col("results_nested").cast(recovered.schema["results_nested"].dataType))
    return {"race_raw_quarantined": quarantined(spark, table_root), **{name: tables[name].unionByName(added[name]) for name in added}}


def recover(spark: SparkSession, table_root: str, n_buckets: int = jobs.DEFAULT_BUCKETS,
            refreshed_at: _dt.datetime | str | None = None) -> int:
    """Recover what fits by now and bring all later tables up to date; returns the number of documents.

    The table of recovered documents is written last. After a stop before that, the next recovery
    finds the same documents again and replaces what this one wrote.
    """
    earlier = recovered_documents(spark, table_root)
    waiting = jobs.read_table(spark, table_root, "raw_race")
    if earlier is not None:
        waiting = waiting.join(earlier.select("source_path"), "source_path", "left_anti")
    recovered = judge_again(waiting).checkpoint()
    count = recovered.count()
    if count:
        number = 1 + (earlier.agg(F.max(RECOVERY)).first()[0] if earlier is not None else 0)
        observations = {"race_results_valid": recovered, **streams.flattened(recovered)}
        # Streams number their batches from 0, recoveries count down from -1.
        jobs.apply_observations(spark, table_root, observations, -number, n_buckets)
        recovered.withColumn(RECOVERY, F.lit(number)).write.mode("append").partitionBy(RECOVERY).parquet(
            jobs.table_path(table_root, RECOVERED))
    jobs.summarize(spark, table_root, refreshed_at)
    return count
