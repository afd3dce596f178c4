"""Raw, quarantine and valid race documents.

``raw_documents`` parses a listing (see ``paddock.sources.landing``) with rescue and stamps one
load time. From it:

* the stored ``raw_race`` table: the parsed document fields, a ``_rescued_data`` struct
  (reason, unknown-field paths and the payload; NULL for a document that fits) and lineage;
* ``quarantine``: documents with a reason, payload kept exactly, load time stamped anew;
* ``valid_races``: the race header of every document that fits, lifted to typed columns, with
  the circuit and results arrays kept for flattening.

Quarantine and valid are exact complements: a document is in exactly one of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.casts import strict_date, strict_int
from paddock.functions.rescue import parse_with_rescue, race_document_schema


def load_stamp(loaded_at: _dt.datetime | str | None) -> Column:
    """One load time for a whole run: the caller's value, or the query's current timestamp."""
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


def _len_or_null(c: Column) -> Column:
    return F.when(c.isNotNull(), F.size(c))


def raw_documents(listing: DataFrame, schema: T.StructType | None = None,
                  loaded_at: _dt.datetime | str | None = None, new_keys: bool = False) -> DataFrame:
    """Parse every landed document; one row per listing row. ``new_keys`` as in ``parse_with_rescue``.

    The load time is the listing's own ``load_date_time`` column when it has one (a replay
    that stamps each row with the run that read it), else ``loaded_at`` for the whole run.

    Columns: source_path, source_file_name, source_file_load_date, load_date_time, reason,
    fields, payload, doc (the parsed struct, NULL unless the document fits).
    """
    parsed = parse_with_rescue(listing, "value", schema or race_document_schema(), new_keys=new_keys)
    stamp = F.col("load_date_time") if "load_date_time" in listing.columns else load_stamp(loaded_at)
    return parsed.select(
        "source_path",
        "source_file_name",
        "source_file_load_date",
        stamp.alias("load_date_time"),
        "reason",
        "fields",
        F.col("value").alias("payload"),
        "doc",
    )


def raw_race_view(raw: DataFrame) -> DataFrame:
    """One row per read file: lineage, reason, and a few document fields when it fits."""
    return raw.select(
        "source_path",
        "source_file_name",
        "source_file_load_date",
        "reason",
        F.col("doc.season").alias("season"),
        F.col("doc.races.raceId").alias("race_id"),
        _len_or_null(F.col("doc.races.results")).alias("results_count"),
    )


def raw_race_table(raw: DataFrame) -> DataFrame:
    """The stored raw table: document fields, ``_rescued_data`` and lineage."""
    rescued = F.when(
        F.col("reason").isNotNull(),
        F.struct(F.col("reason"), F.col("fields"), F.col("payload")),
    )
    return raw.select(
        "doc.*",
        rescued.alias("_rescued_data"),
        "source_path",
        "source_file_name",
        "source_file_load_date",
        "load_date_time",
    )


def quarantine(raw: DataFrame, loaded_at: _dt.datetime | str | None = None) -> DataFrame:
    """Documents that do not fit the schema, with reason, unknown paths and payload."""
    return raw.where(F.col("reason").isNotNull()).select(
        "source_path",
        "source_file_load_date",
        "reason",
        "fields",
        "payload",
        load_stamp(loaded_at).alias("load_date_time"),
    )


def quarantine_from_table(raw_table: DataFrame, loaded_at: _dt.datetime | str | None = None) -> DataFrame:
    """``quarantine`` computed from the stored raw table."""
    return raw_table.where(F.col("_rescued_data").isNotNull()).select(
        "source_path",
        "source_file_load_date",
        F.col("_rescued_data.reason").alias("reason"),
        F.col("_rescued_data.fields").alias("fields"),
        F.col("_rescued_data.payload").alias("payload"),
        load_stamp(loaded_at).alias("load_date_time"),
    )


VALID_COLUMNS = [
    "source_path", "api_url", "season_year", "race_round", "race_date", "race_time", "race_id",
    "race_name", "circuit_count", "results_count", "source_file_name", "source_file_load_date",
]


def _valid_from(doc: str, rows: DataFrame) -> DataFrame:
    races = F.col(f"{doc}.races")
    return rows.select(
        "source_path",
        F.col(f"{doc}.url").alias("api_url"),
        F.col(f"{doc}.season").alias("season_year"),
        strict_int(races.getField("round")).alias("race_round"),
        strict_date(races.getField("date")).alias("race_date"),
        races.getField("time").alias("race_time"),
        races.getField("raceId").alias("race_id"),
        races.getField("raceName").alias("race_name"),
        _len_or_null(races.getField("circuit")).alias("circuit_count"),
        _len_or_null(races.getField("results")).alias("results_count"),
        "source_file_name",
        "source_file_load_date",
        races.getField("circuit").alias("circuit_nested"),
        races.getField("results").alias("results_nested"),
        "load_date_time",
    )


def valid_races_wide(raw: DataFrame) -> DataFrame:
    """Valid documents with the header lifted and both arrays kept (the stored valid table)."""
    return _valid_from("doc", raw.where(F.col("reason").isNull()))


def valid_races_from_table(raw_table: DataFrame) -> DataFrame:
    """``valid_races_wide`` computed from the stored raw table."""
    doc_fields = [c for c in raw_table.columns if c in ("api", "url", "limit", "offset", "total", "season", "races")]
    rows = raw_table.where(F.col("_rescued_data").isNull()).withColumn("__doc", F.struct(*doc_fields))
    return _valid_from("__doc", rows)


def valid_races(valid_wide: DataFrame) -> DataFrame:
    """The header columns only."""
    return valid_wide.select(*VALID_COLUMNS)
