"""One batch run of the race model over a listing of landed documents, as lazy DataFrames.

``RaceRun`` wires the stages together: parse with rescue, split quarantine and valid, flatten,
build dimensions and the fact, summarize. The stored jobs in ``paddock.plans.jobs`` run the
same functions but write every table; this class serves questions asked of one run, such as
"which facts does the summary drop".

The parsed documents are materialized once with ``DataFrame.checkpoint`` (in the shared folder
named by ``spark.checkpoint.dir``, when one is set). Without it, every consumer would parse the
JSON again, and the optimizer would also copy the parse into the pushed-down quarantine/valid
filter. Only quarantined documents keep their text in the checkpoint.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.plans import documents, flatten, model, summaries

# A fixed stamp for one-run questions whose answers must not depend on the clock.
DEFAULT_LOAD_TIME = _dt.datetime(2027, 1, 1, 0, 0, 0)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


@dataclass
class RaceRun:
    listing: DataFrame
    loaded_at: _dt.datetime | str | None = DEFAULT_LOAD_TIME
    schema: T.StructType | None = None
    materialize: bool = True

    @cached_property
    def raw(self) -> DataFrame:
        raw = documents.raw_documents(self.listing, self.schema, self.loaded_at)
        raw = raw.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        if self.materialize and has_checkpoint_dir(self.listing.sparkSession):
            raw = raw.checkpoint(eager=True)
        return raw

    @cached_property
    def valid_wide(self) -> DataFrame:
        return documents.valid_races_wide(self.raw)

    @cached_property
    def results(self) -> DataFrame:
        return flatten.race_results(self.valid_wide)

    @cached_property
    def drivers(self) -> DataFrame:
        return flatten.race_drivers(self.valid_wide)

    @cached_property
    def team_rows(self) -> DataFrame:
        return flatten.team_observations(self.valid_wide)

    @cached_property
    def teams(self) -> DataFrame:
        return flatten.race_teams(self.valid_wide)

    @cached_property
    def circuits(self) -> DataFrame:
        return flatten.race_circuits(self.valid_wide)

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return model.dim_drivers(self.drivers)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return model.dim_teams(self.team_rows)

    @cached_property
    def dim_circuits(self) -> DataFrame:
        return model.dim_circuits(self.circuits)

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_race_results(self.results)

    def driver_summary(self, best_order: str = "numeric") -> DataFrame:
        fact = model.fact_race_results(self.results, summaries.DRIVER_FACTS)
        return summaries.driver_summary(fact, self.dim_drivers, self.dim_teams, best_order, self.loaded_at)

    def team_summary(self) -> DataFrame:
        fact = model.fact_race_results(self.results, summaries.TEAM_FACTS)
        return summaries.team_summary(fact, self.dim_teams, self.loaded_at)

    def circuit_summary(self) -> DataFrame:
        fact = model.fact_race_results(self.results, summaries.CIRCUIT_FACTS)
        return summaries.circuit_summary(fact, self.dim_circuits, self.loaded_at)
