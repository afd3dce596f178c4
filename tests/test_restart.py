"""A run killed in the middle, with its whole process group, leaves nothing that a rerun cannot mend."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from paddock import queries
from paddock.plans import jobs
from paddock.session import has_data
from paddock.sources import landing
from paddock.streaming import incremental, ingest

STAMP = "2027-01-01 00:00:00"
TABLES = ingest.RAW_TABLES + jobs.CURATED_TABLES + jobs.SUMMARY_TABLES
RUN = """
import sys
from paddock.plans import jobs
from paddock.session import checkpoint_root, local_session
spark = local_session(cores=4, shuffle_partitions=8)
landed, root = sys.argv[1:]
checkpoint_root(spark, root + "/lineage")
jobs.full_run(spark, landed, root + "/tables", root + "/checkpoints", "2027-01-01 00:00:00", n_buckets=8)
"""


def _rows(spark, root):
    """All rows of all tables, repeated ones included."""
    found = {}
    for name in TABLES:
        table = jobs.read_table(spark, root + "/tables", name)
        text = table.select(F.to_json(F.struct(*sorted(table.columns))).alias("row"))
        found[name] = sorted(r.row for r in text.collect())
    return found


@pytest.fixture(scope="module")
def uninterrupted(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    writes = landing.files_on_disk(queries.table(spark, os.path.join(data_dir, "sf0.001"), "race_files"))
    landing.land_files(writes, root + "/landing", "path", "content", "modified_at").count()
    jobs.full_run(spark, root + "/landing", root + "/tables", root + "/checkpoints", STAMP, n_buckets=8)
    return root + "/landing", _rows(spark, root)


@pytest.mark.parametrize("reached", ["checkpoints/raw_race/offsets/0", "tables/_fact_race_results_observations", "tables/driver_performance_summary"])
def test_a_killed_run_is_mended_by_the_next(spark, tmp_path, uninterrupted, reached):
    landed, expected = uninterrupted
    root = str(tmp_path)
    child = subprocess.Popen([sys.executable, "-c", RUN, landed, root], start_new_session=True, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    try:
        deadline = time.time() + 120
        while not os.path.exists(os.path.join(root, reached)) and child.poll() is None and time.time() < deadline:
            time.sleep(0.01)
        assert child.poll() is None and os.path.exists(os.path.join(root, reached))
    finally:
        os.killpg(child.pid, signal.SIGKILL)
        child.wait()
    assert not has_data(spark, root + "/tables/circuit_summary")
    jobs.full_run(spark, landed, root + "/tables", root + "/checkpoints", STAMP, n_buckets=8)
    assert _rows(spark, root) == expected


@pytest.mark.parametrize("kind", ["sink", "batches"])
def test_a_stream_killed_at_its_first_offsets_starts_again(spark, tmp_path, kind):
    source, checkpoint = str(tmp_path / "source"), tmp_path / "checkpoints" / "copy"
    spark.range(5).write.parquet(source)
    (checkpoint / "offsets").mkdir(parents=True)
    (checkpoint / "offsets" / ".0.made-up.tmp").write_text("v1")  # made up: what a kill in the middle of the write leaves
    stream = spark.readStream.schema("id bigint").parquet(source)
    if kind == "sink":
        ingest.start_sink(stream, str(tmp_path), str(tmp_path / "checkpoints"), "copy").awaitTermination()
    else:
        incremental.run_stream(stream, str(checkpoint), lambda batch, _: batch.write.parquet(str(tmp_path / "copy")))
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "copy")).collect()) == [0, 1, 2, 3, 4]
