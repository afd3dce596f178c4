"""Declared schemas, bucket layouts and the single-writer lock."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from paddock.operators import layout
from paddock.operators.schema import SchemaMismatch, declared, enforce
from paddock.plans import jobs


def test_enforce_orders_columns_and_refuses_mismatches(spark):
    df = spark.createDataFrame([(1, "a")], "b int, a string")
    schema = declared("a string, b int")
    assert enforce(df, schema, "t").columns == ["a", "b"]
    with pytest.raises(SchemaMismatch):
        enforce(df.drop("b"), schema, "t")
    with pytest.raises(SchemaMismatch):
        enforce(df.withColumn("c", F.lit(1)), schema, "t")
    with pytest.raises(SchemaMismatch):
        enforce(df.withColumn("b", F.col("b").cast("long")), schema, "t")


def test_touched_buckets_are_rewritten_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(40)], "k string, v int")
    first = layout.with_bucket(rows, ["k"], 8)
    layout.write_buckets(first, path, ["k"])
    before = {r.k: r.bucket for r in spark.read.parquet(path).collect()}
    assert all(0 <= b < 8 for b in before.values())
    changed = layout.with_bucket(spark.createDataFrame([("k1", 100)], "k string, v int"), ["k"], 8)
    layout.write_buckets(changed, path, ["k"], touched_only=True)
    after = {r.k: (r.v, r.bucket) for r in spark.read.parquet(path).collect()}
    touched = before["k1"]
    assert after["k1"] == (100, touched)
    assert {k for k, b in before.items() if b != touched} <= set(after)
    assert all(after[k][0] == int(k[1:]) for k, b in before.items() if b != touched)


def test_single_writer(tmp_path):
    with jobs.single_writer(str(tmp_path)):
        with pytest.raises(jobs.RunInProgress):
            with jobs.single_writer(str(tmp_path)):
                pass
    with jobs.single_writer(str(tmp_path)):
        pass


def test_a_killed_run_frees_the_lock(tmp_path):
    code = "import sys, time; from paddock.plans import jobs\nwith jobs.single_writer(sys.argv[1]): print('held', flush=True); time.sleep(60)"
    with subprocess.Popen([sys.executable, "-c", code, str(tmp_path)], stdout=subprocess.PIPE, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}) as run:
        assert run.stdout.readline() == b"held\n"
        with pytest.raises(jobs.RunInProgress), jobs.single_writer(str(tmp_path)):
            pass
        run.kill()
    with jobs.single_writer(str(tmp_path)):
        pass
