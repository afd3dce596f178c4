"""SCD operators against plain-Python rules, on hand-made and generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from pyspark.sql import functions as F

from paddock.operators import scd

SCHEMA = "k string, seq int, tie int, a string, b int"


def test_scd1_keeps_whole_greatest_row(spark):
    rows = [("x", 1, 0, "old", 1), ("x", 2, 0, None, None), ("x", 2, 1, "new", None), ("y", None, 5, "no", 0),
            (None, 3, 0, "no", 0)]
    out = scd.scd1(spark.createDataFrame(rows, SCHEMA), ["k"], "seq", ["tie"]).collect()
    assert [tuple(r) for r in out] == [("x", 2, 1, "new", None)]


def test_scd2_late_row_splits_and_rejoins(spark):
    rows = [("x", 1, 0, "A", 0), ("x", 3, 0, "A", 0), ("x", 2, 0, "B", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = scd.scd2(df, ["k"], "seq", ["tie"], track=["a"], columns=["k", "a"]).orderBy(scd.START).collect()
    assert [(r["a"], r[scd.START], r[scd.END]) for r in out] == [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]


def test_chunked_history_equals_plain_history(spark, sf001):
    events = spark.read.parquet(f"{sf001}/events.parquet")
    args = dict(keys=["user_id"], sequence_by="ts", tiebreak=["event_id", "event_type", "value", "props"],
                columns=["user_id", "event_type", "event_id", "value", "props"])
    for track in (["event_type"], None):
        plain = scd.scd2(events, track=track, **args)
        chunked = scd.scd2(events, track=track, chunk_by=lambda ts: F.date_trunc("day", ts), **args)
        assert sorted(plain.collect()) == sorted(chunked.collect())


def test_null_equals_null_when_tracking(spark):
    rows = [("x", 1, 0, None, 0), ("x", 2, 0, None, 1)]
    out = scd.scd2(spark.createDataFrame(rows, SCHEMA), ["k"], "seq", [], track=["a"], columns=["k", "a", "b"])
    assert out.count() == 1 and out.first()["b"] == 0


def test_rejects(spark):
    rows = [("x", None, 0, "a", 0), (None, 1, 0, "a", 0), ("y", 1, 0, "a", 0)]
    got = {tuple(r) for r in scd.rejects(spark.createDataFrame(rows, SCHEMA), ["k"], "seq").select("k", "reason").collect()}
    assert got == {("x", "null_sequence"), (None, "null_key")}


row = st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.integers(0, 6)),
                st.integers(0, 2), st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 2)))


def _by_pairs(seq):
    return F.floor(seq / 2)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=25), st.booleans(), st.booleans())
def test_scd2_matches_plain_rules(spark, rows, tracked, chunked):
    df = spark.createDataFrame(rows, SCHEMA)
    track = ["a"] if tracked else None
    got = sorted((tuple(r) for r in scd.scd2(df, ["k"], "seq", ["tie", "a", "b"], track=track,
                                              columns=["k", "a", "b", "tie"],
                                              chunk_by=_by_pairs if chunked else None).collect()), key=repr)
    dicts = [dict(zip(["k", "seq", "tie", "a", "b"], r)) for r in rows]
    assert got == brute.scd2_versions(dicts, "k", "seq", ["tie", "a", "b"], track, ["a", "b", "tie"])


def test_intervals_contiguous_one_open_version(spark, sf001):
    events = spark.read.parquet(f"{sf001}/events.parquet")
    hist = scd.scd2(events, ["user_id"], "ts", ["event_id", "event_type", "value", "props"], track=["event_type"],
                    columns=["user_id", "event_type", "event_id"])
    assert hist.where(f"{scd.END} IS NULL").groupBy("user_id").count().where("count != 1").count() == 0
    assert hist.where(f"{scd.END} IS NOT NULL AND {scd.END} <= {scd.START}").count() == 0
    starts = {(r.user_id, r[scd.START]) for r in hist.select("user_id", scd.START).collect()}
    ends = {(r.user_id, r[scd.END]) for r in hist.where(f"{scd.END} IS NOT NULL").select("user_id", scd.END).collect()}
    assert ends <= starts
    assert isinstance(next(iter(starts))[1], dt.datetime)
