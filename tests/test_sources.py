"""Landing folder, write log, JSON Lines and daily replay semantics."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from paddock.plans import documents
from paddock.sources import landing
from paddock.plans import jobs
from paddock.streaming import ingest as streams

WRITES = "file_id bigint, path string, modified_at timestamp, size_bytes bigint, content string"


def _writes(spark, rows):
    return spark.createDataFrame(
        [(i, p, t, len(c.encode()), c) for i, (p, t, c) in enumerate(rows, 1)], WRITES
    )


def test_directory_scan_selects_json_at_any_depth(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 1, 12, 0, 0, 250000)
    rows = [("a/x.json", t0, '{"season": 1}'), ("a/b/y.json", t0, '{"season": 2}'), ("z.JSON", t0, "{}"),
            ("w.json.tmp", t0, "{}"), ("n.txt", t0, "x"), ("e.json", t0, "")]
    writes = _writes(spark, rows)
    landing.land_files(landing.files_on_disk(writes), str(tmp_path), "path", "content", "modified_at").count()
    listing = landing.scan_directory(spark, str(tmp_path))
    got = {r.source_path: r for r in listing.collect()}
    assert set(got) == {"a/x.json", "a/b/y.json"}
    assert got["a/b/y.json"].source_file_name == "y.json"
    assert got["a/x.json"].source_file_load_date == t0.replace(microsecond=250000)
    expected = {r.source_path for r in landing.landed_from_writes(writes).collect()}
    assert set(got) == expected


def _put(root, path, content, day):
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content)
    seconds = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc).timestamp() + 0.25
    os.utime(target, (seconds, seconds))


def test_directory_stream_reads_every_new_path_once(spark, tmp_path):
    """Also files much older than the newest one seen, and no path twice."""
    root, found = tmp_path / "landing", str(tmp_path / "found")

    def run():
        stream = landing.stream_directory(spark, str(root), found, max_files_per_trigger=2)
        streams.await_all([streams.start_sink(stream, str(tmp_path / "tables"), str(tmp_path / "ck"), "texts")])
        rows = spark.read.parquet(str(tmp_path / "tables" / "texts"))
        return sorted(rows.select("source_path", "source_file_name", "source_file_load_date", F.hex("value")).collect())

    # Made-up files: odd names, hidden ones, and bytes that are not UTF-8.
    for path, content in {"a b/c+d %41é.json": b'{"season": 1}', "a/b/c/x.json": b"\xff\xfe{", "top.json": b"{}\r\n", "empty.json": b"",
                          "_hidden/x.json": b"{}", ".x.json": b"{}", "_x.json": b"{}", "x.JSON": b"{}", "_k=1/y.json": b"{}"}.items():
        _put(root, path, content, 30)
    listed = landing.scan_directory(spark, str(root)).select("source_path", "source_file_name", "source_file_load_date", F.hex("value"))
    first = run()
    assert first == sorted(listed.collect()) and len(first) == 4
    assert run() == first

    _put(root, "a/late.json", b'{"season": 2}', 1)
    _put(root, "top.json", b'{"season": 3}', 31)
    _put(root, "empty.json", b'{"season": 4}', 31)
    second = run()
    assert [r.source_path for r in second if r not in first] == ["a/late.json"] and len(second) == 5
    assert spark.read.parquet(found).count() == 6


def test_file_selection_latest_write_wins(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("p.json", t, "{}"), ("p.json", t + dt.timedelta(days=1), "{ }"), ("q.json", t, "")]
    sel = {r.file_id: (r.on_disk, r.read) for r in landing.file_selection(_writes(spark, rows)).collect()}
    assert sel == {1: (False, False), 2: (True, True), 3: (True, False)}


def test_json_lines_round_trip(spark, tmp_path, sf001):
    writes = spark.read.parquet(os.path.join(sf001, "race_files.parquet"))
    listing = landing.landed_from_writes(writes)
    path = str(tmp_path / "lines")
    landing.write_json_lines(listing, path, lines_per_file=50)
    assert len([f for f in os.listdir(path) if f.endswith(".txt")]) >= 2
    cols = ["source_path", "reason", F.col("doc.season"), F.col("doc.races.raceId")]
    whole = documents.raw_documents(listing).select(*cols).collect()
    lines = documents.raw_documents(landing.read_json_lines(spark, path)).select(*cols).collect()
    assert sorted(whole) == sorted(lines)


def test_daily_replay_reads_each_path_once_on_its_first_day(spark, tmp_path):
    d1, d2 = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)
    rows = [("p.json", d1, '{"season": 1}'), ("p.json", d1 + dt.timedelta(hours=1), '{"season": 2}'),
            ("p.json", d2, '{"season": 3}'), ("q.json", d2, '{"season": 4}'), ("e.json", d1, ""),
            ("e.json", d2, '{"season": 5}')]
    writes = _writes(spark, rows)
    log = writes.withColumn("delivery_day", F.to_date("modified_at"))
    log.where(F.col("delivery_day") == F.lit(d1.date())).write.parquet(str(tmp_path / "log" / "run=0"))
    table_root, ck = str(tmp_path / "tables"), str(tmp_path / "ck")
    jobs.ingest_write_log(spark, str(tmp_path / "log"), table_root, ck, only={"raw_race"})
    log.where(F.col("delivery_day") == F.lit(d2.date())).write.parquet(str(tmp_path / "log" / "run=1"))
    jobs.ingest_write_log(spark, str(tmp_path / "log"), table_root, ck, only={"raw_race"})
    raw = {r.source_path: (r.season, str(r.load_date_time.date()))
           for r in spark.read.parquet(table_root + "/raw_race").collect()}
    assert raw == {"p.json": (2, "2025-01-01"), "q.json": (4, "2025-01-02")}
    reads = {r.path: r.read_file_id for r in landing.first_reads(writes).collect()}
    assert reads == {"p.json": 2, "q.json": 4, "e.json": 5}
    unread = {r.file_id: r.same_content for r in landing.unread_writes(writes).collect()}
    assert unread == {1: False, 3: False, 6: False}


def test_utc_days_ignore_the_session_time_zone(spark):
    from paddock.functions.casts import utc_date, utc_day_end

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("SELECT timestamp'2025-01-02 01:30:00 UTC' AS t, date'2025-01-02' AS d").select(
            utc_date(F.col("t")).alias("day"), F.unix_micros(utc_day_end(F.col("d"))).alias("end")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.day) == "2025-01-02"
    assert row.end == int(dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc).timestamp() * 1_000_000) - 1
