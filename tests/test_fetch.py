"""Fetching through an injected transport (no sockets) and atomic landing."""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.sources import fetch as fetching

REQUESTS = "request_id bigint, series string, season string, round string, base_url string"


def fake_transport(spark):
    """Made-up answers keyed by URL suffix, standing in for the results API."""
    def transport(sent):
        return sent.select(
            "request_id",
            F.when(F.col("url").endswith("/1/race"), 200).when(F.col("url").endswith("/2/race"), 404).cast("int").alias("status_code"),
            F.lit("application/json").alias("content_type"),
            F.when(F.col("url").endswith("/1/race"), F.lit('{"season": 2024}'))
            .when(F.col("url").endswith("/2/race"), F.lit('{"message": "not found"}')).alias("body"),
            F.lit(None).cast("string").alias("error"),
        )
    return transport


def test_urls_status_and_landing(spark, tmp_path):
    rows = [(1, "s1", "2024", "1", "https://api.example.test/s1/"), (2, "s1", " 2024", "2", "https://api.example.test/s1"),
            (3, "s1", "2024", None, "https://api.example.test/s1"), (4, "s2", "2024", "1", "https://api.example.test/s2"),
            (5, "s1", "2024", "3", "https://api.example.test/s1")]
    fetched = fetching.fetch_documents(spark.createDataFrame(rows, REQUESTS), fake_transport(spark))
    got = {r.request_id: (r.url, r.sent, r.status_code, r.ok, r.body_bytes) for r in fetched.collect()}
    assert got[1] == ("https://api.example.test/s1/2024/1/race", True, 200, True, 16)
    assert got[2] == ("https://api.example.test/s1/ 2024/2/race", True, 404, False, 24)
    assert got[3] == (None, False, None, False, None)
    assert got[5][2] is None and got[5][3] is False
    manifest = {r.request_id: r for r in fetching.land_documents(fetched, str(tmp_path)).collect()}
    digest = hashlib.sha256(b'{"season": 2024}').hexdigest()
    assert manifest[1].path == f"s1/race_results_export_2024_1_{digest}.json"
    assert set(manifest) == {1, 4}
    for r in manifest.values():
        with open(os.path.join(tmp_path, r.path)) as fh:
            assert fh.read() == '{"season": 2024}'
    leftovers = [f for _, _, fs in os.walk(tmp_path) for f in fs if f.endswith(".tmp")]
    assert leftovers == []


def test_retries_wait_keep_the_rate_and_end_with_a_final_answer(spark, tmp_path):
    """A made-up API: each request meets the statuses of its round in turn, the last one for good."""
    statuses = {"1": [200], "2": [503, 200], "3": [429, None, 404], "4": [500], "5": [301]}
    log = tmp_path / "log"
    log.mkdir()

    def ask(request):
        script = statuses[request["url"].split("/")[-2]]
        earlier = [f for f in os.listdir(log) if f.startswith(f"{request['request_id']}-")]
        (log / f"{request['request_id']}-{len(earlier)}-{time.time()}").touch()
        status = script[min(len(earlier), len(script) - 1)]
        return status, "application/json", '{"season": 2024}', None, 1.5 if status == 503 else None

    rounds = ["1", "2", "3", "4", "5", None] * 5
    rows = [(i, "s1", "2024", n, "https://api.example.test/s1") for i, n in enumerate(rounds)]
    requests = spark.createDataFrame(rows, REQUESTS)
    transport = fetching.transport_of(ask, rate_per_host=20.0, workers_per_host=2)
    for _ in range(2):  # the second run finds all calls stored and makes none
        got = jobs.fetch_with_retries(requests, transport, str(tmp_path / "landing"), str(tmp_path / "run"), max_calls=4, first_wait=0.1).collect()
        expected = {"1": (1, 200, True), "2": (2, 200, True), "3": (3, 404, False), "4": (4, 500, False), "5": (1, 301, False), None: (0, None, False)}
        assert {r.request_id: (r.calls, r.status_code, r.ok) for r in got} == {i: expected[n] for i, n in enumerate(rounds)}
        calls = [tuple(map(float, f.split("-"))) for f in os.listdir(log)]
        assert len(calls) == 5 * (1 + 2 + 3 + 4 + 1)
    assert len({r.landed_path for r in got if r.landed_path}) == 2
    times = sorted(t for _, _, t in calls)
    assert all(later - earlier >= 0.49 for earlier, later in zip(times, times[11:]))  # 12 calls take 10 turns of 0.05 s
    at = {(int(i), int(n)): t for i, n, t in calls}
    assert all(at[i, 1] - at[i, 0] >= 1.5 for i, n in enumerate(rounds) if n == "2")
