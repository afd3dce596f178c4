"""Fetch race documents from the results API and land them as files.

A *transport* turns a DataFrame of sent requests (request_id, url) into answers
(request_id, status_code, content_type, body, error); ``http_transport`` calls the API from the
executors with ``mapInPandas``, and tests or replays can pass any other function with the same
shape. Requests with no round are never sent. ``fetch_documents`` calls once; ``fetch_with_retries``
repeats failed calls after a wait and, with a transport that has one, keeps to a rate for each host.

``land_documents`` writes each successful answer (status 200) under
``<series>/<prefix>_<season>_<round>_<sha256 of body>.json``: equal bodies share one path,
different bodies never do, so refetching never overwrites a landed correction. Files are
written under a temporary name and renamed, so a reader never sees a partial ``.json`` file.
"""

from __future__ import annotations

import email.utils
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import is_complete
from paddock.sources.landing import land_files

ANSWER_SCHEMA = ("request_id bigint, status_code int, content_type string, body string, error string, "
                 "retry_after double, answered_at double")
ANSWER_COLUMNS = [column.split()[0] for column in ANSWER_SCHEMA.split(", ")]
Transport = Callable[[DataFrame], DataFrame]
# Status, content type, body, error, and the seconds that the server asks to wait before a repeat.
Answer = tuple[int | None, str | None, str | None, str | None, float | None]
Ask = Callable[[dict], Answer]
DEFAULT_PREFIX = "race_results_export"


def request_url(base_url: Column, season: Column, round_: Column) -> Column:
    """``{base}/{season}/{round}/race`` with one trailing '/' of the base removed; NULL without a round."""
    base = F.regexp_replace(base_url, "/$", "")
    return F.when(round_.isNotNull(), F.concat(base, F.lit("/"), season, F.lit("/"), round_, F.lit("/race")))


def _seconds_asked(header: str | None) -> float | None:
    """A Retry-After header, which holds seconds or a date, as seconds from now."""
    if not header:
        return None
    if header.strip().isdecimal():
        return float(header)
    try:
        return max(0.0, email.utils.parsedate_to_datetime(header).timestamp() - time.time())
    except ValueError:
        return None


def http_ask(timeout_seconds: float = 10.0) -> Ask:
    """Call a URL once; failures without an answer give a NULL status and an error text."""
    def ask(request: dict) -> Answer:
        try:
            with urllib.request.urlopen(request["url"], timeout=timeout_seconds) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", errors="replace"), None, None
        except urllib.error.HTTPError as exc:
            headers = exc.headers or {}
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, headers.get("Content-Type"), body, None, _seconds_asked(headers.get("Retry-After"))
        except Exception as exc:  # timeouts, DNS and connection failures stay visible as rows
            return None, None, None, f"{type(exc).__name__}: {exc}", None
    return ask


def _ask_in_turn(ask: Ask, interval: float, workers_per_host: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Ask for every row, each (host, worker) at most once per ``interval`` and no row before its ``not_before``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        began = time.time()
        free: dict[tuple, float] = {}
        for pdf in batches:
            planned, turns = dict(free), []
            for request in pdf.sort_values("not_before").to_dict("records"):
                lane = request["host"], request["worker"]
                # The first turn comes an interval after the start: a task before this one may just have called.
                first = began + interval * (1 + request["worker"] / workers_per_host)
                due = max(planned.get(lane, first), request["not_before"])
                planned[lane] = due + interval
                turns.append((due, lane, request))
            answers = []
            for due, lane, request in sorted(turns, key=lambda turn: turn[0]):
                time.sleep(max(0.0, max(due, free.get(lane, 0.0)) - time.time()))
                free[lane] = time.time() + interval
                answers.append((request["request_id"], *ask(request), time.time()))
            yield pd.DataFrame(answers, columns=ANSWER_COLUMNS).astype({"status_code": "Int32"})
    return run


def transport_of(ask: Ask, rate_per_host: float | None = None, workers_per_host: int = 4,
                 partitions: int | None = None) -> Transport:
    """Ask for each request from the executors, at most ``rate_per_host`` times a second for each host.

    The requests of a host are dealt to ``workers_per_host`` workers, and each keeps to its share of the rate,
    so the rate holds over all executors without a shared counter. Without a rate, requests are spread over
    ``partitions`` tasks, by default four for each core, and none waits for another. ``ask`` gets a row of the
    sent requests, whatever columns it has. Speculative execution would send requests twice: keep it off.
    """
    def transport(sent: DataFrame) -> DataFrame:
        tasks = partitions or 4 * sent.sparkSession.sparkContext.defaultParallelism
        not_before = F.coalesce("not_before", F.lit(0.0)) if "not_before" in sent.columns else F.lit(0.0)
        worker = F.pmod(F.xxhash64("request_id"), F.lit(workers_per_host)) if rate_per_host else F.lit(0)
        rows = sent.withColumns({"host": F.lower(F.regexp_extract("url", "^[^:/]+://([^/?#]*)", 1)),
                                 "worker": worker, "not_before": not_before})
        spread = rows.repartition(tasks, *(["host", "worker"] if rate_per_host else ["request_id"]))
        interval = workers_per_host / rate_per_host if rate_per_host else 0.0
        return spread.mapInPandas(_ask_in_turn(ask, interval, workers_per_host), ANSWER_SCHEMA)
    return transport


def http_transport(timeout_seconds: float = 10.0, partitions: int | None = None, rate_per_host: float | None = None) -> Transport:
    """Call each URL once from the executors; failures give a NULL status and an error text."""
    return transport_of(http_ask(timeout_seconds), rate_per_host, partitions=partitions)


def _with_url(requests: DataFrame) -> DataFrame:
    return requests.withColumn("url", request_url(F.col("base_url"), F.col("season"), F.col("round")))


def fetch_documents(requests: DataFrame, transport: Transport) -> DataFrame:
    """One row per request: url, sent, status_code, ok, body_bytes, body and error.

    ``requests`` has request_id, series, season, round and base_url.
    """
    with_url = _with_url(requests)
    sent = with_url.where(F.col("url").isNotNull())
    answers = transport(sent.select("request_id", "url"))
    joined = with_url.join(answers, "request_id", "left")
    return joined.select(
        "request_id", "series", "season", "round", "url",
        F.col("url").isNotNull().alias("sent"),
        F.col("status_code").cast("int").alias("status_code"),
        F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("ok"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        "body",
        F.col("error") if "error" in answers.columns else F.lit(None).cast("string").alias("error"),
    )


STORED_CALLS = "request_id bigint, url string, status_code int, body string, error string, again boolean, not_before double"


def fetch_with_retries(requests: DataFrame, transport: Transport, calls_path: str, max_calls: int = 5,
                       first_wait: float = 1.0) -> DataFrame:
    """Fetch every request, repeating calls that met status 429, a server error or no answer.

    All first calls are made and stored under ``calls_path``, then all second ones, and so on, up to
    ``max_calls``. A repeat waits as long as the server asked, else ``first_wait`` seconds, doubled for each
    further repeat. A run that was stopped carries on from the stored calls when it is started again with the
    same requests and path. ``transport`` is one of ``transport_of``. Returns the columns of
    ``fetch_documents`` and ``calls``, the number of calls made.
    """
    spark = requests.sparkSession
    with_url = _with_url(requests)
    pending = with_url.where(F.col("url").isNotNull()).select("request_id", "url", F.lit(0.0).alias("not_before"))
    status = F.col("status_code")
    finals = []
    for call in range(1, max_calls + 1):
        path = f"{calls_path}/call={call}"
        if not is_complete(spark, path):
            answers = transport(pending.withColumn("call", F.lit(call)))
            wait = F.coalesce("retry_after", F.lit(first_wait * 2 ** (call - 1)))
            pending.select("request_id", "url").join(answers, "request_id", "left").select(
                "request_id", "url", "status_code", "body", "error",
                (status.isNull() | (status == 429) | status.between(500, 599)).alias("again"),
                (F.col("answered_at") + wait).alias("not_before"),
            ).write.mode("overwrite").parquet(path)
        stored = spark.read.schema(STORED_CALLS).parquet(path)
        pending = stored.where("again").select("request_id", "url", "not_before")
        last = call == max_calls or pending.isEmpty()
        finals.append((stored if last else stored.where("NOT again")).withColumn("calls", F.lit(call)))
        if last:
            break
    answered = reduce(DataFrame.unionByName, finals).drop("url", "again", "not_before")
    return with_url.join(answered, "request_id", "left").select(
        "request_id", "series", "season", "round", "url",
        F.col("url").isNotNull().alias("sent"),
        "status_code",
        F.coalesce(status == 200, F.lit(False)).alias("ok"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        "body", "error",
        F.coalesce("calls", F.lit(0)).alias("calls"),
    )


def _no_space(c: Column) -> Column:
    return F.regexp_replace(c, r"\s+", "")


def landing_path(series: Column, season: Column, round_: Column, body: Column,
                 prefix: str = DEFAULT_PREFIX) -> Column:
    """Relative landing path of one answer; depends only on series, season, round and body."""
    return F.concat(
        series, F.lit(f"/{prefix}_"), _no_space(season), F.lit("_"), _no_space(round_), F.lit("_"),
        F.sha2(body, 256), F.lit(".json"),
    )


def land_documents(fetched: DataFrame, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Write every ok answer under ``root`` (eagerly) and return the manifest (request_id, path, bytes).

    Each distinct path is written once; the manifest is derived from ``fetched`` by the same
    path expression, so ``fetched`` should be a stored or deterministic DataFrame.
    """
    ok = fetched.where(F.col("ok") & F.col("body").isNotNull()).select(
        "request_id",
        landing_path(F.col("series"), F.col("season"), F.col("round"), F.col("body"), prefix).alias("path"),
        "body",
    )
    files = ok.groupBy("path").agg(F.first("body").alias("content"))
    land_files(files, root, "path", "content").count()
    return ok.select("request_id", "path", F.octet_length("body").cast("bigint").alias("bytes"))
