"""Queries compared with their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from paddock import queries as q


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(sf001, "*.parquet")):
        c.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return c


BATCH_QUERIES = ["scd1_latest", "scd2_history", "scd2_all_columns", "scd2_current", "file_selection",
                 "stream_overwrites", "duplicate_content", "fetch_attempts"]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_equals_reference_sql(spark, con, sf001, name):
    expected = sorted((tuple(_norm(x) for x in r) for r in con.sql(q.REFERENCE_SQL[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(q, name)(spark, sf001).collect()), key=repr)
    assert got == expected
