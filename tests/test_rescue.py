"""Schema rescue: one case per reason, valid oddities, and a brute-force check over landed files."""

from __future__ import annotations

import json
import os

import pytest

import brute
from paddock.functions.rescue import parse_with_rescue, race_document_schema
from paddock.plans import documents, flatten
from paddock.sources import landing

BASE = {"season": 2024, "races": {"raceId": "r1", "date": "2024-03-02", "round": "01",
                                  "circuit": [{"circuitId": "c1"}],
                                  "results": [{"position": "1", "points": 25, "driver": {"driverId": "d1"}}]}}

# Made-up documents, one change each to a valid one.
CASES = {
    "ok": (json.dumps(BASE), None, []),
    "truncated": (json.dumps(BASE)[:-5], "malformed", []),
    "duplicate_key": ('{"season": 2024, "season": 2025}', "malformed", []),
    "nested_duplicate_key": ('{"races": {"raceId": "a", "raceId": "b"}}', "malformed", []),
    "two_values": ('{"season": 2024} {"season": 2025}', "malformed", []),
    "two_values_comma": ('{"season": 2024}, {"season": 2025}', "malformed", []),
    "blank": ("   ", "malformed", []),
    "fraction_points": (json.dumps(BASE).replace('"points": 25', '"points": 12.5'), "type_mismatch", []),
    "season_text": (json.dumps({**BASE, "season": "2024"}), "type_mismatch", []),
    "circuit_object": (json.dumps({"races": {"circuit": {"circuitId": "c1"}}}), "type_mismatch", []),
    "top_level_array": (json.dumps([BASE]), "type_mismatch", []),
    "extra_top_key": (json.dumps({**BASE, "sprintResults": []}), "unknown_field", ["sprintResults"]),
    "extra_result_key": (json.dumps(BASE).replace('"points": 25', '"points": 25, "penaltySeconds": 5'),
                         "unknown_field", ["races.results[].penaltySeconds"]),
    "wrong_case_key": (json.dumps({"Season": 2024}), "unknown_field", ["Season"]),
    "number_as_text": (json.dumps(BASE).replace('"position": "1"', '"position": 1'), None, []),
    "empty_results": (json.dumps({"races": {"results": [], "circuit": []}}), None, []),
    "null_everything": (json.dumps({"season": None, "races": None}), None, []),
    "crlf": (json.dumps(BASE, indent=2).replace("\n", "\r\n") + "\r\n", None, []),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(k, v[0]) for k, v in CASES.items()]
    out = parse_with_rescue(spark.createDataFrame(rows, "case string, value string"), "value", race_document_schema())
    return {r.case: r for r in out.collect()}


@pytest.mark.parametrize("case", list(CASES))
def test_reason(parsed, case):
    _, reason, fields = CASES[case]
    assert parsed[case].reason == reason
    assert list(parsed[case].fields) == fields
    assert (parsed[case].doc is None) == (reason is not None)


def test_widened_points_accept_fractions(spark):
    text = CASES["fraction_points"][0]
    out = parse_with_rescue(spark.createDataFrame([(text,)], "value string"), "value",
                            race_document_schema(points_type="double")).first()
    assert out.reason is None


def test_casts_never_fail(spark):
    doc = {"season": 2024, "races": {"round": " 7", "date": "2024-02-30", "circuit": [],
                                     "results": [{"driver": {"driverId": None, "birthday": "30/09/1997",
                                                             "number": 2**40}}]}}
    listing = spark.createDataFrame([("p.json", "p.json", None, json.dumps(doc))],
                                    "source_path string, source_file_name string, source_file_load_date timestamp, value string")
    valid = documents.valid_races_wide(documents.raw_documents(listing))
    header = valid.first()
    assert header.race_round is None and header.race_date is None and header.circuit_count == 0
    driver = flatten.race_drivers(valid).first()
    assert driver.birthday is None and driver.number is None and driver.driver_id is None
    circuit = flatten.race_circuits(valid).first()
    assert circuit.circuit_id is None


def test_reasons_match_brute_force(spark, sf001):
    writes = spark.read.parquet(os.path.join(sf001, "race_files.parquet"))
    listing = landing.landed_from_writes(writes)
    schema = race_document_schema()
    got = {r.source_path: (r.reason, list(r.fields))
           for r in documents.raw_documents(listing).select("source_path", "reason", "fields").collect()}
    expected = {r.source_path: brute.rescue_reason(r.value, schema) for r in listing.collect()}
    assert got == expected
    assert {r for r, _ in got.values()} >= {None, "malformed", "type_mismatch", "unknown_field"}


def test_replay_with_widened_points_matches_brute_force(spark, sf001):
    from paddock import queries as q

    got = {r.source_path: (r.old_reason, r.new_reason) for r in q.replay_quarantine(spark, sf001).collect()}
    quarantined = {r.source_path: r.payload for r in q.quarantine(spark, sf001).collect()}
    wide, narrow = race_document_schema(points_type="double"), race_document_schema()
    expected = {p: (brute.rescue_reason(t, narrow)[0], brute.rescue_reason(t, wide)[0]) for p, t in quarantined.items()}
    assert got == expected
    assert any(old == "type_mismatch" and new is None for old, new in got.values())


def test_text_is_parsed_once_into_a_variant(spark):
    parsed = parse_with_rescue(spark.range(1).selectExpr("concat('{}', id) AS value"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("VariantExpressionEvalUtils.parseJson(") == 1
