"""The audit against plain Python over all recorded answers, and its queue of requests."""

from __future__ import annotations

import datetime as dt
import json
import os

import brute
from paddock import queries
from paddock.functions.rescue import race_document_schema
from paddock.plans import audit

NOW = dt.datetime(2027, 1, 1)


def test_audit_equals_plain_python(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.1")
    fact = queries.race_run(spark, folder).fact.checkpoint()
    answers = queries.table(spark, folder, "api_responses")
    last = {}
    for a in answers.where("status_code = 200 AND body IS NOT NULL").collect():
        if brute.rescue_reason(a.body, race_document_schema())[0] is None:
            document = json.loads(a.body)
            race = document.get("races") or {}
            if race.get("raceId") is not None:
                last[race["raceId"]] = max(last.get(race["raceId"], (a.received_at, a.response_id, race, document)),
                                           (a.received_at, a.response_id, race, document), key=lambda x: x[:2])
    stored, loaded = {}, {}
    for r in fact.collect():
        if r.race_id in last:
            stored[r.race_id, r.driver_id] = r.driver_race_final_position, r.driver_race_points, r.team_id
            loaded[r.race_id] = max(loaded.get(r.race_id, r.source_file_load_date), r.source_file_load_date)
    api = {}
    for race_id, (_, _, race, _) in last.items():
        for result in race.get("results") or []:
            if (driver := (result.get("driver") or {}).get("driverId")) is not None:
                position = result.get("position")
                api[race_id, driver] = None if position is None else str(position), result.get("points"), (result.get("team") or {}).get("teamId")
    expected = {}
    for key in stored.keys() | api.keys():
        if stored.get(key) != api.get(key):
            kind = "missing" if key not in stored else "surplus" if key not in api else "changed"
            stale = key[0] not in loaded or last[key[0]][0] > loaded[key[0]]
            expected[key] = (kind, stored.get(key, (None,) * 3), api.get(key, (None,) * 3), stale)
    queue = str(tmp_path / "queue")
    found = audit.audit_results(fact, answers, queue, NOW).collect()
    assert len(found) == len(expected) > 0
    assert {(r.race_id, r.driver_id): (r.difference, (r.stored_position, r.stored_points, r.stored_team_id),
                                       (r.api_position, r.api_points, r.api_team_id), r.stale) for r in found} == expected
    queued = spark.read.parquet(queue).collect()
    urls = {f"{r.base_url}/{r.season}/{r.round}/race" for r in queued}
    assert urls == {last[race_id][3]["url"] for (race_id, _), row in expected.items() if row[3]} and len(urls) == len(queued)


def test_audit_of_nothing(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    fact, answers = queries.race_run(spark, folder).fact, queries.table(spark, folder, "api_responses")
    assert audit.audit_results(fact, answers.limit(0), str(tmp_path / "a"), NOW).count() == 0
    assert {r.difference for r in audit.audit_results(fact.limit(0), answers, str(tmp_path / "b"), NOW).collect()} == {"missing"}
