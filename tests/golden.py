"""The golden fixture: four made-up race documents in three batches.

Race r2 (document B) arrives late, after r3; document D corrects r1 (document A) in a later
batch. All names and values are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import json

LOADS = {1: dt.datetime(2025, 4, 1), 2: dt.datetime(2025, 4, 2), 3: dt.datetime(2025, 4, 3)}

CIRCUITS = {
    "A": ("c1", "1:31.447", "d1"), "C": ("c1", "1:30.000", "d2"),
    "B": ("c2", "1:28.000", "d3"), "D": ("c1", "1:31.447", "d1"),
}
HEADERS = {  # doc: (batch, race, season, date)
    "A": (1, "r1", 2024, "2024-03-02"), "C": (1, "r3", 2025, "2025-03-01"),
    "B": (2, "r2", 2024, "2024-03-09"), "D": (3, "r1", 2024, "2024-03-02"),
}
RESULTS = {  # doc: [(driver, number, team, team_name, position, points)]
    "A": [("d1", 10, "t1", "Alpha", "1", 25), ("d2", 20, "t1", "Alpha", "2", 18), ("d3", 30, "t2", "Beta", "10", 1)],
    "B": [("d1", 10, "t1", "Alpha", "NC", 0), ("d2", 20, "t2", "Beta", "1", 25), ("d3", 33, "t2", "Beta", "3", 15)],
    "C": [("d1", 10, "t1", "Alpha Works", "4", 12), ("d3", 30, "t2", "Beta", "2", 18)],
    "D": [("d1", 10, "t1", "Alpha", "1", 25), ("d2", 20, "t1", "Alpha", "11", 0), ("d3", 30, "t2", "Beta", "10", 1)],
}


def document(doc: str) -> dict:
    batch, race, season, date = HEADERS[doc]
    circuit, lap, holder = CIRCUITS[doc]
    return {
        "api": "https://results.example.test/api", "url": f"https://results.example.test/api/{season}/race",
        "season": season,
        "races": {
            "raceId": race, "raceName": f"Race {race}", "round": "1", "date": date, "time": "14:00:00Z",
            "circuit": [{"circuitId": circuit, "circuitName": f"Circuit {circuit}", "city": "Town",
                         "country": "Land", "lapRecord": lap, "fastestLapDriverId": holder}],
            "results": [
                {"position": pos, "points": pts, "grid": "1",
                 "driver": {"driverId": d, "name": d.upper(), "surname": "Test", "number": num},
                 "team": {"teamId": t, "teamName": tn}}
                for d, num, t, tn, pos, pts in RESULTS[doc]
            ],
        },
    }


def listing_rows(docs: str = "ACBD") -> list[tuple]:
    """(source_path, source_file_name, source_file_load_date, value, load_date_time) per document."""
    rows = []
    for doc in docs:
        batch = HEADERS[doc][0]
        name = f"race_{doc}.json"
        rows.append((f"landing/{name}", name, LOADS[batch] - dt.timedelta(hours=1), json.dumps(document(doc), indent=2),
                     LOADS[batch]))
    return rows


LISTING_SCHEMA = "source_path string, source_file_name string, source_file_load_date timestamp, value string, load_date_time timestamp"
