"""First occurrence of each event id in JSON payloads, checked against a plain Python
walk over the same made-up payloads (bad JSON, empty and numeric ids, ids under each
key, nested ids, repeated captures and events without any id)."""

from __future__ import annotations

import datetime as dt
import json

from boxoffice.plans.captures import first_event_occurrences
from boxoffice.sources.tables import SCHEMAS

UTC = dt.timezone.utc
ID_KEYS = ["id", "event_id", "eventId"]
MARKERS = {"event", "report", "id", "name", "startDate", "venue"}


def cap(cid, vendor, hour, body):
    return dict(capture_id=cid, vendor=vendor, kind="json_report", source_url=f"https://x/events/{cid}",
                captured_at=dt.datetime(2026, 1, 1, hour, tzinfo=UTC), body=body)


# Made-up payloads for the test.
ROWS = [
    cap("c1", "v", 3, json.dumps([{"id": "E1", "name": "A"}, {"event_id": "E2", "name": "B", "venue": "x"},
                                  {"id": "", "eventId": "E3", "name": "C"}, {"event_id": "E9", "name": "D"}])),
    cap("c2", "v", 1, json.dumps({"events": [{"id": "E1", "name": "A2"}, {"eventId": 7, "name": "N", "venue": "y"},
                                             {"name": "no id", "venue": "x"}]})),
    cap("c3", "v", 1, json.dumps({"event": {"id": "E2", "name": "B2"}, "report": {}})),
    cap("c3", "v", 1, json.dumps({"event": {"id": "E2", "name": "B2"}, "report": {}})),
    cap("c4", "w", 2, json.dumps([{"id": "E1", "name": "other vendor"}, {"id": "  ", "name": "blank"}])),
    cap("c5", "v", 0, "{not json"),
    cap("c6", "v", 5, json.dumps([{"id": "E3", "startDate": "2026-01-01"}])),
]


def expected(rows):
    seen, out, counts = {}, {}, {}
    unique = {r["capture_id"]: r for r in rows}
    for r in sorted(unique.values(), key=lambda r: (r["captured_at"], r["capture_id"])):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        events = doc if isinstance(doc, list) else doc.get("events", [doc])
        for pos, e in enumerate(events):
            if len(MARKERS & (set(e) | set(e.get("event") or {}))) < 2:
                continue
            ident = None
            for obj in (e, e.get("event") or {}):
                for k in ID_KEYS:
                    v = obj.get(k)
                    if ident is None and v is not None and str(v).strip():
                        ident = str(v).strip()
            if ident is None:
                continue
            key = (r["vendor"], ident)
            counts[key] = counts.get(key, 0) + 1
            if key not in seen:
                seen[key] = (r["capture_id"], pos)
    for key, (cid, pos) in seen.items():
        out[key] = (cid, pos, counts[key])
    return out


def test_first_event_occurrences_equal_plain_walk(spark):
    df = spark.createDataFrame(ROWS, SCHEMAS["captures"])
    got = {(r["vendor"], r["event_id"]): (r["capture_id"], r["pos"], r["occurrences"])
           for r in first_event_occurrences(df).collect()}
    assert got == expected(ROWS)
    assert got[("v", "E1")] == ("c2", 0, 2) and got[("v", "7")] == ("c2", 1, 1)
    assert ("w", "") not in got and got[("w", "E1")] == ("c4", 0, 1)
    assert got[("v", "E2")] == ("c3", 0, 2) and ("v", "E9") not in got
