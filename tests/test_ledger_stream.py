"""The streaming ledger over made-up snapshot files, with a late file, a repeated file
and a restart between runs, ends equal to the batch ledger of all snapshots."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from boxoffice.operators import ledger as L
from boxoffice.sources.tables import SCHEMAS
from boxoffice.streaming.ledger_stream import run_ledger_stream

UTC = dt.timezone.utc


def snap(cid, show, day, hour, sold, revenue, ingested_day=None):
    at = dt.datetime(2025, 10, day, hour, tzinfo=UTC)
    ing = dt.datetime(2025, 10, ingested_day or day, hour, 30, tzinfo=UTC)
    return (cid, show, "v", "t", at, None, sold, Decimal(revenue), 1000, "UYU", ing)


# Made-up arrivals: file 3 is late (an earlier day of s1) and file 4 repeats file 1.
FILES = [
    [snap("a1", "s1", 1, 15, 100, "1000.00"), snap("b1", "s2", 1, 16, 10, "50.00")],
    [snap("a2", "s1", 3, 15, 180, "1800.00"), snap("b2", "s2", 2, 16, 12, "60.00"),
     snap("x1", None, 2, 10, 5, "1.00")],
    [snap("a3", "s1", 4, 15, 200, "2000.00"), snap("a3b", "s1", 4, 18, 210, "2100.00")],
    [snap("a4", "s1", 2, 20, 150, "1500.00", ingested_day=5)],
    [snap("a1", "s1", 1, 15, 100, "1000.00"), snap("b1", "s2", 1, 16, 10, "50.00")],
]


def test_stream_equals_batch(spark):
    landing = tempfile.mkdtemp(prefix="stream-landing-")
    root = tempfile.mkdtemp(prefix="stream-state-")
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, SCHEMAS["snapshots"]).coalesce(1).write.parquet(
            os.path.join(landing, f"arrival-{i}"))
    shows = spark.createDataFrame(
        [("s1", "v", None, "A", "V", None, None, None, "activo", 300, None, None)], SCHEMAS["shows"])
    stored = spark.createDataFrame([], SCHEMAS["daily_sales"])
    glob = os.path.join(landing, "arrival-*")
    run_ledger_stream(spark, glob, shows, stored, root, max_files_per_trigger=2, max_batches=1)
    state = run_ledger_stream(spark, glob, shows, stored, root, max_files_per_trigger=2)
    cols = L.LEDGER_COLUMNS
    streamed = state.read_ledger().select(*cols)
    snaps = spark.createDataFrame([r for rows in FILES for r in rows], SCHEMAS["snapshots"])
    batch = L.merge_ledger(stored, L.computed_ledger_rows(snaps, shows)).select(*cols)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    got = {(r["show_id"], r["sale_date"].day): (r["sold"], r["cum_sold"]) for r in streamed.collect()}
    assert got[("s1", 2)] == (50, 150) and got[("s1", 3)] == (30, 180) and got[("s1", 4)] == (30, 210)
    assert got[("s2", 1)] == (10, 10) and len(got) == 6
