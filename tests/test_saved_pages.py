"""Pages written to files of their own come back as they were, whatever their names and texts hold."""

from __future__ import annotations

import datetime as dt

from boxoffice.sinks.files import write_pages
from boxoffice.sources.saved_pages import read_saved_pages


def test_pages_come_back_from_files(spark, tmp_path):
    time = dt.datetime(2025, 11, 3, 4, 5, 6, 789012, tzinfo=dt.timezone.utc)
    rows = [("a/b c", "ven+dor*", "..", time, "line\r\nend\n\n"), ("~%41", "ñandú 漢", "html", time.replace(microsecond=1), ""), ("_x-y", "v", "k=1", time, "  é🎭\x00\t"),
            ("1969", "", "k", dt.datetime(1969, 12, 31, tzinfo=dt.timezone.utc), "x" * 100_000)]
    captures = spark.createDataFrame(rows, "capture_id string, vendor string, kind string, captured_at timestamp, body string")
    assert write_pages(captures, f"{tmp_path}/pages").count() == len(rows)
    found = read_saved_pages(spark, f"{tmp_path}/pages")
    assert sorted(found.collect()) == sorted(captures.collect())


def test_pages_are_written_and_read_by_many_tasks(spark, tmp_path):
    # Made-up pages that arrive in one partition, as a small table does.
    captures = spark.range(0, 400, 1, 1).selectExpr(
        "cast(id as string) as capture_id", "concat('v', id % 3) as vendor", "'html' as kind",
        "timestamp_micros(id) as captured_at", "repeat('x', cast(id as int)) as body")
    index = write_pages(captures, f"{tmp_path}/pages")
    assert len(index.inputFiles()) > 4
    found = read_saved_pages(spark, f"{tmp_path}/pages")
    assert found.rdd.getNumPartitions() > 4
    assert sorted(found.collect()) == sorted(captures.collect())
