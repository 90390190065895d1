"""Upserts and appends leave stored data whole, and odd cells and repeats do no harm."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from boxoffice.functions.numbers import with_number
from boxoffice.operators import ledger as L
from boxoffice.plans.catalog import global_sequence
from boxoffice.sinks.store import VersionedTable
from boxoffice.sources.tables import Tables

from .test_operators import snap, ts


def test_partial_update_keeps_stored_columns(spark, sf0001):
    stored = L.latest_stored_rows(Tables(spark, sf0001).daily_sales)
    update = stored.limit(5).select("show_id", "sale_date", (F.col("sold") + 1).alias("sold"))
    merged = L.merge_ledger(stored, update)
    assert set(stored.columns) <= set(merged.columns)
    same = [c for c in stored.columns if c != "sold"]
    assert merged.select(same).exceptAll(stored.select(same)).isEmpty()
    assert L.merge_ledger(merged, update).count() == stored.count()


def test_late_rows_of_a_stored_capture_are_kept(spark, store):
    rows = spark.createDataFrame([("a", n, None if n == 2 else n, "d1") for n in range(4)], "id string, n int, held int, day string")
    table = VersionedTable(spark, f"{store}/rows")
    for batch in (rows.where("n = 0"), rows, rows, rows.withColumn("day", F.lit("d2"))):
        table.append_new(batch, keys=None, partition_by="day")
    assert table.read().groupBy("day").count().orderBy("day").collect() == [("d1", 4), ("d2", 4)]


def test_prior_snapshot_counts_repeats_once_and_the_first_day_whole(spark):
    rows = [dict(capture_id="a", captured_at=ts(1, 9), cum_sold=100), dict(capture_id="b", captured_at=ts(1, 12), cum_sold=130)]
    rows += [dict(capture_id="c", captured_at=ts(2), cum_sold=211, cum_revenue=Decimal(5))] * 2
    days = {r["sale_date"]: r for r in L.daily_deltas(snap(spark, rows), baseline="prior_snapshot").collect()}
    first, second = days[dt.date(2025, 10, 1)], days[dt.date(2025, 10, 2)]
    assert (first["sold"], first["first_observation"]) == (130, True)
    assert (second["sold"], second["first_observation"]) == (81, False)


def test_numbers_too_long_are_rejected(spark):
    cells = spark.createDataFrame([("1" * 25,), ("12",)], "cell string")
    for kind in ("count", "money"):
        rows = with_number(cells, "cell", "value", F.lit("auto_es"), kind).collect()
        assert [(row["value"] is None, row["value_rejected"]) for row in rows] == [(True, True), (False, False)]


def test_sequence_has_no_gaps_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = global_sequence(spark.range(20_000).select(F.xxhash64("id").alias("key")), ["key"])
        found = numbered.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tuple(found) == (20_000, 1, 20_000)
