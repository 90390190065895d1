"""Snapshot ledger jobs: from cumulative dashboard snapshots to the daily ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import business_day
from ..operators import ledger as L
from ..session import store_root
from ..sinks.store import VersionedTable
from ..sources.tables import Tables

LEDGER_SCHEMA = (
    "show_id STRING, sale_date DATE, vendor STRING, captured_at TIMESTAMP, sold BIGINT, "
    "revenue DECIMAL(18,2), cum_sold BIGINT, cum_revenue DECIMAL(18,2), available BIGINT, "
    "occupancy_pct DECIMAL(9,2), currency STRING, row_id BIGINT, created_at TIMESTAMP, "
    "computed BOOLEAN"
)


def snapshot_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Turn cumulative snapshots into one ledger row per show and business day, merge
    them into the stored ledger and write the result.

    Snapshots without a show or a ticket total are written apart (quarantine). The
    merged ledger is published as a new version of ``<store>/daily_sales``; running the
    job again over the same input publishes the same rows.
    """
    t = Tables(spark, base)
    store = store or store_root(spark, base, "snapshot_ledger")
    VersionedTable(spark, f"{store}/snapshot_quarantine").overwrite(L.unusable_snapshots(t.snapshots))
    computed = L.computed_ledger_rows(t.snapshots, t.shows)
    merged = L.merge_ledger(t.daily_sales, computed)
    table = VersionedTable(spark, f"{store}/daily_sales")
    table.overwrite(merged)
    return table.read(LEDGER_SCHEMA).select(*L.LEDGER_COLUMNS)


def snapshot_daily_deltas(spark: SparkSession, base: str, baseline: str = "prior_day",
                          first: str = "total", clamp: str = "both",
                          drop_unchanged: bool = False) -> DataFrame:
    """Per-show daily deltas under a named delta policy, with a first-observation flag."""
    days = L.daily_deltas(Tables(spark, base).snapshots, baseline=baseline, first=first,
                          clamp=clamp, drop_unchanged=drop_unchanged)
    return days.select("show_id", "sale_date", "sold", "revenue", "cum_sold", "cum_revenue",
                       "first_observation")


def business_day_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each capture's business day: the dashboard's refresh date, else the local date."""
    one = L.one_per_capture(Tables(spark, base).snapshots)
    return one.select("capture_id", "show_id",
                      business_day("refresh_date", "captured_at").alias("sale_date"),
                      F.col("refresh_date").isNotNull().alias("from_refresh"))


def vendor_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily tickets and revenue per vendor and currency from the computed ledger rows."""
    t = Tables(spark, base)
    rows = L.computed_ledger_rows(t.snapshots, t.shows)
    return (rows.groupBy("vendor", "currency", "sale_date")
            .agg(F.count("show_id").alias("shows"),
                 F.sum("sold").cast("bigint").alias("tickets"),
                 F.sum(F.coalesce("revenue", F.lit(0))).cast("decimal(18,2)").alias("revenue")))
