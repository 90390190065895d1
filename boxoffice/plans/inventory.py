"""Sector inventory and channel-series jobs.

Sectors are typed per capture and totalled per (show, capture); channel series are
chart payloads of daily sales by channel, aligned on their date labels and rolled into
the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import local_date
from ..functions.numbers import half_even_ratio
from ..functions.text import collapse_ws, lower_key
from ..operators import ledger as L
from ..session import store_root
from ..sinks.store import VersionedTable
from ..sources.tables import Tables
from .stored import DEFAULT_AS_OF, show_bucket

SECTOR_MEASURES = ["capacity", "sold", "available", "held", "comps", "pending", "in_progress"]


def utc_day(ts):
    return local_date(ts, 0)


def sector_name_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per vendor and sector name (case and spacing ignored): captures, tickets,
    capacity, revenue and average price."""
    s = Tables(spark, base).sectors.distinct().withColumn("sector", F.upper(collapse_ws("sector")))
    sums = s.groupBy("vendor", "sector").agg(
        F.count_distinct("capture_id").alias("captures"),
        F.sum(F.coalesce("sold", F.lit(0))).cast("bigint").alias("sold"),
        F.sum(F.coalesce("capacity", F.lit(0))).cast("bigint").alias("capacity"),
        F.sum(F.coalesce("revenue", F.lit(0))).cast("decimal(18,2)").alias("revenue"))
    return sums.withColumn("avg_price", F.when(F.col("sold") != 0,
                                               half_even_ratio(F.col("revenue"), F.col("sold"), 2))
                           .cast("decimal(18,2)"))


def typed_sectors(sectors: DataFrame) -> DataFrame:
    """Distinct sector rows with trimmed names (case kept) and their UTC capture day."""
    return (sectors.distinct()
            .withColumn("sector", collapse_ws("sector"))
            .withColumn("capture_day", utc_day("captured_at")))


def sector_store(spark: SparkSession, base: str, store: str | None) -> VersionedTable:
    return VersionedTable(spark, f"{store or store_root(spark, base, 'sectors')}/sectors")


def sector_append(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append typed sector rows partitioned by capture day. Rows already stored are
    skipped, so a replayed capture adds nothing and late rows of a capture are kept."""
    rows = typed_sectors(Tables(spark, base).sectors)
    table = sector_store(spark, base, store)
    table.append_new(rows, keys=None, partition_by="capture_day")
    return table.read().select("capture_id", "show_id", "sector", "capture_day", "sold",
                               "available", "revenue")


def sector_totals(sectors: DataFrame) -> DataFrame:
    """Per (show, capture): sums of the sector measures (nulls as 0), distinct sectors
    and occupancy."""
    s = sectors.distinct()
    sums = [F.sum(F.coalesce(m, F.lit(0))).cast("bigint").alias(m) for m in SECTOR_MEASURES]
    out = s.groupBy("show_id", "capture_id").agg(
        F.max("captured_at").alias("captured_at"),
        F.count_distinct(lower_key("sector")).alias("sectors"),
        *sums,
        F.sum(F.coalesce("revenue", F.lit(0))).cast("decimal(18,2)").alias("revenue"))
    return out.withColumn("occupancy_pct", L.occupancy_pct(F.col("sold"), F.col("capacity")))


def sector_inventory_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append typed sector rows, then write and return per-capture totals."""
    root = store or store_root(spark, base, "sector_inventory")
    sectors = Tables(spark, base).sectors
    table = VersionedTable(spark, f"{root}/sectors")
    table.append_new(typed_sectors(sectors), keys=None, partition_by="capture_day")
    totals = sector_totals(sectors).withColumn("capture_day", utc_day("captured_at"))
    out = VersionedTable(spark, f"{root}/sector_totals")
    out.overwrite(totals, partition_by="capture_day")
    return out.read().select("show_id", "capture_id", "captured_at", "sectors", *SECTOR_MEASURES,
                             "revenue", "occupancy_pct")


def channel_days(series: DataFrame) -> DataFrame:
    """One row per capture and label position with online, box-office and total sales;
    a missing or null element counts 0."""
    exploded = series.select("capture_id", "show_id", "captured_at", "labels", "online", "box_office",
                             F.posexplode("labels").alias("pos", "label"))
    online = F.coalesce(F.get("online", F.col("pos")), F.lit(0)).cast("bigint")
    box = F.coalesce(F.get("box_office", F.col("pos")), F.lit(0)).cast("bigint")
    return exploded.select("capture_id", "show_id", "captured_at", F.col("pos").cast("int"), "label",
                           online.alias("online"), box.alias("box_office"),
                           (online + box).alias("sold"), F.size("labels").alias("n_labels"))


def channel_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales by channel aligned on each capture's date labels."""
    return channel_days(Tables(spark, base).channel_series).select(
        "capture_id", "show_id", "pos", "label", "online", "box_office", "sold")


def todays_channel_sales(series: DataFrame) -> DataFrame:
    """The capture day's figures (last label) per show and local day, latest capture
    winning."""
    last = channel_days(series).where(F.col("pos") == F.col("n_labels") - 1)
    return (last.withColumn("day", local_date("captured_at"))
            .groupBy("show_id", "day")
            .agg(F.max_by("sold", F.struct("captured_at", "capture_id")).alias("sold")))


def rolled_forward(series: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Today's sales added to the show's last stored total before the day."""
    today = todays_channel_sales(series)
    prev = L.previous_stored_row(today.select("show_id", "day"), daily_sales, "before")
    return today.join(prev, ["show_id", "day"], "left").select(
        "show_id", F.col("day").alias("sale_date"), F.col("sold").cast("bigint"),
        (F.coalesce("prev_cum_sold", F.lit(0)) + F.col("sold")).cast("bigint").alias("cum_sold"))


def today_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """Each show's last stored total rolled forward by the day's reported sales."""
    t = Tables(spark, base)
    return rolled_forward(t.channel_series, t.daily_sales)


def label_dates(labels_df: DataFrame) -> DataFrame:
    """Read ``label`` (dd/MM or dd/MM/yyyy) to ``sale_date``; a missing year is the
    capture's, or the year before when the month is after the capture month."""
    parts = F.split(F.col("label"), "/")
    day, month = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    cap = local_date("captured_at")
    year = F.when(F.size(parts) >= 3, F.get(parts, 2).try_cast("int")).otherwise(
        F.year(cap) - F.when(month > F.month(cap), 1).otherwise(0))
    date = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return labels_df.withColumn("sale_date", date)


def idle_day_trim(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    """Accumulate each show's latest channel series, then keep days with sales or at
    most ``days`` days before the as-of day."""
    series = Tables(spark, base).channel_series
    latest = (series.groupBy("show_id")
              .agg(F.max_by("capture_id", F.struct("captured_at", "capture_id")).alias("capture_id")))
    rows = label_dates(channel_days(series.join(latest, ["show_id", "capture_id"], "left_semi")))
    run = Window.partitionBy("show_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    acc = rows.withColumn("cum_sold", F.sum("sold").over(run).cast("bigint"))
    keep = (F.col("sold") > 0) | (F.datediff(F.lit(as_of), F.col("sale_date")) <= days)
    return acc.where(keep).select("show_id", "sale_date", "sold", "cum_sold")


def merge_named_columns(stored: DataFrame, updates: DataFrame, columns: list[str],
                        final: bool = False) -> DataFrame:
    """Upsert ``updates`` into the resolved stored ledger by (show_id, sale_date).

    Pairs in both take the named columns from the update and keep every other stored
    column (updated = true); new pairs are inserted with only the named columns; stored
    pairs without an update stay as they are. ``final`` also copies sold into
    final_sold.
    """
    s = L.latest_stored_rows(stored)
    u = updates.select("show_id", "sale_date", F.lit(True).alias("_u"),
                       *[F.col(c).alias(f"_new_{c}") for c in columns])
    j = s.join(u, ["show_id", "sale_date"], "full_outer")
    in_u = F.coalesce(F.col("_u"), F.lit(False))
    out = j
    for c in columns:
        out = out.withColumn(c, F.when(in_u, F.col(f"_new_{c}")).otherwise(F.col(c)))
    if final:
        out = out.withColumn("final_sold", F.when(in_u, F.col("sold")).otherwise(F.col("final_sold")))
    return (out.withColumn("updated", in_u & F.col("row_id").isNotNull())
            .drop("_u", *[f"_new_{c}" for c in columns]))


def ledger_upsert(spark: SparkSession, base: str, columns: tuple[str, ...] = ("sold", "cum_sold"),
                  final: bool = False, store: str | None = None) -> DataFrame:
    """Merge channel-series daily figures into the ledger, rewriting only the show
    buckets an update touches and publishing the new version last."""
    t = Tables(spark, base)
    updates = rolled_forward(t.channel_series, t.daily_sales)
    merged = merge_named_columns(t.daily_sales, updates, list(columns), final).withColumn(
        "bucket", show_bucket())
    table = VersionedTable(spark, f"{store or store_root(spark, base, 'ledger_upsert')}/daily_sales")
    if not table.exists():
        table.overwrite(merged, partition_by="bucket")
    else:
        touched = updates.select(show_bucket().alias("bucket")).distinct()
        table.replace_partitions(merged.join(touched, "bucket", "left_semi"), partition_by="bucket")
    return merged.select("show_id", "sale_date", "sold", "cum_sold", "revenue", "final_sold", "updated")
