"""Jobs over the stored ledger (daily_sales) and the catalogue.

The stored ledger may repeat a (show, day) pair; unless a job says otherwise such
repeats resolve to the row with the greatest updated_at, then row_id. A show holds at
most one row per day, so windows partitioned by show stay small however large the
table grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import half_even_ratio, truncate_places
from ..functions.text import upper_key
from ..operators import ledger as L
from ..session import store_root
from ..sinks.store import VersionedTable
from ..sources.tables import Tables

# Default reporting day of the parameterised jobs.
DEFAULT_AS_OF = dt.date(2025, 12, 1)

# Hash buckets of show_id used to lay out rewritten ledger tables, so a rebuild
# rewrites only the buckets holding a changed show.
LEDGER_BUCKETS = 64


def show_bucket(col: str = "show_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LEDGER_BUCKETS))


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative tickets and revenue per show in date order, null counted as 0."""
    daily = L.latest_stored_rows(Tables(spark, base).daily_sales).select(
        "show_id", "sale_date", "sold", "revenue")
    return L.with_running_totals(daily).select("show_id", "sale_date", "cum_sold", "cum_revenue")


def rebuilt_ledger(daily_sales: DataFrame) -> DataFrame:
    """Every stored row with its totals recomputed over the show's whole history."""
    daily = L.latest_stored_rows(daily_sales).select(
        "show_id", "sale_date", "row_id", "sold", "revenue",
        F.col("cum_sold").alias("stored_cum_sold"), F.col("cum_revenue").alias("stored_cum_revenue"))
    out = L.with_running_totals(daily)
    avg = F.when(F.col("cum_sold") > 0,
                 truncate_places(F.col("cum_revenue").cast("decimal(38,10)") / F.col("cum_sold"), 2))
    changed = (~F.col("cum_sold").eqNullSafe(F.col("stored_cum_sold"))
               | ~F.col("cum_revenue").eqNullSafe(F.col("stored_cum_revenue"))
               | F.col("stored_cum_sold").isNull() | F.col("stored_cum_revenue").isNull())
    return out.select("show_id", "sale_date", "row_id", "sold", "revenue", "cum_sold", "cum_revenue",
                      F.coalesce(avg, F.lit(0)).cast("decimal(18,2)").alias("avg_price"),
                      changed.alias("changed"))


def ledger_rebuild_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Recompute running totals after corrections and rewrite only the affected shows.

    The rebuilt ledger is laid out in hash buckets of show_id; the first run writes
    every bucket, later runs replace only buckets that hold a show with a changed row.
    """
    t = Tables(spark, base)
    rebuilt = rebuilt_ledger(t.daily_sales).withColumn("bucket", show_bucket())
    table = VersionedTable(spark, f"{store or store_root(spark, base, 'ledger_rebuild')}/daily_sales")
    if not table.exists():
        table.overwrite(rebuilt, partition_by="bucket")
    else:
        touched = rebuilt.where("changed").select("show_id").distinct()
        affected = rebuilt.join(touched.withColumn("bucket", show_bucket()).select("bucket").distinct(),
                                "bucket", "left_semi")
        table.replace_partitions(affected, partition_by="bucket")
    return rebuilt.select("show_id", "sale_date", "row_id", "sold", "cum_sold", "cum_revenue",
                          "avg_price", "changed")


def latest_per_show(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """Each show's k latest stored rows by sale date, capture time, then row_id."""
    w = Window.partitionBy("show_id").orderBy(F.col("sale_date").desc(), F.col("captured_at").desc(),
                                              F.col("row_id").desc())
    return (Tables(spark, base).daily_sales
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("show_id", "rank", "row_id", "sale_date", "cum_sold"))


def show_first_days(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Each show's first k sale days in the stored ledger (repeated days resolved to
    their latest row), numbered from 1, with the day's tickets and revenue and the
    totals since the first day: every show's opening on one axis, so launches can be
    compared whatever their calendar dates.

    The day numbering is the only function of its window, so ``day_no <= k`` is planned
    as a window group limit (at most k rows per show leave a task); the running totals
    are then taken over those k rows only.
    """
    daily = L.latest_stored_rows(Tables(spark, base).daily_sales)
    by_show = Window.partitionBy("show_id").orderBy("sale_date")
    first = daily.withColumn("day_no", F.row_number().over(by_show)).where(F.col("day_no") <= k)
    run = by_show.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.select(
        "show_id", F.col("day_no").cast("int"), "sale_date", "sold", "revenue",
        F.sum(F.coalesce("sold", F.lit(0))).over(run).cast("bigint").alias("cum_sold"),
        F.sum(F.coalesce("revenue", F.lit(0))).over(run).cast("decimal(18,2)").alias("cum_revenue"))


def weekly_sales_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Tickets and revenue of each show over the seven calendar days ending each day."""
    daily = L.latest_stored_rows(Tables(spark, base).daily_sales)
    week = (Window.partitionBy("show_id").orderBy(F.unix_date("sale_date"))
            .rangeBetween(-6, Window.currentRow))
    return daily.select(
        "show_id", "sale_date",
        F.sum("sold").over(week).cast("bigint").alias("sold_7d"),
        F.sum(F.coalesce("revenue", F.lit(0))).over(week).cast("decimal(18,2)").alias("revenue_7d"),
        F.count(F.when(F.col("sold") > 0, 1)).over(week).cast("int").alias("days_with_sales"))


def price_carry_forward(spark: SparkSession, base: str) -> DataFrame:
    """The day's whole-unit price when tickets and revenue are positive, else the last
    positive one; zero or missing cumulative revenue is filled from it."""
    daily = L.latest_stored_rows(Tables(spark, base).daily_sales)
    day_price = F.when((F.col("sold") > 0) & (F.col("revenue") > 0),
                       half_even_ratio(F.col("revenue"), F.col("sold"), 0))
    price = F.last("day_price", ignorenulls=True).over(L.running())
    filled = (F.when(F.col("cum_revenue") != 0, F.col("cum_revenue"))
              .when(F.col("price").isNotNull(), F.col("cum_sold") * F.col("price"))
              .otherwise(F.col("cum_revenue")))
    return (daily.withColumn("day_price", day_price)
            .withColumn("price", price.cast("decimal(18,2)"))
            .select("show_id", "sale_date", "price",
                    filled.cast("decimal(18,2)").alias("cum_revenue_filled")))


def sales_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Occupancy, availability and average price of every stored row, recomputed."""
    t = Tables(spark, base)
    rows = L.with_capacity(t.daily_sales, t.shows)
    cap = F.col("capacity")
    signed = F.when(cap == 0, F.lit(0)).otherwise(cap - F.col("cum_sold")).cast("bigint")
    avg = F.when((F.col("cum_sold") > 0) & F.col("cum_revenue").isNotNull(),
                 half_even_ratio(F.col("cum_revenue"), F.col("cum_sold"), 2))
    return rows.select(
        "row_id", "show_id", "sale_date", "capacity",
        L.available_seats(F.col("cum_sold"), cap).alias("available"),
        signed.alias("available_signed"),
        L.occupancy_pct(F.col("cum_sold"), cap).alias("occupancy_pct"),
        F.coalesce(avg, F.lit(0)).cast("decimal(18,2)").alias("avg_price"))


PRICE_BOUNDS = (1000, 1000000)


def price_out_of_bounds(amount, count, bounds=PRICE_BOUNDS):
    """True when both terms are non-zero and |amount / count| lies outside bounds;
    null operands give false."""
    ratio = F.abs(F.try_divide(amount.cast("decimal(28,4)"), count.cast("decimal(20,4)")))
    test = (amount != 0) & (count != 0) & ((ratio < bounds[0]) | (ratio > bounds[1]))
    return F.coalesce(test, F.lit(False))


def validation_flags(revenue, sold, cum_revenue, cum_sold, occupancy, available):
    """Names of the failed checks, in a fixed order; an empty array when all pass."""
    return F.array_compact(F.array(
        F.when(price_out_of_bounds(revenue, sold), F.lit("daily_price")),
        F.when(price_out_of_bounds(cum_revenue, cum_sold), F.lit("total_price")),
        F.when(F.coalesce((occupancy < 0) | (occupancy > 100), F.lit(False)), F.lit("occupancy")),
        F.when(F.coalesce(available < 0, F.lit(False)), F.lit("availability"))))


def sales_validation(spark: SparkSession, base: str) -> DataFrame:
    """Flags implausible prices, occupancy and availability without dropping rows."""
    d = Tables(spark, base).daily_sales
    flags = validation_flags(F.col("revenue"), F.col("sold"), F.col("cum_revenue"),
                             F.col("cum_sold"), F.col("occupancy_pct"), F.col("available"))
    return d.select("row_id", flags.alias("flags"))


def capacity_attach(spark: SparkSession, base: str) -> DataFrame:
    """Each stored row with its show's catalogue capacity (0 when absent)."""
    t = Tables(spark, base)
    return L.with_capacity(t.daily_sales.select("row_id", "show_id"), t.shows).select(
        "row_id", "show_id", "capacity")


def ledger_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows that disagree with their own history, and repeated show days."""
    t = Tables(spark, base)
    d = t.daily_sales
    show_day = Window.partitionBy("show_id", "sale_date")
    running = (Window.partitionBy("show_id").orderBy("sale_date", "row_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cat = t.shows.select("show_id", F.to_date("show_ts").alias("show_date"))
    checked = (d.join(cat, "show_id", "left")
               .withColumn("repeats", F.count(F.lit(1)).over(show_day))
               .withColumn("running", F.sum("sold").over(running)))
    problems = F.array_compact(F.array(
        F.when(F.col("repeats") > 1, F.lit("repeated_day")),
        F.when(~F.col("cum_sold").eqNullSafe(F.col("running")), F.lit("cum_mismatch")),
        F.when(F.col("sold") < 0, F.lit("negative_sold")),
        F.when(F.col("final_sold").isNotNull() & (F.col("sale_date") > F.col("show_date")),
               F.lit("future_final"))))
    return (checked.select("row_id", "show_id", problems.alias("problems"))
            .where(F.size("problems") > 0))


def occupancy_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 occupancy per vendor (rank error about 1/accuracy).

    percentile_approx keeps a bounded sketch per group and merges partial sketches, so
    a vendor with a third of all rows costs no more memory than a small one.
    """
    d = Tables(spark, base).daily_sales.where(F.col("occupancy_pct").isNotNull())
    q = F.percentile_approx(F.col("occupancy_pct").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("vendor").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("vendor", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def portfolio_summary(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per vendor and currency: shows, artists, venues, tickets and revenue, in total and
    on the as-of day."""
    t = Tables(spark, base)
    daily = L.latest_stored_rows(t.daily_sales)
    cat = t.shows.select("show_id", upper_key("artist").alias("artist_key"),
                         upper_key("venue").alias("venue_key"))
    today = F.col("sale_date") == F.lit(as_of)
    rows = daily.join(cat, "show_id", "left")
    return rows.groupBy("vendor", "currency").agg(
        F.count_distinct("show_id").alias("shows"),
        F.count_distinct("artist_key").alias("artists"),
        F.count_distinct("venue_key").alias("venues"),
        F.sum(F.coalesce("sold", F.lit(0))).cast("bigint").alias("tickets"),
        F.sum(F.coalesce("revenue", F.lit(0))).cast("decimal(18,2)").alias("revenue"),
        F.sum(F.when(today, F.coalesce("sold", F.lit(0))).otherwise(0)).cast("bigint")
        .alias("today_tickets"),
        F.sum(F.when(today, F.coalesce("revenue", F.lit(0))).otherwise(0)).cast("decimal(18,2)")
        .alias("today_revenue"))


def feed_union(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot and ledger feeds in one record set by column name, duplicates kept."""
    t = Tables(spark, base)
    snaps = t.snapshots.select("show_id", "vendor", "captured_at", "cum_sold", "cum_revenue",
                               "currency", F.lit("snapshot").alias("feed"))
    ledger = t.daily_sales.select("show_id", "vendor", "captured_at", "cum_sold", "cum_revenue",
                                  "currency", "sold", "revenue", F.lit("ledger").alias("feed"))
    return snaps.unionByName(ledger, allowMissingColumns=True).select(
        "feed", "show_id", "vendor", "captured_at", "sold", "revenue", "cum_sold", "cum_revenue",
        "currency")


def sales_pace_benchmark(spark: SparkSession, base: str, as_of: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """How full each upcoming show is, beside the vendor's past shows the same number of days before their own date.

    A ledger row tells a past show's occupancy from its day to the day before the show's next row,
    which is a range of days before the show. So the peers of all lead times come from one pass
    over the ledger, and shows are never paired with each other.
    """
    t = Tables(spark, base)
    shows = t.shows.where("capacity > 0 and show_ts is not null").select("show_id", "vendor", "capacity", F.to_date("show_ts").alias("show_date"))
    ledger = L.latest_stored_rows(t.daily_sales.select("show_id", "sale_date", "cum_sold", "updated_at", "row_id")).join(shows, "show_id")
    today = F.lit(as_of)
    ledger = ledger.withColumn("occupancy", F.lit(100.0) * F.col("cum_sold") / F.col("capacity"))

    now = ledger.where((F.col("show_date") >= today) & (F.col("sale_date") <= today)).groupBy("show_id", "vendor", "show_date").agg(
        F.max_by(F.struct("cum_sold", "capacity"), "sale_date").alias("last"))
    following = F.lead("sale_date").over(Window.partitionBy("show_id").orderBy("sale_date"))
    past = ledger.where(F.col("show_date") < today).withColumn("following", following)
    nearest = F.greatest(F.coalesce(F.datediff("show_date", "following") + 1, F.lit(0)), F.lit(0))
    farthest = F.datediff("show_date", "sale_date")
    past = past.where(farthest >= nearest).select("vendor", "occupancy", F.explode(F.sequence(nearest, farthest)).alias("lead_days"))
    peers = past.groupBy("vendor", "lead_days").agg(F.count("*").alias("peers"), F.avg("occupancy").alias("peer_pct"))
    now = now.select("show_id", "vendor", F.datediff("show_date", today).alias("lead_days"),
                     L.occupancy_pct(F.col("last.cum_sold"), F.col("last.capacity")).alias("occupancy_pct"))
    return now.join(peers, ["vendor", "lead_days"], "left").select(
        "show_id", "vendor", "lead_days", "occupancy_pct", F.coalesce("peers", F.lit(0)).alias("peers"), "peer_pct")
