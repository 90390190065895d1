"""The daily sales ledger: snapshots to days, deltas, running totals and merges.

Vendors report cumulative totals. The ledger holds one row per show and business day
with the tickets and revenue sold that day and the running totals. Everything here is
keyed by show: heavy inputs are first reduced per (show, day) with partial (map-side)
aggregation, so a show with a large share of all snapshots spreads over its days
before any shuffle on the show alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import business_day


def by_show() -> Window:
    """Each show's rows in sale_date order."""
    return Window.partitionBy("show_id").orderBy("sale_date")


def running() -> Window:
    """Each show's rows up to the current one, in sale_date order."""
    return by_show().rowsBetween(Window.unboundedPreceding, Window.currentRow)


LEDGER_COLUMNS = ["show_id", "sale_date", "vendor", "captured_at", "sold", "revenue", "cum_sold",
                  "cum_revenue", "available", "occupancy_pct", "currency"]


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots that can feed the ledger: they name a show and report tickets."""
    return snapshots.where(F.col("show_id").isNotNull() & F.col("cum_sold").isNotNull())


def unusable_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("show_id").isNull() | F.col("cum_sold").isNull())


def with_business_day(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("sale_date", business_day("refresh_date", "captured_at"))


SNAPSHOT_ORDER = ["captured_at", "ingested_at", "capture_id"]
SNAPSHOT_FIGURES = ["cum_sold", "cum_revenue", "capacity", "vendor", "currency"]


def day_closings(snapshots: DataFrame) -> DataFrame:
    """The last snapshot of each show and business day.

    Last means latest captured_at, then ingested_at, then greatest capture_id; exact
    repeats of a row tie with themselves, so they count once. ``max`` of a struct led
    by the ordering columns is a partial aggregate, so each task ships at most one row
    per (show, day) to the shuffle.
    """
    last = F.max(F.struct(*[F.col(c) for c in SNAPSHOT_ORDER + SNAPSHOT_FIGURES])).alias("last")
    return (with_business_day(usable_snapshots(snapshots))
            .groupBy("show_id", "sale_date").agg(last)
            .select("show_id", "sale_date", *[F.col(f"last.{c}").alias(c)
                                               for c in SNAPSHOT_ORDER + SNAPSHOT_FIGURES]))


def clamp_at_zero(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(c, F.lit(0)))


def _prior_snapshot_baseline(snapshots: DataFrame) -> DataFrame:
    """Day closings plus the snapshot just before each closing (any earlier day).

    A show's first day has none, so its whole total counts; exact repeats of a snapshot
    are one snapshot.

    ``row_number() <= 2`` per (show, day) is planned as a window group limit, so only the
    top two rows of each day leave a task.
    """
    order = [F.col(c).desc() for c in SNAPSHOT_ORDER]
    w = Window.partitionBy("show_id", "sale_date").orderBy(*order)
    top2 = (with_business_day(usable_snapshots(snapshots).distinct())
            .withColumn("rn", F.row_number().over(w)).where("rn <= 2"))
    last = top2.where("rn = 1").drop("rn")
    second = top2.where("rn = 2").select("show_id", "sale_date",
                                         F.col("cum_sold").alias("within_sold"),
                                         F.col("cum_revenue").alias("within_revenue"),
                                         F.lit(True).alias("has_within"))
    days = last.join(second, ["show_id", "sale_date"], "left")
    first = F.row_number().over(by_show()) == 1
    return (days.withColumn("first_observation", first)
            .withColumn("prev_sold", F.when(F.col("first_observation"), F.lit(None))
                        .when(F.col("has_within"), F.col("within_sold"))
                        .otherwise(F.lag("cum_sold").over(by_show())))
            .withColumn("prev_revenue", F.when(F.col("first_observation"), F.lit(None))
                        .when(F.col("has_within"), F.col("within_revenue"))
                        .otherwise(F.lag("cum_revenue").over(by_show())))
            .drop("within_sold", "within_revenue", "has_within"))


def daily_deltas(snapshots: DataFrame, baseline: str = "prior_day", first: str = "total",
                 clamp: str = "both", drop_unchanged: bool = False) -> DataFrame:
    """Cumulative snapshots to tickets and revenue sold per show and business day.

    baseline: ``prior_day`` subtracts the previous observed day's closing figures;
    ``prior_snapshot`` subtracts the snapshot just before the day's closing one.
    first: ``total`` gives the whole total on a show's first day; ``omit`` drops that
    row (it still serves as the next day's baseline).
    clamp: ``both``, ``tickets`` or ``none`` floors those deltas at 0.
    drop_unchanged: drop days where both deltas are 0.
    Days without a snapshot get no row; their sales land on the next observed day.
    """
    if baseline == "prior_day":
        days = _prior_day_baseline(day_closings(snapshots))
    elif baseline == "prior_snapshot":
        days = _prior_snapshot_baseline(snapshots)
    else:
        raise ValueError(f"unknown baseline: {baseline}")
    return _deltas(days, first, clamp, drop_unchanged)


def _prior_day_baseline(closings: DataFrame) -> DataFrame:
    """Day closings with the previous observed day's closing figures."""
    return (closings
            .withColumn("prev_sold", F.lag("cum_sold").over(by_show()))
            .withColumn("prev_revenue", F.lag("cum_revenue").over(by_show()))
            .withColumn("first_observation", F.row_number().over(by_show()) == 1))


def _deltas(days: DataFrame, first: str, clamp: str, drop_unchanged: bool) -> DataFrame:
    is_first = F.col("first_observation")
    sold = F.when(is_first, F.col("cum_sold")).otherwise(F.col("cum_sold") - F.col("prev_sold"))
    revenue = F.when(is_first, F.col("cum_revenue")).otherwise(
        F.col("cum_revenue") - F.col("prev_revenue"))
    if clamp in ("both", "tickets"):
        sold = clamp_at_zero(sold)
    if clamp == "both":
        revenue = clamp_at_zero(revenue)
    elif clamp not in ("tickets", "none"):
        raise ValueError(f"unknown clamp: {clamp}")
    out = days.withColumn("sold", sold).withColumn("revenue", revenue.cast("decimal(18,2)"))
    if first == "omit":
        out = out.where(~is_first)
    elif first != "total":
        raise ValueError(f"unknown first-day rule: {first}")
    if drop_unchanged:
        out = out.where(~((F.col("sold") == 0) & (F.col("revenue") == 0)) | F.col("revenue").isNull())
    return out.drop("prev_sold", "prev_revenue")


def occupancy_pct(cum_sold: Column, capacity: Column) -> Column:
    """100 x sold / capacity, half-even to 2 places; 0 without capacity.

    Computed in decimals (scale 18 before rounding) so halves are exact.
    """
    ratio = (cum_sold.cast("decimal(20,0)") * F.lit(100)) / capacity.cast("decimal(19,0)")
    return (F.when(F.coalesce(capacity, F.lit(0)) == 0, F.lit(0))
            .otherwise(F.bround(ratio, 2))).cast("decimal(9,2)")


def available_seats(cum_sold: Column, capacity: Column, signed: bool = False) -> Column:
    cap = F.coalesce(capacity, F.lit(0))
    diff = cap - cum_sold
    value = diff if signed else F.greatest(diff, F.lit(0))
    return F.when(cap == 0, F.lit(0)).otherwise(value).cast("bigint")


def with_capacity(rows: DataFrame, shows: DataFrame) -> DataFrame:
    """Attach catalogue capacity by show_id (0 when absent or null).

    show_id is unique in the catalogue, so the left join never multiplies rows. The
    join strategy is left to Catalyst and AQE: the catalogue is broadcast only when its
    measured size is under the broadcast threshold, otherwise it is shuffled.
    """
    cat = shows.select("show_id", F.col("capacity").alias("_cat_capacity"))
    return (rows.join(cat, "show_id", "left")
            .withColumn("capacity", F.coalesce(F.col("_cat_capacity"), F.lit(0)).cast("bigint"))
            .drop("_cat_capacity"))


def with_sales_metrics(rows: DataFrame) -> DataFrame:
    return (rows
            .withColumn("available", available_seats(F.col("cum_sold"), F.col("capacity")))
            .withColumn("occupancy_pct", occupancy_pct(F.col("cum_sold"), F.col("capacity"))))


def computed_ledger_rows(snapshots: DataFrame, shows: DataFrame) -> DataFrame:
    """Snapshot-derived ledger rows (default delta policy) with occupancy."""
    return closing_ledger_rows(day_closings(snapshots), shows)


def closing_ledger_rows(closings: DataFrame, shows: DataFrame) -> DataFrame:
    """Ledger rows (default delta policy) with occupancy from day closings: a show's
    rows depend on its closings alone, so they can be recomputed from them."""
    days = _deltas(_prior_day_baseline(closings), "total", "both", False)
    return with_sales_metrics(with_capacity(days, shows)).select(*LEDGER_COLUMNS)


CLOSING_COLUMNS = SNAPSHOT_ORDER + SNAPSHOT_FIGURES


def merge_closings(closings: DataFrame) -> DataFrame:
    """Day closings from several sources (stored and new) merged to the last one per
    show and day, by the same ordering as ``day_closings``: merging is associative and
    idempotent, so a repeated or replayed input leaves the closings unchanged."""
    last = F.max(F.struct(*[F.col(c) for c in CLOSING_COLUMNS])).alias("last")
    return (closings.groupBy("show_id", "sale_date").agg(last)
            .select("show_id", "sale_date", *[F.col(f"last.{c}").alias(c) for c in CLOSING_COLUMNS]))


def latest_stored_rows(daily_sales: DataFrame) -> DataFrame:
    """Stored ledger with repeated (show, day) rows resolved to the greatest
    updated_at, then row_id (a partial aggregate, no window over the whole table)."""
    cols = [c for c in daily_sales.columns if c not in ("show_id", "sale_date")]
    pick = F.max_by(F.struct(*cols), F.struct("updated_at", "row_id")).alias("r")
    return (daily_sales.groupBy("show_id", "sale_date").agg(pick)
            .select("show_id", "sale_date", *[F.col(f"r.{c}").alias(c) for c in cols]))


def merge_ledger(stored: DataFrame, computed: DataFrame, now: Column | None = None) -> DataFrame:
    """Update stored (show, day) rows with the columns of computed ones; keep the rest unchanged.

    Columns that ``computed`` lacks keep their stored values, so the result holds every
    stored column and can be merged into again. An updated row keeps its stored row_id and
    created_at; a new row gets an id derived from its key, so merging the same rows again
    reproduces the same table.
    """
    s = latest_stored_rows(stored)
    c = computed.withColumn("_computed", F.lit(True))
    joined = s.alias("s").join(c.alias("c"), ["show_id", "sale_date"], "full_outer")
    is_c = F.col("c._computed").isNotNull()
    out = [F.col("show_id"), F.col("sale_date")]
    kept = [c for c in s.columns if c not in [*LEDGER_COLUMNS, "row_id", "created_at", "updated_at", "computed", "bucket"]]
    for col in [*LEDGER_COLUMNS[2:], *kept]:
        old = F.col(f"s.{col}")
        out.append((F.when(is_c, F.col(f"c.{col}")).otherwise(old) if col in computed.columns else old).alias(col))
    seen = F.col("c.captured_at") if "captured_at" in computed.columns else F.lit(None).cast("timestamp")
    key_id = F.xxhash64(F.lit("ledger"), F.col("show_id"), F.col("sale_date"))
    out += [F.coalesce(F.col("s.row_id"), key_id).alias("row_id"),
            F.coalesce(F.col("s.created_at"), seen).alias("created_at"),
            F.greatest(F.col("s.updated_at"), seen).alias("updated_at"),
            is_c.alias("computed")]
    return joined.select(*out)


def with_running_totals(daily: DataFrame) -> DataFrame:
    """Cumulative tickets and revenue per show in date order, null counted as 0."""
    return (daily
            .withColumn("cum_sold", F.sum(F.coalesce("sold", F.lit(0))).over(running()).cast("bigint"))
            .withColumn("cum_revenue", F.sum(F.coalesce("revenue", F.lit(0))).over(running())
                        .cast("decimal(18,2)")))


def previous_stored_row(days: DataFrame, ledger: DataFrame, mode: str = "before") -> DataFrame:
    """As-of join of (show_id, day) keys to the show's stored ledger rows.

    mode ``before``: the latest stored row with sale_date < day; ``latest``: sale_date
    <= day; ``yesterday``: sale_date = day - 1. ``days`` holds distinct (show_id, day)
    keys; the result adds prev_date, prev_cum_sold and prev_cum_revenue.

    The stored rows and the keys are unioned and ordered per show, and the last stored
    row before each key is carried forward. A show holds one row per day on either side,
    so no partition grows with the number of observations behind a key.
    """
    stored = latest_stored_rows(ledger).select(
        "show_id", F.col("sale_date").alias("prev_date"), F.col("cum_sold").alias("prev_cum_sold"),
        F.col("cum_revenue").alias("prev_cum_revenue"))
    if mode == "yesterday":
        return days.join(stored, (days.show_id == stored.show_id)
                         & (stored.prev_date == F.date_sub(days.day, 1)), "left").drop(stored.show_id)
    if mode not in ("before", "latest"):
        raise ValueError(f"unknown as-of mode: {mode}")
    # On equal dates a stored row sorts before the key in 'latest' mode (it counts) and
    # after it in 'before' mode (it does not).
    stored_tie = 0 if mode == "latest" else 2
    probe = days.select("show_id", F.col("day").alias("_at"), F.lit(1).alias("_tie"),
                        F.lit(True).alias("_probe"), F.lit(None).cast("struct<prev_date:date,"
                        "prev_cum_sold:bigint,prev_cum_revenue:decimal(18,2)>").alias("_row"))
    rows = stored.select("show_id", F.col("prev_date").alias("_at"), F.lit(stored_tie).alias("_tie"),
                         F.lit(False).alias("_probe"),
                         F.struct("prev_date", "prev_cum_sold", "prev_cum_revenue").alias("_row"))
    w = (Window.partitionBy("show_id").orderBy("_at", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (probe.unionByName(rows)
               .withColumn("_last", F.last("_row", ignorenulls=True).over(w))
               .where("_probe"))
    found = carried.select("show_id", F.col("_at").alias("day"), "_last.*")
    return days.join(found, ["show_id", "day"], "left")


def one_per_capture(snapshots: DataFrame) -> DataFrame:
    """One snapshot row per capture_id: repeats count once, and differing rows of one
    capture resolve to the latest ingested_at, then the greatest cum_sold."""
    cols = [c for c in snapshots.columns if c != "capture_id"]
    ties = [c for c in cols if c not in ("ingested_at", "cum_sold")]
    pick = F.max_by(F.struct(*cols), F.struct("ingested_at", "cum_sold", *ties)).alias("r")
    return (snapshots.groupBy("capture_id").agg(pick)
            .select("capture_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def latest_snapshot_per_show(snapshots: DataFrame) -> DataFrame:
    """Each show's latest snapshot by captured_at, ingested_at, then capture_id."""
    cols = [c for c in snapshots.columns if c != "show_id"]
    pick = F.max_by(F.struct(*cols), F.struct(*SNAPSHOT_ORDER)).alias("r")
    return (snapshots.where(F.col("show_id").isNotNull()).groupBy("show_id").agg(pick)
            .select("show_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def compare_ledgers(left: DataFrame, right: DataFrame, prefix=("left_", "right_"),
                    measures=("sold", "revenue", "cum_sold", "cum_revenue")) -> DataFrame:
    """Full outer match of two (show_id, sale_date) tables with a null-safe equality
    flag over ``measures``; each side's measures come back prefixed."""
    lp, rp = prefix
    l_ = left.select("show_id", "sale_date", F.lit(True).alias("_l"),
                     *[F.col(m).alias(lp + m) for m in measures])
    r_ = right.select("show_id", "sale_date", F.lit(True).alias("_r"),
                      *[F.col(m).alias(rp + m) for m in measures])
    equal = F.lit(True)
    for m in measures:
        equal = equal & F.col(lp + m).eqNullSafe(F.col(rp + m))
    return (l_.join(r_, ["show_id", "sale_date"], "full_outer")
            .withColumn("in_left", F.coalesce("_l", F.lit(False)))
            .withColumn("in_right", F.coalesce("_r", F.lit(False)))
            .withColumn("equal", F.col("in_left") & F.col("in_right") & equal)
            .drop("_l", "_r"))
