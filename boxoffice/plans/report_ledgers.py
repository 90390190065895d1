"""Ledger jobs for reports that give sales by performance, by settlement category, or
for today and in total.

Every job keeps the stored ledger in ``<store>/daily_sales``, bucketed by show. The first
run copies the given ledger there; later runs build on the published version. A load
reads only the buckets of its shows and rewrites only those in which a row changes, so
running it again publishes nothing. Rows that can't be used, and reports whose show isn't
in the catalogue, are written beside the ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import local_date, numeric_date, spanish_datetime
from ..functions.text import fold_key, lower_key, strip_ws
from ..operators import ledger as L
from ..operators import matching as M
from ..operators import performances as PF
from ..operators import reports as R
from ..operators.titles import split_titles
from ..session import shared_root, store_root
from ..sinks.store import VersionedTable
from ..sources.tables import Tables
from .stored import show_bucket

FIGURES = ["sold", "revenue", "cum_sold", "cum_revenue"]
MONEY = "decimal(18,2)"


def differs(columns: list[str], one: str, two: str) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"{one}.{c}").eqNullSafe(F.col(f"{two}.{c}")) for c in columns])


class Ledger:
    """The stored ledger of one job."""

    def __init__(self, tables: Tables, root: str):
        self.tables = tables
        self.table = VersionedTable(tables.spark, f"{root}/daily_sales")
        if not self.table.exists():
            self.table.overwrite(L.latest_stored_rows(tables.daily_sales).withColumn("bucket", show_bucket()), partition_by="bucket")

    def of_shows(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the shows in ``rows``, read from their buckets alone."""
        buckets = [str(row[0]) for row in rows.select(show_bucket()).distinct().collect()]
        return self.table.read(parts=buckets).join(rows.select("show_id").distinct(), "show_id", "left_semi")

    def upsert(self, rows: DataFrame, columns: list[str]) -> None:
        """Set ``columns`` of the stored (show, day) rows; insert days not stored yet.

        ``rows`` has show_id, sale_date, vendor, captured_at, capture_id and ``columns``. Stored
        rows keep their other columns. An inserted row also gets the capture's vendor and
        times, the show's currency (the vendor's usual one for a new show), and occupancy
        by the catalogue's capacity unless ``columns`` has it.
        """
        stored = self.of_shows(rows)
        joined = rows.alias("u").join(stored.alias("s"), ["show_id", "sale_date"], "left")
        changed = joined.where(F.col("s.row_id").isNull() | differs(columns, "u", "s")).select("show_id", "sale_date", "u.*").checkpoint()
        buckets = [str(row[0]) for row in changed.select(show_bucket()).distinct().collect()]
        if not buckets:
            return
        changed = self._complete(changed)
        old = self.table.read(parts=buckets)
        both = old.alias("s").join(changed.alias("u"), ["show_id", "sale_date"], "full_outer")
        new, loaded = F.col("s.row_id").isNull(), F.col("u.captured_at").isNotNull()
        values = {"row_id": F.coalesce("s.row_id", F.xxhash64(F.lit("ledger"), "show_id", "sale_date")),
                  "created_at": F.coalesce("s.created_at", "u.captured_at"),
                  "updated_at": F.greatest("s.updated_at", "u.captured_at")}
        for name in old.columns:
            if name in changed.columns and name not in ("show_id", "sale_date"):
                values[name] = F.when(loaded if name in columns else new, F.col(f"u.{name}")).otherwise(F.col(f"s.{name}"))
        merged = both.select(*[values.get(name, F.col(name if name in ("show_id", "sale_date") else f"s.{name}"))
                               .cast(old.schema[name].dataType).alias(name) for name in old.columns if name != "bucket"])
        self.table.replace_partitions(merged.withColumn("bucket", show_bucket()), partition_by="bucket")

    def _complete(self, rows: DataFrame) -> DataFrame:
        """Add what an inserted row needs beside its figures."""
        stored = self.tables.daily_sales
        own = stored.groupBy("show_id").agg(F.max_by("currency", F.struct("sale_date", "row_id")).alias("own"))
        usual = stored.groupBy("vendor").agg(F.mode("currency", True).alias("usual"))
        rows = rows.join(own, "show_id", "left").join(usual, "vendor", "left")
        rows = rows.withColumn("currency", F.coalesce("own", "usual")).withColumn("source_url", F.concat(F.lit("capture:"), "capture_id"))
        if "occupancy_pct" not in rows.columns:
            rows = L.with_sales_metrics(L.with_capacity(rows, self.tables.shows))
        return rows.drop("own", "usual", "capture_id", "capacity")


def with_date(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the date in ``text`` as the vendor writes it: numeric, else in Spanish words.

    ``rows`` has the vendor and the year for dates without one. The folded text is a column of
    its own, so that it is made once for each row.
    """
    folded = rows.withColumn("_folded", fold_key(text))
    numeric, _ = numeric_date(F.col(text), F.col("vendor").isin(R.MONTH_FIRST_VENDORS))
    written, _ = spanish_datetime(F.col("_folded"), F.col("year"), folded=True)
    return folded.withColumn(name, F.coalesce(numeric, written.cast("date"))).drop("_folded")


def is_blank(cells: Column) -> Column:
    return F.forall(cells, lambda cell: F.coalesce(strip_ws(cell), F.lit("")) == "")


def latest_capture(rows: DataFrame, figures: list[str]) -> DataFrame:
    """Of several captures of a show's day, the latest one's row (captured_at, then capture_id)."""
    last = F.max_by(F.struct("vendor", "captured_at", "capture_id", *figures), F.struct("captured_at", "capture_id")).alias("last")
    return rows.groupBy("show_id", "sale_date").agg(last).select("show_id", "sale_date", "last.*")


def accumulated(ledger: Ledger, reported: DataFrame) -> DataFrame:
    """The reported days and the stored other days of their shows, with running totals over both."""
    others = ledger.of_shows(reported).join(reported, ["show_id", "sale_date"], "left_anti").select(
        "show_id", "sale_date", "vendor", "captured_at", F.lit(None).cast("string").alias("capture_id"), "sold",
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), F.lit(False).alias("reported"))
    return L.with_running_totals(reported.withColumn("reported", F.lit(True)).unionByName(others)).checkpoint()


def with_title_match(rows: DataFrame, shows: DataFrame, title: str) -> DataFrame:
    """Add the show that each row's title names, by tiers; distinct titles are matched once."""
    titles = split_titles(rows.select("vendor", F.col(title).alias("title")).distinct()).checkpoint()
    found = M.match_tiered(titles, shows).select("vendor", F.col("title").alias(title), "show_id")
    return rows.join(found, ["vendor", title], "left")


# -- sales under each performance -----------------------------------------------------

def performance_days(tables: Tables) -> DataFrame:
    """Daily rows with the date and artist of the performance above them, and typed figures."""
    rows = PF.attach_parent(tables.performance_rows.dropDuplicates(R.KEY), PF.named_performance(F.col("cells")))
    rows = rows.where(~is_blank(F.col("cells")) & ~F.coalesce(R.is_total_text(R.first_nonempty(F.col("cells"))), F.lit(False)))
    texts = [strip_ws(F.get("cells", place)).alias(name) for place, name in ((1, "date_text"), (2, "sold_text"), (3, "revenue_text"))]
    rows = rows.select(*R.KEY, "vendor", "captured_at", F.year(local_date("captured_at")).alias("year"), "page_title", "parent_text", "parent_code", *texts)

    # Each performance is read once, not once for each of its days.
    codes = PF.decode_listed_codes(rows.select("parent_code").where("parent_code is not null").distinct(), tables.artist_codes, "parent_code")
    codes = codes.select("parent_code", F.col("artist").alias("code_artist"), F.col("show_date").alias("code_date"))
    dates = with_date(rows.where("parent_code is null and parent_text is not null").select("vendor", "year", "parent_text").distinct(), "parent_text", "text_date")
    rows = rows.join(codes, "parent_code", "left").join(dates, ["vendor", "year", "parent_text"], "left")
    rows = with_date(rows, "date_text", "sale_date")
    rows = R.with_vendor_number(rows, F.col("sold_text"), "sold", "count")
    rows = R.with_vendor_number(rows, F.col("revenue_text"), "revenue", "money")
    return rows.select(*R.KEY, "vendor", "captured_at", "parent_text", F.coalesce("code_artist", "page_title").alias("artist"),
                       F.coalesce("code_date", "text_date").alias("show_date"), "sale_date", "sold", "revenue")


def performance_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Put the daily sales reported under each performance into the ledger.

    The reported days replace the show's stored ones, its other days stay, and the running
    totals of the whole show are computed anew. Returns all days of those shows;
    ``reported`` tells the replaced ones. Rows without a readable performance, sale date or
    number of tickets go to ``unreadable_rows``, performances without a show to ``unmatched``.
    """
    t, root = Tables(spark, base), store or store_root(spark, base, "performance_ledger")
    shared_root(spark)
    days = performance_days(t).checkpoint()
    usable = F.col("show_date").isNotNull() & F.col("sale_date").isNotNull() & F.col("sold").isNotNull()
    VersionedTable(spark, f"{root}/unreadable_rows").overwrite(days.where(~usable))
    matched = M.match_exact(days.where(usable), t.shows)
    unmatched = matched.where("show_id is null").groupBy("vendor", "artist", "show_date").agg(F.count("*").alias("rows"))
    VersionedTable(spark, f"{root}/unmatched").overwrite(unmatched)
    sums = matched.where("show_id is not null").groupBy("show_id", "sale_date", "vendor", "captured_at", "capture_id").agg(
        F.sum("sold").alias("sold"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    rows = accumulated(ledger := Ledger(t, root), latest_capture(sums, ["sold", "revenue"]).checkpoint())
    ledger.upsert(rows.drop("reported"), FIGURES)
    return rows.select("show_id", "sale_date", *FIGURES, "reported")


# -- settlement by category ---------------------------------------------------------------

def settlement_captures(report_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals per settlement report, and its rows with an unreadable number."""
    cells = F.col("cells")
    total = F.coalesce(R.is_total_text(F.get(cells, 0)), F.lit(False))
    rows = report_rows.where(R.section_is("settlement") & (F.size(cells) >= 8) & ~is_blank(cells) & ~total).dropDuplicates(R.KEY)
    places = {"capacity": F.lit(1), "available": F.lit(2), "cum_sold": F.lit(4), "cum_revenue": F.when(F.size(cells) == 8, 7).otherwise(8)}
    for name, place in places.items():
        rows = R.with_vendor_number(rows, F.get(cells, place), name, "money" if name == "cum_revenue" else "count")
    rejected = [F.when(F.col(f"{name}_rejected"), F.lit(name)) for name in places]
    unreadable = rows.select(*R.KEY, "vendor", "cells", F.array_compact(F.array(*rejected)).alias("fields")).where(F.size("fields") > 0)
    sums = [F.sum(F.coalesce(name, F.lit(0))).cast(MONEY if name == "cum_revenue" else "bigint").alias(name) for name in places]
    return rows.groupBy("capture_id", "vendor", "page_title", "captured_at").agg(*sums), unreadable


def settlement_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Turn the cumulative totals of settlement reports into daily sales and put them into the ledger.

    A day's sales are its total less that of the show's latest earlier day, reported or
    stored, and never below 0. Returns one row per reported show and day. Unreadable numbers
    count as 0 and go to ``unreadable_rows``, pages without a show to ``unmatched``.
    """
    t, root = Tables(spark, base), store or store_root(spark, base, "settlement_ledger")
    shared_root(spark)
    captures, unreadable = settlement_captures(t.report_rows)
    VersionedTable(spark, f"{root}/unreadable_rows").overwrite(unreadable)
    matched = with_title_match(captures.checkpoint(), t.shows, "page_title").withColumn("sale_date", local_date("captured_at"))
    VersionedTable(spark, f"{root}/unmatched").overwrite(matched.where("show_id is null").select("capture_id", "vendor", "page_title", "captured_at"))
    totals = ["cum_sold", "cum_revenue", "capacity", "available"]
    reported = latest_capture(matched.where("show_id is not null"), totals).checkpoint()

    ledger = Ledger(t, root)
    stored = ledger.of_shows(reported).join(reported, ["show_id", "sale_date"], "left_anti").select("show_id", "sale_date", "cum_sold", "cum_revenue")
    every = reported.unionByName(stored, allowMissingColumns=True)
    before = Window.partitionBy("show_id").orderBy("sale_date")  # one row per day
    for name, total in (("sold", "cum_sold"), ("revenue", "cum_revenue")):
        value = F.coalesce(total, F.lit(0))
        every = every.withColumn(name, F.greatest(value - F.coalesce(F.lag(value).over(before), F.lit(0)), F.lit(0)))
    rows = every.where("capture_id is not null").withColumn("revenue", F.col("revenue").cast(MONEY))
    rows = rows.withColumn("occupancy_pct", L.occupancy_pct(F.col("cum_sold"), F.col("capacity"))).checkpoint()
    ledger.upsert(rows, [*FIGURES, "available", "occupancy_pct"])
    return rows.select("show_id", "sale_date", *FIGURES, "capacity", "available", "occupancy_pct")


# -- today's and total sales side by side ----------------------------------------------------

TODAY_TOTAL_CELLS = {"sold": (1, "count"), "revenue": (4, "money"), "cum_sold": (5, "count"), "issued": (7, "count"),
                     "cum_revenue": (8, "money"), "potential": (9, "count")}


def today_total_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Put the vendor's own figures for today and in total into the ledger.

    Capacity is the greater of the tickets issued and those that could be. Returns one row
    per reported show and day. Rows without a total go to ``unreadable_rows``, titles
    without a show to ``unmatched``.
    """
    t, root = Tables(spark, base), store or store_root(spark, base, "today_total_ledger")
    shared_root(spark)
    cells = F.col("cells")
    rows = t.wide_rows.where(R.section_is("hoy y total") & (F.size(cells) >= 10) & ~is_blank(cells))
    for name, (place, kind) in TODAY_TOTAL_CELLS.items():
        rows = R.with_vendor_number(rows, F.get(cells, place), name, kind)
    rows = rows.select(*R.KEY, "vendor", "captured_at", strip_ws(F.get(cells, 0)).alias("event_title"), *TODAY_TOTAL_CELLS,
                       local_date("captured_at").alias("sale_date")).checkpoint()
    VersionedTable(spark, f"{root}/unreadable_rows").overwrite(rows.where("cum_sold is null"))
    matched = with_title_match(rows.where("cum_sold is not null"), t.shows, "event_title")
    VersionedTable(spark, f"{root}/unmatched").overwrite(matched.where("show_id is null").select("vendor", "event_title").distinct())
    order = F.struct("captured_at", "capture_id", -F.col("table_no"), -F.col("row_no"))
    last = F.max_by(F.struct("vendor", "captured_at", "capture_id", *TODAY_TOTAL_CELLS), order).alias("last")
    days = matched.where("show_id is not null").groupBy("show_id", "sale_date").agg(last).select("show_id", "sale_date", "last.*")
    days = days.withColumn("capacity", F.greatest(F.coalesce("issued", F.lit(0)), F.coalesce("potential", F.lit(0))).cast("bigint"))
    days = days.withColumn("available", F.greatest(F.col("capacity") - F.col("cum_sold"), F.lit(0)).cast("bigint"))
    days = days.withColumn("occupancy_pct", L.occupancy_pct(F.col("cum_sold"), F.col("capacity"))).drop("issued", "potential").checkpoint()
    Ledger(t, root).upsert(days, [*FIGURES, "available", "occupancy_pct"])
    return days.select("show_id", "sale_date", *FIGURES, "capacity", "available", "occupancy_pct")


# -- whole daily histories, and one column per day ------------------------------------------

HISTORY_CELLS = {"daily cum": (0, 1, 2), "daily comps": (0, 2, 4), "history": (1, 2, 3)}  # date, sold, amount
HISTORY_WIDTH = {"daily cum": 5, "daily comps": 5, "history": 9}


def history_days(report_rows: DataFrame) -> DataFrame:
    """Rows of reported daily histories with their date and figures, whatever their layout.

    A row without a section has that of the nearest row above it in its table, else below.
    """
    table = Window.partitionBy("capture_id", "table_no").orderBy("row_no")
    above = F.last("named", ignorenulls=True).over(table.rowsBetween(Window.unboundedPreceding, 0))
    below = F.first("named", ignorenulls=True).over(table.rowsBetween(0, Window.unboundedFollowing))
    rows = report_rows.dropDuplicates(R.KEY).withColumn("named", F.nullif(lower_key("section"), F.lit("")))
    rows = rows.withColumn("section", F.coalesce(above, below)).where(F.col("section").isin(*HISTORY_CELLS))
    total = F.coalesce(R.is_total_text(R.first_nonempty(F.col("cells"))), F.lit(False))
    width = F.create_map(*[F.lit(part) for pair in HISTORY_WIDTH.items() for part in pair])[F.col("section")]
    rows = rows.where((F.size("cells") >= width) & ~is_blank(F.col("cells")) & ~total)

    def cell(k: int) -> Column:
        place = F.create_map(*[F.lit(part) for section, places in HISTORY_CELLS.items() for part in (section, places[k])])[F.col("section")]
        return strip_ws(F.get("cells", place))

    rows = rows.select(*R.KEY, "vendor", "page_title", "captured_at", F.year(local_date("captured_at")).alias("year"),
                       cell(0).alias("date_text"), cell(1).alias("sold_text"), cell(2).alias("revenue_text"))
    rows = with_date(rows, "date_text", "sale_date")
    rows = R.with_vendor_number(rows, F.col("sold_text"), "sold", "count")
    return R.with_vendor_number(rows, F.col("revenue_text"), "revenue", "money").drop("year", "sold_rejected", "revenue_rejected")


def reported_history_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Correct the ledger with the whole daily history that reports give.

    Returns all days of the reported shows; ``reported`` tells the corrected ones. Rows without a
    readable date or number of tickets go to ``unreadable_rows``, pages without a show to ``unmatched``.
    """
    t, root = Tables(spark, base), store or store_root(spark, base, "reported_history_ledger")
    shared_root(spark)
    days = history_days(t.report_rows).checkpoint()
    usable = F.col("sale_date").isNotNull() & F.col("sold").isNotNull()
    VersionedTable(spark, f"{root}/unreadable_rows").overwrite(days.where(~usable))
    matched = with_title_match(days.where(usable), t.shows, "page_title")
    VersionedTable(spark, f"{root}/unmatched").overwrite(matched.where("show_id is null").select("vendor", "page_title").distinct())
    sums = matched.where("show_id is not null").groupBy("show_id", "sale_date", "vendor", "captured_at", "capture_id", "table_no").agg(
        F.sum("sold").alias("sold"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    first = F.max_by(F.struct("vendor", "captured_at", "capture_id", "sold", "revenue"), F.struct("captured_at", "capture_id", -F.col("table_no"))).alias("last")
    reported = sums.groupBy("show_id", "sale_date").agg(first).select("show_id", "sale_date", "last.*").checkpoint()
    rows = accumulated(ledger := Ledger(t, root), reported)
    ledger.upsert(rows.drop("reported"), FIGURES)
    return rows.select("show_id", "sale_date", *FIGURES, "reported")


def day_column_figures(wide_rows: DataFrame) -> DataFrame:
    """One row per dated column of each tickets or amounts table, from its first row of figures."""
    cells = F.col("cells")
    rows = wide_rows.withColumn("section", lower_key("section")).where(F.col("section").isin("cantidades", "montos") & ~is_blank(cells))
    rows = rows.where(~F.coalesce(R.is_total_text(F.get(cells, 0)), F.lit(False)))
    rows = rows.groupBy("capture_id", "table_no").agg(F.min_by(F.struct("vendor", "captured_at", "section", "headers", "cells"), "row_no").alias("row"))
    rows = rows.select("capture_id", "table_no", "row.*", strip_ws(F.get("row.cells", 0)).alias("event_title"))
    rows = rows.select("capture_id", "table_no", "vendor", "captured_at", "section", "event_title", F.posexplode("headers").alias("column_no", "header"), "cells")
    header = strip_ws("header")
    date = F.when(header.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(header, F.lit("yyyy-MM-dd"))).when(
        header.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_timestamp(header, F.lit("dd-MM-yyyy"))).cast("date")
    rows = rows.where("column_no > 0").withColumn("sale_date", date).where("sale_date is not null").withColumn("text", F.get("cells", F.col("column_no")))
    rows = R.with_vendor_number(R.with_vendor_number(rows, F.col("text"), "tickets", "count"), F.col("text"), "amount", "money")
    is_count = F.col("section") == "cantidades"
    return rows.select("capture_id", "table_no", "column_no", "vendor", "captured_at", "event_title", "sale_date", "text", F.when(is_count, F.col("tickets")).alias("sold"),
                       F.when(~is_count, F.col("amount")).alias("revenue"), F.when(is_count, F.col("tickets_rejected")).otherwise(F.col("amount_rejected")).alias("rejected"))


def day_columns_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Put the figures of reports with one column per day into the ledger, tickets and amounts paired.

    Returns all days of the reported shows; ``reported`` tells the replaced ones. Figures that can't be
    read go to ``unreadable_figures``, titles without a show to ``unmatched``.
    """
    t, root = Tables(spark, base), store or store_root(spark, base, "day_columns_ledger")
    shared_root(spark)
    figures = day_column_figures(t.wide_rows).checkpoint()
    VersionedTable(spark, f"{root}/unreadable_figures").overwrite(figures.where("rejected"))
    matched = with_title_match(figures.where("sold is not null or revenue is not null"), t.shows, "event_title")
    VersionedTable(spark, f"{root}/unmatched").overwrite(matched.where("show_id is null").select("vendor", "event_title").distinct())
    sums = matched.where("show_id is not null").groupBy("show_id", "sale_date", "vendor", "captured_at", "capture_id").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    rows = accumulated(ledger := Ledger(t, root), latest_capture(sums, ["sold", "revenue"]).checkpoint())
    rows = L.with_sales_metrics(L.with_capacity(rows, t.shows)).checkpoint()
    ledger.upsert(rows.drop("reported", "capacity"), [*FIGURES, "available", "occupancy_pct"])
    return rows.select("show_id", "sale_date", *FIGURES, "available", "occupancy_pct", "reported")
