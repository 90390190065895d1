"""Jobs over report table rows already taken out of report pages (report_rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import lower_key, safe_file_name, strip_ws
from ..operators import performances as PF
from ..operators import reports as R
from ..session import store_root
from ..sinks.files import write_documents
from ..sources.tables import Tables
from .stored import DEFAULT_AS_OF


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).report_rows


def layout_fields(spark: SparkSession, base: str) -> DataFrame:
    """Daily-with-cumulative rows named by position, short and blank rows dropped."""
    return R.daily_cum_rows(_rows(spark, base)).select(*R.KEY, *R.DAILY_CUM_FIELDS)


def measure_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Counts and amounts of the daily rows typed by the vendor's number profile."""
    typed = R.typed_measures(R.daily_cum_rows(_rows(spark, base)))
    return typed.select(*R.KEY, "sold", "amount", "cum_sold", "cum_amount", "reject_reason")


def date_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Numeric dates of the daily rows (day-first, ISO, or month-first by vendor)."""
    typed = R.typed_dates(R.daily_cum_rows(_rows(spark, base)))
    return typed.select(*R.KEY, "sale_date", F.col("date_reject").alias("reject_reason"))


def spanish_date_parsing(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                         default_time: str = "21:00") -> DataFrame:
    """Written Spanish dates of the daily rows, missing year and time filled in."""
    rows = R.spanish_dates(R.daily_cum_rows(_rows(spark, base)), F.lit(as_of.year), default_time)
    return rows.select(*R.KEY, "event_ts", "reject_reason")


def typed_daily_rows(report_rows: DataFrame) -> DataFrame:
    """Daily rows with typed measures and dates and a total-row flag."""
    rows = R.typed_dates(R.typed_measures(R.daily_cum_rows(report_rows)))
    return rows.withColumn("is_total", R.is_total_text(F.col("date_text")))


def table_totals(typed: DataFrame) -> DataFrame:
    """Per (capture, table): the last TOTAL row by row_no, else the only row."""
    per_table = typed.groupBy("capture_id", "table_no").agg(
        F.max_by(F.struct("sold", "amount"), F.when(F.col("is_total"), F.col("row_no"))).alias("t"),
        F.max(F.col("is_total").cast("int")).alias("has_total"),
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct("sold", "amount")).alias("only"))
    return per_table.where((F.col("has_total") == 1) | (F.col("n") == 1)).select(
        "capture_id", "table_no",
        F.when(F.col("has_total") == 1, F.col("t.sold")).otherwise(F.col("only.sold")).alias("sold"),
        F.when(F.col("has_total") == 1, F.col("t.amount")).otherwise(F.col("only.amount"))
        .alias("revenue"),
        F.when(F.col("has_total") == 1, "total_row").otherwise("only_row").alias("source"))


def reported_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each daily table's show totals from its own TOTAL row, or its only row."""
    return table_totals(typed_daily_rows(_rows(spark, base)))


def fallback_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per capture, sold and revenue from the first source giving a value: (1) the
    tables' own totals, (2) the sum of detail rows, (3) the Zones table's Total row.
    Each measure picks its source independently; sources are never added together."""
    rows = _rows(spark, base)
    typed = typed_daily_rows(rows)
    s1 = table_totals(typed).groupBy("capture_id").agg(
        F.sum("sold").alias("sold_1"), F.sum("revenue").alias("rev_1"))
    s2 = typed.where(~F.col("is_total")).groupBy("capture_id").agg(
        F.sum("sold").alias("sold_2"), F.sum("amount").alias("rev_2"))
    zones = rows.where(R.section_is("zones") & R.is_total_text(R.first_nonempty(F.col("cells"))))
    zones = R.with_vendor_number(zones, strip_ws(F.get("cells", 4)), "z_sold", "count")
    zones = R.with_vendor_number(zones, strip_ws(F.get("cells", 9)), "z_rev", "money")
    s3 = zones.groupBy("capture_id").agg(
        F.max_by("z_sold", F.struct("table_no", "row_no")).alias("sold_3"),
        F.max_by("z_rev", F.struct("table_no", "row_no")).alias("rev_3"))
    caps = rows.select("capture_id").distinct()
    j = caps.join(s1, "capture_id", "left").join(s2, "capture_id", "left").join(s3, "capture_id", "left")

    def pick(prefix):
        value = F.coalesce(*[F.col(f"{prefix}_{i}") for i in (1, 2, 3)])
        source = (F.when(F.col(f"{prefix}_1").isNotNull(), 1).when(F.col(f"{prefix}_2").isNotNull(), 2)
                  .when(F.col(f"{prefix}_3").isNotNull(), 3))
        return value, source
    sold, sold_src = pick("sold")
    rev, rev_src = pick("rev")
    return j.select("capture_id", sold.cast("bigint").alias("sold"), rev.cast("decimal(18,2)").alias("revenue"),
                    sold_src.cast("int").alias("source_sold"), rev_src.cast("int").alias("source_revenue"))


def counts_amounts_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Daily quantities and amounts of each report paired over the union of their
    dates; a missing side is 0."""
    typed = typed_daily_rows(_rows(spark, base)).where(F.col("sale_date").isNotNull())
    return (typed.groupBy("capture_id", "sale_date")
            .agg(F.sum("sold").alias("sold"), F.sum("amount").alias("amount"))
            .select("capture_id", "sale_date", F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount")))


def header_records(spark: SparkSession, base: str) -> DataFrame:
    """Each report row as a map from normalised, de-duplicated header names to cells."""
    rows = _rows(spark, base)
    return R.with_header_record(rows.select(*R.KEY, "headers", "cells")).select(*R.KEY, "record")


def layout_records(spark: SparkSession, base: str) -> DataFrame:
    """The cells of every known report layout by name; copies of a row count once."""
    named = R.named_by_layout(_rows(spark, base)).select(*R.KEY, "layout", "fields")
    return named.groupBy(*R.KEY).agg(F.first(F.struct("layout", "fields")).alias("row")).select(*R.KEY, "row.*")


def two_level_records(spark: SparkSession, base: str) -> DataFrame:
    """Rows of reports with two header levels as maps keyed by names such as ``hoy_vendidas``."""
    rows = R.with_joined_headers(Tables(spark, base).wide_rows.select(*R.KEY, "top_headers", "headers", "cells").dropDuplicates(R.KEY))
    return R.with_header_record(rows).select(*R.KEY, "record")


def report_row_classes(spark: SparkSession, base: str) -> DataFrame:
    """Table kind (quantity or amount) and row class (detail, subtotal or total)."""
    rows = _rows(spark, base).dropDuplicates(R.KEY)
    kinds = rows.groupBy("capture_id", "table_no").agg(
        F.max(R.amount_header(F.col("headers")).cast("int")).alias("amount"))
    return rows.join(kinds, ["capture_id", "table_no"]).select(
        *R.KEY, R.row_class(F.col("cells")).alias("row_class"),
        F.when(F.col("amount") == 1, "amount").otherwise("quantity").alias("table_kind"))


def report_documents(report_rows: DataFrame) -> DataFrame:
    """One JSON document per report page: metadata, record count and its table records
    in (table_no, row_no) order. A page's rows are bounded by the page, so collecting
    them per capture never gathers an unbounded group."""
    rec = F.struct("table_no", "row_no", "section", "headers", "cells")
    docs = report_rows.groupBy("capture_id").agg(
        F.first("vendor").alias("vendor"), F.first("page_title").alias("page_title"),
        F.max("captured_at").alias("captured_at"),
        F.count(F.lit(1)).alias("records"),
        F.sort_array(F.collect_list(rec)).alias("rows"))
    name = F.concat(safe_file_name(F.concat_ws("_", "vendor", "capture_id")), F.lit(".json"))
    body = F.to_json(F.struct(
        F.struct("capture_id", "vendor", "page_title",
                 F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("captured_at"))
        .alias("metadata"),
        F.col("records").alias("record_count"), F.col("rows").alias("records")))
    return docs.select("capture_id", "vendor", "records", name.alias("file_name"), body.alias("body"))


def report_export_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write one UTF-8 JSON file per report page into a folder per vendor; returns one
    row per written document."""
    docs = report_documents(_rows(spark, base))
    out = folder or store_root(spark, base, "report_export")
    written = write_documents(docs, out)
    return written.select("capture_id", "vendor", "records", "file_name")


def function_code_decoding(spark: SparkSession, base: str) -> DataFrame:
    """Every performance code the reports name, split into letters, date and time,
    with the letters looked up in the list of artist codes."""
    t = Tables(spark, base)
    return PF.decode_listed_codes(PF.named_performance_codes(t.performance_rows), t.artist_codes)


def performance_parent_rows(spark: SparkSession, base: str) -> DataFrame:
    """Daily rows with the performance header (code or date) they fall under."""
    rows = Tables(spark, base).performance_rows
    return PF.attach_parent(rows, PF.named_performance(F.col("cells"))).select(*R.KEY, "vendor", "cells", "parent_text",
                                         "parent_kind", "parent_code", "parent_date")


def day_columns_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Tables with one column per day turned into one row per day."""
    return PF.unpivot_day_columns(Tables(spark, base).wide_rows)
