"""Performances inside report tables: performance codes, performance header rows and
tables that spread one day per column.

A performance code is the vendor's id of one performance, written as the artist's
letters, the date as ``yyyyMMdd`` and the time as ``HHmm`` (``ALSA202511282130``).
Reports that list several performances put a header row (such a code, or a date with
its time) above each performance's daily rows; other reports have one column per
day. Everything here is a JVM-side expression or a window keyed by one report
table, so each partition holds whole tables and no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import local_date, numeric_date, spanish_datetime, written_date_shape
from ..functions.text import strip_accents, strip_ws
from .reports import MONTH_FIRST_VENDORS, first_nonempty, is_total_text, section_is, with_vendor_number

# Letters, then the date as yyyyMMdd, then the time as HHmm.
PERFORMANCE_CODE = r"^([A-Z]+)(\d{8})(\d{4})$"

# Shortest abbreviation of an artist's letters that a code may use.
MIN_ABBREVIATION = 3

# A day label without a year: d/M or d-M (the year comes from the capture).
SHORT_DAY = r"^(\d{1,2})[/-](\d{1,2})$"

# Shape of a day label: numeric with or without a year, or a day and a month word
# after an optional weekday.
DAY_SHAPE = r"^\s*(\d{1,4}[/-]\d{1,2}([/-]\d{2,4})?|\D{0,5}\d{1,2}\s+(de\s+)?\p{L}{3,}.*)\s*$"


def code_parts(code: Column) -> dict[str, Column]:
    """Letters, date, time and timestamp of a performance code; all null when the
    code does not have the letters-date-time shape or names an impossible date."""
    c = strip_ws(code)
    shaped = F.coalesce(c.rlike(PERFORMANCE_CODE), F.lit(False))
    digits_date = F.regexp_extract(c, PERFORMANCE_CODE, 2)
    digits_time = F.regexp_extract(c, PERFORMANCE_CODE, 3)
    ts = F.try_make_timestamp_ntz(
        F.substring(digits_date, 1, 4).try_cast("int"), F.substring(digits_date, 5, 2).try_cast("int"),
        F.substring(digits_date, 7, 2).try_cast("int"), F.substring(digits_time, 1, 2).try_cast("int"),
        F.substring(digits_time, 3, 2).try_cast("int"), F.lit(0))
    ok = shaped & ts.isNotNull()
    return {
        "letters": F.when(ok, F.regexp_extract(c, PERFORMANCE_CODE, 1)),
        "show_ts": F.when(ok, ts),
        "show_date": F.when(ok, ts.cast("date")),
        "show_time": F.when(ok, F.date_format(ts, "HH:mm")),
        "decoded": ok,
    }


def artist_letters(name: Column) -> Column:
    """An artist name reduced to the upper-case letters a code is written with."""
    return F.regexp_replace(F.upper(strip_accents(strip_ws(name))), r"[^A-Z]", "")


def artist_abbreviations(artists: DataFrame) -> DataFrame:
    """Every letters key an artist can be written as: its full letters (rule 1), each
    shorter prefix of at least MIN_ABBREVIATION letters (rule 2), and the first two
    letters of each of its first two words (rule 3, 'ALSA' for 'Alejandro Sanz').

    The result has one row per (artist, key), so it grows with the dictionary's total
    name length only; it is joined by equality, never by a containment test.
    """
    keyed = artists.select("position", "name", artist_letters("name").alias("full"),
                           F.split(F.trim(F.regexp_replace(F.upper(strip_accents(strip_ws("name"))),
                                                           r"[^A-Z]+", " ")), " ").alias("words"))
    full = keyed.select("position", "name", F.col("full").alias("letters"), F.lit(1).alias("rule"))
    prefixes = (keyed.where(F.length("full") > MIN_ABBREVIATION)
                .select("position", "name", "full",
                        F.explode(F.sequence(F.lit(MIN_ABBREVIATION), F.length("full") - 1)).alias("n"))
                .select("position", "name", F.substring("full", 1, F.col("n")).alias("letters"),
                        F.lit(2).alias("rule")))
    heads = (keyed.where(F.size("words") >= 2)
             .select("position", "name",
                     F.concat(F.substring(F.get("words", 0), 1, 2), F.substring(F.get("words", 1), 1, 2))
                     .alias("letters"), F.lit(3).alias("rule")))
    return full.unionByName(prefixes).unionByName(heads).where(F.length("letters") > 0)


def decode_function_codes(codes: DataFrame, artists: DataFrame, col: str = "code") -> DataFrame:
    """Add letters, show_date, show_time, show_ts, decoded, artist and artist_source.

    The letters are looked up in the artist dictionary: an artist whose letters equal
    them, else one whose letters start with them; the dictionary's order breaks ties.
    Letters that name no artist stand for themselves, and a code without the
    letters-date-time shape is its own artist name.
    """
    lookup = (artist_abbreviations(artists)
              .groupBy("letters").agg(F.min_by("name", F.struct("rule", "position")).alias("dict_artist")))
    return decode_listed_codes(codes, lookup.select(F.col("letters").alias("code"), F.col("dict_artist").alias("name")), col)


def decode_listed_codes(codes: DataFrame, artist_codes: DataFrame, col: str = "code") -> DataFrame:
    """The columns of ``decode_function_codes``, with the letters looked up in a list of
    artist codes (code, name) that names each code once."""
    parts = code_parts(F.col(col))
    lookup = artist_codes.select(F.col("code").alias("letters"), F.col("name").alias("dict_artist"))
    decoded = codes.select("*", *[v.alias(k) for k, v in parts.items()])
    joined = decoded.join(lookup, "letters", "left")
    artist = F.coalesce("dict_artist", "letters", strip_ws(F.col(col)))
    source = (F.when(F.col("dict_artist").isNotNull(), "dictionary")
              .when(F.col("letters").isNotNull(), "letters").otherwise("code"))
    return joined.select(*codes.columns, "letters", "show_date", "show_time", "show_ts", "decoded",
                         artist.alias("artist"), source.alias("artist_source"))


def is_performance_code(c: Column) -> Column:
    return F.coalesce(strip_ws(c).rlike(PERFORMANCE_CODE), F.lit(False))


def performance_header(cells: Column) -> Column:
    """The header text when a row announces a performance, else null.

    A row announces a performance when its first non-empty cell is a performance
    code, or when that cell is its only non-empty cell and holds a date (numeric or
    written, with or without a time).
    """
    first = strip_ws(first_nonempty(cells))
    filled = F.size(F.filter(cells, lambda c: strip_ws(c) != ""))
    has_date = (F.coalesce(first.rlike(r"\d{1,4}[/-]\d{1,2}([/-]\d{2,4})?"), F.lit(False))
                | written_date_shape(first))
    return F.when(is_performance_code(first) | ((filled == 1) & has_date), first)


def header_date(text: Column, vendor: Column, default_year: Column) -> Column:
    """Date a performance header names: a code's date, else a numeric date, else a
    written Spanish date."""
    code_date = code_parts(text)["show_date"]
    numeric, _ = numeric_date(text, vendor.isin(MONTH_FIRST_VENDORS))
    written, _ = spanish_datetime(text, default_year)
    return F.coalesce(code_date, numeric, F.when(written_date_shape(text), written.cast("date")))


def named_performance(cells: Column) -> Column:
    """The performance that a row's first cell names, without the words before a code,
    else null. For reports whose daily rows leave that cell empty."""
    first = strip_ws(F.get(cells, 0))
    return F.when((first != "") & ~is_total_text(first), F.regexp_replace(first, r"(?iu)^cod\.?\s*funci[oó]n\s*:\s*", ""))


def attach_parent(rows: DataFrame, header: Column | None = None) -> DataFrame:
    """Carry each performance header onto the rows below it in the same table.

    Returns the non-header rows with ``parent_text`` (the nearest header above,
    null before the first one), ``parent_kind`` ('code', 'date' or, without either,
    'name'), ``parent_code`` and ``parent_date``. ``header`` gives the header text of a
    row, null for other rows; by default ``performance_header``. Only rows of one table share a window, so each window is
    bounded by a report page.
    """
    w = (Window.partitionBy("capture_id", "table_no").orderBy("row_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = rows.withColumn("_header", performance_header(F.col("cells")) if header is None else header)
    carried = marked.withColumn("parent_text", F.last("_header", ignorenulls=True).over(w))
    children = carried.where(F.col("_header").isNull())
    year = F.year(local_date("captured_at"))
    is_code = is_performance_code(F.col("parent_text"))
    dated = children.withColumn("parent_date", header_date(F.col("parent_text"), F.col("vendor"), year))
    return dated.select(
        *rows.columns, "parent_text",
        F.when(is_code, "code").when(F.col("parent_date").isNotNull(), "date")
        .when(F.col("parent_text").isNotNull(), "name").alias("parent_kind"),
        F.when(is_code, strip_ws("parent_text")).alias("parent_code"), "parent_date")


def day_label_date(text: Column, vendor: Column, captured_at: Column) -> Column:
    """Date a column label names: numeric with a year (month-first for the vendors
    writing so), d/M without a year (the capture's year, or the year before when that
    day would lie after the capture day), or a written Spanish date."""
    t = strip_ws(text)
    full, _ = numeric_date(t, vendor.isin(MONTH_FIRST_VENDORS))
    cap = local_date(captured_at)
    day = F.regexp_extract(t, SHORT_DAY, 1).try_cast("int")
    month = F.regexp_extract(t, SHORT_DAY, 2).try_cast("int")
    month_first = vendor.isin(MONTH_FIRST_VENDORS)
    d = F.when(month_first, month).otherwise(day)
    m = F.when(month_first, day).otherwise(month)
    this_year = F.try_make_timestamp_ntz(F.year(cap), m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    year_before = F.try_make_timestamp_ntz(F.year(cap) - 1, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    short = F.when(F.coalesce(t.rlike(SHORT_DAY), F.lit(False)),
                   F.when(this_year > cap, year_before).otherwise(this_year))
    written, _ = spanish_datetime(t, F.year(cap))
    return F.coalesce(full, short, F.when(written_date_shape(t), written.cast("date")))


def _dated(labels: Column) -> Column:
    """Number of labels that look like a day (cheap shape test before parsing)."""
    return F.size(F.filter(labels, lambda h: F.coalesce(h.rlike(DAY_SHAPE), F.lit(False))))


def unpivot_day_columns(rows: DataFrame, min_days: int = 1, min_unheaded_days: int = 2) -> DataFrame:
    """One row per day column of tables that spread days across columns.

    The labels are the table's headers, or its first row when it has none; the
    figures come from the first non-blank, non-total row after them. A table
    qualifies when at least ``min_days`` of its headers read as dates; one without headers
    needs ``min_unheaded_days``, as a single date also begins an ordinary daily row. Returns capture_id,
    vendor, table_no, section, row_no (of the figures), label (the row's first cell when that
    column is not a day), column_no, header, sale_date, value_text, value and
    reject_reason.
    """
    blank = F.forall("cells", lambda c: strip_ws(c) == "")
    has_headers = F.size("headers") > 0
    candidate = rows.where(~blank & (
        (has_headers & (_dated(F.col("headers")) >= min_days)) | ~has_headers))
    w = Window.partitionBy("capture_id", "table_no").orderBy("row_no")
    ranked = candidate.where(~is_total_text(first_nonempty(F.col("cells")))
                             | ~has_headers).withColumn("_rn", F.row_number().over(w))
    # Headed tables take their first kept row; headerless ones their first two rows.
    first_two = ranked.where((F.col("_rn") == 1) | (~has_headers & (F.col("_rn") == 2)))
    per_table = first_two.groupBy("capture_id", "table_no").agg(
        F.first("vendor").alias("vendor"), F.first("captured_at").alias("captured_at"),
        F.first("headers").alias("headers"), F.first("section").alias("section"),
        F.min_by(F.struct("row_no", "cells"), "_rn").alias("r1"),
        F.max_by(F.struct("row_no", "cells"), F.when(F.col("_rn") == 2, 2)).alias("r2"))
    headed = F.size("headers") > 0
    labels = F.when(headed, F.col("headers")).otherwise(F.col("r1.cells"))
    figures = F.when(headed, F.col("r1")).otherwise(F.col("r2"))
    tables = (per_table.select("capture_id", "vendor", "captured_at", "table_no", "section",
                               labels.alias("labels"), figures.alias("fig"))
              .where(F.col("fig").isNotNull()
                     & (_dated(F.col("labels")) >= F.when(headed, min_days).otherwise(min_unheaded_days))))
    # Labels are read inside one array transform per table, so the date parser is
    # evaluated per label without being inlined into the generated code of the
    # explode that follows (that inlining overflows Java's method size limit).
    pairs = F.arrays_zip(F.col("labels").alias("header"), F.col("fig.cells").alias("value_text"))
    read = F.transform(pairs, lambda z, i: F.struct(
        i.alias("column_no"), z["header"].alias("header"), z["value_text"].alias("value_text"),
        day_label_date(z["header"], F.col("vendor"), F.col("captured_at")).alias("sale_date")))
    cells = tables.select("capture_id", "vendor", "table_no", "section", F.col("fig.row_no").alias("row_no"),
                          F.get(F.col("fig.cells"), 0).alias("first_cell"),
                          F.explode(F.filter(read, lambda r: r["sale_date"].isNotNull())).alias("z"))
    day_cols = cells.select(
        "capture_id", "vendor", "table_no", "section", "row_no", "first_cell", F.col("z.column_no").alias("column_no"),
        F.col("z.header").alias("header"), F.col("z.sale_date").alias("sale_date"),
        strip_ws(F.col("z.value_text")).alias("value_text"))
    parsed = with_vendor_number(day_cols, F.col("value_text"), "value", "money")
    label_is_day = F.coalesce(strip_ws("first_cell").rlike(DAY_SHAPE), F.lit(False))
    return parsed.select(
        "capture_id", "vendor", "table_no", "section", "row_no",
        F.when(~label_is_day, strip_ws("first_cell")).alias("label"), "column_no", "header",
        "sale_date", "value_text", "value",
        F.when(F.col("value_rejected"), F.lit("bad_number")).alias("reject_reason"))


def performance_codes(report_rows: DataFrame) -> DataFrame:
    """Distinct performance codes per vendor with the number of pages naming them and
    the first capture time: the code column of summary tables, and every cell of any
    table that has the performance-code shape."""
    summary = report_rows.where(section_is("summary")).select(
        "vendor", "capture_id", "captured_at", strip_ws(F.get("cells", 0)).alias("code"))
    listed = report_rows.select(
        "vendor", "capture_id", "captured_at",
        F.explode(F.filter("cells", is_performance_code)).alias("code")).withColumn("code", strip_ws("code"))
    both = summary.unionByName(listed).where((F.col("code") != "") & ~is_total_text(F.col("code")))
    return both.groupBy("vendor", "code").agg(
        F.count_distinct("capture_id").alias("pages"), F.min("captured_at").alias("first_seen"))


def named_performance_codes(performance_rows: DataFrame) -> DataFrame:
    """``performance_codes`` of reports that name performances in the first cell."""
    named = performance_rows.select("vendor", "capture_id", "captured_at", named_performance(F.col("cells")).alias("code"))
    return named.where(is_performance_code(F.col("code"))).groupBy("vendor", "code").agg(
        F.count_distinct("capture_id").alias("pages"), F.min("captured_at").alias("first_seen"))
