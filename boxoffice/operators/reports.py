"""Report table rows: layouts, typed measures, dates, header records and row classes.

A report row is an array of raw cell strings with the table's headers. Everything
here is an array or string expression evaluated JVM-side; tables are small, so the
per-table windows (keyed by capture and table) stay small whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import numeric_date, spanish_datetime, written_date_shape
from ..functions.numbers import parse_count, parse_money, with_number
from ..functions.text import lower_key, strip_accents, strip_ws

# Cell positions of the daily-with-cumulative layout.
DAILY_CUM_FIELDS = ["date_text", "sold_text", "amount_text", "cum_sold_text", "cum_amount_text"]

# Number profile per vendor (others use DEFAULT_PROFILE): English marks for Mexico.
VENDOR_PROFILES = {"entradas_azteca": "auto_en"}
DEFAULT_PROFILE = "auto_es"

# Vendors that write slashed dates month-first.
MONTH_FIRST_VENDORS = ["entradas_azteca"]

KEY = ["capture_id", "table_no", "row_no"]


def section_is(section: str) -> Column:
    return lower_key("section") == section.lower()


def apply_layout(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Name cells by position; rows shorter than the layout or all blank are dropped."""
    cells = F.col("cells")
    blank = F.forall(cells, lambda c: strip_ws(c) == "")
    kept = rows.where((F.size(cells) >= len(fields)) & ~blank)
    return kept.select(*rows.columns, *[strip_ws(F.get(cells, i)).alias(name)
                                        for i, name in enumerate(fields)])


def daily_cum_rows(report_rows: DataFrame) -> DataFrame:
    """Rows of 'Daily Cum' tables named by the layout: date, sold, amount, cumulative
    sold, cumulative amount (untyped text)."""
    return apply_layout(report_rows.where(section_is("daily cum")), DAILY_CUM_FIELDS)


def vendor_profile(vendor: Column) -> Column:
    """Name of the number profile the row's vendor writes its figures in."""
    pairs = []
    for v, p in sorted(VENDOR_PROFILES.items()):
        pairs += [F.lit(v), F.lit(p)]
    lookup = F.try_element_at(F.create_map(*pairs), vendor) if pairs else F.lit(None)
    return F.coalesce(lookup, F.lit(DEFAULT_PROFILE))


def parse_by_vendor(text: Column, vendor: Column, kind: str):
    """(value, rejected) of ``text`` under the vendor's number profile; kind is
    'count' (must be whole) or 'money'."""
    parse = parse_count if kind == "count" else parse_money
    chosen = vendor_profile(vendor)
    value, rejected = F.lit(None), F.lit(None)
    for profile in sorted(set(VENDOR_PROFILES.values()) | {DEFAULT_PROFILE}):
        p = parse(text, profile)
        value = F.when(chosen == profile, p.value).otherwise(value)
        rejected = F.when(chosen == profile, p.rejected).otherwise(rejected)
    return value, rejected


MEASURES = [("sold", "sold_text", "count"), ("amount", "amount_text", "money"),
            ("cum_sold", "cum_sold_text", "count"), ("cum_amount", "cum_amount_text", "money")]


def with_vendor_number(df: DataFrame, text: Column, name: str, kind: str) -> DataFrame:
    """Add ``name`` and ``name + '_rejected'``: ``text`` parsed under the row vendor's
    number profile ('count' must be whole, 'money' has two places)."""
    profiles = tuple(sorted(set(VENDOR_PROFILES.values()) | {DEFAULT_PROFILE}))
    return with_number(df, text, name, vendor_profile(F.col("vendor")), kind, profiles)


def typed_measures(layout_rows: DataFrame) -> DataFrame:
    """Add typed sold, amount, cum_sold, cum_amount and a reject_reason naming the
    first field whose text is neither a number nor a no-value token."""
    out = layout_rows
    for name, src, kind in MEASURES:
        out = with_vendor_number(out, F.col(src), name, kind)
    reason = F.lit(None).cast("string")
    for name, _, _ in reversed(MEASURES):
        reason = F.when(F.col(f"{name}_rejected"), F.lit(name)).otherwise(reason)
    return out.withColumn("reject_reason", reason).drop(*[f"{n}_rejected" for n, _, _ in MEASURES])


def typed_dates(layout_rows: DataFrame) -> DataFrame:
    """Add sale_date from the first numeric date in date_text (slashes month-first for
    the vendors that write them so) and date_reject ('bad_date')."""
    month_first = F.col("vendor").isin(MONTH_FIRST_VENDORS)
    value, reject = numeric_date(F.col("date_text"), month_first)
    return layout_rows.withColumn("sale_date", value).withColumn("date_reject", reject)


def spanish_dates(layout_rows: DataFrame, default_year: Column, default_time: str = "21:00") -> DataFrame:
    """Rows whose date text is a written Spanish date, with event_ts and reject_reason."""
    rows = layout_rows.where(written_date_shape(F.col("date_text")))
    ts, reject = spanish_datetime(F.col("date_text"), default_year, default_time)
    return rows.withColumn("event_ts", ts).withColumn("reject_reason", reject)


def is_total_text(c: Column) -> Column:
    return lower_key(c) == "total"


def normalize_header(h: Column) -> Column:
    """lower-case, ñ to n, every run of non-letters/digits to '_', edges trimmed."""
    s = F.regexp_replace(F.lower(h), "ñ", "n")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def with_header_names(df: DataFrame, headers: str = "headers", out: str = "names") -> DataFrame:
    """Add ``out``: normalised, unique header names. Empty names become columna_N (N from
    1) and later uses of a name get _1, _2 in order; a name that still collides with an
    earlier one gets _pN, N its position, so the names are always distinct.

    Each stage is its own column and is read several times by the next one, so Catalyst
    keeps the stages apart and every header is normalised once per row instead of once
    per comparison."""
    base = F.transform(F.transform(F.col(headers), normalize_header), lambda n, i: F.when(
        n == "", F.concat(F.lit("columna_"), (i + 1).cast("string"))).otherwise(n))
    df = df.withColumn("_names_base", base)
    b = F.col("_names_base")
    earlier = F.transform(b, lambda n, i: F.size(F.filter(F.slice(b, 1, i), lambda m: m == n)))
    df = df.withColumn("_names_seen", earlier)
    numbered = F.zip_with(b, F.col("_names_seen"), lambda n, c: F.when(
        c > 0, F.concat(n, F.lit("_"), c.cast("string"))).otherwise(n))
    df = df.withColumn("_names_numbered", numbered)
    u = F.col("_names_numbered")
    unique = F.transform(u, lambda n, i: F.when(
        F.exists(F.slice(u, 1, i), lambda m: m == n),
        F.concat(n, F.lit("_p"), (i + 1).cast("string"))).otherwise(n))
    return df.withColumn(out, unique).drop("_names_base", "_names_seen", "_names_numbered")


def with_header_record(df: DataFrame, headers: str = "headers", cells: str = "cells",
                       out: str = "record") -> DataFrame:
    """Add ``out``: map(name -> cell) keyed by the unique header names; missing cells map
    to null and a row without headers gets an empty map."""
    df = with_header_names(df, headers, "_record_names")
    names = F.col("_record_names")
    values = F.transform(names, lambda _, i: F.get(F.col(cells), i))
    record = F.when(F.size(headers) == 0, F.create_map().cast("map<string,string>")) \
        .otherwise(F.map_from_arrays(names, values))
    return df.withColumn(out, record).drop("_record_names")


# Names of the cells of each known layout, by section; cells under an empty name are not read.
LAYOUTS = {
    "summary": ["code", "name", "capacity", "available", "comps", "holds", "last_7_days", "yesterday", "today", "last_3_hours", "sold", "percent", "revenue"],
    "daily comps": ["date", "issued", "sold", "comps", "amount"],
    "history": ["", "date", "sold", "amount", "row_number", "cum_sold", "percent", "cum_amount", ""],
    "zones": ["zone", "capacity", "kills", "holds", "sold", "comps", "in_progress", "available", "validated", "amount"],
    "settlement": ["category", "capacity", "available", "status", "sold", "box_office_price", "online_price", "discount_price", "total"],
    "payments": ["method", "tickets", "total"],
}


def named_by_layout(rows: DataFrame) -> DataFrame:
    """The rows of known layouts with ``layout`` and ``fields``, a map from names to trimmed cells.

    Rows shorter than their layout and rows of empty cells go. A settlement row may lack the
    discount price; its last cell then stands for that and the total.
    """
    literal = F.create_map(*[part for section, names in LAYOUTS.items() for part in (F.lit(section), F.array(*map(F.lit, names)))])
    cells = F.transform("cells", lambda cell: F.coalesce(strip_ws(cell), F.lit("")))
    rows = rows.withColumn("layout", lower_key("section")).where(F.col("layout").isin(*LAYOUTS))
    rows = rows.withColumn("_names", F.try_element_at(literal, F.col("layout"))).withColumn("_cells", cells)
    short = (F.col("layout") == "settlement") & (F.size("_cells") == 8)
    rows = rows.where(F.exists("_cells", lambda cell: cell != "") & ((F.size("_cells") >= F.size("_names")) | short))
    pairs = F.transform("_names", lambda name, k: F.struct(name.alias("name"), F.get("_cells", F.least(k, F.size("_cells") - 1)).alias("cell")))
    return rows.withColumn("fields", F.map_from_entries(F.filter(pairs, lambda pair: pair["name"] != ""))).drop("_names", "_cells")


def with_joined_headers(rows: DataFrame) -> DataFrame:
    """Put the upper header level before the lower one, as ``top_header``; ``Unnamed:`` and empty tops are left out."""
    def joined(header: Column, k: Column) -> Column:
        top = F.coalesce(strip_ws(F.get("top_headers", k)), F.lit(""))
        header = F.coalesce(header, F.lit(""))
        return F.when((top == "") | top.startswith("Unnamed:"), header).otherwise(F.concat(top, F.lit("_"), header))
    return rows.withColumn("headers", F.transform("headers", joined))


def first_nonempty(cells: Column) -> Column:
    return F.get(F.filter(cells, lambda c: strip_ws(c) != ""), 0)


def row_class(cells: Column) -> Column:
    first = lower_key(first_nonempty(cells))
    return (F.when(first == "total", "total").when(first.startswith("subtotal"), "subtotal")
            .otherwise("detail"))


AMOUNT_HEADER_WORDS = ["monto", "recaudacion", "total", "$"]


def amount_header(headers: Column) -> Column:
    """True when a header names money: monto, recaudación, total or $ (case and
    accents ignored)."""
    def hit(h):
        f = F.lower(strip_accents(h))
        test = F.lit(False)
        for w in AMOUNT_HEADER_WORDS:
            test = test | (F.instr(f, w) > 0)
        return test
    return F.exists(headers, hit)
