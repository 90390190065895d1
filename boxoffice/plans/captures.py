"""Jobs over saved pages and payloads (captures): inventories, extraction of report
tables and catalogues, payload discovery and flattening, and the two whole ledger
jobs fed by captured reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import local_date, numeric_date, refresh_timestamp, spanish_datetime
from ..functions.text import fold_key, lower_key, strip_ws, upper_key
from ..operators import dashboards as D
from ..operators import ledger as L
from ..operators import matching as M
from ..operators import reports as R
from ..operators.titles import split_titles
from ..session import shared_root, store_root
from ..sinks.store import VersionedTable
from ..sources import payloads as P
from ..sources.html import parse_pages, page_tables, table_rows
from ..sources.tables import CAPTURE_RANK, Tables, one_per_capture, with_body_hash
from ..sources.widgets import MAY_HOLD_METRICS, MAY_HOLD_PANELS, MAY_HOLD_WIDGETS, widget_pages
from .catalog import new_show_id
from .report_ledgers import FIGURES, Ledger
from .stored import show_bucket, validation_flags

DEFAULT_SECTIONS = ["Daily Cum", "Zones", "Payments"]
PLACEHOLDER_TEXT = r"^(Seleccione|--)"
EVENT_CODE = r"^[A-Z0-9]{6,}$"


def distinct_captures(captures: DataFrame, kinds: list[str]) -> DataFrame:
    """Captures of the given kinds, one row per capture_id (see ``one_per_capture``)."""
    return one_per_capture(with_body_hash(captures.where(F.col("kind").isin(kinds)))).drop("body_hash")


def parsed_pages(captures: DataFrame, kinds: list[str]) -> DataFrame:
    """HTML captures of the given kinds parsed, one row per capture_id.

    Each page is parsed where it is read (carrying a hash of its body) and the copies
    of a capture_id are resolved afterwards by ``one_per_capture``: copies are rare, so
    this reparses a few pages instead of shuffling every raw HTML body to find them
    (the parsed page keeps text, not markup)."""
    return one_per_capture(parse_pages(captures.where(F.col("kind").isin(kinds))))


def _pages(spark: SparkSession, base: str, kinds: list[str]) -> DataFrame:
    return parsed_pages(Tables(spark, base).captures, kinds)


# -- inventories --------------------------------------------------------------------

def capture_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Pages, repeated copies and characters per vendor, kind and UTC capture day."""
    caps = Tables(spark, base).captures
    per_capture = (caps.groupBy("vendor", "kind", local_date("captured_at", 0).alias("capture_day"),
                                "capture_id")
                   .agg(F.count(F.lit(1)).alias("copies"), F.max(F.char_length("body")).alias("chars")))
    return per_capture.groupBy("vendor", "kind", "capture_day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeats"),
        F.sum("chars").cast("bigint").alias("body_chars"))


def readable(kind, body):
    """A payload that parses as JSON, or a page that closes a table or a select."""
    html_ok = (F.instr(body, "</table>") > 0) | (F.instr(body, "</select>") > 0)
    return F.when(kind == "json_report", F.try_parse_json(body).isNotNull()).otherwise(html_ok)


def load_outcome_report(spark: SparkSession, base: str) -> DataFrame:
    """Processed, successful and failed captures per vendor and kind."""
    # Readability is decided where each row is read; only the small flagged rows are
    # shuffled, never the bodies. A capture_id counts once in each (vendor, kind) it
    # appears under, its copies there resolved by the capture ordering.
    caps = with_body_hash(Tables(spark, base).captures).select(
        "vendor", "kind", "capture_id", "captured_at", "source_url", "body_hash",
        readable(F.col("kind"), F.col("body")).alias("readable"))
    per_capture = caps.groupBy("vendor", "kind", "capture_id").agg(
        F.max_by("readable", F.struct("captured_at", "source_url", "body_hash")).alias("readable"))
    return (per_capture.groupBy("vendor", "kind")
            .agg(F.count(F.lit(1)).alias("processed"), F.count(F.when(F.col("readable"), 1)).alias("ok"))
            .withColumn("failed", F.col("processed") - F.col("ok")))


# -- HTML report pages -----------------------------------------------------------------

def report_table_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every data row of every table of the HTML report pages, header-named."""
    rows = table_rows(_pages(spark, base, ["html_report"]))
    return rows.select("capture_id", F.col("table_no").cast("int"), F.col("row_no").cast("int"),
                       "headers", "cells")


def report_sections(spark: SparkSession, base: str, titles: list[str] | None = None) -> DataFrame:
    """Tables under the named h3 headings, with their data-row count and width."""
    wanted = [t.strip().lower() for t in (titles or DEFAULT_SECTIONS)]
    tables = page_tables(_pages(spark, base, ["html_report"]))
    return (tables.where(lower_key("section").isin(wanted))
            .select("capture_id", "table_no", "section",
                    F.size("rows").cast("bigint").alias("data_rows"),
                    F.size("headers").alias("width")))


def page_header_fields(pages: DataFrame) -> DataFrame:
    return pages.select("capture_id", "vendor", "captured_at", F.col("page.title").alias("title"),
                        F.col("page.refresh_text").alias("refresh_text"))


def page_headers(spark: SparkSession, base: str) -> DataFrame:
    """Event title and last-refresh text of each HTML report page."""
    return page_header_fields(_pages(spark, base, ["html_report"])).select(
        "capture_id", "vendor", "title", "refresh_text")


def refresh_date_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Each report page's refresh line as a local timestamp (or bad_refresh)."""
    heads = page_header_fields(_pages(spark, base, ["html_report"]))
    ts, reject = refresh_timestamp(F.col("refresh_text"))
    return heads.select("capture_id", ts.alias("refresh_ts"), reject.alias("reject_reason"))


def script_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales arrays assigned in page scripts (ventasOnline with fechas), one row
    per position of the dates array."""
    pages = _pages(spark, base, ["html_report"])
    scripts = F.array_join(F.col("page.scripts"), "\n")
    sales = F.regexp_extract(scripts, r"ventasOnline\s*=\s*\[([^\]]*)\]", 1)
    dates = F.regexp_extract(scripts, r"fechas\s*=\s*\[([^\]]*)\]", 1)
    has = scripts.rlike(r"ventasOnline\s*=\s*\[[^\]]*\]") & scripts.rlike(r"fechas\s*=\s*\[[^\]]*\]")
    rows = pages.where(has).select(
        "capture_id",
        F.regexp_extract_all(dates, F.lit(r"[\"']([^\"']*)[\"']"), 1).alias("labels"),
        F.when(strip_ws(sales) == "", F.array().cast("array<string>"))
        .otherwise(F.split(sales, ",")).alias("sales"))
    out = rows.select("capture_id", "sales", F.posexplode("labels").alias("pos", "label"))
    sold = F.when(F.col("pos") < F.size("sales"), strip_ws(F.get("sales", F.col("pos"))).try_cast("bigint")) \
        .otherwise(F.lit(0))
    return out.select("capture_id", F.col("pos").cast("int"), "label", sold.cast("bigint").alias("sold"))


def capture_profile(spark: SparkSession, base: str) -> DataFrame:
    """Tag counts and table shape of every HTML page."""
    pages = _pages(spark, base, ["html_report", "html_catalog"])
    widths = F.flatten(F.transform("page.tables", lambda t: t["widths"]))
    counts = F.col("page.tag_counts")
    prof = pages.select(
        "capture_id",
        *[F.coalesce(counts[t], F.lit(0)).alias(name) for t, name in
          [("table", "tables"), ("form", "forms"), ("select", "selects"), ("a", "links"), ("script", "scripts")]],
        F.size(widths).cast("bigint").alias("rows"),
        F.array_min(widths).alias("min_width"), F.array_max(widths).alias("max_width"))
    return prof.withColumn("uniform", F.col("min_width") == F.col("max_width"))


def quarantine_problems(captures: DataFrame) -> DataFrame:
    """Problems of each report capture, in a fixed order, for captures having any."""
    rank = [c for c in CAPTURE_RANK if c != "body_hash"]
    json_part = with_body_hash(captures.where(F.col("kind") == "json_report")).select(
        "capture_id", *rank, "body_hash", F.array_compact(F.array(
            F.when(F.try_parse_json("body").isNull(), F.lit("bad_json")))).alias("problems"))
    pages = parse_pages(captures.where(F.col("kind").isin("html_report", "html_catalog")))
    short = F.exists("page.tables", lambda t: F.exists(t["widths"], lambda w: w < F.size(t["headers"])))
    html_part = pages.select("capture_id", *rank, "body_hash", F.array_compact(F.array(
        F.when(F.col("page.tag_counts")["table"] > F.col("page.closing_tables"), F.lit("unclosed_table")),
        F.when(short, F.lit("short_rows")),
        F.when((F.col("kind") == "html_report") & (F.size("page.tables") == 0), F.lit("no_tables"))))
        .alias("problems"))
    # Problems are found where each row is read; a capture_id stored more than once
    # (even as different kinds) keeps the problems of the copy that represents it.
    return (one_per_capture(json_part.unionByName(html_part))
            .where(F.size("problems") > 0).select("capture_id", "vendor", "problems"))


def report_quarantine(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Captures that cannot be read fully, written apart with their problems."""
    table = VersionedTable(spark, f"{store or store_root(spark, base, 'capture_quarantine')}/quarantine")
    table.overwrite(quarantine_problems(Tables(spark, base).captures))
    return table.read().select("capture_id", "vendor", "problems")


# -- catalogue pages ---------------------------------------------------------------------

def catalog_entries(captures: DataFrame) -> DataFrame:
    """Every option and event link of the catalogue pages: vendor, capture, position,
    code, option text (null for links) and whether it is an option."""
    pages = parsed_pages(captures, ["html_catalog"])
    opts = pages.select("vendor", "capture_id", "captured_at", F.explode("page.options").alias("o")).select(
        "vendor", "capture_id", "captured_at", F.col("o.pos").alias("pos"),
        strip_ws(F.col("o.value")).alias("code"), strip_ws(F.col("o.text")).alias("text"),
        F.lit(True).alias("is_option"))
    opts = opts.where((F.coalesce(F.col("code"), F.lit("")) != "") & (F.col("code") != "0")
                      & ~F.coalesce(F.col("text").rlike(PLACEHOLDER_TEXT), F.lit(False)))
    links = pages.select("vendor", "capture_id", "captured_at", F.explode("page.links").alias("href")).select(
        "vendor", "capture_id", "captured_at", F.lit(None).cast("int").alias("pos"),
        F.regexp_extract("href", r"/evento/([^/?#]+)", 1).alias("code"),
        F.lit(None).cast("string").alias("text"), F.lit(False).alias("is_option")).where(F.col("code") != "")
    return opts.unionByName(links)


def catalog_option_rows(captures: DataFrame) -> DataFrame:
    entries = catalog_entries(captures)
    first_text = F.min_by(F.col("text"), F.when(F.col("is_option"),
                                                 F.struct("captured_at", "capture_id", "pos")))
    first_seen = F.min(F.when(F.col("is_option"), F.struct("captured_at", "capture_id", "pos")))
    return entries.groupBy("vendor", F.col("code").alias("event_code")).agg(
        first_text.alias("label"), F.count_distinct("capture_id").alias("pages"),
        first_seen.alias("first_seen"))


def catalog_options(spark: SparkSession, base: str) -> DataFrame:
    """The event catalogue from catalogue pages: one row per vendor and event code."""
    return catalog_option_rows(Tables(spark, base).captures).select("vendor", "event_code", "label", "pages")


def first_occurrence_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """First occurrence of each event code among catalogue options, in capture then
    page order."""
    pages = parsed_pages(Tables(spark, base).captures, ["html_catalog"])
    opts = pages.select("vendor", "capture_id", "captured_at", F.explode("page.options").alias("o")).select(
        "vendor", "capture_id", "captured_at", F.col("o.pos").alias("pos"), F.col("o.value").alias("code"))
    return (opts.where(F.col("code").rlike(EVENT_CODE)).groupBy("vendor", "code")
            .agg(F.min(F.struct("captured_at", "capture_id", "pos")).alias("f"))
            .select("vendor", "code", F.col("f.capture_id").alias("capture_id"), F.col("f.pos").alias("pos")))


def artist_stem(label):
    head = F.substring_index(label, "_", 1)
    cleaned = F.regexp_replace(head, r"[\p{N}\p{P}]", "")
    return F.upper(strip_ws(F.regexp_replace(cleaned, r"(?U)\s+", " ")))


def artist_listing_groups(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue codes grouped by the artist stem of their labels, in first-seen order."""
    rows = catalog_option_rows(Tables(spark, base).captures).where(F.col("label").isNotNull())
    grouped = rows.groupBy("vendor", artist_stem(F.col("label")).alias("stem")).agg(
        F.sort_array(F.collect_list(F.struct("first_seen", "event_code"))).alias("c"))
    return grouped.select("vendor", "stem", F.transform("c", lambda x: x["event_code"]).alias("codes"))


# -- JSON payloads -------------------------------------------------------------------------

def discover_events(spark: SparkSession, base: str) -> DataFrame:
    """Event objects unwrapped from JSON payloads, with their position."""
    events = P.discovered_events(P.parsed_payloads(Tables(spark, base).captures))
    return events.select("capture_id", F.col("pos").cast("int"), F.to_json("e").alias("event_json"))


def flatten_event_reports(spark: SparkSession, base: str) -> DataFrame:
    """Each event report's daily rows with its show fields."""
    events = P.discovered_events(P.parsed_payloads(Tables(spark, base).captures))
    return P.event_days(events).select(
        "capture_id", F.col("pos").cast("int"), "sale_date", "artist", "venue", "city", "show_start",
        "sold", "revenue", "total_stock", "total_sold", "total_sales")


def first_event_occurrences(captures: DataFrame) -> DataFrame:
    """One row per (vendor, event id) of the events discovered in JSON payloads: the id
    is the first non-empty of id, event_id and eventId (events without one are
    dropped), and its first occurrence (earliest capture by captured_at, then
    capture_id, then position in the payload) is kept, with the number of occurrences.

    A partial aggregation keyed by (vendor, event id): each task sends at most one
    candidate per id, so an id repeated in every capture never gathers in one place.
    """
    events = P.discovered_events(P.parsed_payloads(captures)).withColumn(
        "event_id", P.event_identity(F.col("e")))
    first = (events.where(F.col("event_id").isNotNull())
             .groupBy("vendor", "event_id")
             .agg(F.min(F.struct("captured_at", "capture_id", "pos")).alias("f"),
                  F.count(F.lit(1)).alias("occurrences")))
    return first.select("vendor", "event_id", F.col("f.capture_id").alias("capture_id"),
                        F.col("f.pos").cast("int").alias("pos"), F.col("f.captured_at").alias("captured_at"),
                        "occurrences")


def event_identity_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Events found in JSON payloads, each id once at its first occurrence."""
    return first_event_occurrences(Tables(spark, base).captures)


def merged_payloads(captures: DataFrame) -> DataFrame:
    """Shallow merge per (vendor, event code): for each top-level key, the value of the
    latest capture having it. Returns keys, the merged object and captures merged."""
    docs = P.parsed_payloads(captures).withColumn(
        "obj", F.try_variant_get("doc", "$", "map<string,variant>")).where(F.col("obj").isNotNull())
    docs = docs.withColumn("event_code", P.event_code_from_url(F.col("source_url")))
    entries = docs.select("vendor", "event_code", "capture_id", "captured_at",
                          F.explode("obj").alias("key", "value"))
    latest = entries.groupBy("vendor", "event_code", "key").agg(
        F.max_by(F.to_json("value"), F.struct("captured_at", "capture_id")).alias("value"))
    merged = latest.groupBy("vendor", "event_code").agg(
        F.sort_array(F.collect_list(F.struct("key", "value"))).alias("kv"))
    counts = docs.groupBy("vendor", "event_code").agg(F.count_distinct("capture_id").alias("captures"))
    return merged.join(counts, ["vendor", "event_code"]).select(
        "vendor", "event_code", F.transform("kv", lambda x: x["key"]).alias("keys"),
        F.to_json(F.map_from_entries("kv")).alias("merged_json"), "captures")


def payload_merge(spark: SparkSession, base: str) -> DataFrame:
    """Shallow merge of each event's JSON responses, the later capture winning."""
    return merged_payloads(Tables(spark, base).captures).select("vendor", "event_code", "keys", "captures")


def raw_envelope_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Store each captured report as one unprocessed raw envelope; replays add nothing."""
    caps = Tables(spark, base).captures
    rank = [c for c in CAPTURE_RANK if c != "body_hash"]
    json_rows = with_body_hash(caps.where(F.col("kind") == "json_report")).select(
        "capture_id", *rank, "body_hash",
        F.when(F.try_parse_json("body").isNotNull(), F.col("body")).alias("payload"))
    pages = parse_pages(caps.where(F.col("kind") == "html_report"))
    html_rows = pages.select("capture_id", *rank, "body_hash",
                             F.to_json(F.struct(F.col("page.title").alias("title")),
                                       {"ignoreNullFields": "false"}).alias("payload"))
    env = one_per_capture(json_rows.unionByName(html_rows)).select(
        F.col("capture_id").alias("raw_id"), "vendor", "captured_at", "source_url", "payload",
        F.lit(False).alias("processed"), local_date("captured_at", 0).alias("capture_day"))
    table = VersionedTable(spark, f"{store or store_root(spark, base, 'raw_envelopes')}/raw_data")
    table.append_new(env, keys=["raw_id"], partition_by="capture_day")
    return table.read().select("raw_id", "vendor", "captured_at", "source_url", "payload", "processed")


# -- whole ledger jobs fed by captures ------------------------------------------------------

HISTORY_SCHEMA = ("show_id string, sale_date date, sold bigint, revenue decimal(18,2), "
                  "cum_sold bigint, cum_revenue decimal(18,2), new_show boolean, vendor string, "
                  "captured_at timestamp, capture_id string")


def history_rows(captures: DataFrame, shows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ledger rows, new catalogue rows, rejected payloads) from JSON event reports."""
    payloads = P.parsed_payloads(captures)
    rejected = payloads.where(F.col("doc").isNull()).select("capture_id", "vendor", "source_url")
    days = P.event_days(P.discovered_events(payloads)).withColumn("show_date", F.to_date("show_start"))
    # The event days feed the show keys, the per-capture sums and, through them, three
    # writes: checkpointed, so the payloads are parsed and flattened once.
    shared_root(captures.sparkSession)
    keyed = days.where(F.col("artist").isNotNull() & F.col("show_date").isNotNull()) \
        .withColumn("artist_key", upper_key("artist")).checkpoint()
    keys = keyed.groupBy("vendor", "artist_key", "show_date").agg(
        F.min_by(F.struct("artist", "venue", "city", "show_start"),
                 F.struct("captured_at", "capture_id", "pos")).alias("o"))
    matched = M.match_exact(keys.withColumnRenamed("artist_key", "key").withColumn("artist", F.col("key")),
                            shows)
    identity = matched.select(
        "vendor", F.col("key").alias("artist_key"), "show_date",
        F.coalesce("show_id", new_show_id(F.col("vendor"), F.col("key"), F.col("show_date"))).alias("show_id"),
        F.col("show_id").isNull().alias("new_show"), "o")
    new_shows = identity.where("new_show").select(
        "show_id", "vendor", F.lit(None).cast("string").alias("event_code"),
        F.col("o.artist").alias("artist"), F.col("o.venue").alias("venue"),
        F.col("o.show_start").alias("show_ts"), F.col("o.city").alias("city"),
        F.lit(None).cast("string").alias("country"), F.lit("activo").alias("status"),
        F.lit(None).cast("bigint").alias("capacity"),
        F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    per_capture = (keyed.where(F.col("sale_date").isNotNull())
                   .join(identity.drop("o"), ["vendor", "artist_key", "show_date"])
                   .groupBy("show_id", "new_show", "sale_date", "vendor", "capture_id", "captured_at")
                   .agg(F.sum("sold").alias("sold"), F.sum("revenue").alias("revenue")))
    latest = per_capture.groupBy("show_id", "new_show", "sale_date").agg(
        F.max_by(F.struct("sold", "revenue", "vendor", "captured_at", "capture_id"),
                 F.struct("captured_at", "capture_id")).alias("r"))
    daily = latest.select("show_id", "sale_date", F.col("r.sold").cast("bigint").alias("sold"),
                          F.col("r.revenue").cast("decimal(18,2)").alias("revenue"), "new_show",
                          "r.vendor", "r.captured_at", "r.capture_id")
    ledger = L.with_running_totals(daily).select("show_id", "sale_date", *FIGURES, "new_show", "vendor",
                                                 "captured_at", "capture_id")
    return ledger, new_shows, rejected


def history_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """JSON event reports to shows and a running-total ledger, upserted into the store.

    Unparseable payloads are written apart; new shows are added to the catalogue with
    ids derived from their key, and the ledger is merged by (show, day), so a rerun over
    the same input writes the same tables.
    """
    t = Tables(spark, base)
    root = store or store_root(spark, base, "history_ledger")
    ledger, new_shows, rejected = history_rows(t.captures, t.shows)
    VersionedTable(spark, f"{root}/rejected_payloads").overwrite(rejected)
    VersionedTable(spark, f"{root}/shows").overwrite(t.shows.unionByName(new_shows))
    out = VersionedTable(spark, f"{root}/history_rows")
    out.overwrite(ledger.withColumn("bucket", show_bucket()), partition_by="bucket")
    rows = out.read(HISTORY_SCHEMA + ", bucket int")
    Ledger(t, root).upsert(rows.drop("new_show", "bucket"), FIGURES)
    return rows.select("show_id", "sale_date", *FIGURES, "new_show")


def report_day_rows(pages: DataFrame) -> DataFrame:
    """Report pages holding a Daily Cum table, with their report day and the table's
    row for that day (0 when absent).

    One pass over the parsed pages: the report day is worked out per page and carried
    onto the page's exploded table rows, and one aggregation per page picks the day's
    figures, so each page is parsed once and never joined back to itself."""
    ts, _ = refresh_timestamp(F.col("page.refresh_text"))
    dated = pages.select("capture_id", "vendor", "captured_at", "page",
                         F.col("page.title").alias("title"),
                         F.coalesce(F.to_date(ts), local_date("captured_at")).alias("day"))
    rows = table_rows(dated, ("captured_at", "title", "day")).where(R.section_is("daily cum"))
    cells = F.col("cells")
    usable = (F.size(cells) >= len(R.DAILY_CUM_FIELDS)) & ~F.forall(cells, lambda c: strip_ws(c) == "")
    named = rows.select("capture_id", "vendor", "captured_at", "title", "day", "table_no", "row_no",
                        usable.alias("usable"),
                        *[strip_ws(F.get(cells, i)).alias(name) for i, name in enumerate(R.DAILY_CUM_FIELDS)])
    folded = named.withColumn("_folded", fold_key("date_text"))
    numeric, _ = numeric_date(F.col("date_text"), F.col("vendor").isin(R.MONTH_FIRST_VENDORS))
    written, _ = spanish_datetime(F.col("_folded"), F.year("day"), folded=True)
    at_day = F.col("usable") & F.coalesce(F.coalesce(numeric, F.to_date(written)) == F.col("day"),
                                          F.lit(False))
    # Only the report day's rows keep their figure texts, so the number parser only
    # works on those rows.
    flagged = folded.withColumn("at_day", at_day).drop("_folded")
    for name in ("sold_text", "amount_text", "cum_sold_text", "cum_amount_text"):
        flagged = flagged.withColumn(name, F.when(F.col("at_day"), F.col(name)))
    typed = R.typed_measures(flagged)
    # One ordering key per row (null off the report day), so both figures come from
    # the same row and the aggregation buffer stays fixed-width.
    last_row = F.when(F.col("at_day"), F.col("table_no").cast("long") * (1 << 32) + F.col("row_no"))
    return (typed.groupBy("capture_id", "vendor", "captured_at", "title", "day")
            .agg(F.max_by("sold", last_row).alias("sold"), F.max_by("amount", last_row).alias("amount"))
            .select("capture_id", "vendor", "captured_at", "title", "day",
                    F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("revenue")))


def rollforward_rows(captures: DataFrame, shows: DataFrame, daily_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger rows, unmatched or ambiguous pages) for the HTML daily reports."""
    pages = parsed_pages(captures, ["html_report"])
    # One small row per report page feeds the match, its self-join and two writes:
    # checkpointed, so the pages are parsed once and a lost executor reparses nothing.
    shared_root(captures.sparkSession)
    reports = split_titles(report_day_rows(pages)).checkpoint()
    matched = M.match_unambiguous(reports, shows, "day")
    misses = matched.where(F.col("outcome") != "matched").select("capture_id", "vendor", "title", "day",
                                                                  "outcome")
    hits = matched.where(F.col("outcome") == "matched")
    latest = hits.groupBy("show_id", F.col("day").alias("sale_date")).agg(
        F.max_by(F.struct("sold", "revenue", "vendor", "captured_at", "capture_id"),
                 F.struct("captured_at", "capture_id")).alias("r"))
    keys = latest.select("show_id", F.col("sale_date").alias("day"))
    prev = L.previous_stored_row(keys, daily_sales, "before").withColumnRenamed("day", "sale_date")
    rows = (latest.join(prev, ["show_id", "sale_date"], "left")
            .select("show_id", "sale_date", "r.vendor", "r.captured_at", "r.capture_id",
                    F.col("r.sold").alias("sold"), F.col("r.revenue").alias("revenue"),
                    (F.coalesce("prev_cum_sold", F.lit(0)) + F.col("r.sold")).cast("bigint").alias("cum_sold"),
                    (F.coalesce("prev_cum_revenue", F.lit(0)) + F.col("r.revenue")).cast("decimal(18,2)")
                    .alias("cum_revenue")))
    rows = L.with_sales_metrics(L.with_capacity(rows, shows))
    flags = validation_flags(F.col("revenue"), F.col("sold"), F.col("cum_revenue"), F.col("cum_sold"),
                             F.col("occupancy_pct"), F.col("available"))
    return rows.withColumn("flags", flags), misses


def rollforward_ledger_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """HTML daily reports rolled onto the stored totals, checked and upserted.

    Unmatched and ambiguous pages are written to a report table; failed checks are
    flagged, never dropped; the merged ledger is published as a new version.
    """
    t = Tables(spark, base)
    root = store or store_root(spark, base, "rollforward_ledger")
    rows, misses = rollforward_rows(t.captures, t.shows, t.daily_sales)
    VersionedTable(spark, f"{root}/unmatched_pages").overwrite(misses)
    out = VersionedTable(spark, f"{root}/rollforward_rows")
    out.overwrite(rows)
    written = out.read()
    Ledger(t, root).upsert(written.drop("capacity", "flags"), [*FIGURES, "available", "occupancy_pct"])
    return written.select("show_id", "sale_date", "sold", "revenue", "cum_sold", "cum_revenue", "available",
                          "occupancy_pct", "flags")


# -- dashboard widgets and panels ---------------------------------------------------

def resolved_widget_pages(captures: DataFrame, may_hold: str | None = None) -> DataFrame:
    """Parsed widgets of the HTML pages that may hold them, one page per capture_id.

    The copy representing a capture_id is chosen among all its HTML copies (small rows:
    id, ordering columns and body hash), so the pre-filter on page text cannot change
    which copy wins; the parsed pages are then kept only for the winning copies."""
    caps = captures.where(F.col("kind").startswith("html") | F.col("kind").endswith("_board"))
    winners = one_per_capture(with_body_hash(caps).select("capture_id", *CAPTURE_RANK))
    kept = widget_pages(caps, may_hold).join(winners, ["capture_id", *CAPTURE_RANK], "left_semi")
    # Exact copies of the winning row are all kept by the join; they are identical.
    return one_per_capture(kept)


def _widget_pages(spark: SparkSession, base: str, may_hold: str) -> DataFrame:
    return resolved_widget_pages(Tables(spark, base).dashboard_pages, may_hold)


def kpi_widgets(spark: SparkSession, base: str) -> DataFrame:
    """One wide row of widget figures per page (stored copies of a page count once)."""
    pages = _widget_pages(spark, base, MAY_HOLD_WIDGETS)
    return D.kpi_rows(pages)


def dashboard_panels(spark: SparkSession, base: str) -> DataFrame:
    """Every dashboard panel classified and described, one row per panel."""
    pages = _widget_pages(spark, base, MAY_HOLD_PANELS)
    return D.panel_rows(pages)


def panel_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Distinct numeric texts per page and panel title in first-seen order."""
    pages = _widget_pages(spark, base, MAY_HOLD_METRICS)
    return D.panel_metric_rows(pages)
