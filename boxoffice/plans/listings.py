"""Jobs over saved listing pages and dashboards whose content isn't in table elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import SPANISH_MONTHS, local_date
from ..functions.text import collapse_ws, fold_key
from ..operators.reports import with_vendor_number
from ..sources.elements import has_class, inside, page_elements, text_of
from ..sources.tables import CAPTURE_RANK, Tables, one_per_capture

# Classes that may hold a card's field, the preferred one first.
CARD_FIELDS = {"title": ["name-session", "event-name"], "venue": ["venue-session", "place"], "availability": ["availability", "stock"],
               "day": ["session-day"], "month": ["session-month"]}


def first_text(card: Column, classes: list[str]) -> Column:
    """The first text that isn't empty among a card's elements, class by class."""
    def texts(name: str) -> Column:
        return F.filter(F.transform(F.filter(inside(card), lambda e: has_class(e, name)), text_of), lambda text: text != "")
    return F.coalesce(*[F.get(texts(name), 0) for name in classes])


def text_around(outer: Column, inner: Column) -> Column:
    """The text of an element outside another one in it, if there is one."""
    text = F.col("page_text")
    before = F.substr(text, outer["begin"] + 1, F.coalesce(inner["begin"], outer["end"]) - outer["begin"])
    return collapse_ws(F.concat_ws(" ", before, F.substr(text, inner["end"] + 1, outer["end"] - inner["end"])))


def next_date(day: Column, month: Column, since: Column) -> Column:
    """The first date on or after ``since`` with this day and month; 29 February may take eight years."""
    def date(years: Column) -> Column:
        return F.try_make_timestamp_ntz(F.year(since) + years, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(8)), date), lambda found: found >= since), 0)


def session_cards(spark: SparkSession, base: str) -> DataFrame:
    """One record for each session that a listing page announces.

    Where a page marks its future sessions, only those after the mark count. A field comes from
    its preferred element, else from the one that stands in for it. Cards name no year: the date
    is the first one on or after the day of the capture.
    """
    pages = Tables(spark, base).dashboard_pages.where("kind = 'session_list'")
    pages = page_elements(pages, ("id", "class", "data-id-session", "data-amount"))
    mark = F.get(F.filter("elements", lambda e: e["attributes"]["id"] == "future-sessions"), 0)["no"]
    cards = F.filter("elements", lambda e: e["attributes"]["data-id-session"].isNotNull() & (e["no"] > F.coalesce(F.col("mark"), F.lit(-1))))

    def record(card: Column) -> Column:
        sales = F.get(F.filter(inside(card), lambda e: has_class(e, "session-sales")), 0)
        money = F.get(F.filter(inside(card), lambda e: e["attributes"]["data-amount"].isNotNull()), 0)
        return F.struct(card["attributes"]["data-id-session"].alias("session_id"), text_around(sales, money).alias("sold_text"),
                        money["attributes"]["data-amount"].alias("amount"), *[first_text(card, classes).alias(name) for name, classes in CARD_FIELDS.items()])

    found = pages.withColumn("mark", mark).select("capture_id", *CAPTURE_RANK, F.transform(cards, record).alias("cards"))
    rows = one_per_capture(found).select("capture_id", "vendor", local_date("captured_at").alias("since"), F.posexplode("cards").alias("no", "card"))
    rows = rows.select("capture_id", "vendor", "since", (F.col("no") + 1).alias("card_no"), "card.*")
    months = F.create_map(*[F.lit(part) for name, number in SPANISH_MONTHS.items() if len(name) == 3 for part in (name, number)])
    rows = with_vendor_number(rows, F.col("sold_text"), "sold", "count")
    date = next_date(F.col("day").try_cast("int"), F.try_element_at(months, fold_key("month")), F.col("since"))
    return rows.select("capture_id", "card_no", "session_id", "title", date.alias("show_date"), "venue", "availability", "sold",
                       F.trim("amount").try_cast("decimal(18,2)").alias("revenue"))


def grid_table_rows(spark: SparkSession, base: str) -> DataFrame:
    """The rows of dashboard grids that are built from roles instead of table elements.

    Grids keep their number on the page even where they have no rows, and one cut off by the end
    of the page keeps what was read. Rows are filled up to the number of headers.
    """
    pages = page_elements(Tables(spark, base).dashboard_pages.where("kind = 'panel_board'"), ("role",))

    def with_role(elements: Column, *roles: str) -> Column:
        return F.filter(elements, lambda e: e["attributes"]["role"].isin(*roles))

    def grid(e: Column) -> Column:
        rows = F.transform(with_role(inside(e), "row"), lambda row: F.transform(with_role(inside(row), "cell", "gridcell"), text_of))
        return F.struct(F.transform(with_role(inside(e), "columnheader"), text_of).alias("names"), F.filter(rows, lambda row: F.size(row) > 0).alias("rows"))

    found = pages.select("capture_id", *CAPTURE_RANK, F.transform(with_role(F.col("elements"), "table", "grid"), grid).alias("grids"))
    grids = one_per_capture(found).select("capture_id", F.posexplode("grids").alias("table_no", "grid"))
    widest = F.array_max(F.transform("grid.rows", F.size))
    names = F.when(F.size("grid.names") > 0, F.col("grid.names")).otherwise(F.array_repeat(F.lit(""), F.coalesce(widest, F.lit(0))))
    headers = F.transform(names, lambda name, k: F.when(name == "", F.concat(F.lit("Columna_"), k + 1)).otherwise(name))
    rows = grids.select("capture_id", "table_no", headers.alias("headers"), F.posexplode("grid.rows").alias("row_no", "cells"))
    padding = F.array_repeat(F.lit(""), F.greatest(F.size("headers") - F.size("cells"), F.lit(0)))
    return rows.select("capture_id", "table_no", "row_no", "headers", F.concat("cells", padding).alias("cells"))
