"""Reading saved HTML pages: one parsing pass per page on the executors.

Spark has no HTML reader, and its XPath functions reject unclosed tags, which saved
pages often have. Each page is therefore parsed once with the standard library's
``html.parser`` inside ``mapInPandas`` (Arrow batches in and out), and the result is a
typed ``page`` struct: tables with their heading, header cells and data rows, the
title and refresh fields, catalogue options and links, script texts and tag counts.
Every job that reads pages starts from this struct and continues with built-in
Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import boxoffice

# Ship this package's functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(boxoffice)

PAGE_SCHEMA = (
    "capture_id string, vendor string, kind string, source_url string, captured_at timestamp, "
    "body_hash bigint, page struct<"
    "title: string, refresh_text: string, "
    "tables: array<struct<table_no: int, section: string, has_thead: boolean, closed: boolean, "
    "headers: array<string>, rows: array<array<string>>, widths: array<int>>>, "
    "options: array<struct<pos: int, value: string, text: string>>, "
    "links: array<string>, scripts: array<string>, "
    "tag_counts: map<string, int>, closing_tables: int>"
)

COUNTED_TAGS = ("table", "form", "select", "a", "script")
REFRESH_PREFIX = "Última actualización:"
_WS = re.compile(r"\s+")


def clean_text(s: str) -> str:
    return _WS.sub(" ", s).strip()


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.counts = {t: 0 for t in COUNTED_TAGS}
        self.closing_tables = 0
        self.tables: list[dict] = []
        self.table: dict | None = None
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.in_thead = False
        self.outer: list[tuple] = []  # tables, rows and cells around the open table
        self.heading: str | None = None
        self.h3: list[str] | None = None
        self.fields = {"event-title": None, "refresh": None}
        self.capture: list | None = None  # [field, tag, depth, parts]
        self.options: list[dict] = []
        self.option: dict | None = None
        self.links: list[str] = []
        self.scripts: list[str] = []
        self.script: list[str] | None = None

    # -- tables ------------------------------------------------------------------
    def _end_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(clean_text("".join(self.cell)))
        self.cell = None

    def _end_row(self):
        self._end_cell()
        if self.row is not None and self.table is not None:
            if self.in_thead:
                self.table["head"].append(self.row)
            else:
                self.table["body"].append(self.row)
        self.row = None

    def _end_table(self):
        self._end_row()
        if self.table is not None:
            self.table["closed"] = True
        self.table, self.row, self.cell, self.in_thead = self.outer.pop() if self.outer else (None, None, None, False)

    def _end_option(self):
        if self.option is not None:
            self.options.append({"value": self.option["value"],
                                 "text": clean_text("".join(self.option["parts"]))})
        self.option = None

    def handle_starttag(self, tag, attrs):
        if tag in self.counts:
            self.counts[tag] += 1
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "table":
            if self.cell is not None:  # a table inside a cell; elsewhere it ends the open one
                self.outer.append((self.table, self.row, self.cell, self.in_thead))
            elif self.table is not None:
                self._end_row()
            self.row, self.cell, self.in_thead = None, None, False
            self.table = {"section": self.heading, "head": [], "body": [], "closed": False,
                          "has_thead": False}
            self.tables.append(self.table)
        elif tag == "thead" and self.table is not None:
            self.in_thead = True
            self.table["has_thead"] = True
        elif tag == "tbody" and self.table is not None:
            self._end_row()
            self.in_thead = False
        elif tag == "tr" and self.table is not None:
            self._end_row()
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self._end_cell()
            self.cell = []
        elif tag == "h3":
            self.h3 = []
        elif tag == "option":
            self._end_option()  # end tags of options may be left out
            self.option = {"value": a.get("value"), "parts": []}
        elif tag == "a" and a.get("href"):
            self.links.append(a["href"])
        elif tag == "script":
            self.script = []
        if self.capture is not None and tag == self.capture[1]:
            self.capture[2] += 1
        for field in self.fields:
            if field in classes and self.fields[field] is None and self.capture is None:
                self.capture = [field, tag, 1, []]

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._end_cell()
        elif tag == "tr":
            self._end_row()
        elif tag == "thead":
            self._end_row()
            self.in_thead = False
        elif tag == "table":
            self.closing_tables += 1
            self._end_table()
        elif tag == "h3" and self.h3 is not None:
            self.heading = clean_text("".join(self.h3))
            self.h3 = None
        elif tag in ("option", "select"):
            self._end_option()
        elif tag == "script" and self.script is not None:
            self.scripts.append("".join(self.script))
            self.script = None
        if self.capture is not None and tag == self.capture[1]:
            self.capture[2] -= 1
            if self.capture[2] == 0:
                self.fields[self.capture[0]] = clean_text("".join(self.capture[3]))
                self.capture = None

    def handle_data(self, data):
        for cell in (self.cell, *(cell for _, _, cell, _ in self.outer)):
            if cell is not None:
                cell.append(data)
        if self.h3 is not None:
            self.h3.append(data)
        if self.option is not None:
            self.option["parts"].append(data)
        if self.script is not None:
            self.script.append(data)
        if self.capture is not None:
            self.capture[3].append(data)

    def result(self) -> dict:
        # A cut-off page keeps what was complete: rows ended by </tr> (or by the next
        # row); an unfinished row at the end of the page is not a data row.
        self.row = None
        self._end_option()
        if self.script is not None:
            self.scripts.append("".join(self.script))
        tables = []
        for no, t in enumerate(self.tables):
            head, body = t["head"], list(t["body"])
            if head:
                headers = head[-1]
            elif body:
                headers = body.pop(0)
            else:
                headers = []
            headers = [h if h else f"Columna_{i + 1}" for i, h in enumerate(headers)]
            widths = [len(r) for r in body]
            rows = [r + [""] * (len(headers) - len(r)) if len(r) < len(headers) else r for r in body]
            tables.append({"table_no": no, "section": t["section"], "has_thead": t["has_thead"],
                           "closed": t["closed"], "headers": headers, "rows": rows, "widths": widths})
        title = self.fields["event-title"]
        refresh = self.fields["refresh"]
        if refresh is not None and refresh.startswith(REFRESH_PREFIX):
            refresh = refresh[len(REFRESH_PREFIX):].strip()
        return {
            "title": title or None,
            "refresh_text": refresh,
            "tables": tables,
            "options": [{"pos": i, "value": o["value"], "text": o["text"]}
                        for i, o in enumerate(self.options)],
            "links": self.links,
            "scripts": self.scripts,
            "tag_counts": dict(self.counts),
            "closing_tables": self.closing_tables,
        }


def parse_page(body: str | None) -> dict:
    parser = _PageParser()
    if body:
        parser.feed(body)
        parser.close()
    return parser.result()


def few_pages(batches: Iterator[pd.DataFrame], rows: int = 100, chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """Batches with a ``body`` column cut into short ones, shorter where bodies are long.

    A parsed page takes many times its text's memory, so a task never holds more than one
    short batch of them, whatever the number of pages.
    """
    for pdf in batches:
        ends = pdf["body"].str.len().fillna(0).cumsum().to_numpy()
        first = 0
        while first < len(pdf):
            before = ends[first - 1] if first else 0
            last = min(first + rows, max(first + 1, int(ends.searchsorted(before + chars, side="right"))))
            yield pdf.iloc[first:last]
            first = last


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in few_pages(batches):
        pages = [parse_page(b) for b in pdf["body"]]
        out = pdf.drop(columns=["body"])
        out["page"] = pages
        yield out


def spread_for_python(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    The Python parse is the costly step of a page job. A large input already arrives
    in many splits and is parsed where it is read, with no shuffle; an input that
    arrives in fewer partitions than there are cores (a small or single-file table)
    is redistributed round-robin first, so every core parses."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def parse_pages(captures: DataFrame) -> DataFrame:
    """Parse each capture's HTML body once; returns the capture columns plus ``page``.

    Select and filter captures before calling: nothing is pushed through the Python
    step, so only the pages that need parsing should reach it.
    """
    cols = captures.select("capture_id", "vendor", "kind", "source_url", "captured_at",
                           F.xxhash64("body").alias("body_hash"), "body")
    return spread_for_python(cols).mapInPandas(_parse_batches, PAGE_SCHEMA)


def page_tables(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per table of each parsed page; ``carry`` names page columns to keep."""
    extra = [c for c in carry if c not in ("capture_id", "vendor", "captured_at")]
    return pages.select("capture_id", "vendor", "captured_at", *extra,
                        F.explode("page.tables").alias("t")).select(
        "capture_id", "vendor", "captured_at", *extra, "t.*")


def table_rows(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per data row of each table, with its position and raw width;
    ``carry`` names page columns to keep on every row."""
    tables = page_tables(pages, carry)
    return tables.select("capture_id", "vendor", *carry, "table_no", "section", "headers",
                         F.posexplode(F.arrays_zip("rows", "widths")).alias("row_no", "r")).select(
        "capture_id", "vendor", "table_no", "row_no", "section", "headers",
        F.col("r.rows").alias("cells"), F.col("r.widths").alias("width"), *carry)
