"""Reading dashboard widgets and panels out of saved HTML pages.

Vendor dashboards show their figures outside tables: label/value widgets (a label
next to a ``widget-numbers`` box, cards with a header and a title, elements whose id
names the figure, ``dt``/``dd`` pairs, two-cell info rows) and monitoring panels
(stat numbers, charts with legends, small tables). One pass per page with the
standard library's ``html.parser`` inside ``mapInPandas`` turns them into typed
arrays; every later step is a built-in Spark expression over those arrays, one page
per row, so reading widgets needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html import few_pages, spread_for_python

import boxoffice

cloudpickle.register_pickle_by_value(boxoffice)

WIDGET_SCHEMA = (
    "capture_id string, vendor string, kind string, captured_at timestamp, source_url string, "
    "body_hash bigint, widgets array<struct<pos: int, label: string, value: string, source: string>>, "
    "panels array<struct<panel_no: int, title: string, has_table: boolean, has_chart: boolean, "
    "figures: array<string>, legends: array<string>, "
    "headers: array<string>, rows: array<array<string>>, "
    "text: string>>, "
    "metrics: array<struct<pos: int, context: string, text: string>>"
)

# Element ids that name a figure by themselves (the id is the label).
KPI_IDS = ("vendidas", "disponibles", "invitaciones", "capacidad", "bloqueadas", "kills",
           "devoluciones", "montototal", "totaldevoluciones", "totalventas")

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "source", "track", "wbr"}
PANEL_CLASSES = ("react-grid-item", "dashboard-panel", "panel")
VALUE_CLASSES = ("stat-panel-value", "single-stat-value")
# A number, perhaps signed, with a currency sign before it or a unit behind it.
QUANTITY = re.compile(r"[-+]?\s*[$€£]?\s*[-+]?\d[\d.,]*\s*(%|[^\W\d_]{1,3})?")
_WS = re.compile(r"\s+")


def _clean(s: str) -> str:
    return _WS.sub(" ", s).strip()


class _Node:
    __slots__ = ("tag", "classes", "id", "role", "hint", "panel_id", "start", "has_child",
                 "last_child_text", "panel", "card", "cells")

    def __init__(self, tag, attrs, start):
        a = dict(attrs)
        self.tag = tag
        self.classes = (a.get("class") or "").lower().split()
        self.id = (a.get("id") or "").strip().lower()
        self.role = (a.get("role") or "").lower()
        self.hint = (a.get("title") or "").strip()
        self.has_child = False
        self.panel_id = a.get("data-panelid") is not None
        self.start = start
        self.last_child_text = None
        self.panel = None
        self.card = None
        self.cells = None

    def has_class(self, *names) -> bool:
        return any(c == n for c in self.classes for n in names)

    def class_contains(self, *parts) -> bool:
        return any(p in c for c in self.classes for p in parts)


class _WidgetParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Node] = []
        self.texts: list[str] = []
        self.widgets: list[dict] = []
        self.panels: list[dict] = []
        self.metrics: list[tuple[int, dict | None, str]] = []
        self.pending_dt: str | None = None

    # -- helpers -------------------------------------------------------------------
    def _panel(self):
        for n in reversed(self.stack):
            if n.panel is not None:
                return n.panel
        return None

    def _card(self):
        for n in reversed(self.stack):
            if n.card is not None:
                return n.card
        return None

    def _row(self):
        for n in reversed(self.stack):
            if n.cells is not None:
                return n
        return None

    def _widget(self, label, value, source):
        label, value = _clean(label or ""), _clean(value or "")
        if value:
            self.widgets.append({"pos": len(self.widgets), "label": label or None, "value": value,
                                 "source": source})

    # -- parsing -------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, len(self.texts))
        if self.stack:
            self.stack[-1].has_child = True
        panel = self._panel()
        if panel is None and (node.has_class(*PANEL_CLASSES) or node.panel_id):
            node.panel = {"panel_no": len(self.panels), "title": None, "has_table": False, "has_chart": False,
                          "figures": [], "legends": [], "headers": [], "rows": [], "text": ""}
            self.panels.append(node.panel)
            panel = node.panel
        if panel is not None:
            if tag == "canvas":
                panel["has_chart"] = True
            if tag == "table" or node.role in ("table", "grid"):
                panel["has_table"] = True
        if node.has_class("card"):
            node.card = {"label": None, "value": None}
        if tag in ("tr",) or node.role == "row":
            node.cells = []
        if tag in VOID_TAGS:
            return
        self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not any(n.tag == tag for n in self.stack):
            return
        while self.stack:
            node = self.stack.pop()
            self._close(node)
            if node.tag == tag:
                break

    def handle_data(self, data):
        self.texts.append(data)

    def _close(self, node: _Node):
        text = _clean("".join(self.texts[node.start:]))
        parent = self.stack[-1] if self.stack else None
        label_before = parent.last_child_text if parent is not None else None
        if parent is not None and text:
            parent.last_child_text = text
        self._close_widget(node, text, label_before)
        self._close_panel_part(node, text)

    def _close_widget(self, node, text, label_before):
        if node.class_contains("widget-numbers"):
            self._widget(label_before, text, "numbers")
        card = self._card() if node.card is None else None
        if card is not None and node.class_contains("card-header") and card["label"] is None:
            card["label"] = text
        elif card is not None and node.class_contains("card-title") and card["value"] is None:
            card["value"] = text
        if node.card is not None and node.card["value"]:
            self._widget(node.card["label"], node.card["value"], "card")
        if node.id in KPI_IDS:
            self._widget(node.id, text, "id")
        if node.tag == "dt":
            self.pending_dt = text
        elif node.tag == "dd" and self.pending_dt is not None:
            self._widget(self.pending_dt, text, "list")
            self.pending_dt = None
        if node.tag in ("td", "th") or node.role in ("cell", "columnheader", "gridcell"):
            row = self._row()
            if row is not None:
                is_data = node.tag == "td" or node.role in ("cell", "gridcell")
                row.cells.append((text, node.class_contains("azulmarino"), is_data))
        if node.cells is not None:
            cells = node.cells
            if len(cells) >= 2 and cells[0][1]:
                self._widget(cells[0][0].replace(":", ""), cells[1][0], "row")

    def _close_panel_part(self, node, text):
        """Sort a closed element of a panel by its role: title, legend, grid cell or figure."""
        panel = self._panel()
        if node.panel is not None:
            node.panel["text"] = text
            return
        figure = text if self._is_figure(node, text) else None
        if figure:
            self.metrics.append((len(self.metrics), panel, figure))
        if panel is None:
            return
        if node.has_class("panel-title") or node.tag == "h6":
            panel["title"] = panel["title"] or text or node.hint or None
        elif not text:
            return
        elif node.has_class("legend-item"):
            panel["legends"].append(text)
        elif node.tag == "th" or node.role == "columnheader":
            panel["headers"].append(text)
        elif node.cells is not None:
            cells = [cell for cell, _, is_data in node.cells if is_data]
            if any(cells):
                panel["rows"].append(cells)
        elif figure:
            panel["figures"].append(figure)

    def _is_figure(self, node, text) -> bool:
        """An element holds a figure if the page marks it as a value, or if nothing but a quantity stands in it.

        Grid cells and legends belong to their table or chart and are no figures of their own.
        """
        if self._row() is not None or node.cells is not None or any(n.has_class("legend-item") for n in [*self.stack, node]):
            return False
        if node.has_class(*VALUE_CLASSES):
            return any(c.isdigit() for c in text)
        within_value = any(n.has_class(*VALUE_CLASSES) for n in self.stack)
        return not node.has_child and not within_value and bool(QUANTITY.fullmatch(text))

    def result(self) -> dict:
        while self.stack:
            self._close(self.stack.pop())
        metrics = []
        for pos, panel, text in self.metrics:
            if panel is None:
                context = "general"
            else:
                context = panel["title"] or "unknown"
            metrics.append({"pos": pos, "context": context, "text": text})
        return {"widgets": self.widgets, "panels": self.panels, "metrics": metrics}


def parse_widgets(body: str | None) -> dict:
    parser = _WidgetParser()
    if body:
        parser.feed(body)
        parser.close()
    return parser.result()


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in few_pages(batches):
        parsed = [parse_widgets(b) for b in pdf["body"]]
        out = pdf.drop(columns=["body"])
        out["widgets"] = [p["widgets"] for p in parsed]
        out["panels"] = [p["panels"] for p in parsed]
        out["metrics"] = [p["metrics"] for p in parsed]
        yield out


# JVM-side tests that a page may hold what a job reads; pages failing them cannot
# yield a row and never reach Python. Each is a superset of what the parser finds.
MAY_HOLD_WIDGETS = ("(?i)widget-numbers|card-title|<dd|azulmarino|id\\s*=\\s*[\"']?("
                    + "|".join(KPI_IDS) + ")")
MAY_HOLD_PANELS = "(?i)panel|react-grid-item"
MAY_HOLD_METRICS = "[0-9]"


def widget_pages(captures: DataFrame, may_hold: str | None = None) -> DataFrame:
    """Parse each HTML capture's widgets, panels and stand-alone metrics once.

    ``may_hold`` is a regular expression a body must match to be parsed at all.
    """
    cols = captures.select("capture_id", "vendor", "kind", "captured_at", "source_url",
                           F.xxhash64("body").alias("body_hash"), "body")
    if may_hold:
        cols = cols.where(F.col("body").rlike(may_hold))
    return spread_for_python(cols).mapInPandas(_parse_batches, WIDGET_SCHEMA)
