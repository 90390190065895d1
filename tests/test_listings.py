"""Listing pages, role-built grids, layouts and joined headers on made-up rows with missing and odd parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from boxoffice.plans import listings, reports

from .made_tables import write_tables

AT = dt.datetime(2025, 11, 20, 1, tzinfo=dt.timezone.utc)  # the 19th in local time


def pages(kind, *bodies):
    rows = [{"capture_id": f"p{k}", "vendor": "boleteria_sur", "kind": kind, "source_url": "u", "captured_at": AT, "body": body} for k, body in enumerate(bodies)]
    return [*rows, rows[0]]


def card(session, month, day, *parts):
    return f'<div class="session-card" data-id-session="{session}"><b class="session-month">{month}</b><b class="session-day">{day}</b>{"".join(parts)}</div>'


def test_session_cards(spark, tmp_path):
    sales = '<p class="session-sales"><i class="money" data-amount="1234.50">$ 1.234,50</i><i>1.002</i></p>'
    marked = (card("past", "ENE", "1") + '<h2 id="future-sessions">Futuras</h2>'
              + card("a", "nov", "19", '<p class="name-session wide"> Luna\n <b>Roja</b></p><p class="event-name">no</p>', sales)
              + card("b", "NOV", "18", '<p class="name-session"> </p><p class="event-name">Faro</p><p class="venue-session"></p><p class="place">Club &amp; Mar</p>')
              + card("b", "FEB", "29", '<p class="stock">Quedan 3</p><p class="session-sales">mal</p>') + card("c", "XXX", "3"))
    base = write_tables(spark, tmp_path / "in", dashboard_pages=pages("session_list", marked, card("z", "DIC", "31"), "<p>nada</p>", '<div data-id-session="cut"><p class="place">Sala</p><p cla'))
    found = sorted(tuple(row) for row in listings.session_cards(spark, base).collect())
    assert found == [
        ("p0", 1, "a", "Luna Roja", dt.date(2025, 11, 19), None, None, 1002, Decimal("1234.50")),
        ("p0", 2, "b", "Faro", dt.date(2026, 11, 18), "Club & Mar", None, None, None),
        ("p0", 3, "b", None, dt.date(2028, 2, 29), None, "Quedan 3", None, None),
        ("p0", 4, "c", None, None, None, None, None, None),
        ("p1", 1, "z", None, dt.date(2025, 12, 31), None, None, None, None),
        ("p3", 1, "cut", None, None, "Sala", None, None, None),
    ]


def test_grids_of_roles(spark, tmp_path):
    def row(kind, *texts):
        return '<div role="row">' + "".join(f'<div role="{kind}"><span>{text}</span></div>' for text in texts) + "</div>"

    first = ('<div role="table"></div><div role="grid">' + row("columnheader", "Zona", "", " Ventas\n hoy ") + row("gridcell", "A", "1") + '<div role="row"></div>'
             + row("gridcell", "B", "2", "3", "4") + '</div><table><tr><td>no</td></tr></table>')
    cut = '<div role="grid">' + row("cell", "x", "y") + row("cell", "z") + '<div role="row"><div role="cell">half</div><div role="ce'
    base = write_tables(spark, tmp_path / "in", dashboard_pages=pages("panel_board", first, cut))
    found = sorted(tuple(row) for row in listings.grid_table_rows(spark, base).collect())
    headers, plain = ["Zona", "Columna_2", "Ventas hoy"], ["Columna_1", "Columna_2"]
    assert found == [("p0", 1, 0, headers, ["A", "1", ""]), ("p0", 1, 1, headers, ["B", "2", "3", "4"]),
                     ("p1", 0, 0, plain, ["x", "y"]), ("p1", 0, 1, plain, ["z", ""]), ("p1", 0, 2, plain, ["half", ""])]


def test_layouts_name_cells(spark, tmp_path):
    sections = [(" Payments ", ["Visa", " 3 ", None, "more"]), ("PAYMENTS", ["short", "1"]), ("Payments", [" ", None, ""]), ("History", ["x", "d", "1", "2", "9", "3", "4", "5", "x"]),
                ("Settlement", ["c", "1", "2", "s", "3", "4", "5", "6"]), ("Settlement", ["c", "1", "2", "s", "3", "4", "5", "6", "7"]), ("Other", ["a"] * 20), (None, ["a"] * 20)]
    rows = [{"capture_id": "a", "vendor": "v", "page_title": "t", "captured_at": AT, "table_no": 0, "row_no": k, "section": section, "headers": [], "cells": cells}
            for k, (section, cells) in enumerate(sections)]
    base = write_tables(spark, tmp_path / "in", report_rows=[*rows, rows[0]])
    found = {row["row_no"]: (row["layout"], row["fields"]) for row in reports.layout_records(spark, base).collect()}
    price = {"category": "c", "capacity": "1", "available": "2", "status": "s", "sold": "3", "box_office_price": "4", "online_price": "5", "discount_price": "6"}
    assert found == {
        0: ("payments", {"method": "Visa", "tickets": "3", "total": ""}),
        3: ("history", {"date": "d", "sold": "1", "amount": "2", "row_number": "9", "cum_sold": "3", "percent": "4", "cum_amount": "5"}),
        4: ("settlement", {**price, "total": "6"}), 5: ("settlement", {**price, "total": "7"})}


def test_two_header_levels_join(spark, tmp_path):
    rows = [{"capture_id": "a", "vendor": "v", "captured_at": AT, "table_no": 0, "row_no": k, "section": "s", "top_headers": tops, "headers": names, "cells": ["1", None, " 3 ", "4", "5"]}
            for k, (tops, names) in enumerate([(["Unnamed: 0_level_0", "Hoy", " Hoy ", ""], ["Evento", "Recaudación", "Recaudación", ""]), ([], ["A", "a", "b"]), ([], [])])]
    base = write_tables(spark, tmp_path / "in", wide_rows=rows)
    found = {row["row_no"]: row["record"] for row in reports.two_level_records(spark, base).collect()}
    assert found == {0: {"evento": "1", "hoy_recaudación": None, "hoy_recaudación_1": " 3 ", "columna_4": "4"}, 1: {"a": "1", "a_1": None, "b": " 3 "}, 2: {}}
