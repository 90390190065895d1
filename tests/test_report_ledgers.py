"""Ledger jobs on made-up reports: expected rows, reports aside, and runs that change nothing."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from boxoffice.plans import captures
from boxoffice.plans import report_ledgers as jobs
from boxoffice.sinks.store import VersionedTable

from .made_tables import write_tables

UTC = dt.timezone.utc
DAY = dt.date


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 11, day, hour, tzinfo=UTC)


def stored(row_id: int, show: str, day: int, sold: int, total: int, revenue=None, updated: int = 1, **more) -> dict:
    return {"row_id": row_id, "show_id": show, "sale_date": DAY(2025, 11, day), "vendor": "boleteria_sur", "captured_at": at(1), "sold": sold,
            "revenue": revenue, "cum_sold": total, "cum_revenue": None, "available": 5, "occupancy_pct": Decimal("1.00"), "currency": "ARS",
            "source_url": "u", "created_at": at(1), "updated_at": at(updated), **more}


SHOWS = [
    {"show_id": "old", "vendor": "boleteria_sur", "event_code": "A", "artist": " Luna Roja ", "venue": "Teatro Sol", "show_ts": dt.datetime(2025, 12, 5, 21), "capacity": 200, "created_at": at(1), "updated_at": at(1)},
    {"show_id": "new", "vendor": "boleteria_sur", "event_code": "A", "artist": "LUNA ROJA", "venue": "Teatro Sol", "show_ts": dt.datetime(2025, 12, 5, 21), "capacity": 100, "created_at": at(2), "updated_at": at(2)},
    {"show_id": "late", "vendor": "boleteria_sur", "event_code": "B", "artist": "Faro", "venue": "Club Mar", "show_ts": dt.datetime(2025, 12, 9, 20), "capacity": 50, "created_at": at(1), "updated_at": at(1)},
]
LEDGER = [stored(1, "new", 1, 4, 4, Decimal("40.00")), stored(2, "new", 1, 5, 5, Decimal("50.00"), updated=2), stored(3, "new", 3, 9, 14),
          stored(4, "other", 3, 1, 1, final_sold=7)]


def figures(row) -> tuple:
    return (row["show_id"], row["sale_date"].day, row["sold"], row["revenue"], row["cum_sold"], row["cum_revenue"])


def ledger_of(spark, root) -> VersionedTable:
    return VersionedTable(spark, f"{root}/daily_sales")


def check_ledger(spark, job, base, root, new_days, returned) -> None:
    """Inserted rows are complete, other shows keep theirs, and a second run publishes nothing."""
    table = ledger_of(spark, root)
    rows = {(row["show_id"], row["sale_date"].day): row for row in table.read().collect()}
    for key in new_days:
        assert all(rows[key][name] is not None for name in ("vendor", "currency", "created_at", "updated_at", "available", "occupancy_pct", "source_url", "row_id"))
    assert (rows["other", 3]["sold"], rows["other", 3]["final_sold"]) == (1, 7)
    assert len(rows) == table.read().count()
    version = table.version()
    assert sorted(map(str, job(spark, base, root).collect())) == sorted(map(str, returned))
    assert table.version() == version


@pytest.fixture()
def performances(spark, tmp_path):
    def page(capture, day, title, *rows):
        return [{"capture_id": capture, "vendor": "boleteria_sur", "page_title": title, "captured_at": at(day), "table_no": 0, "row_no": k, "cells": list(cells)}
                for k, cells in enumerate(rows)]

    code = "COD. FUNCIÓN: LURO202512052100"
    rows = [
        *page("a", 5, "Histórico de ventas", ["", "01/11/2025", "1", "$1"], [code, "", "30", "$300"], ["", "02/11/2025", "2", "$20,50"],
              ["", "sáb, 1 nov 2025", "7", "N/A"], ["", "pronto", "3", "$1"], ["", "TOTAL", "30", "$300"], ["", " ", "", ""], ["", "04/11/2025", "N/A", "$1"]),
        *page("b", 6, "Histórico de ventas", [code, "", "30", "$300"], ["", "02/11/2025", "1", "$10"], ["", "2025-11-02", "2", "$20"],
              ["Función 3", "", "", ""], ["", "02/11/2025", "50", "$10"]),
        *page("c", 6, "Faro", ["09/12/2025 20:00", "", "5", "$5"], ["", "02/11/2025", "5", "$5"], ["10/12/2025 20:00", "", "5", "$5"], ["", "02/11/2025", "5", "$5"]),
    ]
    codes = [{"code": "LURO", "name": "Luna Roja"}]
    return write_tables(spark, tmp_path / "in", performance_rows=rows, artist_codes=codes, shows=SHOWS, daily_sales=LEDGER)


def test_performance_days_replace_stored_ones(spark, performances, tmp_path):
    root = str(tmp_path / "store")
    rows = jobs.performance_ledger_job(spark, performances, root).collect()
    assert sorted((*figures(row), row["reported"]) for row in rows) == [
        ("late", 2, 5, Decimal("5.00"), 5, Decimal("5.00"), True),
        ("new", 1, 7, Decimal("0.00"), 7, Decimal("0.00"), True),
        ("new", 2, 3, Decimal("30.00"), 10, Decimal("30.00"), True),
        ("new", 3, 9, Decimal("0.00"), 19, Decimal("30.00"), False),
    ]
    unreadable = VersionedTable(spark, f"{root}/unreadable_rows").read().collect()
    assert sorted((row["capture_id"], row["row_no"]) for row in unreadable) == [("a", 0), ("a", 4), ("a", 7), ("b", 4)]
    assert [row["show_date"] for row in VersionedTable(spark, f"{root}/unmatched").read().collect()] == [DAY(2025, 12, 10)]
    check_ledger(spark, jobs.performance_ledger_job, performances, root, [("new", 2), ("late", 2)], rows)


def test_settlement_totals_become_daily_sales(spark, tmp_path):
    def page(capture, time, title, *rows):
        return [{"capture_id": capture, "vendor": "boleteria_sur", "page_title": title, "captured_at": time, "table_no": 1, "row_no": k,
                 "section": " SETTLEMENT ", "headers": [], "cells": list(cells)} for k, cells in enumerate(rows)]

    title = "BS1 - LUNA ROJA - GIRA - TEATRO SOL"
    rows = [
        *page("a", at(2), title, ["Platea", "60", "50", "x", "10", "1", "1", "1", "$100"], ["Palco", "40", "38", "x", "mal", "1", "1", "$50"], ["Total", "9", "9", "9", "9", "9", "9", "9", "9"], [""] * 9, ["corta", "1"]),
        *page("b", at(4, 2), title, ["Platea", "60", "40", "x", "20", "1", "1", "1", "$220"]),  # still the third in local time
        *page("c", at(3), title, ["Platea", "60", "45", "x", "99", "1", "1", "1", "$1"]),
        *page("d", at(5), title, ["Platea", "0", "-", "x", "12", "1", "1", "1", "$200"]),
        *page("e", at(5), "BS2 - NADIE - GIRA - CLUB MAR", ["Platea", "60", "45", "x", "9", "1", "1", "1", "$1"]),
    ]
    base, root = write_tables(spark, tmp_path / "in", report_rows=rows, shows=SHOWS[1:], daily_sales=LEDGER), str(tmp_path / "store")
    found = jobs.settlement_ledger_job(spark, base, root).collect()
    assert sorted((*figures(row), row["capacity"], row["available"], row["occupancy_pct"]) for row in found) == [
        ("new", 2, 5, Decimal("150.00"), 10, Decimal("150.00"), 100, 88, Decimal("10.00")),
        ("new", 3, 10, Decimal("70.00"), 20, Decimal("220.00"), 60, 40, Decimal("33.33")),
        ("new", 5, 0, Decimal("0.00"), 12, Decimal("200.00"), 0, 0, Decimal("0.00")),
    ]
    assert [row["fields"] for row in VersionedTable(spark, f"{root}/unreadable_rows").read().collect()] == [["cum_sold"]]
    assert [row["capture_id"] for row in VersionedTable(spark, f"{root}/unmatched").read().collect()] == ["e"]
    check_ledger(spark, jobs.settlement_ledger_job, base, root, [("new", 2), ("new", 5)], found)


def test_today_and_total_are_kept_as_reported(spark, tmp_path):
    def row(capture, time, number, *cells):
        return {"capture_id": capture, "vendor": "boleteria_sur", "captured_at": time, "table_no": 0, "row_no": number, "section": "Hoy y total",
                "top_headers": [], "headers": [], "cells": list(cells)}

    title = "BS1 - LUNA ROJA - GIRA - TEATRO SOL"
    rows = [
        row("a", at(2), 0, title, "3", "1", "4", "$30", "90", "1", "95", "$900", "80", "$1"),
        row("b", at(2, 15), 1, title, "1", "1", "4", "$30", "1", "1", "95", "$900", "80"),
        row("b", at(2, 15), 0, title, "?", "1", "4", "$35,50", "96", "1", "95", "$905", "mal"),
        row("b", at(2, 15), 2, title, "9", "1", "4", "$30", "N/A", "1", "95", "$900", "80"),
        row("b", at(2, 15), 3, "BS2 - NADIE - GIRA - CLUB MAR", "9", "1", "4", "$30", "9", "1", "95", "$900", "80"),
        row("b", at(2, 15), 4, "corta", "9"),
    ]
    base, root = write_tables(spark, tmp_path / "in", wide_rows=rows, shows=SHOWS[1:], daily_sales=LEDGER), str(tmp_path / "store")
    found = jobs.today_total_ledger_job(spark, base, root).collect()
    assert [(*figures(row), row["capacity"], row["available"], row["occupancy_pct"]) for row in found] == [
        ("new", 2, None, Decimal("35.50"), 96, Decimal("905.00"), 95, 0, Decimal("101.05"))]
    assert [row["row_no"] for row in VersionedTable(spark, f"{root}/unreadable_rows").read().collect()] == [2]
    assert VersionedTable(spark, f"{root}/unmatched").read().count() == 1
    check_ledger(spark, jobs.today_total_ledger_job, base, root, [("new", 2)], found)


def test_a_load_rewrites_only_buckets_with_changes(spark, tmp_path):
    others = [stored(100 + k, f"show{k}", 1, 1, 1) for k in range(40)]
    rows = [{"capture_id": "a", "vendor": "boleteria_sur", "captured_at": at(2), "table_no": 0, "row_no": 0, "section": "Hoy y total", "top_headers": [],
             "headers": [], "cells": ["BS1 - LUNA ROJA - GIRA - TEATRO SOL", "3", "1", "4", "$30", "90", "1", "95", "$900", "80"]}]
    base, root = write_tables(spark, tmp_path / "in", wide_rows=rows, shows=SHOWS[1:], daily_sales=[*LEDGER, *others]), str(tmp_path / "store")
    jobs.today_total_ledger_job(spark, base, root)
    parts = ledger_of(spark, root).manifest()["parts"]
    assert len(parts) > 10 and sum(folders[0].startswith("v00000002") for folders in parts.values()) == 1


def test_json_history_writes_whole_ledger_rows(spark, tmp_path):
    """A made-up report of two days, one of them stored before."""
    event = {"event": {"id": "E1", "name": "x", "startDate": "2025-12-05T21:00:00", "venue": {"placeName": "Teatro Sol"}},
             "report": {"eventInfo": {"name": "Luna Roja"}, "eventSalesPerDay": [
                 {"date": "2025-11-01", "ticketsNumber": 6, "totalIncome": 60.5}, {"date": "2025-11-02", "ticketsNumber": 2}]}}
    capture = {"capture_id": "a", "vendor": "boleteria_sur", "kind": "json_report", "source_url": "u", "captured_at": at(3), "body": json.dumps(event)}
    base, root = write_tables(spark, tmp_path / "in", captures=[capture], shows=SHOWS[1:], daily_sales=LEDGER), str(tmp_path / "store")
    found = captures.history_ledger_job(spark, base, root).collect()
    assert sorted(figures(row) for row in found) == [("new", 1, 6, Decimal("60.50"), 6, Decimal("60.50")), ("new", 2, 2, Decimal("0.00"), 8, Decimal("60.50"))]
    check_ledger(spark, captures.history_ledger_job, base, root, [("new", 2)], found)


def test_whole_histories_correct_the_ledger(spark, tmp_path):
    """The latest report of a day wins, then its first table; rows without a section have a neighbour's."""
    def row(capture, day, table, number, section, *cells, title="BS1 - LUNA ROJA - GIRA - TEATRO SOL"):
        return {"capture_id": capture, "vendor": "boleteria_sur", "page_title": title, "captured_at": at(day), "table_no": table, "row_no": number,
                "section": section, "headers": [], "cells": list(cells)}

    rows = [
        row("a", 4, 0, 0, None, "01/11/2025", "50", "$1", "", ""), row("a", 4, 0, 1, "Daily Cum", "02/11/2025", "2", "$20,50", "", ""),
        row("a", 4, 0, 2, None, "TOTAL", "9", "$9", "", ""), row("a", 4, 0, 3, "Daily Cum", "02/11/2025", "?", "$9", "", ""), row("a", 4, 0, 4, "Daily Cum", "02/11/2025", "5"),
        row("b", 5, 2, 0, "History", "", "sáb, 1 nov 2025", "6", "$60", "1", "", "", "", ""), row("b", 5, 2, 1, "History", "", "2025-11-01", "1", "N/A", "1", "", "", "", ""),
        row("b", 5, 3, 0, "Daily Comps", "01/11/2025", "99", "7", "92", "$70"), row("b", 5, 3, 1, "Daily Comps", "04/11/2025", "99", "8", "91", "$80"),
        row("b", 5, 4, 0, "Zones", *["1"] * 10), row("c", 5, 0, 0, "Daily Comps", "01/11/2025", "9", "7", "2", "$70", title="BS2 - NADIE - GIRA - CLUB MAR"),
    ]
    base, root = write_tables(spark, tmp_path / "in", report_rows=rows, shows=SHOWS[1:], daily_sales=LEDGER), str(tmp_path / "store")
    found = jobs.reported_history_ledger_job(spark, base, root).collect()
    assert sorted((*figures(row), row["reported"]) for row in found) == [
        ("new", 1, 7, Decimal("60.00"), 7, Decimal("60.00"), True), ("new", 2, 2, Decimal("20.50"), 9, Decimal("80.50"), True),
        ("new", 3, 9, Decimal("0.00"), 18, Decimal("80.50"), False), ("new", 4, 8, Decimal("80.00"), 26, Decimal("160.50"), True)]
    assert VersionedTable(spark, f"{root}/unreadable_rows").read().count() == 1 and VersionedTable(spark, f"{root}/unmatched").read().count() == 1
    check_ledger(spark, jobs.reported_history_ledger_job, base, root, [("new", 2), ("new", 4)], found)


def test_day_columns_pair_tickets_and_amounts(spark, tmp_path):
    title = "BS1 - LUNA ROJA - GIRA - TEATRO SOL"

    def table(capture, day, number, section, headers, *rows):
        return [{"capture_id": capture, "vendor": "boleteria_sur", "captured_at": at(day), "table_no": number, "row_no": k, "section": section,
                 "top_headers": [], "headers": headers, "cells": list(cells)} for k, cells in enumerate(rows)]

    rows = [
        *table("a", 4, 0, "Cantidades", ["Evento", "2025-11-01", "02-11-2025", "2025-11-02", "Total"], ["", ""], ["Total", "9"], [title, "3", "4", "1", "8"], [title, "70", "70"]),
        *table("a", 4, 1, " MONTOS", ["Evento", "2025-11-01", "2025-11-04", "2025-11-05"], [title, "$30,50", "$10", "mal"]),
        *table("b", 5, 0, "Cantidades", ["Evento", "2025-11-01"], [title, "5"]), *table("b", 5, 1, "Cantidades", ["Evento", "2025-11-01"], ["BS2 - NADIE - GIRA - CLUB MAR", "5"]),
    ]
    base, root = write_tables(spark, tmp_path / "in", wide_rows=rows, shows=SHOWS[1:], daily_sales=LEDGER), str(tmp_path / "store")
    found = jobs.day_columns_ledger_job(spark, base, root).collect()
    assert sorted((*figures(row), row["available"], row["occupancy_pct"], row["reported"]) for row in found) == [
        ("new", 1, 5, Decimal("0.00"), 5, Decimal("0.00"), 95, Decimal("5.00"), True), ("new", 2, 5, Decimal("0.00"), 10, Decimal("0.00"), 90, Decimal("10.00"), True),
        ("new", 3, 9, Decimal("0.00"), 19, Decimal("0.00"), 81, Decimal("19.00"), False), ("new", 4, 0, Decimal("10.00"), 19, Decimal("10.00"), 81, Decimal("19.00"), True)]
    assert [row["text"] for row in VersionedTable(spark, f"{root}/unreadable_figures").read().collect()] == ["mal"]
    check_ledger(spark, jobs.day_columns_ledger_job, base, root, [("new", 2), ("new", 4)], found)
