"""Performance codes, performance header rows, per-day columns and dashboard widgets
and panels, on small made-up tables and pages. The page bodies below are invented
for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import dashboards as D
from boxoffice.operators import performances as PF
from boxoffice.plans import captures, reports
from boxoffice.sources.tables import SCHEMAS, Tables
from boxoffice.sources.widgets import MAY_HOLD_PANELS, MAY_HOLD_WIDGETS, parse_widgets, widget_pages

CAPTURED = dt.datetime(2025, 12, 1, 15, 0, tzinfo=dt.timezone.utc)


def report_rows(spark, rows):
    full = [dict(capture_id=c, vendor=v, page_title="t", captured_at=CAPTURED, table_no=t, row_no=r,
                 section=s, headers=h, cells=cells) for c, v, t, r, s, h, cells in rows]
    return spark.createDataFrame(full, SCHEMAS["report_rows"])


def test_decode_function_codes(spark):
    artists = spark.createDataFrame([(1, "Alejandro Sanz"), (2, "COLDWAR"), (3, "COLDPLAY"), (4, "Ñandú"),
                                     (5, "ALSARIO")], SCHEMAS["artists"])
    codes = spark.createDataFrame([("ALSA202511282130",), ("ALEJANDROSANZ202511290000",), ("COLD202601301200",),
                                   ("COLD202602301200",), ("XYZ202601011000",), ("PA0000053",),
                                   (" NAND202512312359 ",)], "code string")
    got = {r["code"]: r for r in PF.decode_function_codes(codes, artists).collect()}
    # A prefix beats the first letters of the words.
    assert got["ALSA202511282130"]["artist"] == "ALSARIO"
    assert got["ALSA202511282130"]["show_ts"] == dt.datetime(2025, 11, 28, 21, 30)
    assert got["ALSA202511282130"]["show_time"] == "21:30"
    assert got["ALEJANDROSANZ202511290000"]["artist_source"] == "dictionary"
    # A prefix shared by two artists goes to the earlier one in the dictionary.
    assert got["COLD202601301200"]["artist"] == "COLDWAR"
    only_words = PF.decode_function_codes(codes.limit(1), artists.where("position = 1")).collect()
    assert only_words[0]["artist"] == "Alejandro Sanz"
    # 30 February is no date: the code is not decoded and stands for itself.
    assert (got["COLD202602301200"]["decoded"], got["COLD202602301200"]["artist"]) == (False, "COLD202602301200")
    assert (got["XYZ202601011000"]["artist"], got["XYZ202601011000"]["artist_source"]) == ("XYZ", "letters")
    assert got["PA0000053"]["artist"] == "PA0000053" and got["PA0000053"]["show_date"] is None
    assert got[" NAND202512312359 "]["artist"] == "Ñandú"


def test_performance_codes_counts_pages_once(spark):
    rows = report_rows(spark, [
        ("c1", "v", 0, 0, "Summary", ["Código"], ["ALSA202511282130", "x"]),
        ("c1", "v", 1, 0, "Daily", [], ["ALSA202511282130", ""]),
        ("c2", "v", 0, 0, "Summary", ["Código"], ["ALSA202511282130", "x"]),
        ("c2", "v", 0, 1, "Summary", ["Código"], ["TOTAL", "x"]),
        ("c2", "v", 0, 2, "Summary", ["Código"], ["", "x"]),
    ])
    got = PF.performance_codes(rows).collect()
    assert [(r["code"], r["pages"]) for r in got] == [("ALSA202511282130", 2)]


def test_attach_parent_nearest_header_above(spark):
    rows = report_rows(spark, [
        ("c1", "v", 0, 0, "S", [], ["01/11/2025", "3", "$30"]),
        ("c1", "v", 0, 1, "S", [], ["ALSA202511282130", "", ""]),
        ("c1", "v", 0, 2, "S", [], ["28/11/2025", "10", "$100"]),
        ("c1", "v", 0, 3, "S", [], ["", "", ""]),
        ("c1", "v", 0, 4, "S", [], ["", "Función sáb, 29 nov 2025 21:00", ""]),
        ("c1", "v", 0, 5, "S", [], ["29/11/2025", "7", "$70"]),
        ("c1", "v", 1, 0, "S", [], ["30/11/2025", "1", "$1"]),
    ])
    got = {(r["table_no"], r["row_no"]): r for r in PF.attach_parent(rows).collect()}
    assert sorted(got) == [(0, 0), (0, 2), (0, 3), (0, 5), (1, 0)]
    assert got[(0, 0)]["parent_text"] is None
    assert (got[(0, 2)]["parent_kind"], got[(0, 2)]["parent_code"]) == ("code", "ALSA202511282130")
    assert got[(0, 2)]["parent_date"] == dt.date(2025, 11, 28)
    assert got[(0, 5)]["parent_kind"] == "date" and got[(0, 5)]["parent_date"] == dt.date(2025, 11, 29)
    # Headers never cross into another table.
    assert got[(1, 0)]["parent_text"] is None


def test_unpivot_day_columns(spark):
    rows = report_rows(spark, [
        ("c1", "ticket_pampa", 0, 0, "D", ["Concepto", "30/11", "01/12", "Total"], ["", "", "", ""]),
        ("c1", "ticket_pampa", 0, 1, "D", ["Concepto", "30/11", "01/12", "Total"], ["Vendidas", "1.200", "x", "5"]),
        ("c1", "ticket_pampa", 0, 2, "D", ["Concepto", "30/11", "01/12", "Total"], ["Monto", "9", "9", "9"]),
        ("c1", "ticket_pampa", 1, 0, "D", [], ["", "15/12", "2025-12-16"]),
        ("c1", "ticket_pampa", 1, 1, "D", [], ["Vendidas", "4", "-"]),
        ("c1", "ticket_pampa", 2, 0, "D", ["Fecha", "Vendidas"], ["01/12/2025", "4"]),
        ("c2", "entradas_azteca", 0, 0, "D", ["", "12/01/2025", "12/02/2025"], ["Sold", "1500", "2"]),
    ])
    got = sorted((r["capture_id"], r["table_no"], r["sale_date"], r["label"], r["value"], r["reject_reason"])
                 for r in PF.unpivot_day_columns(rows).collect())
    assert got == [
        ("c1", 0, dt.date(2025, 11, 30), "Vendidas", 1200, None),
        ("c1", 0, dt.date(2025, 12, 1), "Vendidas", None, "bad_number"),
        # A d/M label after the capture day belongs to the year before.
        ("c1", 1, dt.date(2024, 12, 15), "Vendidas", 4, None),
        ("c1", 1, dt.date(2025, 12, 16), "Vendidas", None, None),
        # Month-first vendor.
        ("c2", 0, dt.date(2025, 12, 1), "Sold", 1500, None),
        ("c2", 0, dt.date(2025, 12, 2), "Sold", 2, None),
    ]


def test_unpivot_single_day_column(spark):
    rows = report_rows(spark, [
        ("c1", "ticket_pampa", 0, 0, "Cantidades", ["Evento", "2025-11-30"], ["Gira", "220"]),
        ("c1", "ticket_pampa", 0, 1, "Cantidades", ["Evento", "2025-11-30"], ["Total", "220"]),
        # Without headers, one date is the start of a daily row and no column label.
        ("c1", "ticket_pampa", 1, 0, "Daily", [], ["29/11/2025", "4"]),
        ("c1", "ticket_pampa", 1, 1, "Daily", [], ["30/11/2025", "5"]),
    ])
    got = [(r["table_no"], r["label"], r["sale_date"], r["value"]) for r in PF.unpivot_day_columns(rows).collect()]
    assert got == [(0, "Gira", dt.date(2025, 11, 30), 220)]


KPI_PAGE = """<div><div>Entradas vendidas</div><div class="widget-numbers">1.234 de 5.000</div>
<div class="widget-numbers"><span>25%</span></div></div>
<div><div>Entradas con descuento</div><div class="widget-numbers">120</div></div>
<div><div>Entradas sin descuento</div><div class="widget-numbers">1.100</div></div>
<div><div>Precio mínimo</div><div class="widget-numbers">$ 12.500</div></div>
<div><div>Precio mínimo</div><div class="widget-numbers">$ 99</div></div>
<div class="card"><div class="card-header">Ventas Diarias</div><div class="card-title">$ 40.000</div></div>
<span id="Vendidas">1.234</span><span id="montototal">$ 9.999.999,50</span>
<dl><dt>Butacas libres</dt><dd>3.766</dd><dt>Otro</dt><dd>abc</dd></dl>
<div><div>Sin valor</div><div class="widget-numbers"></div></div>"""

PANEL_PAGE = """<div class="react-grid-item"><h6>Ventas hoy</h6><span style="font-size: 48px">1234</span></div>
<div class="react-grid-item"><h6 title="Por canal"></h6><canvas></canvas>
<div class="legend-item">Online</div><div class="legend-item">Online</div><div>12%</div></div>
<div class="panel"><div class="panel-title">Zonas</div><table><tr class="header"><th>Zona</th><th>Vendidas</th></tr>
<tr><td>Campo</td><td>10</td></tr><tr><td></td><td></td></tr></table></div>
<div class="panel"><div class="panel-title">Vacío</div><div>Sin datos</div></div>
<div class="panel"><span class="single-stat-value" style="font-size: 32px">77 MB</span><span class="single-stat-value" style="font-size: 32px">77 MB</span><span class="single-stat-value">5 GB</span></div>
<div class="metric-box">999</div><div class="metric-box">999</div>"""


def pages_df(spark, bodies):
    rows = [(f"p{i}", "ticket_pampa", "html_report", "u", CAPTURED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["captures"])


def test_parse_widgets_survives_cut_off_page():
    got = parse_widgets('<div class="panel"><div class="panel-title">A</div><span class="stat-x">12')
    assert got["panels"][0]["title"] == "A"
    assert got["metrics"] == [{"pos": 0, "context": "A", "text": "12"}]
    assert parse_widgets(None) == {"widgets": [], "panels": [], "metrics": []}


def test_kpi_rows(spark):
    row = D.kpi_rows(widget_pages(pages_df(spark, [KPI_PAGE, "<p>nothing</p>"]))).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["sold"], r["capacity"], r["percent_sold"]) == (1234, 5000, Decimal("25.00"))
    assert (r["discount_tickets"], r["full_price_tickets"], r["free_seats"]) == (120, 1100, 3766)
    # The first widget naming a figure wins; money written as a daily count is no count.
    assert r["min_price"] == Decimal("12500.00") and r["today_sold"] is None
    assert r["gross_revenue"] == Decimal("9999999.50")
    assert r["unnamed_values"] == ["abc"]


def test_panel_rows_and_metrics(spark):
    pages = widget_pages(pages_df(spark, [PANEL_PAGE]))
    got = {r["panel_no"]: r for r in D.panel_rows(pages).collect()}
    assert [got[i]["panel_type"] for i in range(5)] == ["stat", "chart", "table", "unknown", "stat"]
    assert got[0]["stat_kind"] == "count" and got[0]["values"] == ["1234"]
    assert got[1]["title"] == "Por canal" and got[1]["legends"] == ["Online"]
    assert (got[2]["headers"], got[2]["table_rows"]) == (["Zona", "Vendidas"], 1)
    assert (got[3]["status"], got[3]["has_data"]) == ("no_data", False)
    assert got[4]["values"] == ["77 MB", "5 GB"] and got[4]["units"] == ["MB", "GB"] and got[4]["stat_kind"] == "size"
    metrics = {r["context"]: r["values"] for r in D.panel_metric_rows(pages).collect()}
    assert metrics == {"Ventas hoy": ["1234"], "Por canal": ["12%"], "unknown": ["77 MB", "5 GB"], "general": ["999"]}


def test_prefilters_keep_pages_the_parser_reads(spark):
    bodies = spark.createDataFrame([(KPI_PAGE,), (PANEL_PAGE,), ("<table></table>",)], "body string")
    widgets = [r[0] for r in bodies.where(F.col("body").rlike(MAY_HOLD_WIDGETS)).collect()]
    panels = [r[0] for r in bodies.where(F.col("body").rlike(MAY_HOLD_PANELS)).collect()]
    assert widgets == [KPI_PAGE] and panels == [PANEL_PAGE]


@pytest.mark.parametrize("job", [reports.function_code_decoding, reports.performance_parent_rows,
                                 reports.day_columns_unpivot, captures.kpi_widgets,
                                 captures.dashboard_panels, captures.panel_metrics])
def test_jobs_run_on_sample(spark, sf0001, job):
    df = job(spark, sf0001)
    assert df.count() >= 0


def test_parent_rows_keep_every_non_header_row(spark, sf001):
    rows = Tables(spark, sf001).performance_rows
    kept = reports.performance_parent_rows(spark, sf001).count()
    headers = rows.where(PF.named_performance(F.col("cells")).isNotNull()).count()
    assert headers > 0 and kept + headers == rows.count()
