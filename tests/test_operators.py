"""Table operators on small made-up tables: deltas, totals, merges, as-of lookups,
titles, header records, matching and HTML parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from boxoffice.operators import ledger as L
from boxoffice.operators import matching as M
from boxoffice.operators.reports import with_header_names, with_header_record
from boxoffice.operators.titles import split_titles
from boxoffice.sources.html import parse_page
from boxoffice.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def snap(spark, rows):
    full = []
    for r in rows:
        base = dict(capture_id=None, show_id="s1", vendor="v", title="t", captured_at=None, refresh_date=None,
                    cum_sold=None, cum_revenue=None, capacity=None, currency="UYU", ingested_at=None)
        base.update(r)
        if base["ingested_at"] is None:
            base["ingested_at"] = base["captured_at"]
        full.append(base)
    return spark.createDataFrame(full, SCHEMAS["snapshots"])


def ts(d, h=15):
    return dt.datetime(2025, 10, d, h, 0, tzinfo=UTC)


def test_daily_deltas_example_and_policies(spark):
    s = snap(spark, [
        dict(capture_id="a", captured_at=ts(1), cum_sold=4500, cum_revenue=Decimal("13200000")),
        dict(capture_id="b", captured_at=ts(2), cum_sold=4581, cum_revenue=Decimal("13515200")),
        dict(capture_id="b", captured_at=ts(2), cum_sold=4581, cum_revenue=Decimal("13515200")),
        dict(capture_id="c", captured_at=ts(3, 10), cum_sold=4570, cum_revenue=None),
        dict(capture_id="d", captured_at=ts(3, 12), cum_sold=4575, cum_revenue=Decimal("13500000")),
        dict(capture_id="e", show_id=None, captured_at=ts(3), cum_sold=1),
    ])
    rows = {r["sale_date"].day: r for r in L.daily_deltas(s).collect()}
    assert (rows[1]["sold"], rows[1]["first_observation"]) == (4500, True)
    assert (rows[2]["sold"], rows[2]["revenue"]) == (81, Decimal("315200.00"))
    assert (rows[3]["sold"], rows[3]["revenue"]) == (0, Decimal("0.00"))
    raw = {r["sale_date"].day: r for r in L.daily_deltas(s, clamp="none").collect()}
    assert raw[3]["sold"] == -6
    snapshot = {r["sale_date"].day: r for r in L.daily_deltas(s, baseline="prior_snapshot", clamp="none").collect()}
    assert snapshot[3]["sold"] == 5
    omitted = L.daily_deltas(s, first="omit").collect()
    assert sorted(r["sale_date"].day for r in omitted) == [2, 3]


def test_running_totals_undo_unclamped_deltas(spark):
    s = snap(spark, [dict(capture_id=str(i), captured_at=ts(i), cum_sold=v, cum_revenue=Decimal(v * 10))
                     for i, v in [(1, 5), (2, 9), (3, 7), (5, 20)]])
    days = L.daily_deltas(s, clamp="none").select("show_id", "sale_date", "sold", "revenue",
                                                  F.col("cum_sold").alias("orig"))
    back = L.with_running_totals(days.drop("cum_sold")).collect()
    assert all(r["cum_sold"] == r["orig"] for r in back)


LEDGER_ROW = ("show_id string, sale_date date, vendor string, captured_at timestamp, sold long, "
              "revenue decimal(18,2), cum_sold long, cum_revenue decimal(18,2), available long, "
              "occupancy_pct decimal(9,2), currency string")


def ledger_rows(spark, rows, stored=False):
    schema = LEDGER_ROW + (", row_id long, updated_at timestamp, created_at timestamp" if stored else "")
    full = []
    for r in rows:
        base = dict.fromkeys([c.split()[0] for c in schema.split(", ")])
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, schema)


def test_merge_keeps_ids_and_is_idempotent(spark):
    stored = ledger_rows(spark, [
        dict(row_id=1, show_id="s1", sale_date=dt.date(2025, 10, 1), updated_at=ts(1), sold=1),
        dict(row_id=2, show_id="s1", sale_date=dt.date(2025, 10, 1), updated_at=ts(2), sold=2),
        dict(row_id=3, show_id="s1", sale_date=dt.date(2025, 10, 4), updated_at=ts(2), sold=3),
    ], stored=True)
    computed = ledger_rows(spark, [dict(show_id="s1", sale_date=dt.date(2025, 10, 1), sold=7),
                                   dict(show_id="s1", sale_date=dt.date(2025, 10, 2), sold=8)])
    out = {r["sale_date"].day: r for r in L.merge_ledger(stored, computed).collect()}
    assert (out[1]["row_id"], out[1]["sold"]) == (2, 7)
    assert out[4]["sold"] == 3 and out[2]["row_id"] is not None
    again = {r["sale_date"].day: r["row_id"] for r in L.merge_ledger(stored, computed).collect()}
    assert again == {d: r["row_id"] for d, r in out.items()}


def test_previous_row_modes(spark):
    ledger = spark.createDataFrame([
        (1, "s1", dt.date(2025, 10, 1), 10, ts(1)), (2, "s1", dt.date(2025, 10, 3), 30, ts(1)),
        (3, "s1", dt.date(2025, 10, 3), 33, ts(2))],
        "row_id long, show_id string, sale_date date, cum_sold long, updated_at timestamp")
    ledger = ledger.withColumn("cum_revenue", F.lit(None).cast("decimal(18,2)"))
    keys = spark.createDataFrame([("s1", dt.date(2025, 10, 3)), ("s1", dt.date(2025, 10, 4)),
                                  ("s2", dt.date(2025, 10, 4))], "show_id string, day date")

    def get(mode):
        return {(r["show_id"], r["day"].day): r["prev_cum_sold"]
                for r in L.previous_stored_row(keys, ledger, mode).collect()}
    assert get("before") == {("s1", 3): 10, ("s1", 4): 33, ("s2", 4): None}
    assert get("latest") == {("s1", 3): 33, ("s1", 4): 33, ("s2", 4): None}
    assert get("yesterday") == {("s1", 3): None, ("s1", 4): 33, ("s2", 4): None}


def test_title_rules(spark):
    titles = spark.createDataFrame([
        ("boleteria_sur", "BS01 - LOS X - GIRA 2025 - CLUB Y | aviso largo"),
        ("pase_andino", "PA01 - CORSA - EN VIVO - ARENA Z - LIMA"),
        ("entradas_plata", "BALE - Club - Domo"),
        ("ticket_pampa", "DELMIQUI - Club Delta (17/7/2026, 21:00)"),
        ("taquilla_cumbre", "LA DELTA DE ZUDO EN CLUB TORMENTA 2026"),
        ("entradas_azteca", "GUADALAJARA: La Colibri (11-03-2026"),
        ("boleto_guarani", "/eventos/los-ceniza-2026"),
        ("boleteria_sur", "sin forma"),
    ], "vendor string, title string")
    got = {(r["vendor"], r["title"][:6]): (r["artist"], r["venue"], r["city"], r["show_date"])
           for r in split_titles(titles).collect()}
    assert got[("boleteria_sur", "BS01 -")] == ("LOS X", "CLUB Y", None, None)
    assert got[("pase_andino", "PA01 -")] == ("CORSA", "ARENA Z", "LIMA", None)
    assert got[("entradas_plata", "BALE -")] == ("BALE", "Club - Domo", None, None)
    assert got[("ticket_pampa", "DELMIQ")] == ("DELMIQUI", "Club Delta", None, dt.date(2026, 7, 17))
    assert got[("taquilla_cumbre", "LA DEL")] == ("LA DELTA DE ZUDO", "CLUB TORMENTA", None, None)
    assert got[("entradas_azteca", "GUADAL")] == ("La Colibri", None, "GUADALAJARA", dt.date(2026, 3, 11))
    assert got[("boleto_guarani", "/event")] == ("LOS", None, None, None)
    assert got[("boleteria_sur", "sin fo")] == (None, None, None, None)


def test_header_records_never_repeat_keys(spark):
    df = spark.createDataFrame([(["Código", "Código", "", "Año", "a", "a_1"], ["1", "2", "3"])],
                               "headers array<string>, cells array<string>")
    row = with_header_record(with_header_names(df, "headers", "n"), "headers", "cells", "r").first()
    assert row["n"][:4] == ["código", "código_1", "columna_3", "ano"]
    assert len(set(row["n"])) == len(row["n"])
    assert row["r"]["código_1"] == "2" and row["r"]["ano"] is None


def test_canonical_names_and_exclusions(spark):
    artists = spark.createDataFrame([(1, "GALJOPE"), (2, "LA MAREA"), (3, "LA MAREA Y SU ORQUESTA")],
                                    "position int, name string")
    names = spark.createDataFrame([(" galjope ",), ("marea",), ("La Marea y su Orquesta en vivo",),
                                   ("Otro",), ("",)], "artist string")
    got = {r["artist"]: (r["canonical"], r["matched"]) for r in M.canonicalize(names, artists).collect()}
    assert got[" galjope "] == ("GALJOPE", True)
    assert got["marea"] == ("LA MAREA", True)
    assert got["La Marea y su Orquesta en vivo"] == ("LA MAREA", True)
    assert got["Otro"] == ("Otro", False) and got[""] == ("", False)
    phrases = spark.createDataFrame([("en concierto",), ("50%_off",)], "phrase string")
    titles = spark.createDataFrame([("v", "Los Faro EN CONCIERTO"), ("v", "50 off"), ("v", "Banda")],
                                   "vendor string, title string")
    assert sorted(r["title"] for r in M.drop_listed(titles, phrases).collect()) == ["50 off", "Banda"]


def test_page_parser_shapes():
    # a made-up report page: no thead, an empty header, a short row and a cut-off table
    page = parse_page(
        '<h1 class="event-title"> Show  X </h1><span class="refresh">Última actualización: hoy</span>'
        '<h3>Daily Cum</h3><table><tr><td>Fecha</td><td></td></tr><tr><td>1</td></tr>'
        '<tr><td> 2 </td><td>b</td></tr></table>'
        '<h3>Zones</h3><table><thead><tr><th>Z</th></tr></thead><tr><td>a</td></tr><tr><td>cut')
    assert page["title"] == "Show X" and page["refresh_text"] == "hoy"
    first, second = page["tables"]
    assert first["headers"] == ["Fecha", "Columna_2"] and first["section"] == "Daily Cum"
    assert first["rows"] == [["1", ""], ["2", "b"]] and first["widths"] == [1, 2]
    assert second["rows"] == [["a"]] and not second["closed"]
    assert page["tag_counts"]["table"] == 2 and page["closing_tables"] == 1
