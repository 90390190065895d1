"""Dashboard figures outside tables: label/value widgets and monitoring panels.

Input is the per-page arrays of :func:`boxoffice.sources.widgets.widget_pages`. Each
page stays one row until the end; widget values are parsed inside array transforms
(once per widget), so a page's figures never need a shuffle to be brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_key, strip_ws
from .reports import parse_by_vendor

# Widget label fragments (lower case, accents removed) and the figure they name,
# tested in this order; the first fragment inside a widget's label wins.
LABEL_KPIS = [
    ("promedio tickets por op", "avg_tickets_per_operation"),
    ("entradas con descuento", "discount_tickets"),
    ("sin descuento", "full_price_tickets"),
    ("precio cero", "free_tickets"),
    ("precio full promedio", "avg_full_price"),
    ("precio minimo", "min_price"),
    ("precio maximo", "max_price"),
    ("butacas ocupadas", "occupied_seats"),
    ("butacas reservadas", "reserved_seats"),
    ("butacas libres", "free_seats"),
    ("ventas diarias", "today_sold"),
    ("total ventas", "today_revenue"),
]

# Element ids that name a figure by themselves, and the figure.
ID_KPIS = {
    "vendidas": "sold", "disponibles": "available", "invitaciones": "comps",
    "capacidad": "capacity", "bloqueadas": "held", "kills": "kills", "devoluciones": "refunded",
    "montototal": "gross_revenue", "totaldevoluciones": "refunded_revenue",
    "totalventas": "net_revenue",
}

MONEY_KPIS = {"avg_full_price", "min_price", "max_price", "today_revenue", "gross_revenue",
              "refunded_revenue", "net_revenue"}
RATIO_KPIS = {"avg_tickets_per_operation"}

# "N de M": tickets sold out of capacity in one widget.
SOLD_OF = r"^\s*(\d[\d.,]*)\s+de\s+(\d[\d.,]*)\s*$"

# What a figure measures, by the sign or unit that stands beside its number.
UNIT_KINDS = {
    "percentage": "%",
    "currency": "[$€£]",
    "size": "[KMGT]?B",
    "time": "ms|s|min|h",
    "frequency": "[kMG]?Hz",
}
# Panel texts (lower case) meaning the panel shows no data.
NO_DATA_TEXTS = ["no data", "sin datos", "loading...", "cargando..."]

KPI_COLUMNS = (["sold", "capacity", "percent_sold"]
               + [name for _, name in LABEL_KPIS] + list(dict.fromkeys(ID_KPIS.values())))


def _kpi_name(label: Column, source: Column) -> Column:
    ids = F.create_map(*[x for k, v in ID_KPIS.items() for x in (F.lit(k), F.lit(v))])
    folded = fold_key(label)
    by_label = F.lit(None).cast("string")
    for fragment, name in reversed(LABEL_KPIS):
        by_label = F.when(F.instr(folded, fragment) > 0, F.lit(name)).otherwise(by_label)
    return F.when(source == "id", F.try_element_at(ids, F.lower(label))).otherwise(by_label)


def _typed_widgets(widgets: Column, vendor: Column) -> Column:
    """Each widget with its figure name, its value as a number and, for an "N de M"
    value, both numbers."""
    def one(w):
        value = strip_ws(w["value"])
        number, _ = parse_by_vendor(F.regexp_replace(value, r"(?i)ARS|%", ""), vendor, "money")
        of_sold, _ = parse_by_vendor(F.regexp_extract(value, SOLD_OF, 1), vendor, "count")
        of_cap, _ = parse_by_vendor(F.regexp_extract(value, SOLD_OF, 2), vendor, "count")
        pct = F.regexp_extract(value, r"(\d+(?:[.,]\d+)?)\s*%", 1)
        return F.struct(
            w["pos"].alias("pos"), _kpi_name(w["label"], w["source"]).alias("kpi"), value.alias("value"),
            number.cast("decimal(18,2)").alias("number"),
            of_sold.cast("bigint").alias("of_sold"), of_cap.cast("bigint").alias("of_capacity"),
            F.when(pct != "", F.regexp_replace(pct, ",", ".").try_cast("decimal(9,2)")).alias("pct"))
    return F.transform(widgets, one)


def _first(typed: Column, test, field: str) -> Column:
    return F.get(F.filter(typed, test), 0)[field]


def _named(name: str):
    return lambda t: t["kpi"] == name


def kpi_rows(pages: DataFrame) -> DataFrame:
    """One wide row per page that has at least one widget: sold out of capacity, the
    sold percentage, discount mix, prices, seat states, today's sales and the
    totals the page names by id. The first widget naming a figure wins."""
    typed = pages.where(F.size("widgets") > 0).select(
        "capture_id", "vendor", "captured_at",
        _typed_widgets(F.col("widgets"), F.col("vendor")).alias("w"))
    cols = {}
    cols["sold"] = F.coalesce(_first(F.col("w"), lambda t: t["of_sold"].isNotNull(), "of_sold"),
                              _first(F.col("w"), lambda t: t["kpi"] == "sold", "number").cast("bigint"))
    cols["capacity"] = F.coalesce(
        _first(F.col("w"), lambda t: t["of_sold"].isNotNull(), "of_capacity"),
        _first(F.col("w"), lambda t: t["kpi"] == "capacity", "number").cast("bigint"))
    cols["percent_sold"] = _first(F.col("w"), lambda t: t["kpi"].isNull() & t["pct"].isNotNull(), "pct")
    for name in KPI_COLUMNS:
        if name in cols:
            continue
        value = _first(F.col("w"), _named(name), "number")
        if name == "today_sold":
            # A daily figure written as money is not a ticket count.
            money = _first(F.col("w"), lambda t: t["kpi"] == "today_sold", "value")
            value = F.when(~(F.instr(money, "$") > 0) & ~F.upper(money).contains("ARS"), value)
        if name in MONEY_KPIS:
            cols[name] = value.cast("decimal(18,2)")
        elif name in RATIO_KPIS:
            cols[name] = value.cast("decimal(18,2)")
        else:
            cols[name] = value.cast("bigint")
    unnamed = F.transform(F.filter("w", lambda t: t["kpi"].isNull() & t["of_sold"].isNull()
                                   & t["pct"].isNull()), lambda t: t["value"])
    return typed.select("capture_id", "vendor", "captured_at", F.size("w").alias("widgets"),
                        *[c.alias(n) for n, c in cols.items()], unnamed.alias("unnamed_values"))


def _unit(value: Column) -> Column:
    """The unit behind a figure's number, else the currency sign before it, else null."""
    behind = F.regexp_extract(value, r"[0-9]\s*(%|\p{L}+)\s*$", 1)
    before = F.regexp_extract(value, r"^[-+\s]*([$€£])", 1)
    return F.coalesce(F.nullif(behind, F.lit("")), F.nullif(before, F.lit("")))


def _figure_kind(value: Column) -> Column:
    """What a figure measures; without a known unit, a whole number is a count."""
    kind = F.when(value.rlike(r"^[-+]?[0-9]+$"), "count").otherwise("metric")
    for name, pattern in UNIT_KINDS.items():
        kind = F.when(F.coalesce(_unit(value).rlike(f"^({pattern})$"), F.lit(False)), name).otherwise(kind)
    return kind


def panel_rows(pages: DataFrame) -> DataFrame:
    """One row per dashboard panel: its type (table over chart over stat), title, distinct
    figures and their units, legends, headers and row count, what its first figure measures,
    and whether it says that it has no data. A chart's figures are its data points. Panels
    without any figure are kept and flagged."""
    p = pages.select("capture_id", "vendor", "captured_at", F.explode("panels").alias("p")).select(
        "capture_id", "vendor", "captured_at", "p.*").withColumn("figures", F.array_distinct("figures"))
    none = F.array().cast("array<string>")
    kind = (F.when(F.col("has_table"), "table").when(F.col("has_chart"), "chart")
            .when(F.size("figures") > 0, "stat").otherwise("unknown"))
    is_chart = F.col("panel_type") == "chart"
    text = F.lower(F.coalesce("text", F.lit("")))
    no_data = F.exists(F.array(*[F.lit(t) for t in NO_DATA_TEXTS]), lambda t: F.contains(text, t))
    units = F.array_distinct(F.filter(F.transform("figures", _unit), lambda u: u.isNotNull()))
    return p.withColumn("panel_type", kind).select(
        "capture_id", "vendor", "captured_at", "panel_no", "panel_type", "title",
        F.when(is_chart, none).otherwise(F.col("figures")).alias("values"), F.array_distinct("legends").alias("legends"),
        F.when(is_chart, F.col("figures")).otherwise(none).alias("data_points"), F.array_distinct("headers").alias("headers"),
        F.size("rows").alias("table_rows"), units.alias("units"),
        F.when(F.col("panel_type") == "stat", _figure_kind(F.get("figures", F.lit(0)))).alias("stat_kind"),
        F.when(no_data, "no_data").otherwise("has_data").alias("status"),
        ((F.size("figures") > 0) | (F.size("legends") > 0) | (F.size("rows") > 0)).alias("has_data"))


def panel_metric_rows(pages: DataFrame) -> DataFrame:
    """Per page and panel title, the distinct numeric texts in first-seen order.
    Figures inside an untitled panel go to 'unknown', figures outside any panel to
    'general'."""
    m = F.col("metrics")
    contexts = F.array_distinct(F.transform(m, lambda x: x["context"]))
    grouped = F.transform(contexts, lambda c, i: F.struct(
        (i + 1).alias("context_no"), c.alias("context"),
        F.array_distinct(F.transform(F.filter(m, lambda x: x["context"] == c), lambda x: x["text"]))
        .alias("values")))
    return (pages.where(F.size("metrics") > 0)
            .select("capture_id", "vendor", "captured_at", F.inline(grouped))
            .withColumn("value_count", F.size("values")))
