"""Event titles in each vendor's own shape, split into artist, venue, city and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import make_date
from ..functions.text import strip_ws

# Title shape per vendor (see split_title):
#   boleteria_sur    CODE - ARTIST - TOUR - VENUE
#   pase_andino      CODE - ARTIST - TOUR - VENUE - CITY
#   entradas_plata   ARTIST - VENUE                      (split at the first ' - ')
#   ticket_pampa     ARTIST - VENUE (d/M/yyyy, H:mm)
#   taquilla_cumbre  ARTIST EN VENUE yyyy                (year dropped)
#   entradas_azteca  CITY: ARTIST (dd-MM-yyyy
#   boleto_guarani   /eventos/slug                       (first slug word, upper-cased)
TITLE_RULES = {
    "boleteria_sur": "code_artist_tour_venue",
    "pase_andino": "code_artist_tour_venue_city",
    "entradas_plata": "artist_venue",
    "ticket_pampa": "artist_venue_datetime",
    "taquilla_cumbre": "artist_en_venue_year",
    "entradas_azteca": "city_artist_date",
    "boleto_guarani": "slug",
}

PAMPA = r"^(.+?) - (.+) \((\d{1,2})/(\d{1,2})/(\d{4}), (\d{1,2}):(\d{2})\)$"
CUMBRE = r"^(.+?) EN (.+?)(?: (\d{4}))?$"
AZTECA = r"^(.+?): (.+?) \((\d{2})-(\d{2})-(\d{4})\)?$"
SLUG = r"^/eventos/([^-/\s]+)"


def _blank_null(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s != "", s)


def _rule_fields(rule: str, t: Column) -> tuple[Column, Column, Column, Column]:
    """(artist, venue, city, show_date) of ``t`` under ``rule``; all null when the
    title is not in the rule's shape."""
    none = F.lit(None).cast("string")
    no_date = F.lit(None).cast("date")
    if rule in ("code_artist_tour_venue", "code_artist_tour_venue_city"):
        parts = F.split(t, " - ")
        n = 4 if rule == "code_artist_tour_venue" else 5
        ok = F.size(parts) == n
        city = _blank_null(parts[4]) if n == 5 else none
        return (F.when(ok, _blank_null(parts[1])), F.when(ok, _blank_null(parts[3])),
                F.when(ok, city), no_date)
    if rule == "artist_venue":
        pos = F.instr(t, " - ")
        ok = pos > 0
        artist = _blank_null(F.substring_index(t, " - ", 1))
        venue = _blank_null(F.expr("substring(_t, instr(_t, ' - ') + 3)"))
        return F.when(ok, artist), F.when(ok, venue), none, no_date
    if rule == "artist_venue_datetime":
        ok = t.rlike(PAMPA)
        g = [F.regexp_extract(t, PAMPA, i) for i in range(8)]
        return (F.when(ok, _blank_null(g[1])), F.when(ok, _blank_null(g[2])), none,
                F.when(ok, make_date(g[5], g[4], g[3])))
    if rule == "artist_en_venue_year":
        ok = t.rlike(CUMBRE)
        return (F.when(ok, _blank_null(F.regexp_extract(t, CUMBRE, 1))),
                F.when(ok, _blank_null(F.regexp_extract(t, CUMBRE, 2))), none, no_date)
    if rule == "city_artist_date":
        ok = t.rlike(AZTECA)
        g = [F.regexp_extract(t, AZTECA, i) for i in range(6)]
        return (F.when(ok, _blank_null(g[2])), none, F.when(ok, _blank_null(g[1])),
                F.when(ok, make_date(g[5], g[4], g[3])))
    if rule == "slug":
        ok = t.rlike(SLUG)
        return (F.when(ok, F.upper(F.regexp_extract(t, SLUG, 1))), none, none, no_date)
    raise ValueError(f"unknown title rule: {rule}")


def split_titles(titles: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Add artist, venue, city and show_date to rows with ``vendor`` and ``title``.

    Text after ' | ' (a trailing notice) is ignored. Vendors without a rule get nulls.
    """
    rules = rules or TITLE_RULES
    df = titles.withColumn("_t", strip_ws(F.substring_index(F.col("title"), " | ", 1)))
    t = F.col("_t")
    fields = {"artist": F.lit(None).cast("string"), "venue": F.lit(None).cast("string"),
              "city": F.lit(None).cast("string"), "show_date": F.lit(None).cast("date")}
    for vendor, rule in sorted(rules.items()):
        values = _rule_fields(rule, t)
        for name, value in zip(("artist", "venue", "city", "show_date"), values):
            fields[name] = F.when(F.col("vendor") == vendor, value).otherwise(fields[name])
    for name, value in fields.items():
        df = df.withColumn(name, value)
    return df.drop("_t")


def distinct_titles(snapshots: DataFrame) -> DataFrame:
    """Distinct (vendor, title) pairs of the snapshots, split by the vendor's rule."""
    return split_titles(snapshots.select("vendor", "title").distinct())
