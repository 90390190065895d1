"""Dates and business days.

Vendors keep their books in local time, three hours behind UTC. Business days are
computed from the absolute instant (seconds since the epoch), so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, fold_key, strip_ws

VENDOR_UTC_OFFSET_HOURS = -3

# Spanish month names and abbreviations (both spellings of September) to month numbers.
SPANISH_MONTHS = {
    "enero": 1, "febrero": 2, "marzo": 3, "abril": 4, "mayo": 5, "junio": 6, "julio": 7,
    "agosto": 8, "septiembre": 9, "setiembre": 9, "octubre": 10, "noviembre": 11,
    "diciembre": 12,
    "ene": 1, "feb": 2, "mar": 3, "abr": 4, "may": 5, "jun": 6, "jul": 7, "ago": 8,
    "sep": 9, "sept": 9, "set": 9, "oct": 10, "nov": 11, "dic": 12,
}

# d/M/yyyy (or M/d/yyyy), yyyy-MM-dd and d-M-yyyy; two-digit years allowed where a day
# comes first. Digits may not continue on either side of a match.
NUMERIC_DATE = (
    r"(?<!\d)(?:(\d{4})-(\d{1,2})-(\d{1,2})"
    r"|(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})"
    r"|(\d{1,2})-(\d{1,2})-(\d{4}|\d{2}))(?!\d)"
)

WRITTEN_DATE = (
    r"(\d{1,2})\s+(?:de\s+)?([a-z]{3,})\.?(?:,?\s+(?:de\s+)?(\d{4}))?"
    r"(?:,?\s+(?:a\s+las\s+)?(\d{1,2}):(\d{2}))?"
)


def local_date(ts, offset_hours: int = VENDOR_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    secs = F.unix_seconds(col_(ts)) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(secs / 86400).try_cast("int"))


def local_hour(ts, offset_hours: int = VENDOR_UTC_OFFSET_HOURS) -> Column:
    secs = F.unix_seconds(col_(ts)) + F.lit(offset_hours * 3600)
    return F.floor(F.pmod(secs, F.lit(86400)) / 3600).try_cast("int")


def business_day(refresh_date, captured_at) -> Column:
    """The dashboard's own day when it reports one, else the capture's local date."""
    return F.coalesce(col_(refresh_date), local_date(captured_at))


def _year4(y: Column) -> Column:
    return F.when(F.length(y) == 2, F.lit(2000) + y.try_cast("int")).otherwise(y.try_cast("int"))


def make_date(y: Column, m: Column, d: Column) -> Column:
    """Date from parts; impossible dates give null instead of an error."""
    return F.try_make_timestamp_ntz(y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")


def numeric_date(text, month_first) -> tuple[Column, Column]:
    """First numeric date inside ``text``.

    Slashed dates are month-first where ``month_first`` is true (a Column or bool),
    day-first otherwise. Returns (date, reject_reason); text without a date gives
    (null, null) and an impossible date (null, 'bad_date').
    """
    t = col_(text)
    mf = month_first if isinstance(month_first, Column) else F.lit(bool(month_first))
    g = [F.regexp_extract(t, NUMERIC_DATE, i) for i in range(10)]
    iso, slash, dash = g[1] != "", g[4] != "", g[7] != ""
    year = F.when(iso, g[1]).when(slash, _year4(g[6])).when(dash, _year4(g[9]))
    month = F.when(iso, g[2]).when(slash, F.when(mf, g[4]).otherwise(g[5])).when(dash, g[8])
    day = F.when(iso, g[3]).when(slash, F.when(mf, g[5]).otherwise(g[4])).when(dash, g[7])
    found = F.coalesce(t.rlike(NUMERIC_DATE), F.lit(False))
    value = F.when(found, make_date(year, month, day))
    reject = F.when(found & value.isNull(), F.lit("bad_date"))
    return value, reject


def _month_map() -> Column:
    pairs = []
    for name, number in SPANISH_MONTHS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def written_date_shape(text) -> Column:
    """True when the text holds a day followed by a month word."""
    return F.coalesce(fold_key(text).rlike(WRITTEN_DATE), F.lit(False))


def spanish_datetime(text, default_year: Column, default_time: str = "21:00",
                     folded: bool = False) -> tuple[Column, Column]:
    """Spanish written date (optional weekday, names or abbreviations, ranges).

    In 'desde ... hasta el ...' the end is taken. A missing year comes from
    ``default_year``, a missing time from ``default_time``. Returns
    (timestamp_ntz, reject_reason) with 'bad_month' for an unknown month word.
    Pass ``folded=True`` when ``text`` is already a column of :func:`fold_key`
    output, so the folding is not repeated inside every extraction.
    """
    s = col_(text) if folded else fold_key(text)
    s = F.when(F.instr(s, "hasta") > 0, F.substring_index(s, "hasta", -1)).otherwise(s)
    day = F.regexp_extract(s, WRITTEN_DATE, 1)
    word = F.regexp_extract(s, WRITTEN_DATE, 2)
    year = F.regexp_extract(s, WRITTEN_DATE, 3)
    hour = F.regexp_extract(s, WRITTEN_DATE, 4)
    minute = F.regexp_extract(s, WRITTEN_DATE, 5)
    dh, dm = (int(x) for x in default_time.split(":"))
    month = F.try_element_at(_month_map(), word)
    y = F.when(year != "", year.try_cast("int")).otherwise(default_year)
    h = F.when(hour != "", hour.try_cast("int")).otherwise(F.lit(dh))
    mi = F.when(hour != "", minute.try_cast("int")).otherwise(F.lit(dm))
    ts = F.try_make_timestamp_ntz(y, month, day.try_cast("int"), h, mi, F.lit(0))
    reject = (F.when(day == "", F.lit("no_date"))
              .when(month.isNull(), F.lit("bad_month"))
              .when(ts.isNull(), F.lit("bad_date")))
    return F.when(reject.isNull(), ts), reject


REFRESH_US = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"
REFRESH_ES = r"^(\d{1,2}) de ([a-z]+) de (\d{4}), (\d{1,2}):(\d{2})$"


def refresh_timestamp(text) -> tuple[Column, Column]:
    """Dashboard refresh line: 'MM/dd/yyyy hh:mm:ss AM' or 'd de MONTH de yyyy, HH:mm'.

    Returns (timestamp_ntz, reject_reason) with 'bad_refresh' for anything else.
    """
    raw = strip_ws(text)
    us = [F.regexp_extract(raw, REFRESH_US, i) for i in range(8)]
    h12 = us[4].try_cast("int")
    pm = F.upper(us[7]) == "PM"
    us_ok = raw.rlike(REFRESH_US) & (h12 >= 1) & (h12 <= 12)
    us_ts = F.try_make_timestamp_ntz(us[3].try_cast("int"), us[1].try_cast("int"), us[2].try_cast("int"),
                                     F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0),
                                     us[5].try_cast("int"), us[6].try_cast("int"))
    folded = fold_key(raw)
    es = [F.regexp_extract(folded, REFRESH_ES, i) for i in range(6)]
    es_ts = F.try_make_timestamp_ntz(es[3].try_cast("int"), F.try_element_at(_month_map(), es[2]),
                                     es[1].try_cast("int"), es[4].try_cast("int"), es[5].try_cast("int"),
                                     F.lit(0))
    ts = F.when(us_ok, us_ts).when(folded.rlike(REFRESH_ES), es_ts)
    return ts, F.when(ts.isNull(), F.lit("bad_refresh"))
