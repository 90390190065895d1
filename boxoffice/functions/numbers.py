"""Localised numbers to decimals, by an explicit number profile.

The same text means different things per vendor (``8.262`` is 8262 in Spanish
notation and 8.262 in English), so every parse names a profile. A parse gives a
value and a flag telling whether the text was a real number, an accepted
"no value" token (null without rejection) or garbage (null with rejection).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_, strip_ws

# Texts that mean "no value" rather than a malformed number.
MISSING_TOKENS = ["", "n/a", "-", "no disponible"]

CANONICAL = r"^-?\d+(\.\d+)?$"


@dataclass
class Parsed:
    value: Column     # DECIMAL(38,6) or null
    missing: Column   # true when the text is empty or a "no value" token
    ok: Column        # true when the text parsed to a number

    @property
    def rejected(self) -> Column:
        return ~self.missing & ~self.ok


def _canonical(s: Column, profile: str) -> Column:
    """Rewrite ``s`` (white space and a leading $ already removed) to ``-123.45`` form."""
    has_comma = F.instr(s, ",") > 0
    has_dot = F.instr(s, ".") > 0
    drop_dots = F.regexp_replace(s, r"\.", "")
    drop_commas = F.regexp_replace(s, ",", "")
    if profile == "auto_es":
        # Comma present: dots group thousands, the comma is decimal. Dot only: a single
        # dot followed by at most two digits is decimal, otherwise dots group thousands.
        lone_decimal_dot = s.rlike(r"^-?\d*\.\d{1,2}$")
        return (F.when(has_comma, F.regexp_replace(drop_dots, ",", "."))
                .when(has_dot & ~lone_decimal_dot, drop_dots)
                .otherwise(s))
    if profile == "auto_en":
        # Commas group thousands beside a dot, or where three digits follow each of them.
        # Any other lone mark is the decimal mark.
        grouped = s.rlike(r"^-?\d+(,\d{3})+$")
        return (F.when((has_comma & has_dot) | grouped, drop_commas)
                .when(has_comma, F.regexp_replace(s, ",", "."))
                .otherwise(s))
    if profile == "comma_decimal":
        return F.when(has_comma, F.regexp_replace(drop_dots, ",", ".")).otherwise(s)
    if profile == "dot_thousands":
        return F.when(has_comma, F.lit("invalid")).otherwise(drop_dots)
    if profile == "comma_thousands":
        return drop_commas
    if profile == "strip_separators":
        return F.regexp_replace(s, r"[.,]", "")
    if profile == "digits":
        return F.regexp_replace(s, r"\D", "")
    if profile == "signed_digits":
        return F.regexp_replace(s, r"[^\d+-]", "")
    if profile == "first_digits":
        return F.regexp_extract(s, r"(\d+)", 1)
    if profile == "percent":
        return F.regexp_replace(F.regexp_extract(s, r"(-?\d+(?:[.,]\d+)?)", 1), ",", ".")
    raise ValueError(f"unknown number profile: {profile}")


def parse_number(c, profile: str) -> Parsed:
    """Parse localised text under ``profile``; see the module docstring."""
    raw = strip_ws(col_(c))
    missing = raw.isNull() | F.lower(raw).isin(MISSING_TOKENS)
    s = F.regexp_replace(F.regexp_replace(raw, r"(?U)\s+", ""), r"^\$", "")
    canon = _canonical(s, profile)
    ok = ~missing & canon.rlike(CANONICAL)
    value = F.when(ok, canon.try_cast("decimal(38,6)"))
    return Parsed(value=value, missing=missing, ok=ok)


def parse_count(c, profile: str) -> Parsed:
    """Like :func:`parse_number`, but a count must be whole."""
    p = parse_number(c, profile)
    count = p.value.try_cast("bigint")
    whole = p.ok & F.coalesce(p.value == count, F.lit(False))
    return Parsed(value=F.when(whole, count), missing=p.missing, ok=whole)


def parse_money(c, profile: str) -> Parsed:
    p = parse_number(c, profile)
    amount = p.value.try_cast("decimal(18,2)")
    return Parsed(value=amount, missing=p.missing, ok=p.ok & amount.isNotNull())


def truncate_places(c: Column, places: int) -> Column:
    """Truncate toward zero to ``places`` decimals (a half is never rounded up)."""
    scale = F.lit(10 ** places)
    scaled = c * scale
    return F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled)) / scale


def half_even_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator in decimals, rounded half-even; null when the
    denominator is 0 or null."""
    # Operand types leave the quotient 14 decimals, so halves are decided exactly.
    num = numerator.cast("decimal(28,4)")
    den = denominator.cast("decimal(20,4)")
    return F.bround(F.try_divide(num, F.when(den != 0, den)), places)


def with_number(df: DataFrame, text, name: str, profile, kind: str = "number",
                profiles: tuple[str, ...] = ("auto_es",)) -> DataFrame:
    """Add ``name`` (the parsed value) and ``name + '_rejected'`` to ``df``.

    The same parse as :func:`parse_number` (``kind`` 'count' also as
    :func:`parse_count`, 'money' as :func:`parse_money`), with the profile chosen per
    row by the string Column ``profile`` among ``profiles``. The cleaned text and
    its canonical form are added as columns of their own first: every later test
    then reads a column instead of repeating the regular expressions that made it,
    which keeps the generated code of wide parses small and each expression
    evaluated once per row.
    """
    raw, clean, canon, num = (f"_{name}_{x}" for x in ("raw", "clean", "canon", "num"))
    out = df.withColumn(raw, strip_ws(col_(text)))
    out = out.withColumn(clean, F.regexp_replace(F.regexp_replace(F.col(raw), r"(?U)\s+", ""), r"^\$", ""))
    choice = None
    for p in reversed(profiles):
        form = _canonical(F.col(clean), p)
        choice = form if choice is None else F.when(profile == p, form).otherwise(choice)
    out = out.withColumn(canon, choice)
    missing = F.col(raw).isNull() | F.lower(F.col(raw)).isin(MISSING_TOKENS)
    ok = ~missing & F.coalesce(F.col(canon).rlike(CANONICAL), F.lit(False))
    out = out.withColumn(num, F.when(ok, F.col(canon).try_cast("decimal(38,6)")))
    if kind == "count":
        count = F.col(num).try_cast("bigint")
        good = F.coalesce(F.col(num) == count, F.lit(False))
        value = F.when(good, count)
    else:
        value = F.col(num).try_cast("decimal(18,2)") if kind == "money" else F.col(num)
        good = value.isNotNull()
    out = out.withColumn(name, value).withColumn(f"{name}_rejected", ~missing & ~good)
    return out.drop(raw, clean, canon, num)
