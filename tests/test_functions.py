"""Number, date and text expressions on small made-up inputs, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxoffice.functions.dates import business_day, numeric_date, refresh_timestamp, spanish_datetime
from boxoffice.functions.numbers import half_even_ratio, parse_count, parse_money, truncate_places
from boxoffice.functions.text import fold_key, strip_ws


def one(spark, value, expr_fn, schema="t string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr_fn(F.col("t")).alias("x")).first()["x"]


@pytest.mark.parametrize("text,profile,value", [
    ("$602.535,49", "auto_es", Decimal("602535.49")),
    ("8.262", "auto_es", Decimal("8262")),
    ("1.5", "auto_es", Decimal("1.5")),
    ("12,50", "comma_decimal", Decimal("12.50")),
    ("1,234.50", "auto_en", Decimal("1234.50")),
    ("1,5", "auto_en", Decimal("1.5")),
    ("$5,277", "auto_en", Decimal("5277")),
    ("14,089", "auto_en", Decimal("14089")),
    ("1,234,567", "auto_en", Decimal("1234567")),
    ("1,2345", "auto_en", Decimal("1.2345")),
    ("5.277", "auto_en", Decimal("5.277")),
    ("$ 1.234", "dot_thousands", Decimal("1234")),
    ("ARS 12x3", "digits", Decimal("123")),
    ("-7", "auto_es", Decimal("-7")),
])
def test_parse_money_profiles(spark, text, profile, value):
    assert one(spark, text, lambda c: parse_money(c, profile).value) == value.quantize(Decimal("0.01"))


@pytest.mark.parametrize("text,missing,rejected", [
    ("N/A", True, False), ("-", True, False), ("", True, False), ("No disponible", True, False),
    (None, True, False), ("abc", False, True), ("1.2.3,4,5", False, True), ("  42 ", False, False),
])
def test_missing_and_rejected(spark, text, missing, rejected):
    df = spark.createDataFrame([(text,)], "t string")
    p = parse_money(F.col("t"), "auto_es")
    row = df.select(p.missing.alias("m"), p.rejected.alias("r")).first()
    assert (row["m"], row["r"]) == (missing, rejected)


def test_counts_must_be_whole(spark):
    assert one(spark, "12,5", lambda c: parse_count(c, "auto_es").value) is None
    assert one(spark, "12,5", lambda c: parse_count(c, "auto_es").rejected) is True
    assert one(spark, "1.079", lambda c: parse_count(c, "auto_es").value) == 1079


@pytest.mark.parametrize("text,month_first,value,reject", [
    ("17/09/2025", False, dt.date(2025, 9, 17), None),
    ("09/17/2025", True, dt.date(2025, 9, 17), None),
    ("2025-09-16", False, dt.date(2025, 9, 16), None),
    ("ver 3-5-25 tarde", False, dt.date(2025, 5, 3), None),
    ("31/02/2025", False, None, "bad_date"),
    ("TOTAL", False, None, None),
])
def test_numeric_dates(spark, text, month_first, value, reject):
    df = spark.createDataFrame([(text,)], "t string")
    v, r = numeric_date(F.col("t"), month_first)
    row = df.select(v.alias("v"), r.alias("r")).first()
    assert (row["v"], row["r"]) == (value, reject)


@pytest.mark.parametrize("text,value,reject", [
    ("vie, 28 nov 2025", dt.datetime(2025, 11, 28, 21, 0), None),
    ("Sábado 3 de Enero de 2026 a las 20:30", dt.datetime(2026, 1, 3, 20, 30), None),
    ("5 sept", dt.datetime(2025, 9, 5, 21, 0), None),
    ("desde 1 dic hasta el 3 de enero de 2026", dt.datetime(2026, 1, 3, 21, 0), None),
    ("28 brumario 2025", None, "bad_month"),
])
def test_spanish_dates(spark, text, value, reject):
    df = spark.createDataFrame([(text,)], "t string")
    v, r = spanish_datetime(F.col("t"), F.lit(2025))
    row = df.select(v.alias("v"), r.alias("r")).first()
    assert (row["v"], row["r"]) == (value, reject)


@pytest.mark.parametrize("text,value", [
    ("10/15/2025 09:00:00 PM", dt.datetime(2025, 10, 15, 21, 0)),
    ("10/15/2025 12:05:00 AM", dt.datetime(2025, 10, 15, 0, 5)),
    ("28 de febrero de 2026, 20:59", dt.datetime(2026, 2, 28, 20, 59)),
    ("ayer", None),
])
def test_refresh_lines(spark, text, value):
    assert one(spark, text, lambda c: refresh_timestamp(c)[0]) == value


def test_business_day_is_utc_minus_three(spark):
    df = spark.createDataFrame([(None, dt.datetime(2025, 10, 2, 2, 59, tzinfo=dt.timezone.utc)),
                                (dt.date(2025, 10, 5), dt.datetime(2025, 10, 2, 2, 59, tzinfo=dt.timezone.utc)),
                                (None, dt.datetime(2025, 10, 2, 3, 0, tzinfo=dt.timezone.utc))],
                               "r date, c timestamp")
    days = [r["d"] for r in df.select(business_day("r", "c").alias("d")).collect()]
    assert days == [dt.date(2025, 10, 1), dt.date(2025, 10, 5), dt.date(2025, 10, 2)]


def test_half_even_and_truncation(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (-5, 8)], "n long, d long")
    got = [r["x"] for r in df.select(half_even_ratio(F.col("n") * 100, F.col("d"), 1).alias("x")).collect()]
    assert got == [Decimal("12.5"), Decimal("37.5"), Decimal("62.5"), Decimal("-62.5")]
    halves = spark.createDataFrame([(1, 8), (3, 8)], "n long, d long")
    got = [r["x"] for r in halves.select(half_even_ratio(F.col("n"), F.col("d"), 2).alias("x")).collect()]
    assert got == [Decimal("0.12"), Decimal("0.38")]
    t = one(spark, "-2.679", lambda c: truncate_places(c.cast("decimal(10,3)"), 2))
    assert Decimal(t) == Decimal("-2.67")


def test_text_keys(spark):
    # decomposed accent (e + combining acute) folds like the precomposed one
    assert one(spark, "  Café ", lambda c: fold_key(c)) == "cafe"
    assert one(spark, "\n x \t", lambda c: strip_ws(c)) == "x"
