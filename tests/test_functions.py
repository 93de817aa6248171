"""Scalar expressions: rounding, percentages, periods, cleaning, coercion and display text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.functions import (
    clean_key,
    clean_label,
    clean_name,
    format_change,
    format_duration,
    format_thousands,
    lenient_number,
    lenient_timestamp,
    percent_change,
    round_half_even,
)
from stockpulse.functions.times import check_period, month_bounds, previous_period, recent_window


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("value,places,expected", [(2.5, 0, 2.0), (3.5, 0, 4.0), (0.125, 2, 0.12), (0.575, 2, 0.57)])
def test_round_half_even_scales_the_double(spark, value, places, expected):
    assert one(spark, round_half_even(F.col("v"), places), value, "v double") == expected


@pytest.mark.parametrize("cur,prev,expected", [(15.0, 10.0, 50.0), (0.0, 10.0, -100.0), (5.0, 0.0, None), (5.0, None, None)])
def test_percent_change(spark, cur, prev, expected):
    df = spark.createDataFrame([(cur, prev)], "c double, p double")
    assert df.select(percent_change("c", "p").alias("r")).collect()[0]["r"] == expected


def test_previous_period_and_windows():
    assert previous_period(dt.date(2024, 3, 1), dt.date(2024, 3, 31)) == (dt.date(2024, 1, 30), dt.date(2024, 2, 29))
    assert recent_window(dt.date(2024, 3, 5))[0] == dt.date(2024, 3, 1)
    assert recent_window(dt.date(2024, 3, 20))[0] == dt.date(2024, 3, 13)
    assert month_bounds(dt.date(2024, 2, 10)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    with pytest.raises(ValueError):
        check_period(dt.date(2024, 3, 2), dt.date(2024, 3, 1))


@pytest.mark.parametrize(
    "minutes,expected",
    [(61.5, "01:01:30"), (1500.0, "25:00:00"), (0.375, "00:00:22"), (-0.5, "-1:59:30"), (None, "-"), (float("nan"), "-")],
)
def test_format_duration(spark, minutes, expected):
    assert one(spark, format_duration("m"), minutes, "m double") == expected


@pytest.mark.parametrize("n,expected", [(19958, "19.958"), (-1234567, "-1.234.567"), (None, "-"), (0, "0")])
def test_format_thousands(spark, n, expected):
    assert one(spark, format_thousands("n"), n, "n bigint") == expected


@pytest.mark.parametrize(
    "pct,expected",
    [(6.25, "+6.2% vs período anterior"), (0.0, "+0.0% vs período anterior"),
     (-0.04, "-0.0% vs período anterior"), (1234.5, "+1234.5% vs período anterior"), (None, "")],
)
def test_format_change(spark, pct, expected):
    assert one(spark, format_change("p"), pct, "p double") == expected


def test_cleaning_strips_unicode_whitespace(spark):
    # Padding of the kinds sources deliver: tab, no-break space, ideographic space, U+001C.
    df = spark.createDataFrame([("\t ana ",), ("　Ana\x1c",), (None,), ("",), ("a b",)], "s string")
    got = df.select(clean_label("s").alias("u"), clean_name("s").alias("n"), clean_key("s").alias("k")).collect()
    assert [r.u for r in got] == ["ANA", "ANA", "NONE", "", "A B"]
    assert [r.n for r in got] == ["ana", "Ana", "None", "", "a b"]
    assert [r.k for r in got] == ["ANA", "ANA", "NAN", "", "A B"]


def test_lenient_number_accepts_only_decimal_text(spark):
    texts = [" 12 ", "1e3", "-4.5", "+.5", "12.", "12,5", "x", "N/A", "--", "", "12 un", "1d", "5f", None, " 7\t"]
    expected = [12.0, 1000.0, -4.5, 0.5, 12.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 7.0]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_number("t", 0.0)).collect()]
    assert got == expected


def test_lenient_number_numeric_input(spark):
    df = spark.createDataFrame([(2.0,), (None,), (float("nan"),)], "f double")
    assert [r[0] for r in df.select(lenient_number("f", 1.0, df.schema["f"].dataType)).collect()] == [2.0, 1.0, 1.0]


def test_lenient_timestamp_reads_iso_local_text_only(spark):
    texts = ["2025-01-10 08:00:00", " 2025-01-10T08:00:00.250 ", "pendente", "NULL", "0000-00-00 00:00:00",
             "", None, "2025-13-01 00:00:00", "2025-01-10", "10/01/2025 08:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2025, 1, 10, 8, 0)
    assert got[1] == dt.datetime(2025, 1, 10, 8, 0, 0, 250000)
    assert got[2:] == [None] * 8


def test_local_minute_is_wall_clock_in_the_zone(spark):
    from stockpulse.functions import local_minute

    df = spark.createDataFrame([("2025-03-14 15:42:31",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = df.select(local_minute("t").alias("m")).collect()[0].m
    assert got == dt.datetime(2025, 3, 14, 12, 42)


def test_day_predicates_split_a_period_for_parallel_reads():
    from stockpulse.sources.tables import day_predicates

    preds = day_predicates("DtNow", dt.date(2025, 3, 1), dt.date(2025, 3, 5), days_per_split=2)
    assert preds == [
        "DtNow >= '2025-03-01' AND DtNow < '2025-03-03'",
        "DtNow >= '2025-03-03' AND DtNow < '2025-03-05'",
        "DtNow >= '2025-03-05' AND DtNow < '2025-03-06'",
    ]
