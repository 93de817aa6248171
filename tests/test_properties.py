"""Properties: expressions agree with plain-Python statements of the same rules,
periods are adjacent and equally long, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpulse.functions import format_change, format_duration, format_thousands, lenient_number, round_half_even
from stockpulse.functions.times import previous_period
from stockpulse.plans import reports, scoring

FEW = settings(max_examples=6, deadline=None)
finite = st.floats(min_value=-1e7, max_value=1e7, allow_nan=False, allow_infinity=False)


def column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


@FEW
@given(st.lists(finite, min_size=50, max_size=200), st.sampled_from([0, 2, 4]))
def test_round_half_even_matches_numpy(spark, values, places):
    got = [r[0] for r in column(spark, values, "double").select(round_half_even("v", places)).collect()]
    assert got == [float(np.round(v, places)) for v in values]


def _hhmmss(m):
    if m is None or math.isnan(m):
        return "-"
    s = int(np.rint(m * 60))
    return f"{s // 3600:02d}:{(s % 3600) // 60:02d}:{s % 60:02d}"


@FEW
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e5, max_value=1e5, allow_nan=False)), min_size=50))
def test_format_duration_matches_floor_division(spark, values):
    got = [r[0] for r in column(spark, values, "double").select(format_duration("v")).collect()]
    assert got == [_hhmmss(v) for v in values]


@FEW
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-10**12, max_value=10**12)), min_size=50))
def test_format_thousands_matches_python_grouping(spark, values):
    got = [r[0] for r in column(spark, values, "bigint").select(format_thousands("v")).collect()]
    assert got == ["-" if v is None else f"{v:,}".replace(",", ".") for v in values]


@FEW
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=50))
def test_format_change_matches_correct_rounding(spark, values):
    got = [r[0] for r in column(spark, values, "double").select(format_change("v")).collect()]
    expected = ["" if v is None else ("+" if v >= 0 else "") + f"{v:.1f}% vs período anterior" for v in values]
    assert got == expected


_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,4}[.,]?[0-9]{0,3}([eE][+-]?[0-9]{1,2})?[ a-z]{0,2}\Z"),
    st.sampled_from(["x", "N/A", "--", "", "12 un", "1d", "5f", "inf", "NaN", "1e3", " 7 "]),
)


def _parse(t):
    if t is None:
        return 0.0
    s = t.strip()
    return float(s) if _DECIMAL.fullmatch(s) else 0.0


@FEW
@given(st.lists(_texts, min_size=50, max_size=200))
def test_lenient_number_matches_the_decimal_rule(spark, texts):
    got = [r[0] for r in column(spark, texts, "string").select(lenient_number("v", 0.0)).collect()]
    assert got == [_parse(t) for t in texts]


@given(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2100, 1, 1)), st.integers(min_value=0, max_value=400))
def test_previous_period_is_adjacent_and_equally_long(start, length):
    end = start + dt.timedelta(days=length)
    p_start, p_end = previous_period(start, end)
    assert p_end == start - dt.timedelta(days=1)
    assert (p_end - p_start) == (end - start)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(map(tuple, scoring.period_leaderboard(spark, data_dir).collect())),
                sorted(map(tuple, reports.pick_worker_ranking(spark, data_dir).collect())),
                sorted(map(tuple, reports.pick_product_ranking(spark, data_dir, top_n=0).collect())),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
