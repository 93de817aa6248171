"""Counts and picks: metrics, rankings, daily measures and period reports on small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import activity
from stockpulse.operators.prepare import prepare_counts, prepare_picks
from stockpulse.plans.reports import count_summary, pick_summary

START, END = dt.date(2024, 1, 10), dt.date(2024, 1, 12)

# Invented picking lines: an order started before midnight, an unfinished
# scan, a scan ending before it started, one outside the period and one
# with no scan start.
GOLDEN_PICKS = [
    ("Ana", "P1", "2024-01-10 08:00:00", "2024-01-10 08:05:00", "2024-01-10 08:10:00"),
    (" Ana ", "P2", "2024-01-09 23:50:00", "2024-01-10 00:10:00", "2024-01-10 00:20:00"),
    ("Ana", "P3", "2024-01-10 09:00:00", "2024-01-10 09:05:00", None),
    ("ana", "P1", "2024-01-12 10:00:00", "2024-01-12 10:02:30", "2024-01-12 10:02:00"),
    ("Bo", "P1", "2024-01-12 11:00:00", "2024-01-12 11:01:00", None),
    ("Ana", "P1", "2024-01-07 08:00:00", "2024-01-07 08:02:00", "2024-01-07 08:07:00"),
    ("Ana", "P9", "2024-01-10 08:00:00", None, "2024-01-10 09:00:00"),
]

# Invented stock counts: a null item code, an unfinished count and an end time that is not a date.
GOLDEN_COUNTS = [
    ("Ana", "G1", "C1", "2024-01-10 08:00:00", "2024-01-10 08:10:00"),
    ("Ana", "G1", None, "2024-01-10 09:00:00", None),
    ("Bo", "G1", "C1", "2024-01-11 08:00:00", "2024-01-11 08:00:20"),
    ("Bo", "G2", "C2", "2024-01-11 09:00:00", "2024-01-11 09:05:00"),
    ("Ana", "G1", "C1", "2024-01-08 08:00:00", "bad"),
]


@pytest.fixture(scope="module")
def picks(spark):
    raw = spark.createDataFrame(
        GOLDEN_PICKS, "Nome string, Produto string, DtInicioSeparacao string, DtInicioColetor string, DtFimColetor string"
    )
    raw = raw.select("Nome", "Produto", *[F.col(c).cast("timestamp_ntz").alias(c) for c in raw.columns[2:]])
    return prepare_picks(raw).cache()


@pytest.fixture(scope="module")
def counts(spark):
    raw = spark.createDataFrame(GOLDEN_COUNTS, "Usuario string, Descricao string, Codigo string, DtInicio string, DtFim string")
    return prepare_counts(raw.withColumn("DtInicio", F.col("DtInicio").cast("timestamp_ntz"))).cache()


def full(picks):
    return activity.in_period(activity.pick_activity(picks, activity.FULL), START, END)


def test_pick_day_follows_the_scan_start(picks):
    days = sorted((r.product, r.day) for r in picks.collect() if r.worker == "Ana" and r.product == "P2")
    assert days == [("P2", dt.date(2024, 1, 10))]


def test_pick_metrics(picks):
    m = activity.metrics(full(picks)).collect()[0]
    assert (m.mean_minutes, m.max_minutes, m.min_minutes, m.completed) == (14.0, 30.0, 2.0, 3)
    scan = activity.metrics(activity.in_period(activity.pick_activity(picks, activity.SCAN), START, END)).collect()[0]
    assert scan.mean_minutes == pytest.approx(14.5 / 3) and scan.max_minutes == 10.0 and scan.min_minutes == -0.5


def test_metrics_of_nothing_are_zero(picks):
    m = activity.metrics(full(picks).where(F.lit(False))).collect()[0]
    assert tuple(m) == (0.0, 0.0, 0.0, 0)


def test_pick_worker_ranking(picks):
    got = [tuple(r) for r in activity.ranking(full(picks), "worker").orderBy("position").collect()]
    assert got == [(1, "Ana", 2, 20.0, 40.0, 3), (2, "ana", 1, 2.0, 2.0, 1)]


def test_pick_product_ranking(picks):
    got = [tuple(r) for r in activity.product_ranking(full(picks), 20).orderBy("position").collect()]
    assert got == [(1, "P1", 2, 6.0), (2, "P2", 1, 30.0)]
    assert activity.product_ranking(full(picks), 1).count() == 1
    assert activity.product_ranking(full(picks), 0).count() == 2


def test_daily_measures(picks):
    e = activity.daily_extremes(full(picks)).collect()[0]
    assert tuple(e) == (30.0, 16.0, 2.0, 6.0)
    i = activity.daily_items(full(picks)).collect()[0]
    assert tuple(i) == (2.0, 3, 2)
    v = activity.daily_volume(full(picks)).collect()[0]
    assert tuple(v) == (5, 3, 2, 2.5)


def test_pick_period_comparison(picks):
    rows = activity.pick_activity(picks, activity.FULL)
    r = pick_summary(rows, START, END, (dt.date(2024, 1, 7), dt.date(2024, 1, 9))).collect()[0]
    assert (r.rows_change_pct, r.duration_change_pct, r.items_change_pct) == (400.0, 100.0, 100.0)
    assert (r.total_picks, r.busiest_day_picks, r.active_days, r.picks_per_active_day) == (5, 3, 2, 2.5)


def test_count_metrics_and_rankings(counts):
    rows = activity.in_period(activity.count_activity(counts), dt.date(2024, 1, 10), dt.date(2024, 1, 11))
    m = activity.metrics(rows).collect()[0]
    assert m.mean_minutes == pytest.approx(46 / 9) and m.max_minutes == 10.0
    assert m.min_minutes == pytest.approx(1 / 3) and m.completed == 3
    workers = [tuple(r) for r in activity.ranking(rows, "worker").orderBy("position").collect()]
    assert workers == [(1, "Bo", 2, 2.6667, 5.3333, 2), (2, "Ana", 1, 10.0, 10.0, 2)]
    groups = [tuple(r) for r in activity.ranking(rows, "count_group", with_total=False).orderBy("position").collect()]
    assert groups == [(1, "G1", 2, 5.1667, 2), (2, "G2", 1, 5.0, 1)]


def test_counting_report(counts):
    rows = activity.count_activity(counts)
    r = count_summary(rows, dt.date(2024, 1, 10), dt.date(2024, 1, 11), (dt.date(2024, 1, 8), dt.date(2024, 1, 9)))
    r = r.collect()[0]
    assert r.completed == 3 and r.rows_change_pct == 300.0
    assert r.duration_change_pct is None and r.items_change_pct == 100.0
    assert r.mean_daily_max_minutes == 7.5


def test_unparseable_end_is_unfinished(counts):
    bad = [r for r in counts.collect() if r.day == dt.date(2024, 1, 8)]
    assert bad[0].ended_at is None and bad[0].minutes is None


def test_branch_filter_ignores_tables_without_branch(counts):
    rows = activity.count_activity(counts)
    assert activity.in_period(rows, dt.date(2024, 1, 1), dt.date(2024, 1, 31), branch="B1").count() == 5


def test_all_products_numbered_without_one_window(picks):
    ranked = activity.product_ranking(full(picks), None)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan.lower()  # places come from sorted parts and their sizes
    assert [tuple(r) for r in ranked.orderBy("position").collect()] == [(1, "P1", 2, 6.0), (2, "P2", 1, 30.0)]
