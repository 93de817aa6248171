"""Reports over ingested tables and stored item sets equal those over raw tables, and read less."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stockpulse.functions.formatting import format_day
from stockpulse.operators import activity, history, item_days
from stockpulse.operators.prepare import prepare_picks
from stockpulse.plans import ingest, reports, scoring
from stockpulse.sources import tables
from stockpulse.sources.exports import write_by_day
from tests.helpers import assert_same_rows, rows_of

MARCH = ("2025-03-01", "2025-03-31")


def scanned_rows(df) -> int:
    """Rows that the plan's one Parquet scan gave out."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        again = df.select("*")
        again.collect()
        leaves = again._jdf.queryExecution().executedPlan().collectLeaves()
        assert leaves.size() == 1
        return leaves.apply(0).metrics().apply("numOutputRows").value()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_reports_over_ingested_tables(spark, data_dir, tmp_path):
    given = tables.Ingested(str(tmp_path / "counts"), str(tmp_path / "picks"))
    ingest.ingest_counts(spark, data_dir, given.counts)
    ingest.ingest_picks(spark, data_dir, given.picks)
    for job in (reports.operations_report, reports.pick_worker_ranking, reports.pick_report_by_branch, reports.count_metrics):
        assert_same_rows(rows_of(job(spark, given)), rows_of(job(spark, data_dir)))


def test_a_report_of_one_worker_skips_the_others(spark, data_root, tmp_path):
    raw = tables.raw_picks(spark, os.path.join(data_root, "sf0.01")).withColumn(
        "DtInicioColetor", F.expr("make_timestamp_ntz(2025, 3, 3 + pmod(IdSeparar, 2), 8, 0, 0)"))
    path = write_by_day(prepare_picks(raw), str(tmp_path / "picks"), cluster=("worker", "branch"), block_bytes=16 << 10)
    rows = reports.picks(spark, tables.Ingested("", path))
    worker = rows.groupBy("worker").count().orderBy("count", "worker").first()["worker"]
    chosen = activity.in_period(rows, *MARCH, worker=worker)
    assert 0 < chosen.count() <= scanned_rows(chosen) < activity.in_period(rows, *MARCH).count() / 2


@pytest.mark.parametrize("chosen", [{}, {"worker": reports.CHOSEN_WORKER}, {"branch": reports.CHOSEN_BRANCH}])
def test_stored_item_sets_grow_by_days_and_stay_exact(spark, data_dir, tmp_path, chosen):
    rows, path = reports.picks(spark, data_dir).persist(), str(tmp_path / "items")
    item_days.store(rows.where("day < '2025-04-01'"), path)
    item_days.store(rows.where("day >= '2025-03-15'"), path)  # the second half of March again
    stored = reports.stored_pick_daily_items(spark, "/no/such/folder", items_dir=path, **chosen)
    assert_same_rows(rows_of(stored), rows_of(reports.pick_daily_items(spark, data_dir, **chosen)))


def test_item_numbers_beyond_one_bitmap(spark, tmp_path):
    rows = spark.range(70_000).select(F.lit(dt.date(2025, 3, 1)).alias("day"), F.lit("a").alias("worker"),
                                      F.when(F.col("id") > 0, F.col("id").cast("string")).alias("item"))
    item_days.store(rows, str(tmp_path / "items"))
    assert item_days.items_per_day(item_days.stored(spark, str(tmp_path / "items"))).first()["items"] == 69_999


def test_item_sets_unite_without_sorting_bitmaps(spark, tmp_path):
    rows = spark.range(100).select(F.lit(dt.date(2025, 3, 1)).alias("day"), F.concat(F.lit("w"), "id").alias("worker"),
                                   (F.col("id") % 7).cast("string").alias("item"))
    item_days.store(rows, str(tmp_path / "items"))
    merged = item_days.items_per_day(item_days.stored(spark, str(tmp_path / "items")))
    assert "Sort" not in merged._jdf.queryExecution().executedPlan().toString()
    assert merged.first()["items"] == 7


def test_wide_matrix_with_odd_names(spark):
    rows = [(dt.date(2025, 3, 1), "a.b", 1.5), (dt.date(2025, 3, 2), "c`d", 2.25), (dt.date(2025, 3, 2), "other", 4.0)]
    long = history.points_matrix(spark.createDataFrame(rows, "day date, worker string, points double"))
    wide = history.wide_matrix(long, ["c`d", "a.b", "absent"])
    assert wide.columns == ["day", "c`d", "a.b", "absent"]
    assert sorted(map(tuple, wide.collect())) == [
        ("01/03/2025", 0.0, 1.5, 0.0), ("02/03/2025", 2.25, 0.0, 0.0), ("TOTAL", 2.25, 1.5, 0.0)]


def test_counting_reads_keeps_the_day_filter_in_the_scan(spark, data_root):
    moves = scoring.prepared_moves(spark, os.path.join(data_root, "sf0.001"), *MARCH, branches=["CD SUL"], seen=Observation("rows"))
    plan = moves._jdf.queryExecution().executedPlan().toString()
    assert "CollectMetrics" in plan and "GreaterThanOrEqual(DtNow,2025-03-01T00:00)" in plan


def test_day_first_text(spark):
    row = spark.range(1).select(F.expr("timestamp_ntz'2025-03-04 05:06:07'").alias("t")).select(
        format_day("t").alias("day"), format_day("t", with_time=True).alias("time")).first()
    assert tuple(row) == ("04/03/2025", "04/03/2025 05:06:07")
