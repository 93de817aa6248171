"""Busy time, audits, filters and snapshot jobs against answers worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockpulse.operators import audit
from stockpulse.operators.audit import compare_rows, name_conflicts
from stockpulse.operators.busy_time import busy_time
from stockpulse.operators.ranking import global_position
from stockpulse.plans import reports, snapshots

DAY = dt.date(2025, 3, 14)


def at(hour, minute=0):
    return dt.datetime(2025, 3, 14, hour, minute)


def test_overlaps_count_once(spark):
    rows = [(1, DAY, at(8), at(9)), (1, DAY, at(8), at(9)), (1, DAY, at(8, 30), at(8, 40)), (1, DAY, at(9), at(10)),
            (1, DAY, at(11), at(11, 30)), (1, DAY, at(13), at(12)), (None, DAY, at(8), at(9)), (2, None, at(8), at(9))]
    tasks = spark.createDataFrame(rows, "worker_id long, day date, start timestamp_ntz, end timestamp_ntz")
    assert [tuple(r) for r in busy_time(tasks).collect()] == [(1, DAY, 5, 220.0, 150.0, 2, at(8), at(11, 30))]


def test_compare_rows(spark):
    ddl = "data date, name string, qtd double"
    ledger = spark.createDataFrame([(DAY, "a", 1.0), (DAY, "a", 1.0), (DAY, "b", 2.0), (None, None, 3.0)], ddl)
    saved = spark.createDataFrame([(DAY, "a", 1.0), (DAY, "b", 5.0), (DAY, "b", 6.0), (DAY, "c", 1.0), (None, None, 3.0)], ddl)
    got = {r[0]: tuple(r)[1:] for r in compare_rows(ledger, saved, "data", "qtd").collect()}
    assert got == {DAY: (2, 4, 1, 3, 2), None: (1, 1, 0, 0, 0)}


def test_compared_rows_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(audit, "TASK_ROWS", 1)
    rows = spark.createDataFrame([(DAY, "a", 1.0)], "data date, name string, qtd double")
    plan = compare_rows(rows, rows, "data", "qtd")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange ") == 2  # the rows, then their sums by day


def test_name_conflicts(spark):
    rows = [("picks", 1, "Ana"), ("picks", 1, "ana"), ("picks", 2, "Bo"), ("picks", 3, "Bo"), ("picks", 4, "Cy"), ("counts", 4, "Di")]
    got = name_conflicts(spark.createDataFrame(rows, "source string, worker_id long, worker string")).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(1, "Ana", 1, 2, 1), (1, "ana", 1, 2, 1), (2, "Bo", 1, 1, 2), (3, "Bo", 1, 1, 2)]


def test_positions_within_groups_have_no_gaps(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "cold").alias("team"),
        (F.col("id") * 7919 % 1000).alias("points"), F.col("id").alias("worker"), F.lit("x").alias("extra"))
    for parts in (4, 16, None):
        places = global_position(rows, [F.col("points").desc(), F.col("worker")], by=("team",), partitions=parts)
        got = places.groupBy("team").agg(F.count("*").alias("n"), F.count_distinct("position").alias("d"),
                                         F.min("position").alias("lo"), F.max("position").alias("hi")).collect()
        assert sorted((r.n, r.d, r.lo, r.hi) for r in got) == [(5000, 5000, 1, 5000)] * 2 + [(20000, 20000, 1, 20000)]


def test_branch_and_worker_choose_rows_before_the_report(spark, tmp_path):
    pick = "IdSeparar long, IdUsuario long, DtInicioColetor timestamp_ntz, DtFimColetor timestamp_ntz, " \
           "DtInicioSeparacao timestamp_ntz, Codigo string, Nome string, Produto string, filial string"
    rows = [(1, 1, at(8), at(8, 10), at(7), "c", "Ana", "P", "NORTH"), (2, 1, at(9), at(9, 20), at(9), "c", "Ana", "Q", "SOUTH"),
            (3, 2, at(9), at(9, 30), at(9), "c", "Bo", "P", "NORTH"), (4, 2, at(9), None, at(9), "c", "Bo", "Q", None)]
    spark.createDataFrame(rows, pick).write.parquet(str(tmp_path / "pick_tasks.parquet"))
    count = "IdGrupoInventario long, Descricao string, DtInicio timestamp_ntz, DtFim string, IdUsuario long, Codigo string, Usuario string"
    spark.createDataFrame([(1, "S", at(8), "2025-03-14 08:05:00", 1, "i", "Ana")], count).write.parquet(
        str(tmp_path / "count_tasks.parquet"))
    got = reports.filtered_report_rankings(spark, str(tmp_path), branch="NORTH").collect()
    assert sorted((r.ranking, r.position, r.name, r.processes, r.mean_minutes) for r in got) == [
        ("count_groups", 1, "S", 1, 5.0), ("count_workers", 1, "Ana", 1, 5.0), ("pick_products", 1, "P", 2, 20.0),
        ("pick_workers", 1, "Ana", 1, 10.0), ("pick_workers", 2, "Bo", 1, 30.0)]
    both = {r.source: (r.total_rows, r.mean_minutes) for r in reports.report_for_worker_and_branch(
        spark, str(tmp_path), worker="Ana", branch="NORTH").collect()}
    assert both == {"picks": (1, 70.0), "counts": (1, 5.0)}


def test_daily_snapshot_job_adds_once(spark, data_dir, tmp_path):
    path = str(tmp_path / "snapshot")
    first = snapshots.daily_snapshot_job(spark, data_dir, snapshot_dir=path).collect()
    assert [(r.day, r.rows_before) for r in first] == [(DAY, 0)] and first[0].rows_added == first[0].rows_after > 0
    again = snapshots.daily_snapshot_job(spark, data_dir, snapshot_dir=path).collect()
    assert [(r.rows_added, r.rows_after) for r in again] == [(0, first[0].rows_after)]
