"""Physical plans: filters reach the scan, weights are broadcast, no Python runs per row."""

from __future__ import annotations

import os

import pytest

from stockpulse.operators import activity
from stockpulse.operators.leaderboard import worker_totals
from stockpulse.plans import history, reports, scoring


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_period_filter_is_pushed_into_the_movement_scan(spark, small):
    plan = plan_of(worker_totals(scoring.scored(spark, small, "2025-03-01", "2025-03-31")))
    assert "PushedFilters: [IsNotNull(DtNow), GreaterThanOrEqual(DtNow,2025-03-01T00:00)" in plan
    assert "LessThan(DtNow,2025-04-01T00:00)" in plan


def test_only_needed_columns_are_read(spark, small):
    plan = plan_of(worker_totals(scoring.scored(spark, small, scoring.YEAR_START, scoring.YEAR_END)))
    assert "ReadSchema: struct<Grupo:string,DtNow:timestamp_ntz,Qtd:string,Empresa:string,Nome:string," in plan
    assert "Produto" not in plan and "Marca" not in plan


def test_weights_are_broadcast(spark, small):
    plan = plan_of(scoring.scored_movements(spark, small))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_report_reads_both_periods_in_one_scan(spark, small):
    plan = plan_of(reports.picking_report(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "GreaterThanOrEqual(DtInicioColetor,2025-01-29T00:00)" in plan


def test_operations_report_reads_each_table_once(spark, small, monkeypatch):
    plans, cube = [], activity.report_cube
    monkeypatch.setattr(activity, "report_cube", lambda rows, subjects: (
        plans.append(plan_of(activity.subject_sums(rows, subjects))), cube(rows, subjects))[1])
    report = plan_of(reports.operations_report(spark, small))
    assert [p.count("FileScan parquet") for p in plans] == [1, 1]
    assert "DtInicioColetor" in plans[0] and "DtInicio" in plans[1]
    assert "pick_tasks" not in report and "count_tasks" not in report


@pytest.mark.parametrize(
    "job",
    [scoring.scored_movements, scoring.daily_leaderboards, history.daily_scores, reports.picking_report,
     reports.pick_worker_ranking_display, reports.count_report_display, scoring.leaderboard_labels],
)
def test_no_python_evaluation(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_missing_weight_source_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        scoring.load_weights(spark, str(tmp_path)).collect()


def test_database_errors_are_raised_not_emptied(spark):
    from stockpulse.sources.tables import scan_database

    # A made-up address with no driver behind it: the read must fail loudly.
    with pytest.raises(Exception):
        scan_database(spark, "jdbc:nosuchdriver://example.invalid/warehouse", "movements").collect()


def test_jobs_over_an_ingested_table_prune_days_and_agree(spark, small, tmp_path):
    from stockpulse.plans import ingest

    prepared = str(tmp_path / "prepared")
    ingest.ingest_movements(spark, small, out_dir=prepared)
    raw_board = sorted(map(tuple, scoring.period_leaderboard(spark, small, "2025-03-01", "2025-03-31").collect()))
    board = scoring.period_leaderboard(spark, small, "2025-03-01", "2025-03-31", prepared_dir=prepared)
    assert sorted(map(tuple, board.collect())) == raw_board
    plan = plan_of(worker_totals(scoring.scored(spark, small, "2025-03-01", "2025-03-31", prepared_dir=prepared)))
    assert "PartitionFilters: [isnotnull(data" in plan and "<= 2025-03-31)]" in plan
    live = scoring.live_leaderboard(spark, small, prepared_dir=prepared)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, scoring.live_leaderboard(spark, small).collect()))
    hist = history.score_history(spark, small, prepared_dir=prepared)
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, history.score_history(spark, small).collect()))
