"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockpulse.plans import audits, closing, history, ingest, operations, reports, scoring, snapshots, streams
from tests.helpers import assert_matches_sql, duck, rows_of

PAIRS = [
    (scoring.load_weights, scoring.LOAD_WEIGHTS_SQL),
    (scoring.scored_movements, scoring.SCORED_MOVEMENTS_SQL),
    (scoring.period_leaderboard, scoring.PERIOD_LEADERBOARD_SQL),
    (scoring.live_leaderboard, scoring.LIVE_LEADERBOARD_SQL),
    (scoring.podium, scoring.PODIUM_SQL),
    (scoring.leaderboard_labels, scoring.LEADERBOARD_LABELS_SQL),
    (scoring.monthly_leaderboard, scoring.MONTHLY_LEADERBOARD_SQL),
    (scoring.branch_leaderboards, scoring.BRANCH_LEADERBOARDS_SQL),
    (scoring.daily_leaderboards, scoring.DAILY_LEADERBOARDS_SQL),
    (scoring.lead_changes, scoring.LEAD_CHANGES_SQL),
    (scoring.branch_choices, scoring.BRANCH_CHOICES_SQL),
    (scoring.unmatched_weight_keys, scoring.UNMATCHED_WEIGHT_KEYS_SQL),
    (scoring.worker_scorecard, scoring.WORKER_SCORECARD_SQL),
    (history.score_history, history.SCORE_HISTORY_SQL),
    (history.member_history, history.MEMBER_HISTORY_SQL),
    (history.matrix_totals, history.MATRIX_TOTALS_SQL),
    (history.history_export, history.HISTORY_EXPORT_SQL),
    (history.history_default_window, history.HISTORY_DEFAULT_WINDOW_SQL),
    (history.history_worker_choices, history.HISTORY_WORKER_CHOICES_SQL),
    (history.history_branch_choices, history.HISTORY_BRANCH_CHOICES_SQL),
    (reports.count_metrics, reports.COUNT_METRICS_SQL),
    (reports.pick_metrics, reports.PICK_METRICS_SQL),
    (reports.pick_scan_metrics, reports.PICK_SCAN_METRICS_SQL),
    (reports.count_worker_ranking, reports.COUNT_WORKER_RANKING_SQL),
    (reports.count_group_ranking, reports.COUNT_GROUP_RANKING_SQL),
    (reports.pick_worker_ranking, reports.PICK_WORKER_RANKING_SQL),
    (reports.pick_scan_worker_ranking, reports.PICK_SCAN_WORKER_RANKING_SQL),
    (reports.pick_product_ranking, reports.PICK_PRODUCT_RANKING_SQL),
    (reports.pick_scan_product_ranking, reports.PICK_SCAN_PRODUCT_RANKING_SQL),
    (reports.pick_daily_extremes, reports.PICK_DAILY_EXTREMES_SQL),
    (reports.count_daily_extremes, reports.COUNT_DAILY_EXTREMES_SQL),
    (reports.pick_daily_items, reports.PICK_DAILY_ITEMS_SQL),
    (reports.count_daily_items, reports.COUNT_DAILY_ITEMS_SQL),
    (reports.pick_daily_volume, reports.PICK_DAILY_VOLUME_SQL),
    (reports.picking_report, reports.PICKING_REPORT_SQL),
    (reports.pick_scan_report, reports.PICK_SCAN_REPORT_SQL),
    (reports.counting_report, reports.COUNTING_REPORT_SQL),
    (reports.pick_report_by_branch, reports.PICK_REPORT_BY_BRANCH_SQL),
    (reports.pick_report_by_worker, reports.PICK_REPORT_BY_WORKER_SQL),
    (reports.count_report_by_worker, reports.COUNT_REPORT_BY_WORKER_SQL),
    (reports.pick_period_comparison, reports.PICK_PERIOD_COMPARISON_SQL),
    (reports.count_period_comparison, reports.COUNT_PERIOD_COMPARISON_SQL),
    (reports.pick_worker_ranking_display, reports.PICK_WORKER_RANKING_DISPLAY_SQL),
    (reports.count_worker_ranking_display, reports.COUNT_WORKER_RANKING_DISPLAY_SQL),
    (reports.pick_product_ranking_display, reports.PICK_PRODUCT_RANKING_DISPLAY_SQL),
    (reports.count_group_ranking_display, reports.COUNT_GROUP_RANKING_DISPLAY_SQL),
    (reports.pick_report_display, reports.PICK_REPORT_DISPLAY_SQL),
    (reports.count_report_display, reports.COUNT_REPORT_DISPLAY_SQL),
    (reports.report_date_bounds, reports.REPORT_DATE_BOUNDS_SQL),
    (reports.default_report_window, reports.DEFAULT_REPORT_WINDOW_SQL),
    (reports.report_worker_choices, reports.REPORT_WORKER_CHOICES_SQL),
    (reports.report_branch_choices, reports.REPORT_BRANCH_CHOICES_SQL),
    (reports.rows_read, reports.ROWS_READ_SQL),
    (ingest.ingest_movements, ingest.INGEST_MOVEMENTS_SQL),
    (ingest.ingest_counts, ingest.INGEST_COUNTS_SQL),
    (ingest.ingest_picks, ingest.INGEST_PICKS_SQL),
    (snapshots.read_saved_snapshot, snapshots.READ_SNAPSHOT_SQL),
    (streams.stream_leaderboard, scoring.DAILY_LEADERBOARDS_SQL),
    (snapshots.snapshot_refresh, snapshots.MERGED_SNAPSHOT_SQL),
    (snapshots.stream_snapshot, snapshots.MERGED_SNAPSHOT_SQL),
    (snapshots.daily_snapshot_job, snapshots.DAILY_SNAPSHOT_JOB_SQL),
    (snapshots.snapshot_audit, snapshots.SNAPSHOT_AUDIT_SQL),
    (history.points_matrix, history.POINTS_MATRIX_SQL),
    (history.filtered_points_matrix, history.FILTERED_POINTS_MATRIX_SQL),
    (reports.filtered_report_rankings, reports.FILTERED_REPORT_RANKINGS_SQL),
    (reports.report_for_worker_and_branch, reports.REPORT_FOR_WORKER_AND_BRANCH_SQL),
    (history.wide_points_matrix, history.WIDE_POINTS_MATRIX_SQL),
    (history.page_status, history.PAGE_STATUS_SQL),
    (reports.stored_pick_daily_items, reports.PICK_DAILY_ITEMS_SQL),
    (scoring.operation_scores, scoring.OPERATION_SCORES_SQL),
    (operations.order_turnaround, operations.ORDER_TURNAROUND_SQL),
    (operations.pace_for_product_mix, operations.PACE_FOR_PRODUCT_MIX_SQL),
    (operations.items_due_for_count, operations.ITEMS_DUE_FOR_COUNT_SQL),
    (scoring.weight_change_preview, scoring.WEIGHT_CHANGE_PREVIEW_SQL),
    (closing.daily_close, closing.DAILY_CLOSE_SQL),
    (audits.ranking_name_conflicts, audits.RANKING_NAME_CONFLICTS_SQL),
    (audits.unreadable_values, audits.UNREADABLE_VALUES_SQL),
    (audits.worker_busy_time, audits.WORKER_BUSY_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_reversed_period_is_an_error(spark, data_dir):
    with pytest.raises(ValueError):
        scoring.period_leaderboard(spark, data_dir, start="2025-12-31", end="2025-01-01")


def test_matrix_totals_equal_history_totals(spark, data_dir):
    matrix = history.points_matrix(spark, data_dir).collect()
    total = {r.worker: r.points for r in matrix if r.day == "TOTAL"}
    totals = {r.worker: r.total for r in history.matrix_totals(spark, data_dir).collect()}
    assert total == pytest.approx(totals)
    days = history.score_history(spark, data_dir).select("day").distinct().count()
    assert len({r.day for r in matrix}) - 1 == days and len(matrix) == (days + 1) * len(totals)


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    con = duck(data_dir)
    exact = dict(con.execute(
        "SELECT CAST(DtInicioColetor AS DATE), count(DISTINCT coalesce(regexp_replace(Produto, '^\\s+|\\s+$', '', 'g'), 'None')) "
        "FROM pick_tasks WHERE DtInicioColetor IS NOT NULL GROUP BY 1").fetchall())
    approx = {r.day: r.approx_items for r in reports.approx_pick_daily_items(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact_workers = {
        r.worker: r.n for r in reports.counts(spark, data_dir).groupBy("worker").agg(
            F.count_distinct("item").alias("n")).collect()}
    approx_workers = {r.worker: r.approx_items for r in reports.approx_worker_distinct_items(spark, data_dir).collect()}
    assert approx_workers.keys() == exact_workers.keys()
    assert all(abs(approx_workers[w] - n) <= 0.05 * n for w, n in exact_workers.items())


def _section(df, subject, measures):
    out = {}
    for r in df.collect():
        for m in measures:
            v = r[m]
            out[(r["position"] if "position" in r else 0, r[subject] if subject else None, m)] = (
                None if v is None else float(v))
    return out


def test_operations_report_agrees_with_its_parts(spark, data_dir):
    report = rows_of(reports.operations_report(spark, data_dir))
    got = {}
    for section, position, subject, measure, value in report:
        got.setdefault(section, {})[(position, subject, measure)] = value
    start, end = reports.REPORT_START, reports.REPORT_END
    expected = {
        "picking": _section(reports.picking_report(spark, data_dir), None, reports.PICK_REPORT_COLUMNS),
        "counting": _section(reports.counting_report(spark, data_dir), None, reports.COUNT_REPORT_COLUMNS),
        "pick_workers": _section(reports.pick_worker_ranking(spark, data_dir, start, end), "worker",
                                 ["processes", "mean_minutes", "total_minutes", "distinct_items"]),
        "pick_products": _section(reports.pick_product_ranking(spark, data_dir, start, end), "product",
                                  ["processes", "mean_minutes"]),
        "count_workers": _section(reports.count_worker_ranking(spark, data_dir, start, end), "worker",
                                  ["processes", "mean_minutes", "total_minutes", "distinct_items"]),
        "count_groups": _section(reports.count_group_ranking(spark, data_dir, start, end), "count_group",
                                 ["processes", "mean_minutes", "distinct_items"]),
    }
    assert got.keys() == expected.keys()
    for section, values in expected.items():
        assert got[section].keys() == values.keys(), section
        for k, v in values.items():
            assert got[section][k] == pytest.approx(v, rel=1e-12, nan_ok=True) or (v is None and got[section][k] is None)


def test_operations_report_writes_no_facts(spark, data_dir):
    plan = reports.operations_report(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "_cur" in plan and "cube" not in plan
