"""The catalogue of named jobs, for the command line and schedulers."""

from __future__ import annotations

from stockpulse.plans import audits, closing, history, ingest, operations, reports, scoring, snapshots, streams

JOBS = {
    f.__name__: f
    for f in (
        scoring.load_weights, scoring.scored_movements, scoring.period_leaderboard, scoring.live_leaderboard,
        scoring.podium, scoring.leaderboard_labels, scoring.monthly_leaderboard, scoring.branch_leaderboards,
        scoring.daily_leaderboards, scoring.lead_changes, scoring.branch_choices, scoring.unmatched_weight_keys, scoring.worker_scorecard,
        history.score_history, history.member_history, history.points_matrix, history.matrix_totals,
        history.history_export, history.history_default_window, history.history_worker_choices, history.history_branch_choices,
        reports.count_metrics, reports.pick_metrics, reports.pick_scan_metrics, reports.count_worker_ranking,
        reports.count_group_ranking, reports.pick_worker_ranking, reports.pick_scan_worker_ranking,
        reports.pick_product_ranking, reports.pick_scan_product_ranking, reports.pick_daily_extremes, reports.count_daily_extremes,
        reports.pick_daily_items, reports.count_daily_items, reports.pick_daily_volume,
        reports.approx_pick_daily_items, reports.approx_worker_distinct_items, reports.picking_report,
        reports.pick_scan_report, reports.counting_report, reports.pick_report_by_branch,
        reports.pick_report_by_worker, reports.count_report_by_worker, reports.pick_period_comparison,
        reports.count_period_comparison, reports.pick_worker_ranking_display, reports.count_worker_ranking_display,
        reports.pick_product_ranking_display, reports.count_group_ranking_display, reports.pick_report_display,
        reports.count_report_display, reports.operations_report, reports.report_date_bounds,
        reports.default_report_window, reports.report_worker_choices, reports.report_branch_choices,
        reports.rows_read, ingest.ingest_movements, ingest.ingest_counts, ingest.ingest_picks,
        snapshots.read_saved_snapshot, snapshots.snapshot_refresh, snapshots.stream_snapshot,
        snapshots.daily_snapshot_job, snapshots.snapshot_audit, streams.stream_leaderboard,
        history.filtered_points_matrix, reports.filtered_report_rankings, reports.report_for_worker_and_branch,
        history.wide_points_matrix, history.page_status, reports.stored_pick_daily_items, scoring.operation_scores,
        operations.order_turnaround, operations.pace_for_product_mix, operations.items_due_for_count,
        scoring.weight_change_preview, closing.daily_close, audits.ranking_name_conflicts, audits.unreadable_values, audits.worker_busy_time,
    )
}
