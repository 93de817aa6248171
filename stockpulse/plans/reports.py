"""Operations-report jobs over stock counts and picks.

Counts and picks are prepared once per job, reduced to the activity shape
and filtered to the report period; every measure is then a short chain of
aggregates.  Every job takes ``tables.Ingested`` in place of its data folder and
then reads the ingested tables, without cleaning text again.  The standard period is March 2025 for the report and the year
2025 for the single-table measures.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.formatting import format_change, format_duration, format_thousands
from stockpulse.functions.numbers import round_half_even
from stockpulse.functions.times import as_date, month_bounds, previous_period
from stockpulse.operators import activity, item_days
from stockpulse.operators.prepare import prepare_counts, prepare_picks
from stockpulse.plans import sqltext as q
from stockpulse.session import fresh_dir
from stockpulse.sources import schemas, tables

YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2025, 12, 31)
REPORT_START = dt.date(2025, 3, 1)
REPORT_END = dt.date(2025, 3, 31)
BOUNDS_AS_OF = dt.date(2025, 7, 6)
WINDOW_AS_OF = dt.date(2025, 3, 20)
LIVE_DAY = dt.date(2025, 3, 14)
HISTORY_START = dt.date(2025, 3, 3)
HISTORY_END = dt.date(2025, 3, 16)
TOP_PRODUCTS = 20
RANKING_BRANCH = "CROSSDOCK 1"
CHOSEN_WORKER = "Misleno Bettoni"
CHOSEN_BRANCH = "CD LESTE"

Day = dt.date | str
Period = tuple[dt.date, dt.date]


def counts(spark: SparkSession, data_dir: str | tables.Ingested) -> DataFrame:
    if isinstance(data_dir, tables.Ingested):
        return activity.count_activity(tables.ingested(spark, data_dir.counts, schemas.PREPARED_COUNTS))
    return activity.count_activity(prepare_counts(tables.raw_counts(spark, data_dir)))


def picks(spark: SparkSession, data_dir: str | tables.Ingested, mode: str = activity.FULL) -> DataFrame:
    if isinstance(data_dir, tables.Ingested):
        return activity.pick_activity(tables.ingested(spark, data_dir.picks, schemas.PREPARED_PICKS), mode)
    return activity.pick_activity(prepare_picks(tables.raw_picks(spark, data_dir)), mode)


# ---------------------------------------------------------------- time per task


def count_metrics(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """Mean, maximum and minimum minutes per completed stock count, and their number."""
    return activity.metrics(activity.in_period(counts(spark, data_dir), start, end, worker, branch))


def pick_metrics(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """As count_metrics for picks timed from the order's start to the scan's end."""
    return activity.metrics(activity.in_period(picks(spark, data_dir, mode), start, end, worker, branch))


def pick_scan_metrics(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """As pick_metrics with the scan's own duration."""
    return activity.metrics(activity.in_period(picks(spark, data_dir, activity.SCAN), start, end, worker, branch))


def _metrics_sql(cte: str, table: str, us: str) -> str:
    return q.with_ctes(cte) + f"""
SELECT coalesce(sum({us}) / count({us}) / 60000000.0, 0) AS mean_minutes,
       coalesce(max({us}) / 60000000.0, 0) AS max_minutes,
       coalesce(min({us}) / 60000000.0, 0) AS min_minutes, count({us}) AS completed
FROM {table} WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"""


COUNT_METRICS_SQL = _metrics_sql(q.COUNTS, "counts", "us")
PICK_METRICS_SQL = _metrics_sql(q.PICKS, "picks", "full_us")
PICK_SCAN_METRICS_SQL = _metrics_sql(q.PICKS, "picks", "scan_us")


# ---------------------------------------------------------------- rankings


def count_worker_ranking(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """Stock-count workers by completed counts: mean and total minutes, distinct item codes."""
    return activity.ranking(activity.in_period(counts(spark, data_dir), start, end, worker, branch), "worker")


def count_group_ranking(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """Count sessions (by description) by completed counts: mean minutes, distinct item codes."""
    rows = activity.in_period(counts(spark, data_dir), start, end, worker, branch)
    return activity.ranking(rows, "count_group", with_total=False)


def pick_worker_ranking(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """Picking workers by completed picks (full time): mean and total minutes, distinct products."""
    return activity.ranking(activity.in_period(picks(spark, data_dir, mode), start, end, worker, branch), "worker")


def pick_scan_worker_ranking(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """As pick_worker_ranking with scan durations."""
    return activity.ranking(activity.in_period(picks(spark, data_dir, activity.SCAN), start, end, worker, branch), "worker")


def pick_product_ranking(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    top_n: int | None = TOP_PRODUCTS, worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """The most often picked products and their mean full picking time."""
    return activity.product_ranking(activity.in_period(picks(spark, data_dir, mode), start, end, worker, branch), top_n)


def pick_scan_product_ranking(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    top_n: int | None = TOP_PRODUCTS, worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """The most often picked products and their mean scan time (scan start to scan end)."""
    return activity.product_ranking(activity.in_period(picks(spark, data_dir, activity.SCAN), start, end, worker, branch), top_n)


def _ranking_sql(cte: str, table: str, us: str, key: str, item: str, total: bool = True, items: bool = True) -> str:
    cols = [f"{q.rint(f'(sum({us}) / count({us})) / 60000000.0', 4)} AS mean_minutes"]
    if total:
        cols.append(f"{q.rint(f'sum({us}) / 60000000.0', 4)} AS total_minutes")
    if items:
        cols.append(f"count(DISTINCT {item}) AS distinct_items")
    return q.with_ctes(cte) + f"""
SELECT CAST(row_number() OVER (ORDER BY count({us}) DESC, {key}) AS INTEGER) AS position, {key},
       count({us}) AS processes, {', '.join(cols)}
FROM {table} WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY {key} HAVING count({us}) > 0"""


COUNT_WORKER_RANKING_SQL = _ranking_sql(q.COUNTS, "counts", "us", "worker", "item_code")
COUNT_GROUP_RANKING_SQL = _ranking_sql(q.COUNTS, "counts", "us", "count_group", "item_code", total=False)
PICK_WORKER_RANKING_SQL = _ranking_sql(q.PICKS, "picks", "full_us", "worker", "product")
PICK_SCAN_WORKER_RANKING_SQL = _ranking_sql(q.PICKS, "picks", "scan_us", "worker", "product")
PICK_SCAN_PRODUCT_RANKING_SQL = (
    "SELECT * FROM ("
    + _ranking_sql(q.PICKS, "picks", "scan_us", "product", "product", total=False, items=False)
    + ") WHERE position <= 20"
)
PICK_PRODUCT_RANKING_SQL = (
    "SELECT * FROM ("
    + _ranking_sql(q.PICKS, "picks", "full_us", "product", "product", total=False, items=False)
    + ") WHERE position <= 20"
)


# ---------------------------------------------------------------- daily measures


def pick_daily_extremes(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """Overall and mean daily extremes of full picking time."""
    return activity.daily_extremes(activity.in_period(picks(spark, data_dir, mode), start, end, worker, branch))


def count_daily_extremes(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """Overall and mean daily extremes of stock-count time."""
    return activity.daily_extremes(activity.in_period(counts(spark, data_dir), start, end, worker, branch))


def _extremes_sql(cte: str, table: str, us: str) -> str:
    return q.with_ctes(cte) + f""", d AS (
  SELECT day, max({us}) AS mx, min({us}) AS mn FROM {table}
  WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND {us} IS NOT NULL GROUP BY day)
SELECT coalesce(max(mx) / 60000000.0, 0) AS max_minutes, coalesce(avg(mx) / 60000000.0, 0) AS mean_daily_max,
       coalesce(min(mn) / 60000000.0, 0) AS min_minutes, coalesce(avg(mn) / 60000000.0, 0) AS mean_daily_min
FROM d"""


PICK_DAILY_EXTREMES_SQL = _extremes_sql(q.PICKS, "picks", "full_us")
COUNT_DAILY_EXTREMES_SQL = _extremes_sql(q.COUNTS, "counts", "us")


def pick_daily_items(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """Distinct products per active day: mean, maximum and the number of active days."""
    return activity.daily_items(activity.in_period(picks(spark, data_dir, mode), start, end, worker, branch))


def stored_pick_daily_items(
    spark: SparkSession, data_dir: str | tables.Ingested, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None, items_dir: str | None = None,
) -> DataFrame:
    """As pick_daily_items, from bitmaps of each day's products; exact, and without reading the picks again.

    ``items_dir`` names bitmaps stored earlier (``item_days.store``).  Without it, those of all picks are stored first.
    """
    if items_dir is None:
        items_dir = fresh_dir(spark, "item-days")
        item_days.store(picks(spark, data_dir), items_dir)
    days = activity.in_period(item_days.stored(spark, items_dir), start, end, worker, branch)
    return activity.items_summary(item_days.items_per_day(days))


def count_daily_items(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """Distinct item codes per active day: mean, maximum and the number of active days."""
    return activity.daily_items(activity.in_period(counts(spark, data_dir), start, end, worker, branch))


def _items_sql(cte: str, table: str, item: str) -> str:
    return q.with_ctes(cte) + f""", d AS (
  SELECT day, count(DISTINCT {item}) AS n FROM {table}
  WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY day)
SELECT coalesce(avg(n), 0) AS mean_daily_items, coalesce(max(n), 0) AS max_daily_items, count(*) AS active_days
FROM d"""


PICK_DAILY_ITEMS_SQL = _items_sql(q.PICKS, "picks", "product")
COUNT_DAILY_ITEMS_SQL = _items_sql(q.COUNTS, "counts", "item_code")


def pick_daily_volume(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """Total picks, the busiest day's picks, active days and picks per active day."""
    return activity.daily_volume(activity.in_period(picks(spark, data_dir, mode), start, end, worker, branch))


PICK_DAILY_VOLUME_SQL = q.with_ctes(q.PICKS) + """, d AS (
  SELECT day, count(*) AS n FROM picks WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY day)
SELECT coalesce(sum(n), 0) AS total_picks, coalesce(max(n), 0) AS busiest_day_picks, count(*) AS active_days,
       coalesce(sum(n) / count(*), 0) AS picks_per_active_day
FROM d"""


def approx_pick_daily_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: estimated distinct products picked (within a few percent) and exact rows."""
    return activity.approx_daily_items(picks(spark, data_dir)).select(
        "day", "approx_items", F.col("rows").cast("long")
    )


def approx_worker_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-count worker: estimated distinct item codes over all sessions and exact rows."""
    return activity.approx_items_by(counts(spark, data_dir), "worker").select(
        "worker", "approx_items", F.col("rows").cast("long")
    )


# ---------------------------------------------------------------- period reports

PICK_REPORT_COLUMNS = [
    "mean_minutes", "max_minutes", "total_picks", "busiest_day_picks", "active_days", "picks_per_active_day",
    "mean_daily_items", "max_daily_items", "rows_change_pct", "duration_change_pct", "items_change_pct",
]
COUNT_REPORT_COLUMNS = [
    "mean_minutes", "max_minutes", "completed", "mean_daily_max_minutes", "mean_daily_items", "max_daily_items",
    "rows_change_pct", "duration_change_pct", "items_change_pct",
]


def _period_args(start, end, previous):
    start, end = as_date(start), as_date(end)
    return start, end, previous if previous is not None else previous_period(start, end)


def pick_summary(rows: DataFrame, start, end, previous, by=()) -> DataFrame:
    """The picking report's columns over pick activity rows (per ``by`` group when given)."""
    return _pick_columns(activity.period_summary(rows, start, end, previous, by), by)


def _pick_columns(summary: DataFrame, by=()) -> DataFrame:
    return summary.select(
        *by,
        "mean_minutes", "max_minutes",
        F.col("total_rows").alias("total_picks"),
        F.col("busiest_day_rows").alias("busiest_day_picks"),
        "active_days",
        F.col("rows_per_active_day").alias("picks_per_active_day"),
        "mean_daily_items", "max_daily_items", "rows_change_pct", "duration_change_pct", "items_change_pct",
    )


def count_summary(rows: DataFrame, start, end, previous, by=()) -> DataFrame:
    """The counting report's columns over count activity rows (per ``by`` group when given)."""
    summary = activity.period_summary(rows, start, end, previous, by)
    return summary.select(*by, *COUNT_REPORT_COLUMNS)


def picking_report(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None, worker: str | None = None, branch: str | None = None,
    mode: str = activity.FULL,
) -> DataFrame:
    """The picking summary against the equally long previous period, from one pass over the picks."""
    start, end, previous = _period_args(start, end, previous)
    rows = _filtered(picks(spark, data_dir, mode), worker, branch)
    return pick_summary(rows, start, end, previous)


def pick_scan_report(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None, worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """The picking summary with scan durations (scan start to scan end) instead of full ones."""
    start, end, previous = _period_args(start, end, previous)
    rows = _filtered(picks(spark, data_dir, activity.SCAN), worker, branch)
    return pick_summary(rows, start, end, previous)


def counting_report(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None, worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """The stock-count summary against the equally long previous period, in one pass."""
    start, end, previous = _period_args(start, end, previous)
    rows = _filtered(counts(spark, data_dir), worker, branch)
    return count_summary(rows, start, end, previous)


def _filtered(rows: DataFrame, worker: str | None, branch: str | None) -> DataFrame:
    if worker is not None:
        rows = rows.where(F.col("worker") == worker)
    if branch is not None and "branch" in rows.columns:
        rows = rows.where(F.col("branch") == branch)
    return rows


def pick_report_by_branch(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None,
) -> DataFrame:
    """The picking summary for every branch, as if each were chosen in turn."""
    start, end, previous = _period_args(start, end, previous)
    rows = picks(spark, data_dir)
    if "branch" not in rows.columns:
        rows = rows.withColumn("branch", F.lit(None).cast("string"))
    rows = rows.where(F.col("branch").isNotNull())
    return pick_summary(rows, start, end, previous, by=("branch",))


def pick_report_by_worker(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None,
) -> DataFrame:
    """The picking summary for every worker, as if each were chosen in turn."""
    start, end, previous = _period_args(start, end, previous)
    return pick_summary(picks(spark, data_dir), start, end, previous, by=("worker",))


def count_report_by_worker(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None,
) -> DataFrame:
    """The stock-count summary for every worker, as if each were chosen in turn."""
    start, end, previous = _period_args(start, end, previous)
    return count_summary(counts(spark, data_dir), start, end, previous, by=("worker",))


def _comparison(summary: DataFrame) -> DataFrame:
    measures = [
        ("rows", "total_rows", "previous_rows", "rows_change_pct"),
        ("mean_minutes", "mean_minutes", "previous_mean_minutes", "duration_change_pct"),
        ("mean_daily_items", "mean_daily_items", "previous_mean_daily_items", "items_change_pct"),
    ]
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col(c).cast("double").alias("current"),
            F.col(p).cast("double").alias("previous"),
            F.col(pct).alias("change_pct"),
        )
        for m, c, p, pct in measures
    ])
    return summary.select(F.explode(rows).alias("m")).select("m.*")


def pick_period_comparison(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None,
) -> DataFrame:
    """Rows, mean full time and mean daily distinct products against the previous period."""
    start, end, previous = _period_args(start, end, previous)
    return _comparison(activity.period_summary(picks(spark, data_dir), start, end, previous))


def count_period_comparison(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None,
) -> DataFrame:
    """Rows, mean time and mean daily distinct item codes against the previous period."""
    start, end, previous = _period_args(start, end, previous)
    return _comparison(activity.period_summary(counts(spark, data_dir), start, end, previous))


def _report_ctes(cte: str, table: str, us: str, item: str, by: str | None = None) -> str:
    """The report's daily rows of both periods and their one conditional aggregate ``a``."""
    g = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    not_null = f"AND {by} IS NOT NULL" if by == "branch" else ""
    daily = f"""d AS (
  SELECT {g}day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AS cur, day, count(*) AS n, count({us}) AS done,
         sum({us}) AS s, max({us}) AS mx, count(DISTINCT {item}) AS items
  FROM {table} WHERE day BETWEEN DATE '2025-01-29' AND DATE '2025-03-31' {not_null}
  GROUP BY {g}cur, day),
a AS (
  SELECT {g}coalesce(sum(s) FILTER (cur) / sum(done) FILTER (cur) / 60000000.0, 0) AS mean_minutes,
         coalesce(max(mx) FILTER (cur) / 60000000.0, 0) AS max_minutes,
         coalesce(sum(done) FILTER (cur), 0) AS completed,
         coalesce(avg(mx) FILTER (cur) / 60000000.0, 0) AS mean_daily_max_minutes,
         coalesce(sum(n) FILTER (cur), 0) AS total_picks, coalesce(max(n) FILTER (cur), 0) AS busiest_day_picks,
         count(*) FILTER (cur) AS active_days,
         coalesce(sum(n) FILTER (cur) / count(*) FILTER (cur), 0) AS picks_per_active_day,
         coalesce(avg(items) FILTER (cur), 0) AS mean_daily_items,
         coalesce(max(items) FILTER (cur), 0) AS max_daily_items,
         coalesce(sum(n) FILTER (NOT cur), 0) AS p_rows,
         coalesce(sum(s) FILTER (NOT cur) / sum(done) FILTER (NOT cur) / 60000000.0, 0) AS p_mean,
         coalesce(avg(items) FILTER (NOT cur), 0) AS p_items
  FROM d {grp})"""
    return q.with_ctes(cte, daily)


def _change(c: str, p: str) -> str:
    return f"CASE WHEN {p} <> 0 THEN ({c} - {p}) / {p} * 100.0 END"


def _report_sql(cte: str, table: str, us: str, item: str, by: str | None = None, counting: bool = False) -> str:
    g = f"{by}, " if by else ""
    if counting:
        cols = "mean_minutes, max_minutes, completed, mean_daily_max_minutes, mean_daily_items, max_daily_items"
    else:
        cols = ("mean_minutes, max_minutes, total_picks, busiest_day_picks, active_days, picks_per_active_day, "
                "mean_daily_items, max_daily_items")
    changes = (
        f"{_change('total_picks', 'p_rows')} AS rows_change_pct, "
        f"{_change('mean_minutes', 'p_mean')} AS duration_change_pct, "
        f"{_change('mean_daily_items', 'p_items')} AS items_change_pct"
    )
    return _report_ctes(cte, table, us, item, by) + f"SELECT {g}{cols}, {changes} FROM a"


PICKING_REPORT_SQL = _report_sql(q.PICKS, "picks", "full_us", "product")
PICK_SCAN_REPORT_SQL = _report_sql(q.PICKS, "picks", "scan_us", "product")
COUNTING_REPORT_SQL = _report_sql(q.COUNTS, "counts", "us", "item_code", counting=True)
PICK_REPORT_BY_BRANCH_SQL = _report_sql(q.PICKS, "picks", "full_us", "product", by="branch")
PICK_REPORT_BY_WORKER_SQL = _report_sql(q.PICKS, "picks", "full_us", "product", by="worker")
COUNT_REPORT_BY_WORKER_SQL = _report_sql(q.COUNTS, "counts", "us", "item_code", by="worker", counting=True)


def _comparison_sql(cte: str, table: str, us: str, item: str) -> str:
    return _report_ctes(cte, table, us, item) + f"""
SELECT 'rows' AS measure, CAST(total_picks AS DOUBLE) AS current, CAST(p_rows AS DOUBLE) AS previous,
       {_change('total_picks', 'p_rows')} AS change_pct FROM a
UNION ALL SELECT 'mean_minutes', mean_minutes, p_mean, {_change('mean_minutes', 'p_mean')} FROM a
UNION ALL SELECT 'mean_daily_items', mean_daily_items, p_items, {_change('mean_daily_items', 'p_items')} FROM a"""


PICK_PERIOD_COMPARISON_SQL = _comparison_sql(q.PICKS, "picks", "full_us", "product")
COUNT_PERIOD_COMPARISON_SQL = _comparison_sql(q.COUNTS, "counts", "us", "item_code")


# ---------------------------------------------------------------- display text


def _display_ranking(ranking: DataFrame, name: str, total: bool = True, items: bool = True) -> DataFrame:
    cols = [F.col("position"), F.col(name), format_thousands("processes").alias("processes")]
    if items:
        cols.append(format_thousands("distinct_items").alias("distinct_items"))
    cols.append(format_duration("mean_minutes").alias("mean_time"))
    if total:
        cols.append(format_duration("total_minutes").alias("total_time"))
    return ranking.select(*cols)


def pick_worker_ranking_display(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """The picking worker ranking as display text."""
    return _display_ranking(pick_worker_ranking(spark, data_dir, start, end, worker, branch, mode), "worker")


def count_worker_ranking_display(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """The stock-count worker ranking as display text."""
    return _display_ranking(count_worker_ranking(spark, data_dir, start, end, worker, branch), "worker")


def pick_product_ranking_display(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    top_n: int | None = TOP_PRODUCTS, worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """The top picked products as display text."""
    ranked = pick_product_ranking(spark, data_dir, start, end, top_n, worker, branch, mode)
    return _display_ranking(ranked, "product", total=False, items=False)


def count_group_ranking_display(
    spark: SparkSession, data_dir: str, start: Day = YEAR_START, end: Day = YEAR_END,
    worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """The count-session ranking as display text."""
    return _display_ranking(count_group_ranking(spark, data_dir, start, end, worker, branch), "count_group", total=False)


def _display_sql(ranking_sql: str, name: str, total: bool = True, items: bool = True) -> str:
    cols = [f"position, {name}", f"{q.thousands('processes')} AS processes"]
    if items:
        cols.append(f"{q.thousands('distinct_items')} AS distinct_items")
    cols.append(f"{q.hhmmss('mean_minutes')} AS mean_time")
    if total:
        cols.append(f"{q.hhmmss('total_minutes')} AS total_time")
    return f"SELECT {', '.join(cols)} FROM ({ranking_sql})"


PICK_WORKER_RANKING_DISPLAY_SQL = _display_sql(PICK_WORKER_RANKING_SQL, "worker")
COUNT_WORKER_RANKING_DISPLAY_SQL = _display_sql(COUNT_WORKER_RANKING_SQL, "worker")
PICK_PRODUCT_RANKING_DISPLAY_SQL = _display_sql(PICK_PRODUCT_RANKING_SQL, "product", total=False, items=False)
COUNT_GROUP_RANKING_DISPLAY_SQL = _display_sql(COUNT_GROUP_RANKING_SQL, "count_group", total=False)


def pick_report_display(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None, worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """The picking summary cards as one row of text."""
    r = picking_report(spark, data_dir, start, end, previous, worker, branch, mode)
    return r.select(
        format_duration("mean_minutes").alias("mean_time"),
        format_duration("max_minutes").alias("max_time"),
        format_thousands("total_picks").alias("total_picks"),
        format_thousands("busiest_day_picks").alias("busiest_day_picks"),
        format_thousands("active_days").alias("active_days"),
        format_thousands(round_half_even("picks_per_active_day")).alias("picks_per_active_day"),
        format_thousands(round_half_even("mean_daily_items")).alias("mean_daily_items"),
        format_thousands("max_daily_items").alias("max_daily_items"),
        format_change("rows_change_pct").alias("rows_change"),
        format_change("duration_change_pct").alias("duration_change"),
        format_change("items_change_pct").alias("items_change"),
    )


def count_report_display(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None, worker: str | None = None, branch: str | None = None,
) -> DataFrame:
    """The stock-count summary cards as one row of text."""
    r = counting_report(spark, data_dir, start, end, previous, worker, branch)
    return r.select(
        format_duration("mean_minutes").alias("mean_time"),
        format_duration("max_minutes").alias("max_time"),
        format_duration("mean_daily_max_minutes").alias("mean_daily_max_time"),
        format_thousands("completed").alias("completed"),
        format_thousands(round_half_even("mean_daily_items")).alias("mean_daily_items"),
        format_thousands("max_daily_items").alias("max_daily_items"),
        format_change("rows_change_pct").alias("rows_change"),
        format_change("duration_change_pct").alias("duration_change"),
        format_change("items_change_pct").alias("items_change"),
    )


PICK_REPORT_DISPLAY_SQL = f"""
SELECT {q.hhmmss('mean_minutes')} AS mean_time, {q.hhmmss('max_minutes')} AS max_time,
       {q.thousands('total_picks')} AS total_picks, {q.thousands('busiest_day_picks')} AS busiest_day_picks,
       {q.thousands('active_days')} AS active_days, {q.thousands(q.rint('picks_per_active_day'))} AS picks_per_active_day,
       {q.thousands(q.rint('mean_daily_items'))} AS mean_daily_items, {q.thousands('max_daily_items')} AS max_daily_items,
       {q.change('rows_change_pct')} AS rows_change, {q.change('duration_change_pct')} AS duration_change,
       {q.change('items_change_pct')} AS items_change
FROM ({PICKING_REPORT_SQL})"""

COUNT_REPORT_DISPLAY_SQL = f"""
SELECT {q.hhmmss('mean_minutes')} AS mean_time, {q.hhmmss('max_minutes')} AS max_time,
       {q.hhmmss('mean_daily_max_minutes')} AS mean_daily_max_time, {q.thousands('completed')} AS completed,
       {q.thousands(q.rint('mean_daily_items'))} AS mean_daily_items, {q.thousands('max_daily_items')} AS max_daily_items,
       {q.change('rows_change_pct')} AS rows_change, {q.change('duration_change_pct')} AS duration_change,
       {q.change('items_change_pct')} AS items_change
FROM ({COUNTING_REPORT_SQL})"""


# ---------------------------------------------------------------- the whole report


def _cubes(picked: DataFrame, counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One aggregate each of tagged picks and counts, for all summaries and rankings of a report."""
    return (activity.report_cube(picked.withColumn("product", F.col("item")), ["worker", "product"]),
            activity.report_cube(counted, ["worker", "count_group"]))


def _rankings(picked: DataFrame, counted: DataFrame, top_n: int | None) -> DataFrame:
    """The report's four rankings from its cubes, one row per ranking and position."""
    parts = [
        ("pick_workers", "worker", activity.cube_ranking(picked, "worker")),
        ("pick_products", "product", activity.cube_ranking(picked, "product", False, False, top_n)),
        ("count_workers", "worker", activity.cube_ranking(counted, "worker")),
        ("count_groups", "count_group", activity.cube_ranking(counted, "count_group", with_total=False)),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.withColumnRenamed(name, "name").withColumn("ranking", F.lit(ranking)) for ranking, name, df in parts
    ]).select("ranking", "position", "name", "processes", "mean_minutes", "total_minutes", "distinct_items")


def filtered_report_rankings(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    worker: str | None = None, branch: str | None = RANKING_BRANCH, mode: str = activity.SCAN,
    top_n: int | None = TOP_PRODUCTS,
) -> DataFrame:
    """All four rankings after the report's filters: workers, products and sessions of the rows that remain.

    ``top_n`` limits the products only.  Totals are null for products and sessions, distinct items for products.
    """
    rows = [activity.in_period(df, start, end, worker, branch).withColumn("_cur", F.lit(True))
            for df in (picks(spark, data_dir, mode), counts(spark, data_dir))]
    return _rankings(*_cubes(*rows), top_n)


def _filtered_rankings_sql() -> str:
    def part(ranking: str, cte: str, us: str, key: str, item: str | None, total: bool) -> str:
        return f"""
SELECT '{ranking}' AS ranking, CAST(row_number() OVER (ORDER BY count({us}) DESC, {key}) AS INTEGER) AS position,
       {key} AS name, count({us}) AS processes, {q.rint(f'(sum({us}) / count({us})) / 60000000.0', 4)} AS mean_minutes,
       {q.rint(f'sum({us}) / 60000000.0', 4) if total else 'NULL'} AS total_minutes,
       {f'count(DISTINCT {item})' if item else 'NULL'} AS distinct_items
FROM {cte} WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' {"AND branch = 'CROSSDOCK 1'" if cte == 'picks' else ''}
GROUP BY {key} HAVING count({us}) > 0"""

    return q.with_ctes(q.PICKS, q.COUNTS) + " UNION ALL ".join([
        part("pick_workers", "picks", "scan_us", "worker", "product", True),
        "SELECT * FROM (" + part("pick_products", "picks", "scan_us", "product", None, False) + ") WHERE position <= 20",
        part("count_workers", "counts", "us", "worker", "item_code", True),
        part("count_groups", "counts", "us", "count_group", "item_code", False),
    ])


FILTERED_REPORT_RANKINGS_SQL = _filtered_rankings_sql()

SUMMARY_COLUMNS = [
    "mean_minutes", "max_minutes", "mean_daily_max_minutes", "total_rows", "completed", "busiest_day_rows",
    "active_days", "rows_per_active_day", "mean_daily_items", "max_daily_items", "rows_change_pct",
    "duration_change_pct", "items_change_pct",
]


def report_for_worker_and_branch(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None, worker: str | None = CHOSEN_WORKER, branch: str | None = CHOSEN_BRANCH,
    mode: str = activity.FULL,
) -> DataFrame:
    """One summary row each for picks and counts of a chosen worker and branch.

    The branch restricts only a table that has branches, so counts usually stay whole.
    """
    start, end, previous = _period_args(start, end, previous)

    def summary(source: str, rows: DataFrame) -> DataFrame:
        kept = activity.period_summary(_filtered(rows, worker, branch), start, end, previous)
        return kept.select(F.lit(source).alias("source"), *SUMMARY_COLUMNS)

    return summary("picks", picks(spark, data_dir, mode)).unionByName(summary("counts", counts(spark, data_dir)))


def _chosen_report_sql(source: str, cte: str, us: str, item: str, where: str) -> str:
    cols = ("mean_minutes, max_minutes, mean_daily_max_minutes, total_picks AS total_rows, completed, "
            "busiest_day_picks AS busiest_day_rows, active_days, picks_per_active_day AS rows_per_active_day, "
            "mean_daily_items, max_daily_items")
    kept = f"kept AS (SELECT * FROM {source} WHERE {where})"
    return _report_ctes(f"{cte}, {kept}", "kept", us, item) + (
        f"SELECT '{source}' AS source, {cols}, {_change('total_picks', 'p_rows')} AS rows_change_pct, "
        f"{_change('mean_minutes', 'p_mean')} AS duration_change_pct, "
        f"{_change('mean_daily_items', 'p_items')} AS items_change_pct FROM a")


REPORT_FOR_WORKER_AND_BRANCH_SQL = (
    "SELECT * FROM (" + _chosen_report_sql("picks", q.PICKS, "full_us", "product",
                                           "worker = 'Misleno Bettoni' AND branch = 'CD LESTE'")
    + ") UNION ALL SELECT * FROM ("
    + _chosen_report_sql("counts", q.COUNTS, "us", "item_code", "worker = 'Misleno Bettoni'") + ")"
)


def operations_report(
    spark: SparkSession, data_dir: str, start: Day = REPORT_START, end: Day = REPORT_END,
    previous: Period | None = None, top_n: int | None = TOP_PRODUCTS,
    worker: str | None = None, branch: str | None = None, mode: str = activity.FULL,
) -> DataFrame:
    """The whole operations report in long form: one row per (section, position, subject, measure).

    Sections: 'picking' and 'counting' summaries (position 0, no subject), and
    the 'pick_workers', 'pick_products', 'count_workers' and 'count_groups'
    rankings over the current period.  Worker, branch and duration mode apply
    to every section.  Picks and counts are each read and aggregated once.
    """
    start, end, previous = _period_args(start, end, previous)

    def measures(names: list[str]) -> F.Column:
        return F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in names])

    def summary(section: str, df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.lit(0).alias("position"),
                         F.lit(None).cast("string").alias("subject"), F.inline(measures(names)))

    picked, counted = _cubes(*[activity.tag_periods(_filtered(df, worker, branch), start, end, previous)
                               for df in (picks(spark, data_dir, mode), counts(spark, data_dir))])
    ranked = _rankings(picked, counted, top_n)
    picking, counting = (activity.summary_from_daily(activity.cube_days(cube)) for cube in (picked, counted))
    given = F.filter(measures(["processes", "mean_minutes", "total_minutes", "distinct_items"]),
                     lambda m: m["value"].isNotNull())
    return (
        summary("picking", _pick_columns(picking), PICK_REPORT_COLUMNS)
        .unionByName(summary("counting", counting, COUNT_REPORT_COLUMNS))
        .unionByName(ranked.select(F.col("ranking").alias("section"), "position", F.col("name").alias("subject"),
                                   F.inline(given)))
    )


# ---------------------------------------------------------------- filter choices and bounds


def report_date_bounds(spark: SparkSession, data_dir: str, as_of: Day = BOUNDS_AS_OF) -> DataFrame:
    """Earliest and latest activity day over counts and picks; an empty table
    contributes the first and last day of as_of's month instead."""
    first, last = month_bounds(as_date(as_of))

    def bounds(df: DataFrame) -> DataFrame:
        return df.agg(
            F.coalesce(F.min("day"), F.lit(first)).alias("lo"), F.coalesce(F.max("day"), F.lit(last)).alias("hi")
        )

    both = bounds(counts(spark, data_dir).select("day")).unionByName(bounds(picks(spark, data_dir).select("day")))
    return both.agg(F.min("lo").alias("first_day"), F.max("hi").alias("last_day"))


REPORT_DATE_BOUNDS_SQL = q.with_ctes(q.COUNTS, q.PICKS) + """
SELECT min(lo) AS first_day, max(hi) AS last_day FROM (
  SELECT coalesce(min(day), DATE '2025-07-01') AS lo, coalesce(max(day), DATE '2025-07-31') AS hi FROM counts
  UNION ALL
  SELECT coalesce(min(day), DATE '2025-07-01'), coalesce(max(day), DATE '2025-07-31') FROM picks)"""


def default_report_window(spark: SparkSession, data_dir: str, as_of: Day = WINDOW_AS_OF) -> DataFrame:
    """The report's default period: as_of's month clamped to the data, and the previous period.

    When all data precede the month the start falls after the end; that
    default is reported as an empty period rather than an error.
    """
    as_of = as_date(as_of)
    first, last = month_bounds(as_of)
    b = report_date_bounds(spark, data_dir, as_of)
    start = F.greatest(F.col("first_day"), F.lit(first))
    end = F.least(F.col("last_day"), F.lit(last))
    w = b.select(start.alias("start"), end.alias("end"))
    return w.select(
        "start",
        "end",
        F.date_sub("start", F.datediff("end", "start") + 1).alias("previous_start"),
        F.date_sub("start", 1).alias("previous_end"),
        (F.col("start") > F.col("end")).alias("empty"),
    )


DEFAULT_REPORT_WINDOW_SQL = (
    "WITH b AS (" + REPORT_DATE_BOUNDS_SQL.replace("DATE '2025-07-01'", "DATE '2025-03-01'")
    .replace("DATE '2025-07-31'", "DATE '2025-03-31'") + """),
w AS (SELECT greatest(first_day, DATE '2025-03-01') AS start, least(last_day, DATE '2025-03-31') AS "end" FROM b)
SELECT start, "end", CAST(start - INTERVAL (date_diff('day', start, "end") + 1) DAY AS DATE) AS previous_start,
       CAST(start - INTERVAL 1 DAY AS DATE) AS previous_end, start > "end" AS empty FROM w"""
)


def report_worker_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker choices: sorted distinct workers of counts and picks together ('Ana' and 'ana' differ)."""
    both = counts(spark, data_dir).select("worker").union(picks(spark, data_dir).select("worker"))
    return activity.choices(both, "worker")


REPORT_WORKER_CHOICES_SQL = q.with_ctes(q.COUNTS, q.PICKS) + """
SELECT CAST(row_number() OVER (ORDER BY worker) AS INTEGER) AS position, worker
FROM (SELECT worker FROM counts UNION SELECT worker FROM picks)"""


def report_branch_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch choices: distinct non-null branches of any table that has a branch column."""
    sources = [counts(spark, data_dir), picks(spark, data_dir)]
    with_branch = [df.select("branch") for df in sources if "branch" in df.columns]
    both = spark.createDataFrame([], "branch string")
    for df in with_branch:
        both = both.union(df)
    return activity.choices(both, "branch")


REPORT_BRANCH_CHOICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY filial) AS INTEGER) AS position, filial AS branch
FROM (SELECT DISTINCT filial FROM pick_tasks WHERE filial IS NOT NULL)"""


def rows_read(
    spark: SparkSession, data_dir: str, as_of: Day = LIVE_DAY, start: Day = HISTORY_START, end: Day = HISTORY_END
) -> DataFrame:
    """Rows loaded by each source read, before any branch or worker filter."""
    moves = tables.raw_moves(spark, data_dir)
    parts = [
        ("live", tables.scan_day(moves, as_of)),
        ("history", tables.scan_period(moves, start, end)),
        ("counts", tables.raw_counts(spark, data_dir)),
        ("picks", tables.raw_picks(spark, data_dir)),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


ROWS_READ_SQL = """
SELECT 'live' AS source, count(*) AS rows FROM stock_moves WHERE CAST(DtNow AS DATE) = DATE '2025-03-14'
UNION ALL SELECT 'history', count(*) FROM stock_moves
  WHERE CAST(DtNow AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-16'
UNION ALL SELECT 'counts', count(*) FROM count_tasks
UNION ALL SELECT 'picks', count(*) FROM pick_tasks"""
