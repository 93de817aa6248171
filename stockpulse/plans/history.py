"""Score-history jobs: daily points per worker, the matrix, its totals and the export."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from stockpulse.functions.formatting import format_day
from stockpulse.functions.times import as_date, local_minute, local_time, recent_window
from stockpulse.operators import activity
from stockpulse.operators import history as hist
from stockpulse.operators.leaderboard import leaderboard
from stockpulse.plans import sqltext as q
from stockpulse.plans.scoring import prepared_moves, scored
from stockpulse.session import fresh_dir, written
from stockpulse.sources import tables
from stockpulse.sources.exports import export_name, read_headed_csv, write_headed_csv

HISTORY_START = dt.date(2025, 3, 3)
HISTORY_END = dt.date(2025, 3, 16)
CHOSEN_BRANCHES = ("CD NORTE", "CD SUL")
YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2025, 12, 31)
MATRIX_BRANCHES = ("LOJA CENTRO", "LOJA PRAIA")
MATRIX_WORKERS = ("SÉFORA URQUIZA", "ÍTALO PESTANHA")
MEMBER_BRANCHES = ("CD LESTE", "CD NORTE")
MEMBER_WORKERS = ("MISLENO BETTONI", "ODALVO WANZELER")


def daily_scores(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    branches: Sequence[str] | None = None,
    workers: Sequence[str] | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Per day and worker: summed moves, points to two places and the label lists.

    Branches and workers are chosen before anything is summed; None means all.
    ``prepared_dir`` reads an ingested movement table instead of the raw rows.
    """
    rows = scored(spark, data_dir, start, end, branches, prepared_dir=prepared_dir)
    if workers is not None:
        rows = rows.where(F.col("conferente").isin(*workers)) if workers else rows.where(F.lit(False))
    return hist.daily_history(rows)


EXPORT_SCHEMA = StructType(
    [StructField("day", TimestampNTZType(), True), StructField("worker", StringType(), True)]
    + [StructField(n, DoubleType(), True) for n in ("moves", "points")]
    + [StructField(n, StringType(), True) for n in ("branch", "product_group", "brand", "curve")]
)


def history_export(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    out_dir: str | None = None,
    branches: Sequence[str] | None = None,
    workers: Sequence[str] | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Write the period's history, ordered by worker then day, as a headed export
    named after the period, and return what was written, read back."""
    start, end = as_date(start), as_date(end)
    folder = out_dir or fresh_dir(spark, "history-export")
    rows = hist.export_types(daily_scores(spark, data_dir, start, end, branches, workers, prepared_dir))
    path = write_headed_csv(rows, folder, export_name("history", start, end), ["worker", "day"])
    return read_headed_csv(spark, path, EXPORT_SCHEMA)


def score_history(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    out_dir: str | None = None,
    branches: Sequence[str] | None = None,
    workers: Sequence[str] | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """The period's history with days as dates, exported as ``history_export`` does."""
    exported = history_export(spark, data_dir, start, end, out_dir, branches, workers, prepared_dir)
    return exported.withColumn("day", F.to_date("day"))


def _history_sql(where: str) -> str:
    def labels(c: str) -> str:
        return f"coalesce(array_to_string(list_sort(list_distinct(list({c}) FILTER ({c} <> ''))), ', '), '')"

    return q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + f"""
SELECT data AS day, conferente AS worker, sum(movimentacoes) AS moves, {q.rint('sum(raw_points) / 10', 2)} AS points,
       {labels('local')} AS branch, {labels('grupo')} AS product_group, {labels('marca')} AS brand,
       {labels('curva')} AS curve
FROM scored WHERE {where}
GROUP BY data, conferente"""


SCORE_HISTORY_SQL = _history_sql("data BETWEEN DATE '2025-03-03' AND DATE '2025-03-16'")


def member_history(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    branches: Sequence[str] = MEMBER_BRANCHES,
    workers: Sequence[str] = MEMBER_WORKERS,
) -> DataFrame:
    """The history as the page shows it after its branch and worker filters."""
    return daily_scores(spark, data_dir, start, end, branches, workers)


MEMBER_HISTORY_SQL = _history_sql(
    "data BETWEEN DATE '2025-03-03' AND DATE '2025-03-16' AND local IN ('CD LESTE', 'CD NORTE') "
    "AND conferente IN ('MISLENO BETTONI', 'ODALVO WANZELER')"
)


def points_matrix(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    branches: Sequence[str] | None = None,
    workers: Sequence[str] | None = None,
) -> DataFrame:
    """Day-by-worker points in long form: gaps as 0, days as dd/MM/yyyy and a TOTAL row per worker.

    Only days and workers with movements that pass the filters appear.
    """
    return hist.points_matrix(written(daily_scores(spark, data_dir, start, end, branches, workers), "daily-scores"))


def wide_points_matrix(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    columns: Sequence[str] = MATRIX_WORKERS,
    branches: Sequence[str] | None = None,
) -> DataFrame:
    """The matrix as a page shows it: a row per active day and TOTAL, a column for each worker in ``columns``."""
    return hist.wide_matrix(points_matrix(spark, data_dir, start, end, branches), columns)


def filtered_points_matrix(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = YEAR_START,
    end: dt.date | str = YEAR_END,
    branches: Sequence[str] | None = MATRIX_BRANCHES,
    workers: Sequence[str] | None = MATRIX_WORKERS,
    out_dir: str | None = None,
) -> DataFrame:
    """The matrix of chosen branches and workers, computed from the export of the same history."""
    return hist.points_matrix(score_history(spark, data_dir, start, end, out_dir, branches, workers))


def _matrix_sql(history_sql: str) -> str:
    return f"""
WITH h AS ({history_sql})
SELECT strftime(d.day, '%d/%m/%Y') AS day, w.worker, coalesce(h.points, 0) AS points
FROM (SELECT DISTINCT day FROM h) d CROSS JOIN (SELECT DISTINCT worker FROM h) w
LEFT JOIN h ON h.day = d.day AND h.worker = w.worker
UNION ALL SELECT 'TOTAL', worker, {q.rint('sum(points)', 2)} FROM h GROUP BY worker"""


POINTS_MATRIX_SQL = _matrix_sql(SCORE_HISTORY_SQL)
FILTERED_POINTS_MATRIX_SQL = _matrix_sql(_history_sql(
    "data BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND local IN ('LOJA CENTRO', 'LOJA PRAIA') "
    "AND conferente IN ('SÉFORA URQUIZA', 'ÍTALO PESTANHA')"
))


def matrix_totals(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    branches: Sequence[str] | None = None,
    workers: Sequence[str] | None = None,
) -> DataFrame:
    """The matrix's TOTAL rows, with each worker's active days."""
    return hist.matrix_totals(daily_scores(spark, data_dir, start, end, branches, workers))


WIDE_POINTS_MATRIX_SQL = f"""
SELECT day, {', '.join(f"coalesce(sum(points) FILTER (worker = '{w}'), 0) AS w{i}" for i, w in enumerate(MATRIX_WORKERS))}
FROM ({POINTS_MATRIX_SQL}) GROUP BY day"""

MATRIX_TOTALS_SQL = (
    "SELECT worker, " + q.rint("sum(points)", 2) + " AS total, count(*) AS active_days FROM ("
    + SCORE_HISTORY_SQL + ") GROUP BY worker"
)


HISTORY_EXPORT_SQL = (
    "SELECT CAST(day AS TIMESTAMP) AS day, worker, moves, points, branch, product_group, brand, curve FROM ("
    + SCORE_HISTORY_SQL + ")"
)


HISTORY_AS_OF = dt.date(2025, 3, 20)


def history_default_window(spark: SparkSession, data_dir: str, as_of: dt.date | str = HISTORY_AS_OF) -> DataFrame:
    """The history page's default period for ``as_of`` (a week back through as_of, never
    before the 1st of its month) and the movement rows that period reads."""
    start, end = recent_window(as_date(as_of))
    moves = tables.scan_period(tables.raw_moves(spark, data_dir), start, end)
    return moves.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(start).alias("start"), F.lit(end).alias("end"), F.col("rows").cast("long")
    )


STATUS_NOW = dt.datetime(2025, 3, 15, 1, 30, 45, tzinfo=dt.timezone.utc)


def page_status(spark: SparkSession, data_dir: str, now: dt.datetime = STATUS_NOW, zone: str = "America/Sao_Paulo",
                out_dir: str | None = None) -> DataFrame:
    """Build the live board and the history page's table as of ``now``, and return their status lines.

    Each line has the days read, the refresh minute and time in ``zone``, and the movements read, counted while the
    page's own table is built (a lost executor's repeated tasks may count twice).  The tables are kept in ``out_dir``,
    as ``live`` and ``history``.
    """
    today, out = now.astimezone(ZoneInfo(zone)).date(), out_dir or fresh_dir(spark, "pages")
    instant = F.lit(now.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
    lines = None
    for page, (first, last), build in (("live", (today, today), leaderboard), ("history", recent_window(today), hist.daily_history)):
        seen = Observation(page)
        build(scored(spark, data_dir, first, last, seen=seen)).write.parquet(os.path.join(out, page))
        line = spark.range(1).select(
            F.lit(page).alias("page"), F.lit(first).alias("first_day"), F.lit(last).alias("last_day"),
            local_minute(instant, zone).alias("refresh_minute"),
            format_day(local_time(instant, zone), with_time=True).alias("updated_at"),
            F.format_number(F.lit(seen.get["rows"]), 0).alias("rows_read"))
        lines = line if lines is None else lines.unionByName(line)
    return lines


PAGE_STATUS_SQL = f"""
SELECT page, first_day, DATE '2025-03-14' AS last_day, TIMESTAMP '2025-03-14 22:30:00' AS refresh_minute,
       '14/03/2025 22:30:45' AS updated_at,
       {q.thousands("(SELECT count(*) FROM stock_moves WHERE CAST(DtNow AS DATE) BETWEEN first_day AND DATE '2025-03-14')", ",")} AS rows_read
FROM (VALUES ('live', DATE '2025-03-14'), ('history', DATE '2025-03-07')) AS p(page, first_day)"""

HISTORY_DEFAULT_WINDOW_SQL = """
SELECT DATE '2025-03-13' AS start, DATE '2025-03-20' AS "end", count(*) AS rows
FROM stock_moves WHERE CAST(DtNow AS DATE) BETWEEN DATE '2025-03-13' AND DATE '2025-03-20'"""


def history_worker_choices(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str = HISTORY_END,
    branches: Sequence[str] | None = CHOSEN_BRANCHES,
) -> DataFrame:
    """Worker choices of the history page: distinct cleaned workers after the branch filter."""
    moves = prepared_moves(spark, data_dir, start, end, branches)
    return activity.choices(moves.select(F.col("conferente").alias("worker")), "worker")


HISTORY_WORKER_CHOICES_SQL = q.with_ctes(q.MOVES) + """
SELECT CAST(row_number() OVER (ORDER BY conferente) AS INTEGER) AS position, conferente AS worker
FROM (SELECT DISTINCT conferente FROM moves
      WHERE data BETWEEN DATE '2025-03-03' AND DATE '2025-03-16' AND local IN ('CD NORTE', 'CD SUL'))"""


def history_branch_choices(
    spark: SparkSession, data_dir: str, start: dt.date | str = HISTORY_START, end: dt.date | str = HISTORY_END
) -> DataFrame:
    """Branch choices of the history page: distinct cleaned branches of the period."""
    moves = prepared_moves(spark, data_dir, start, end)
    return activity.choices(moves.select(F.col("local").alias("branch")), "branch")


HISTORY_BRANCH_CHOICES_SQL = q.with_ctes(q.MOVES) + """
SELECT CAST(row_number() OVER (ORDER BY local) AS INTEGER) AS position, local AS branch
FROM (SELECT DISTINCT local FROM moves WHERE data BETWEEN DATE '2025-03-03' AND DATE '2025-03-16')"""
