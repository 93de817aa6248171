"""Closing days: storing anew all that belongs to recent days, so that late rows are included."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.times import as_date
from stockpulse.operators.prepare import prepare_counts, prepare_movements, prepare_picks
from stockpulse.plans import sqltext as q
from stockpulse.plans.history import daily_scores
from stockpulse.session import fresh_dir
from stockpulse.sources import tables
from stockpulse.sources.exports import write_by_day

FIRST, LAST = dt.date(2025, 3, 12), dt.date(2025, 3, 14)


def daily_close(spark: SparkSession, data_dir: str, first: dt.date | str = FIRST, last: dt.date | str = LAST,
                out_dir: str | None = None) -> DataFrame:
    """Store the prepared movements, picks and counts and the scores of each day from ``first`` to ``last``.

    What ``out_dir`` held for a day is replaced as a whole, and other days stay, so closing again changes nothing but
    what arrived late.  A day keeps what was stored for it if the source has no rows of it any more.  Returned are the
    stored rows and distinct workers per day and table, zeros included.
    """
    first, last, out = as_date(first), as_date(last), out_dir or fresh_dir(spark, "closed-days")

    def period(raw: DataFrame, ts: str) -> DataFrame:
        return tables.scan_period(raw, first, last, ts)

    stores = {
        "movements": (prepare_movements(period(tables.raw_moves(spark, data_dir), "DtNow")), "data", "conferente"),
        "picks": (prepare_picks(period(tables.raw_picks(spark, data_dir), "DtInicioColetor")), "day", "worker"),
        "counts": (prepare_counts(period(tables.raw_counts(spark, data_dir), "DtInicio")), "day", "worker"),
        "scores": (daily_scores(spark, data_dir, first, last), "day", "worker"),
    }
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    every = spark.range(1).select(days, F.explode(F.array(*map(F.lit, stores))).alias("output"))
    found = spark.createDataFrame([], "day date, output string, rows long, workers long")
    for name, (rows, day, worker) in stores.items():
        path = write_by_day(rows, os.path.join(out, name), day, [worker])
        stored = spark.read.schema(f"{worker} string, {day} date").parquet(path).where(F.col(day).between(first, last))
        found = found.unionByName(stored.groupBy(F.col(day).alias("day")).agg(
            F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"), F.count_distinct(worker).alias("workers")))
    return every.join(found, ["day", "output"], "left").fillna(0, ["rows", "workers"])


DAILY_CLOSE_SQL = q.with_ctes(q.MOVES, q.PICKS, q.COUNTS, """stored AS (
  SELECT data AS day, 'movements' AS output, conferente AS worker, 1 AS n FROM moves
  UNION ALL SELECT day, 'picks', worker, 1 FROM picks UNION ALL SELECT day, 'counts', worker, 1 FROM counts
  UNION ALL SELECT DISTINCT data, 'scores', conferente, 1 FROM moves)""") + """
SELECT d.day, o.output, coalesce(sum(n), 0) AS rows, count(DISTINCT worker) AS workers
FROM (VALUES (DATE '2025-03-12'), (DATE '2025-03-13'), (DATE '2025-03-14')) AS d(day)
CROSS JOIN (VALUES ('movements'), ('picks'), ('counts'), ('scores')) AS o(output)
LEFT JOIN stored s ON s.day = d.day AND s.output = o.output GROUP BY d.day, o.output"""
