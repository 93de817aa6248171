"""Jobs that run a warehouse: order turnaround, fair picking pace and the next stock count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.times import MICROS_PER_MINUTE, duration_micros
from stockpulse.operators import activity
from stockpulse.operators.prepare import prepare_counts, prepare_picks
from stockpulse.operators.ranking import global_position
from stockpulse.plans import sqltext as q
from stockpulse.plans.reports import YEAR_END, YEAR_START, picks
from stockpulse.session import written
from stockpulse.sources import tables


def order_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: picking orders, open ones, their lines, and the median and 90th percentile of finished orders' minutes.

    An order is all lines with one id; it belongs to its earliest day and is open while a line's scan has no end.  Its
    time runs from the earliest order start to the latest scan end.  A percentile is the smallest time that so many
    percent of the day's times don't exceed, taken from a distributed ranking.  Lines without an id and orders without
    a day are left out.
    """
    lines = prepare_picks(tables.raw_picks(spark, data_dir)).where(F.col("pick_id").isNotNull())
    orders = written(lines.groupBy("pick_id").agg(
        F.min("day").alias("day"), F.count(F.lit(1)).alias("lines"), F.bool_or(F.col("scan_ended_at").isNull()).alias("open"),
        duration_micros(F.min("pick_started_at"), F.max("scan_ended_at")).alias("us")).where("day is not null"), "orders")
    days = orders.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.count_if("open").alias("open_orders"),
                                     F.sum("lines").alias("lines"))
    timed = orders.where("not open and us is not null").select("day", "us", "pick_id")
    sizes = timed.groupBy(F.col("day").alias("_day")).agg(F.count(F.lit(1)).alias("n"))
    placed = global_position(timed, [F.col("us").asc(), F.col("pick_id").asc()], by=("day",)).join(sizes, F.col("day") == F.col("_day"))
    marks = placed.groupBy("_day").agg(
        F.max(F.when(F.col("position") == F.ceil(F.col("n") * 5 / 10), F.col("us"))).alias("median"),
        F.max(F.when(F.col("position") == F.ceil(F.col("n") * 9 / 10), F.col("us"))).alias("p90"))
    return days.join(marks, F.col("day") == F.col("_day"), "left").select(
        "day", "orders", "open_orders", "lines", (F.col("median") / MICROS_PER_MINUTE).alias("median_minutes"),
        (F.col("p90") / MICROS_PER_MINUTE).alias("p90_minutes"))


ORDER_TURNAROUND_SQL = q.with_ctes(q.PICKS, """orders AS (
  SELECT pick_id, min(day) AS day, count(*) AS lines, count(*) > count(scan_ended_at) AS open,
         epoch_us(max(scan_ended_at)) - epoch_us(min(pick_started_at)) AS us
  FROM picks WHERE pick_id IS NOT NULL GROUP BY pick_id HAVING min(day) IS NOT NULL)""", """timed AS (
  SELECT day, us, row_number() OVER (PARTITION BY day ORDER BY us) AS place, count(*) OVER (PARTITION BY day) AS n
  FROM orders WHERE NOT open AND us IS NOT NULL)""") + """
SELECT o.day, count(*) AS orders, count(*) FILTER (open) AS open_orders, sum(lines) AS lines,
       (SELECT min(us) FROM timed t WHERE t.day = o.day AND place * 10 >= n * 5) / 60000000.0 AS median_minutes,
       (SELECT min(us) FROM timed t WHERE t.day = o.day AND place * 10 >= n * 9) / 60000000.0 AS p90_minutes
FROM orders o GROUP BY o.day"""


def pace_for_product_mix(spark: SparkSession, data_dir: str | tables.Ingested, start: dt.date | str = YEAR_START,
                         end: dt.date | str = YEAR_END) -> DataFrame:
    """Per picker: scan minutes, the minutes that the same products usually take, and their ratio (above 1: slower).

    A product's usual time is its mean over all its finished scans of the period.  The ratio is null where nothing is
    expected.  Scans are summed per worker and product before they are matched, so no product's scans meet in one task.
    """
    scans = activity.in_period(picks(spark, data_dir, activity.SCAN), start, end).where("duration_us is not null")
    sums = written(scans.groupBy("worker", F.col("item").alias("product")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_us").alias("us")), "product-mix")
    usual = sums.groupBy("product").agg((F.sum("us") / F.sum("n")).alias("usual"))
    both = sums.join(usual, "product").groupBy("worker").agg(
        F.sum("n").alias("processes"), (F.sum("us") / MICROS_PER_MINUTE).alias("actual_minutes"),
        (F.sum(F.col("n") * F.col("usual")) / MICROS_PER_MINUTE).alias("expected_minutes"))
    return both.withColumn("pace", F.try_divide("actual_minutes", "expected_minutes"))


PACE_FOR_PRODUCT_MIX_SQL = q.with_ctes(q.PICKS, """scans AS (
  SELECT worker, scan_us / 60000000.0 AS minutes, avg(scan_us / 60000000.0) OVER (PARTITION BY product) AS usual
  FROM picks WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND scan_us IS NOT NULL)""") + """
SELECT worker, count(*) AS processes, sum(minutes) AS actual_minutes, sum(usual) AS expected_minutes,
       CASE WHEN sum(usual) <> 0 THEN sum(minutes) / sum(usual) END AS pace
FROM scans GROUP BY worker"""


def items_due_for_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per picked item: finished picks, the last one, the last finished count, and the picks since then.

    An item that was never counted has all its picks since.  Rows without an item code are left out of both tables.
    """
    counted = prepare_counts(tables.raw_counts(spark, data_dir).where("Codigo is not null")).where("ended_at is not null")
    # Written, so that Spark can split a much-picked item's rows in the join.
    last = written(counted.groupBy("item_code").agg(F.max("ended_at").alias("last_counted_at")), "last-counts")
    picked = prepare_picks(tables.raw_picks(spark, data_dir).where("Codigo is not null")).where("scan_ended_at is not null")
    later = F.col("last_counted_at").isNull() | (F.col("scan_ended_at") > F.col("last_counted_at"))
    return picked.select("item_code", "scan_ended_at").join(last, "item_code", "left").groupBy("item_code").agg(
        F.count(F.lit(1)).alias("picks"), F.max("scan_ended_at").alias("last_picked_at"),
        F.max("last_counted_at").alias("last_counted_at"), F.count_if(later).alias("picks_since_count"))


ITEMS_DUE_FOR_COUNT_SQL = f"""
WITH c AS (SELECT {q.name('Codigo')} AS item_code, max({q.iso_timestamp('DtFim')}) AS last_counted_at
           FROM count_tasks WHERE Codigo IS NOT NULL GROUP BY 1),
p AS (SELECT {q.name('Codigo')} AS item_code, DtFimColetor AS t FROM pick_tasks WHERE Codigo IS NOT NULL AND DtFimColetor IS NOT NULL)
SELECT item_code, count(*) AS picks, max(t) AS last_picked_at, max(last_counted_at) AS last_counted_at,
       count(*) FILTER (last_counted_at IS NULL OR t > last_counted_at) AS picks_since_count
FROM p LEFT JOIN c USING (item_code) GROUP BY item_code"""
