"""Timed activity: stock counts and picks reduced to one shape.

After choosing the duration, both tables carry ``day``, ``worker``,
``worker_id``, an ``item`` (the item code for counts, the product for picks),
a signed ``duration_us`` in whole microseconds (null when unfinished) and,
when the source has one, a ``branch``.  Sums are taken over whole
microseconds and converted to minutes once, so results do not depend on the
order in which Spark adds partial sums.

Every summary is an aggregate over a daily aggregate: rows are first reduced
map-side to one row per (group, day), which is all that crosses the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.numbers import percent_change, round_half_even
from stockpulse.functions.times import MICROS_PER_MINUTE, as_date, check_period, duration_micros
from stockpulse.operators.ranking import global_position, with_position
from stockpulse.session import written

FULL = "full"
SCAN = "scan"

# Relative standard deviation asked of approximate distinct counts.  At 1%,
# an estimate more than 5% off is a five-sigma event.
APPROX_RSD = 0.01


def _minutes(us: Column) -> Column:
    return us / F.lit(MICROS_PER_MINUTE)


def count_activity(counts: DataFrame) -> DataFrame:
    """Prepared stock counts in activity shape; the item is the item code."""
    cols = [
        "day",
        "worker",
        "worker_id",
        F.col("count_group"),
        F.col("item_code").alias("item"),
        duration_micros("started_at", "ended_at").alias("duration_us"),
    ]
    if "branch" in counts.columns:
        cols.append("branch")
    return counts.select(*cols)


def pick_activity(picks: DataFrame, mode: str = FULL) -> DataFrame:
    """Prepared picks in activity shape; the item is the product.

    ``mode`` 'full' times a line from the order's start to the scan's end,
    'scan' from the scan's start; either way the day is the scan start's.
    """
    start = "pick_started_at" if mode == FULL and "pick_started_at" in picks.columns else "scan_started_at"
    cols = [
        "day",
        "worker",
        "worker_id",
        F.col("product").alias("item"),
        duration_micros(start, "scan_ended_at").alias("duration_us"),
    ]
    if "branch" in picks.columns:
        cols.append("branch")
    return picks.select(*cols)


def in_period(
    df: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    worker: str | None = None,
    branch: str | None = None,
) -> DataFrame:
    """Rows whose day lies in [start, end] (null days never do), optionally of one
    worker and one branch.  A table without a branch column ignores the branch."""
    start, end = as_date(start), as_date(end)
    check_period(start, end)
    cond = F.col("day").between(F.lit(start), F.lit(end))
    if worker is not None:
        cond = cond & (F.col("worker") == worker)
    if branch is not None and "branch" in df.columns:
        cond = cond & (F.col("branch") == branch)
    return df.where(cond)


def metrics(df: DataFrame) -> DataFrame:
    """Mean, maximum and minimum minutes of completed rows and their number; zeros when none."""
    agg = df.agg(
        F.sum("duration_us").alias("_sum"),
        F.max("duration_us").alias("_max"),
        F.min("duration_us").alias("_min"),
        F.count("duration_us").alias("completed"),
    )
    return agg.select(
        F.coalesce(_minutes(F.col("_sum") / F.col("completed")), F.lit(0.0)).alias("mean_minutes"),
        F.coalesce(_minutes(F.col("_max")), F.lit(0.0)).alias("max_minutes"),
        F.coalesce(_minutes(F.col("_min")), F.lit(0.0)).alias("min_minutes"),
        F.col("completed").cast("long"),
    )


def ranking(
    df: DataFrame,
    key: str,
    with_total: bool = True,
    with_items: bool = True,
    top_n: int | None = None,
) -> DataFrame:
    """Per ``key``: completed rows (processes), mean and total minutes to 4 places,
    and distinct items over all of the group's rows, finished or not.

    Groups with nothing completed are left out.  Ranked by processes, most
    first, ties by the key; ``top_n`` (when positive) keeps the first places.
    """
    aggs = [F.count("duration_us").alias("processes"), F.sum("duration_us").alias("_sum")]
    if with_items:
        aggs.append(F.count_distinct("item").alias("distinct_items"))
    return ranked(df.groupBy(key).agg(*aggs), key, with_total, with_items, top_n)


def ranked(grouped: DataFrame, key: str, with_total: bool = True, with_items: bool = True,
           top_n: int | None = None) -> DataFrame:
    """A ranking from one row per ``key``: processes, their microseconds ``_sum`` and, if wanted, distinct_items."""
    grouped = grouped.where(F.col("processes") > 0)
    order = [F.col("processes").desc(), F.col(key).asc()]
    if top_n is not None and top_n > 0:
        placed = with_position(grouped.orderBy(*order).limit(top_n), order)
    else:
        placed = global_position(grouped, order)
    cols = [
        F.col("position").cast("int"),
        key,
        F.col("processes").cast("long"),
        round_half_even(_minutes(F.col("_sum") / F.col("processes")), 4).alias("mean_minutes"),
    ]
    if with_total:
        cols.append(round_half_even(_minutes(F.col("_sum")), 4).alias("total_minutes"))
    if with_items:
        cols.append(F.col("distinct_items").cast("long"))
    return placed.select(*cols)


def product_ranking(df: DataFrame, top_n: int | None = 20) -> DataFrame:
    """The most picked products over completed rows; zero, negative or no ``top_n`` means all."""
    done = df.where(F.col("duration_us").isNotNull()).withColumnRenamed("item", "product")
    return ranking(done, "product", with_total=False, with_items=False, top_n=top_n)


def _daily(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("duration_us").alias("completed"),
        F.sum("duration_us").alias("sum_us"),
        F.max("duration_us").alias("max_us"),
        F.min("duration_us").alias("min_us"),
        F.count_distinct("item").alias("items"),
    )


def daily_extremes(df: DataFrame) -> DataFrame:
    """Largest and smallest completed durations, and the means over days of each day's extremes."""
    done = df.where(F.col("duration_us").isNotNull())
    daily = done.groupBy("day").agg(F.max("duration_us").alias("mx"), F.min("duration_us").alias("mn"))
    agg = daily.agg(
        F.max("mx").alias("a"), F.avg("mx").alias("b"), F.min("mn").alias("c"), F.avg("mn").alias("d")
    )
    return agg.select(
        *[F.coalesce(_minutes(F.col(s)), F.lit(0.0)).alias(n)
          for s, n in (("a", "max_minutes"), ("b", "mean_daily_max"), ("c", "min_minutes"), ("d", "mean_daily_min"))]
    )


def daily_items(df: DataFrame) -> DataFrame:
    """Mean and maximum over active days of the day's distinct items, and the active days."""
    return items_summary(df.groupBy("day").agg(F.count_distinct("item").alias("items")))


def items_summary(daily: DataFrame) -> DataFrame:
    """As ``daily_items``, from one row per active day with its distinct ``items``."""
    return daily.agg(
        F.coalesce(F.avg("items"), F.lit(0.0)).alias("mean_daily_items"),
        F.coalesce(F.max("items"), F.lit(0)).cast("long").alias("max_daily_items"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
    )


def daily_volume(df: DataFrame) -> DataFrame:
    """Total rows, the busiest day's rows, active days and rows per active day."""
    daily = df.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    agg = daily.agg(
        F.sum("rows").alias("total"), F.max("rows").alias("busiest"), F.count(F.lit(1)).alias("days")
    )
    return agg.select(
        F.coalesce("total", F.lit(0)).cast("long").alias("total_picks"),
        F.coalesce("busiest", F.lit(0)).cast("long").alias("busiest_day_picks"),
        F.col("days").cast("long").alias("active_days"),
        F.coalesce(F.col("total") / F.col("days"), F.lit(0.0)).alias("picks_per_active_day"),
    )


def approx_daily_items(df: DataFrame) -> DataFrame:
    """Per day: an estimate of distinct items (HyperLogLog++) and the exact row count."""
    return df.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.approx_count_distinct("item", APPROX_RSD).cast("double").alias("approx_items"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_items_by(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: an estimate of distinct items and the exact row count."""
    return df.groupBy(key).agg(
        F.approx_count_distinct("item", APPROX_RSD).cast("double").alias("approx_items"),
        F.count(F.lit(1)).alias("rows"),
    )


def choices(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-null values of one column, numbered from 1."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = global_position(values, [F.col(column).asc()])
    return ranked.select(F.col("position").cast("int"), column)


def tag_periods(
    df: DataFrame, start: dt.date | str, end: dt.date | str, previous: tuple[dt.date, dt.date]
) -> DataFrame:
    """Rows of either period, with ``_cur`` true for the current one (null days never qualify)."""
    start, end = as_date(start), as_date(end)
    p_start, p_end = as_date(previous[0]), as_date(previous[1])
    check_period(start, end)
    check_period(p_start, p_end)
    lo, hi = min(start, p_start), max(end, p_end)
    cur = F.col("day").between(F.lit(start), F.lit(end))
    prev = F.col("day").between(F.lit(p_start), F.lit(p_end))
    return df.where(F.col("day").between(F.lit(lo), F.lit(hi)) & (cur | prev)).withColumn("_cur", cur)


def subject_sums(tagged: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """All that a report needs of its rows, from one pass: per day, and per value of each subject.

    ``tagged`` has ``_cur`` (see ``tag_periods``), by which every set is split.  Rows are first reduced to one per
    period, day, item and combination of subjects, so the grouping sets multiply those and not the facts.
    """
    keys = ["_cur", "day", *subjects]
    facts = tagged.groupBy(*keys, "item").agg(
        F.count(F.lit(1)).alias("rows"), F.count("duration_us").alias("completed"), F.sum("duration_us").alias("sum_us"),
        F.max("duration_us").alias("max_us"), F.min("duration_us").alias("min_us"))
    which = reduce(lambda made, key: made.when(F.grouping(key) == 0, key), keys[2:], F.when(F.grouping("day") == 0, "day"))
    return facts.groupingSets([["_cur", key] for key in keys[1:]], *keys).agg(
        which.alias("subject"), *[F.sum(c).alias(c) for c in ("rows", "completed", "sum_us")],
        F.max("max_us").alias("max_us"), F.min("min_us").alias("min_us"), F.count_distinct("item").alias("items"))


def report_cube(tagged: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """``subject_sums`` written once, for ``cube_days`` and ``cube_ranking`` to read."""
    return written(subject_sums(tagged, subjects), "report-cube")


def cube_days(cube: DataFrame) -> DataFrame:
    """The cube's rows per period and day, as ``summary_from_daily`` takes them."""
    return cube.where("subject = 'day'")


def cube_ranking(cube: DataFrame, key: str, with_total: bool = True, with_items: bool = True,
                 top_n: int | None = None) -> DataFrame:
    """The current period's ranking by one of the cube's subjects, as ``ranking`` gives it."""
    grouped = cube.where((F.col("subject") == key) & F.col("_cur")).select(
        key, F.col("completed").alias("processes"), F.col("sum_us").alias("_sum"), F.col("items").alias("distinct_items"))
    return ranked(grouped, key, with_total, with_items, top_n)


def period_summary(
    df: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    previous: tuple[dt.date, dt.date],
    by: Sequence[str] = (),
) -> DataFrame:
    """Both periods' measures from one pass over the rows of either period.

    Rows are tagged current or previous, reduced to one row per (group, period,
    day), and the summary is one conditional aggregate over those daily rows.
    Changes are (current - previous) / previous x 100, null when previous is 0.
    """
    daily = _daily(tag_periods(df, start, end, previous), by=(*by, "_cur"))
    return summary_from_daily(daily, by)


def summary_from_daily(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both periods' measures and the changes from per-(group, period, day) rows."""

    def when_cur(c: str, current: bool = True) -> Column:
        return F.when(F.col("_cur") == F.lit(current), F.col(c))

    agg = daily.groupBy(*by).agg(
        F.sum(when_cur("sum_us")).alias("c_sum"),
        F.sum(when_cur("completed")).alias("c_done"),
        F.max(when_cur("max_us")).alias("c_max"),
        F.avg(when_cur("max_us")).alias("c_daily_max"),
        F.sum(when_cur("rows")).alias("c_rows"),
        F.max(when_cur("rows")).alias("c_busiest"),
        F.count(when_cur("rows")).alias("c_days"),
        F.avg(when_cur("items")).alias("c_items"),
        F.max(when_cur("items")).alias("c_max_items"),
        F.sum(when_cur("sum_us", False)).alias("p_sum"),
        F.sum(when_cur("completed", False)).alias("p_done"),
        F.sum(when_cur("rows", False)).alias("p_rows"),
        F.avg(when_cur("items", False)).alias("p_items"),
    )
    zero = F.lit(0.0)
    c_mean = F.coalesce(_minutes(F.col("c_sum") / F.col("c_done")), zero)
    p_mean = F.coalesce(_minutes(F.col("p_sum") / F.col("p_done")), zero)
    c_rows = F.coalesce(F.col("c_rows"), F.lit(0))
    p_rows = F.coalesce(F.col("p_rows"), F.lit(0))
    c_items = F.coalesce(F.col("c_items"), zero)
    p_items = F.coalesce(F.col("p_items"), zero)
    return agg.select(
        *by,
        c_mean.alias("mean_minutes"),
        F.coalesce(_minutes(F.col("c_max")), zero).alias("max_minutes"),
        F.coalesce(F.col("c_done"), F.lit(0)).cast("long").alias("completed"),
        F.coalesce(_minutes(F.col("c_daily_max")), zero).alias("mean_daily_max_minutes"),
        c_rows.cast("long").alias("total_rows"),
        F.coalesce(F.col("c_busiest"), F.lit(0)).cast("long").alias("busiest_day_rows"),
        F.col("c_days").cast("long").alias("active_days"),
        F.coalesce(F.col("c_rows") / F.col("c_days"), zero).alias("rows_per_active_day"),
        c_items.alias("mean_daily_items"),
        F.coalesce(F.col("c_max_items"), F.lit(0)).cast("long").alias("max_daily_items"),
        p_rows.cast("long").alias("previous_rows"),
        p_mean.alias("previous_mean_minutes"),
        p_items.alias("previous_mean_daily_items"),
        percent_change(c_rows.cast("double"), p_rows.cast("double")).alias("rows_change_pct"),
        percent_change(c_mean, p_mean).alias("duration_change_pct"),
        percent_change(c_items, p_items).alias("items_change_pct"),
    )
