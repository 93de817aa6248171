"""Leaderboards of weighted points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.formatting import leaderboard_label
from stockpulse.functions.numbers import round_half_even
from stockpulse.operators.ranking import global_position
from stockpulse.operators.scoring import DEFAULT_SCALE, scaled

LEADERBOARD_COLUMNS = ["position", "worker", "points", "movement_rows", "qty"]


def worker_totals(
    scored: DataFrame,
    by: Sequence[str] = (),
    scale: float = DEFAULT_SCALE,
    extra: dict | None = None,
    rows_col: str | None = None,
    qty_col: str = "qtd",
) -> DataFrame:
    """Per worker (and per ``by`` group): unrounded total points, movement rows and quantity.

    The total is the sum of raw points / scale, summed unscaled and divided
    once so the order of summation cannot move a rounding tie.  Movements are
    aggregated map-side before the one shuffle on the grouping keys.
    Pre-aggregated input passes ``rows_col`` (a per-row movement count) and
    its quantity column.
    """
    aggs = [
        F.sum("raw_points").alias("_raw"),
        (F.sum(rows_col) if rows_col else F.count(F.lit(1))).alias("movement_rows"),
        F.sum(qty_col).alias("qty"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return (
        scored.withColumnRenamed("conferente", "worker")
        .groupBy(*by, "worker")
        .agg(*aggs)
        .withColumn("_total", scaled(F.col("_raw"), scale))
    )


def leaderboard(
    scored: DataFrame,
    by: Sequence[str] = (),
    scale: float = DEFAULT_SCALE,
    extra: dict | None = None,
    rows_col: str | None = None,
    qty_col: str = "qtd",
) -> DataFrame:
    """``worker_totals`` ranked by the unrounded total, highest first, ties by name.

    ``points`` is the total rounded half to even.
    """
    totals = worker_totals(scored, by, scale, extra, rows_col, qty_col)
    ranked = global_position(totals, [F.col("_total").desc(), F.col("worker").asc()], by=by)
    return ranked.select(
        *by,
        F.col("position").cast("int").alias("position"),
        "worker",
        round_half_even("_total").cast("long").alias("points"),
        F.col("movement_rows").cast("long").alias("movement_rows"),
        F.col("qty").cast("double").alias("qty"),
        *list(extra or {}),
    )


def with_lanes(board: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Race-chart lanes: workers + 1 - position, so the lowest score has lane 1."""
    sizes = board.groupBy(*by).agg(F.count(F.lit(1)).alias("_workers"))
    if not by:
        return board.withColumn("lane", (sizes.scalar() + 1 - F.col("position")).cast("int"))
    keys = [f"_by{i}" for i in range(len(by))]
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    return board.join(sizes.toDF(*keys, "_workers"), same).select(
        *board.columns, (F.col("_workers") + 1 - F.col("position")).cast("int").alias("lane")
    )


def podium(board: DataFrame, places: int = 3) -> DataFrame:
    """The first ``places`` positions, or fewer when fewer workers moved stock."""
    return board.where(F.col("position") <= places)


def labels(board: DataFrame) -> DataFrame:
    """Per worker: lane and 'NAME - Pontos: 1,234 - Mov.: 56'."""
    return board.select("worker", "lane", leaderboard_label("worker", "points", "movement_rows").alias("label"))


def lead_stints(scored: DataFrame, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Who led each day's race, minute by minute: one row per unbroken stretch of one leader.

    A movement counts from its minute to the end of its day.  The leader has the highest unrounded
    total; ties go to the first name.  Rows without a day are left out.

    Totals only change in minutes with movements, so each worker's day is a few level pieces.  Before
    they are laid out by minute, every hour drops the pieces below a total that some worker kept up for
    that whole hour: they cannot lead.  What remains is a handful of contenders, whatever the staff.
    """
    changes = (
        scored.where(F.col("data").isNotNull())
        .groupBy(
            F.col("data").alias("day"),
            F.col("conferente").alias("worker"),
            (F.hour("data_hora_mov") * 60 + F.minute("data_hora_mov")).alias("minute"),
        )
        .agg(F.sum("raw_points").alias("_raw"))
    )
    worker_day = Window.partitionBy("day", "worker").orderBy("minute")
    levels = changes.select(
        "day", "worker", "minute",
        F.coalesce(F.lead("minute").over(worker_day), F.lit(24 * 60)).alias("until"),
        scaled(F.sum("_raw").over(worker_day), scale).alias("total"),
    )
    pieces = levels.withColumn("hour", F.explode(F.expr("sequence(minute div 60, (until - 1) div 60)"))).select(
        "day", "hour", "worker", "total",
        F.greatest("minute", F.col("hour") * 60).alias("minute"),
        F.least("until", F.col("hour") * 60 + 60).alias("until"),
    )
    kept_up = (
        pieces.groupBy("day", "hour", "worker").agg(F.min("total").alias("low"), F.min("minute").alias("since"))
        .where(F.col("since") == F.col("hour") * 60)
        .groupBy("day", "hour").agg(F.max("low").alias("low"))
    )
    contenders = pieces.join(kept_up, ["day", "hour"], "left").where("low IS NULL OR total >= low")
    leaders = (
        contenders.withColumn("minute", F.explode(F.expr("sequence(minute, until - 1)")))
        .groupBy("day", "minute")
        .agg(F.min(F.struct((-F.col("total")).alias("behind"), "worker", "total")).alias("top"))
        .select("day", "minute", "top.worker", "top.total")
    )
    race = Window.partitionBy("day").orderBy("minute")
    started = leaders.withColumn("_before", F.lag("worker").over(race)).where(~F.col("worker").eqNullSafe(F.col("_before")))

    def clock(minute):
        return F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=minute)

    return started.select(
        "day",
        F.row_number().over(race).alias("stint"),
        "worker",
        clock(F.col("minute")).alias("started_at"),
        clock(F.lead("minute").over(race)).alias("ended_at"),
        round_half_even("total").cast("long").alias("points"),
    )
