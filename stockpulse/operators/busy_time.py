"""Time covered by possibly overlapping tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.times import duration_micros, micros_to_minutes


def busy_time(tasks: DataFrame) -> DataFrame:
    """Per (worker_id, day): tasks, their summed minutes and the minutes covered by at least one.

    ``tasks`` has worker_id, day, start and end; rows lacking one of them, or
    ending no later than they start, do not count.  Equal tasks are merged
    before the shuffle.  Then, in order of start, a task adds only the time
    after the latest end so far; one that starts later than that opens a new
    stretch, and one that merely touches it does not.
    """
    spans = (
        tasks.where(F.col("worker_id").isNotNull() & F.col("day").isNotNull() & (F.col("end") > F.col("start")))
        .groupBy("worker_id", "day", "start", "end")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    earlier = (Window.partitionBy("worker_id", "day").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("_covered_to", F.max("end").over(earlier))
    opens = F.col("_covered_to").isNull() | (F.col("start") > F.col("_covered_to"))
    added = F.greatest(F.lit(0), duration_micros(F.greatest("start", "_covered_to"), "end"))
    return marked.groupBy("worker_id", "day").agg(
        F.sum("_n").alias("tasks"),
        micros_to_minutes(F.sum(F.col("_n") * duration_micros("start", "end"))).alias("task_minutes"),
        micros_to_minutes(F.sum(added)).alias("busy_minutes"),
        F.sum(opens.cast("long")).alias("stretches"),
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
    )
