"""Checks of stored data against its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.operators.snapshot import TASK_ROWS


def compare_rows(ledger: DataFrame, saved: DataFrame, day: str, measure: str) -> DataFrame:
    """Per ``day``: distinct rows on each side, those missing on the other, and changed measures.

    Both tables have the same columns; null equals null and repeats count
    once.  A saved-only row is changed when the ledger has a row equal to it in
    every column but ``measure``.  Three aggregates, no join: rows meet by
    their full value, then without the measure, then by day.  Rows equal but
    for the measure go to one task first, so the first two share one shuffle;
    the number of tasks grows with the rows.
    """
    columns = ledger.columns
    others = [c for c in columns if c != measure]
    sides = ledger.withColumn("_l", F.lit(1)).withColumn("_s", F.lit(0)).unionByName(
        saved.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_s")))
    tasks = sides.count() // TASK_ROWS + 1
    rows = sides.repartition(tasks, *others).groupBy(*columns).agg(F.max("_l").alias("_l"), F.max("_s").alias("_s"))
    twins = rows.groupBy(*others).agg(
        F.sum("_l").alias("_ledger"), F.sum("_s").alias("_saved"), F.sum(F.col("_l") * F.col("_s")).alias("_both"))
    saved_only = F.col("_saved") - F.col("_both")
    return twins.groupBy(day).agg(
        F.sum("_ledger").alias("ledger_rows"),
        F.sum("_saved").alias("saved_rows"),
        F.sum(F.col("_ledger") - F.col("_both")).alias("missing_rows"),
        F.sum(saved_only).alias("saved_only_rows"),
        F.sum(F.when(F.col("_ledger") > 0, saved_only).otherwise(0)).alias("changed_qtd_rows"),
    )


def name_conflicts(named: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """(worker_id, worker) pairs whose id has several names or whose name has several ids."""
    pairs = named.groupBy(*by, "worker_id", "worker").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.select(
        "*",
        F.count(F.lit(1)).over(Window.partitionBy(*by, "worker_id")).alias("names_of_id"),
        F.count(F.lit(1)).over(Window.partitionBy(*by, "worker")).alias("ids_of_name"),
    ).where((F.col("names_of_id") > 1) | (F.col("ids_of_name") > 1))


def unreadable_texts(raw: DataFrame, column: str, parsed: Column, happened: str, worker_id: str) -> DataFrame:
    """Stored texts of ``column`` that preparation cannot read, with the rows and workers concerned."""
    return raw.where(F.col(column).isNotNull() & parsed.isNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(worker_id).alias("workers"),
        F.min(F.to_date(happened)).alias("first_day"),
        F.max(F.to_date(happened)).alias("last_day"),
    ).select(F.lit(column).alias("column_name"), "*")
