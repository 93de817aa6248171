"""Exact sets of items per day, worker and branch, stored as bitmaps.

Every item gets a number once and keeps it, so bitmaps of different days and
runs can be merged.  A report over stored days unites bitmaps and counts bits;
it never reads the facts, and its result is exact under every filter.

A bitmap is kept as its 64-bit words that hold an item, one row each, so a
worker who picks ten products a day costs ten short rows at most, however many
products there are, and words unite in a hash aggregate without sorting.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators.ranking import global_position
from stockpulse.sources.exports import write_by_day

NUMBERS, DAYS = "numbers", "days"
NUMBERS_SCHEMA = "item string, number long"
DAYS_SCHEMA = "worker string, branch string, word long, bits long"


def _numbers(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(NUMBERS_SCHEMA).parquet(os.path.join(path, NUMBERS))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], NUMBERS_SCHEMA)
        raise


def store(rows: DataFrame, path: str) -> None:
    """Store the items of activity rows under ``path``, replacing the days that ``rows`` has.

    Rows without a day are left out.  One writer at a time: two could give one number to two items.
    """
    spark = rows.sparkSession
    known = _numbers(spark, path)
    used = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    new = rows.where("day is not null and item is not null").select("item").distinct().join(known, "item", "left_anti")
    (global_position(new, [F.col("item").asc()]).select("item", (F.col("position") + F.lit(used)).alias("number"))
     .write.mode("append").parquet(os.path.join(path, NUMBERS)))
    branch = F.col("branch") if "branch" in rows.columns else F.lit(None).cast("string")
    numbered = rows.where("day is not null").select("day", "worker", branch.alias("branch"), "item").distinct().join(
        _numbers(spark, path), "item", "left")
    sets = numbered.groupBy("day", "worker", "branch", F.expr("number div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(number % 64 as int))")).alias("bits"))
    write_by_day(sets, os.path.join(path, DAYS), cluster=("worker", "branch"))


def stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored sets: day, worker, branch, word and bits."""
    return spark.read.schema(DAYS_SCHEMA).parquet(os.path.join(path, DAYS))


def items_per_day(sets: DataFrame) -> DataFrame:
    """Distinct items of each day over all the given sets."""
    merged = sets.groupBy("day", "word").agg(F.coalesce(F.bit_count(F.bit_or("bits")), F.lit(0)).alias("items"))
    return merged.groupBy("day").agg(F.sum("items").alias("items"))
