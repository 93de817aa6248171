"""Merging the many small files that frequent small runs leave in a day-partitioned snapshot.

The merged days are first written in full beside the snapshot (``_merged``),
then listed as pending (``_merging``), then put in place of the small files,
and at last taken off the list.  As long as days are pending, readers take
them from the merged copy, so a run that dies at any point loses and doubles
nothing; the next run finishes what was pending.  Folders whose names begin
with an underscore are no part of the snapshot to Spark.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGED, PENDING = "_merged", "_merging"
TARGET_BYTES = 128 << 20


def in_days(column: str, days: list[dt.date | None]) -> Column:
    """Rows of the given days, of which one may be null."""
    known = [d for d in days if d is not None]
    cond = F.coalesce(F.col(column).isin(*known), F.lit(False)) if known else F.lit(False)
    return cond | F.col(column).isNull() if None in days else cond


def pending_days(spark: SparkSession, path: str, day: str) -> list[dt.date | None]:
    """Days whose merged copy counts, and not their files in the snapshot (collected: one value per calendar day)."""
    try:
        return [r[0] for r in spark.read.schema(f"{day} date").parquet(os.path.join(path, PENDING)).collect()]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise


def read_days(spark: SparkSession, path: str, schema: StructType, day: str) -> DataFrame:
    """The snapshot's rows, whether or not a merge is under way."""
    rows, days = spark.read.schema(schema).parquet(path), pending_days(spark, path, day)
    if not days:
        return rows
    merged = spark.read.schema(schema).parquet(os.path.join(path, MERGED))
    return rows.where(~in_days(day, days)).unionByName(merged.where(in_days(day, days)))


def _list_pending(spark: SparkSession, path: str, day: str, days: list[dt.date | None]) -> None:
    spark.createDataFrame([(d,) for d in days], f"{day} date").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(path, PENDING))


def settle(spark: SparkSession, path: str, schema: StructType, day: str) -> None:
    """Put merged days in place of their small files, if a merge left any pending."""
    days = pending_days(spark, path, day)
    if days:
        merged = spark.read.schema(schema).parquet(os.path.join(path, MERGED)).where(in_days(day, days))
        whole_files = merged.withColumn("_file", F.col("_metadata.file_path")).repartition(day, "_file").drop("_file")
        whole_files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
        _list_pending(spark, path, day, [])


def files_by_day(spark: SparkSession, path: str, schema: StructType, day: str) -> DataFrame:
    """Per day: the data files that hold its rows, and their bytes."""
    files = spark.read.schema(schema).parquet(path).groupBy(day, "_metadata.file_path").agg(
        F.max("_metadata.file_size").alias("size"))
    return files.groupBy(day).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def merge_files(spark: SparkSession, path: str, schema: StructType, day: str, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite the days that would have at most half their files if each held ``target_bytes``.

    Rows stay as they are, repeated ones too.  Other days aren't touched, so a second merge finds nothing to do.
    """
    settle(spark, path, schema, day)
    wanted = {r[day]: math.ceil(r["bytes"] / target_bytes) for r in files_by_day(spark, path, schema, day).collect()
              if math.ceil(r["bytes"] / target_bytes) * 2 <= r["files"]}
    if not wanted:
        return
    parts = spark.createDataFrame(list(wanted.items()), "_day date, _files int")
    rows = spark.read.schema(schema).parquet(path).where(in_days(day, list(wanted)))
    dealt = rows.join(F.broadcast(parts), F.col(day).eqNullSafe(F.col("_day"))).withColumn(
        "_file", F.pmod(F.xxhash64(*schema.names), F.col("_files")))  # one short row per calendar day is broadcast
    (dealt.repartition(day, "_file").drop("_day", "_files", "_file")
     .write.mode("overwrite").partitionBy(day).parquet(os.path.join(path, MERGED)))
    _list_pending(spark, path, day, list(wanted))
    settle(spark, path, schema, day)
