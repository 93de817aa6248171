"""Positions within ranked results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import fresh_dir

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's index within its partition below it.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number a handful of rows, such as a top list, 1, 2, ... in ``order``.

    All rows meet in one task; ``global_position`` numbers tables of any size.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_position(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order``, within each ``by`` group, without moving a group into one task.

    The rows are range-partitioned and sorted on group and order, so a large
    group spreads over several partitions.  A row's place is its index within
    its partition's part of the group plus the group's rows in all earlier
    partitions.  ``order`` must be a total order within a group (end with a
    unique key) for the numbering to be deterministic.
    """
    keys = [*[F.col(c).asc() for c in by], *order]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    places = ranged.sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_id"), _ROW_BITS).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_local"),
    )
    # Range bounds are sampled anew each time a plan runs, so rows and sizes must come from one run.
    path = fresh_dir(df.sparkSession, "positions")
    places.write.parquet(path)
    tagged = df.sparkSession.read.schema(places.schema).parquet(path)
    parts = tagged.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_part").alias("_in"),
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"),
    )
    same = F.col("_part") == F.col("_in")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    return tagged.join(offsets, same).select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )
