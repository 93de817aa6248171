"""Distributed global numbering agrees with a single-window row_number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockpulse.operators.ranking import global_position


def test_global_position_equals_row_number(spark):
    # Made-up ranked groups: many ties on the measure, a null measure, and uneven partitions.
    rows = [(f"p{i:04d}", (i * 7919) % 13 if i % 17 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "product string, processes int")
    order = [F.col("processes").desc_nulls_last(), F.col("product").asc()]
    expected = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    for parts in (1, 3, 8, 64):
        got = global_position(df, order, partitions=parts)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_global_position_of_nothing(spark):
    df = spark.createDataFrame([], "product string, processes int")
    assert global_position(df, [F.col("processes").desc(), F.col("product")]).count() == 0
