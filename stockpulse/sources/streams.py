"""Streaming sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockpulse.sources import schemas


def file_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """New Parquet files in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def movement_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw stock movements arriving as Parquet files."""
    return file_stream(spark, folder, schemas.RAW_MOVES, max_files)


def movement_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The movements of a table that is one Parquet file or a folder of them.

    A stream reads folders; as a pattern, the path also matches a single file.
    """
    folder, name = os.path.split(path)
    return file_stream(spark, os.path.join(folder, f"[{name[0]}]{name[1:]}"), schemas.RAW_MOVES)
