"""Headed exports and prepared-table writes."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV settings for an exact round trip: '' and null stay apart, edge spaces
# are kept, quotes are doubled and quoted values may span lines.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "multiLine": "true", "escape": '"'}

# Null is written as \N, so text that starts with a backslash gets a second one.
BACKSLASH = "\\"


def export_name(prefix: str, start: dt.date, end: dt.date) -> str:
    """A download name for a period, e.g. ``history_2025-03-03_2025-03-16``."""
    return f"{prefix}_{start.isoformat()}_{end.isoformat()}"


def write_headed_csv(df: DataFrame, folder: str, name: str, order: list[str]) -> str:
    """Write rows sorted by ``order`` as headed CSV part files under ``folder/name``.

    The sort is a range-partitioned distributed sort, so part files are in
    order and can be concatenated for a single download.
    """
    path = os.path.join(folder, name)
    marked = {f.name: F.when(F.col(f.name).startswith(BACKSLASH), F.concat(F.lit(BACKSLASH), f.name))
              .otherwise(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    df.orderBy(*order).withColumns(marked).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_headed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back exactly as it was before ``write_headed_csv``."""
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return df.withColumns({f.name: F.when(F.col(f.name).startswith(BACKSLASH), F.expr(f"substring(`{f.name}`, 2)"))
                          .otherwise(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, StringType)})


def write_by_day(df: DataFrame, path: str, day: str = "day", cluster: Sequence[str] = (),
                 block_bytes: int | None = None) -> str:
    """Write a prepared table partitioned by day (dynamic overwrite: only days present are replaced).

    Rows of a day are sorted by the ``cluster`` columns, which also get bloom
    filters, so a filter on them skips files, row groups and pages.  A large
    day spreads over several files.  ``block_bytes`` sets the row-group size.
    """
    keys = [day, *cluster]
    writer = df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite")
    for name in cluster:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    if block_bytes:
        writer = writer.option("parquet.block.size", str(block_bytes))
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
    return path
