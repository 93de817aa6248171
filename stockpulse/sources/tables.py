"""Table scans.

Each source is read with its declared schema.  Day-range scans filter on the
raw timestamp column, so the predicate reaches the Parquet reader (row-group
statistics) or, over JDBC, the database.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpulse.functions.times import as_date, check_period
from stockpulse.sources import schemas

MOVES_TABLE = "stock_moves"
SNAPSHOT_TABLE = "moves_snapshot"
COUNTS_TABLE = "count_tasks"
PICKS_TABLE = "pick_tasks"
WEIGHTS_TABLE = "score_weights"


@dataclass(frozen=True)
class Ingested:
    """Folders of ingested stock counts and picks, for reports to read in place of a folder of raw tables."""

    counts: str
    picks: str


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives under a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType, keep_unknown: bool = False,
               optional: Collection[str] = ()) -> DataFrame:
    """Read Parquet with the declared types.

    Columns are resolved file by file: where a file lacks one, its rows get
    the column's default, or null.  Columns named in ``optional`` are only
    there if some file has them.  ``keep_unknown`` appends the columns that no
    schema declares.  Only these two need the files' own schemas, which are
    then merged in a Spark job.
    """
    if not keep_unknown and not optional:
        return spark.read.schema(schema).parquet(path)
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    declared = [f for f in schema.fields if f.name not in optional or f.name in found.names]
    extra = [f for f in found.fields if f.name not in schema.names and (keep_unknown or f.name in optional)]
    return spark.read.schema(StructType(declared + extra)).parquet(path)


def raw_moves(spark: SparkSession, data_dir: str, keep_unknown: bool = False) -> DataFrame:
    return read_table(spark, table_path(data_dir, MOVES_TABLE), schemas.RAW_MOVES, keep_unknown)


def raw_counts(spark: SparkSession, data_dir: str, keep_unknown: bool = False) -> DataFrame:
    return read_table(spark, table_path(data_dir, COUNTS_TABLE), schemas.RAW_COUNTS, keep_unknown, ("filial",))


def raw_picks(spark: SparkSession, data_dir: str, keep_unknown: bool = False) -> DataFrame:
    return read_table(spark, table_path(data_dir, PICKS_TABLE), schemas.RAW_PICKS, keep_unknown, ("filial",))


def ingested(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A prepared table partitioned by day, with a branch if it has one."""
    return read_table(spark, path, StructType([f for f in schema.fields if f.name != "day"]), optional=("branch",))


def raw_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight sheets.  A missing source is an error, never an empty table."""
    path = table_path(data_dir, WEIGHTS_TABLE)
    return read_table(spark, path, schemas.RAW_WEIGHTS)


def day_range(ts: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """Rows whose timestamp falls on a day in [start, end], written as a timestamp
    range so that it is pushed into the scan.  Null timestamps never qualify."""
    start, end = as_date(start), as_date(end)
    check_period(start, end)
    col = F.col(ts) if isinstance(ts, str) else ts
    # Zone-less bounds from text, so the session and process time zones play no part.
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (col >= lo) & (col < hi)


def scan_period(raw: DataFrame, start: dt.date | str, end: dt.date | str, ts: str = "DtNow") -> DataFrame:
    """Movements between two days, both inclusive; start after end is an error."""
    return raw.where(day_range(ts, start, end))


def scan_day(raw: DataFrame, as_of: dt.date | str, ts: str = "DtNow") -> DataFrame:
    """Movements of one day."""
    return scan_period(raw, as_of, as_of, ts)


def scan_database(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a view (or a parenthesised subquery) over JDBC.

    ``predicates`` splits the read into one partition per predicate, e.g. one
    per day range, so a large view is fetched in parallel.  Timestamps without
    a zone are read as ``timestamp_ntz``.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def day_predicates(column: str, start: dt.date, end: dt.date, days_per_split: int = 1) -> list[str]:
    """JDBC predicates splitting [start, end] into day ranges on a timestamp column."""
    check_period(start, end)
    out = []
    day = start
    while day <= end:
        nxt = min(end + dt.timedelta(days=1), day + dt.timedelta(days=days_per_split))
        out.append(f"{column} >= '{day.isoformat()}' AND {column} < '{nxt.isoformat()}'")
        day = nxt
    return out
