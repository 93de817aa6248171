"""The de-duplicated movement snapshot: a Parquet dataset partitioned by movement day.

A refresh appends the incoming prepared movements that the snapshot lacks and
never rewrites or removes a file (``compact_snapshot`` merges small ones), so a job that dies half-way loses no saved
row, and running it again adds just what is still missing.  Rows equal in
every column share a day, so only the incoming rows' days are compared; the
null-day partition is handled like any other.  Two writers at once could both
add the same row, so one writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stockpulse.operators.compaction import TARGET_BYTES, in_days, merge_files, read_days, settle
from stockpulse.operators.prepare import prepare_movements
from stockpulse.sources import schemas

DAY = "data"
COLUMNS = schemas.PREPARED_MOVES.fieldNames()
TEXTS = [f.name for f in schemas.PREPARED_MOVES.fields if isinstance(f.dataType, StringType)]

# Rows that one task compares and writes.
TASK_ROWS = 250_000

# What the snapshot's files hold: every prepared column but the day, which is
# the partition directory.
FILE_SCHEMA = StructType([f for f in schemas.PREPARED_MOVES.fields if f.name != DAY])


def merge_distinct(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union by name, then keep one copy of rows equal in every column (null equals null).

    Copies collapse map-side in the partial aggregate before the shuffle, so a
    row repeated millions of times costs one row per task in the exchange.
    """
    return existing.unionByName(incoming, allowMissingColumns=True).dropDuplicates()


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(FILE_SCHEMA).parquet(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved snapshot (one file or a day-partitioned folder) and prepare it again.

    Values are unchanged except that the day becomes a date recomputed from
    the movement time.  A missing path or zero-byte files give an empty table
    with the full schema; columns that older files lack read as null.  The
    files are read with the declared schema, so no footer has to be merged
    first; unreadable files raise.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schemas.PREPARED_MOVES)
    raw = read_days(spark, path, FILE_SCHEMA, DAY).select(*FILE_SCHEMA.fieldNames())
    return prepare_movements(raw, absent="null", keep_nulls=True).select(*COLUMNS)


def refresh_snapshot(spark: SparkSession, incoming: DataFrame, path: str) -> list[dt.date | None]:
    """Add the prepared movements that the snapshot at ``path`` lacks; return the days looked at.

    Creates the snapshot if there is none.  With no incoming rows nothing is
    written.  An unreadable snapshot fails the job before any file is added.
    """
    incoming = incoming.select(*COLUMNS)
    arriving = rows_per_day(incoming)
    days = list(arriving)
    if not days:
        return []
    if not _exists(spark, path):
        _write(_distinct_by_day(incoming, arriving), path)
        return days
    settle(spark, path, FILE_SCHEMA, DAY)
    saved = spark.read.schema(FILE_SCHEMA).parquet(path).where(in_days(DAY, days))
    stored = rows_per_day(saved)
    new = _distinct_by_day(incoming, {d: n + stored.get(d, 0) for d, n in arriving.items()},
                           saved.withColumn(DAY, F.to_date("data_hora_mov")).select(*COLUMNS))
    if sum(arriving.values()) * 4 < sum(stored.values()):
        new = new.hint("rebalance", DAY)  # few rows from many tasks: gather each day's, so that it gets few files
    _write(new, path)
    return days


def joined_texts(columns: list[str]) -> Column:
    """Text columns as one text, which ``parted_texts`` takes apart again: no two different rows give the same.

    In a shuffle, one long text takes far less room than many short ones.
    """
    marked = [F.replace(F.replace(c, F.lit("\x02"), F.lit("\x02b")), F.lit("\x01"), F.lit("\x02a")) for c in columns]
    return F.concat_ws("\x01", *[F.coalesce(c, F.lit("\x02")) for c in marked])


def parted_texts(joined: str, columns: list[str]) -> list[Column]:
    """The columns that ``joined_texts`` put together."""
    parts = [F.split_part(joined, F.lit("\x01"), F.lit(i + 1)) for i in range(len(columns))]
    return [F.when(part != "\x02", F.replace(F.replace(part, F.lit("\x02a"), F.lit("\x01")), F.lit("\x02b"), F.lit("\x02")))
            .alias(name) for part, name in zip(parts, columns)]


def _distinct_by_day(rows: DataFrame, counts: dict[dt.date | None, int], saved: DataFrame | None = None) -> DataFrame:
    """One copy of each row that ``saved`` lacks, a day's rows in few tasks.

    One shuffle serves both the comparison and the writing by day.  ``counts``
    has the rows to compare by day: the days are laid end to end and cut into
    tasks of about ``TASK_ROWS``, and among its day's tasks a row's hash
    chooses, so equal rows meet.  Their texts travel and are compared as one.
    """
    spans, before = [], 0
    for day, n in counts.items():
        spans.append((day, before // TASK_ROWS, math.ceil(n / TASK_ROWS)))
        before += n
    places = rows.sparkSession.createDataFrame(spans, "_day date, _first int, _parts int")
    both = rows.withColumn("_saved", F.lit(False))
    if saved is not None:
        both = both.unionByName(saved.withColumn("_saved", F.lit(True)))
    task = F.col("_first") + F.pmod(F.xxhash64(*COLUMNS), F.col("_parts")).cast("int")
    others = [c for c in COLUMNS if c not in TEXTS]
    placed = both.join(F.broadcast(places), F.col(DAY).eqNullSafe(F.col("_day")), "left")  # one short row per calendar day
    dealt = placed.select(*others, joined_texts(TEXTS).alias("_texts"), "_saved", task.alias("_task"))
    merged = dealt.repartitionById(before // TASK_ROWS + 1, "_task").groupBy(*others, "_texts", "_task").agg(
        F.bool_or("_saved").alias("_saved"))
    return merged.where(~F.col("_saved")).select(*others, *parted_texts("_texts", TEXTS)).select(*COLUMNS)


def _write(rows: DataFrame, path: str, mode: str = "append") -> None:
    rows.write.mode(mode).partitionBy(DAY).parquet(path)


def compact_snapshot(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge the small files of each day; see ``compaction.merge_files``.  Like a refresh, it is a writer."""
    merge_files(spark, path, FILE_SCHEMA, DAY, target_bytes)


def rows_per_day(snapshot: DataFrame) -> dict[dt.date | None, int]:
    """Saved rows by movement day (collected: one number per calendar day)."""
    return {r[0]: r[1] for r in snapshot.groupBy(DAY).agg(F.count(F.lit(1))).collect()}


def seed_snapshot(spark: SparkSession, movements: DataFrame, path: str) -> None:
    """Write prepared movements as a new day-partitioned snapshot (e.g. migrating a
    single-file snapshot); copies are removed on the way."""
    movements = movements.select(*COLUMNS)
    _write(_distinct_by_day(movements, rows_per_day(movements)), path, "errorifexists")
