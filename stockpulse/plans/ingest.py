"""Ingest jobs: raw source rows to prepared tables partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators.prepare import prepare_counts, prepare_movements, prepare_picks
from stockpulse.plans import sqltext as q
from stockpulse.session import fresh_dir
from stockpulse.sources import schemas, tables
from stockpulse.sources.exports import write_by_day


def _write_and_read(spark: SparkSession, df: DataFrame, out: str, day: str, schema, cluster: tuple[str, ...]) -> DataFrame:
    """Write partitioned by day and read back: the declared columns first, then any passed-through ones.

    Rows are sorted by worker and branch, so that reports of one of them skip the others' rows."""
    write_by_day(df, out, day, [c for c in cluster if c in df.columns])
    known = schema.fieldNames()
    back = spark.read.parquet(out)
    return back.select(*known, *[c for c in back.columns if c not in known])


def ingest_movements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw movements with the declared schema, prepare them and write the
    prepared table partitioned by movement day; returns the table read back.
    Columns the source has beyond the declared ones pass through unchanged."""
    out = out_dir or fresh_dir(spark, "prepared-movements")
    prepared = prepare_movements(tables.raw_moves(spark, data_dir, keep_unknown=True))
    return _write_and_read(spark, prepared, out, "data", schemas.PREPARED_MOVES, ("conferente", "local"))


def ingest_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw stock counts, prepare them and write them partitioned by day."""
    out = out_dir or fresh_dir(spark, "prepared-counts")
    prepared = prepare_counts(tables.raw_counts(spark, data_dir, keep_unknown=True))
    return _write_and_read(spark, prepared, out, "day", schemas.PREPARED_COUNTS, ("worker", "branch"))


def ingest_picks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw picking lines, prepare them and write them partitioned by day."""
    out = out_dir or fresh_dir(spark, "prepared-picks")
    prepared = prepare_picks(tables.raw_picks(spark, data_dir, keep_unknown=True))
    return _write_and_read(spark, prepared, out, "day", schemas.PREPARED_PICKS, ("worker", "branch"))


INGEST_MOVEMENTS_SQL = q.with_ctes(q.MOVES) + "SELECT * FROM moves"

INGEST_COUNTS_SQL = q.with_ctes(q.COUNTS) + """
SELECT count_group_id, count_group, started_at, ended_at, worker_id, item_code, created_at, worker, maker_code,
       us / 60000000.0 AS minutes, day
FROM counts"""

INGEST_PICKS_SQL = q.with_ctes(q.PICKS) + """
SELECT pick_id, worker_id, scan_started_at, scan_ended_at, pick_started_at, item_code, worker, product, maker_code,
       branch, scan_us / 60000000.0 AS scan_minutes, full_us / 60000000.0 AS full_minutes, day
FROM picks"""
