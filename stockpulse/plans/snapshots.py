"""Jobs that keep, read and audit the movement snapshot.

The maintained snapshot is a folder partitioned by day.  A job that is given
none starts one in the shared folder from the saved ``moves_snapshot`` table,
which it only reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators.audit import compare_rows
from stockpulse.operators.compaction import TARGET_BYTES, files_by_day
from stockpulse.operators.prepare import prepare_movements
from stockpulse.operators.snapshot import (COLUMNS, DAY, FILE_SCHEMA, compact_snapshot, read_snapshot, refresh_snapshot,
                                           rows_per_day, seed_snapshot)
from stockpulse.plans import sqltext as q
from stockpulse.session import fresh_dir
from stockpulse.sources import tables
from stockpulse.sources.streams import movement_table_stream
from stockpulse.streaming import snapshot as snapshot_stream

SNAPSHOT_DAY = dt.date(2025, 3, 14)


def read_saved_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved movement snapshot, prepared again (empty when there is none)."""
    return read_snapshot(spark, tables.table_path(data_dir, tables.SNAPSHOT_TABLE))


READ_SNAPSHOT_SQL = f"""
SELECT {q.label('tipo')} AS tipo, {q.label('grupo')} AS grupo, data_hora_mov, {q.label('curva')} AS curva,
       id_conferente, {q.label('marca')} AS marca, {q.number('qtd', '0.0')} AS qtd, {q.label('produto')} AS produto,
       {q.label('local')} AS local, {q.label('conferente')} AS conferente, id_produto,
       {q.number('movimentacoes', '0.0')} AS movimentacoes, {q.label('operacao')} AS operacao,
       {q.number('fator_multiplicador', '1.0')} AS fator_multiplicador, CAST(data_hora_mov AS DATE) AS data,
       CAST(year(data_hora_mov) AS INTEGER) AS ano, CAST(month(data_hora_mov) AS INTEGER) AS mes
FROM moves_snapshot"""


def _maintained(spark: SparkSession, data_dir: str, snapshot_dir: str | None) -> str:
    """The given snapshot folder, or a new one started from the saved table."""
    if snapshot_dir is not None:
        return snapshot_dir
    path = fresh_dir(spark, "snapshot")
    seed_snapshot(spark, read_saved_snapshot(spark, data_dir), path)
    return path


def snapshot_refresh(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Add all movements that the snapshot lacks and return the snapshot."""
    path = _maintained(spark, data_dir, snapshot_dir)
    refresh_snapshot(spark, prepare_movements(tables.raw_moves(spark, data_dir)), path)
    return read_snapshot(spark, path)


def stream_snapshot(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None,
                    checkpoint_dir: str | None = None) -> DataFrame:
    """As snapshot_refresh, with the movements read as a stream that resumes from its checkpoint."""
    path = _maintained(spark, data_dir, snapshot_dir)
    source = movement_table_stream(spark, tables.table_path(data_dir, tables.MOVES_TABLE))
    snapshot_stream.start(source, path, checkpoint_dir or fresh_dir(spark, "snapshot-checkpoint")).awaitTermination()
    return read_snapshot(spark, path)


MERGED_SNAPSHOT_SQL = (
    q.with_ctes(q.MOVES, "saved AS (" + READ_SNAPSHOT_SQL + ")")
    + "SELECT DISTINCT * FROM (SELECT * FROM saved UNION ALL SELECT * FROM moves)"
)


def daily_snapshot_job(spark: SparkSession, data_dir: str, as_of: dt.date | str = SNAPSHOT_DAY,
                       snapshot_dir: str | None = None) -> DataFrame:
    """Add one day's movements to the snapshot; per movement day, rows before, added and after.

    A day without movements writes nothing, and a second run adds nothing.
    """
    path = _maintained(spark, data_dir, snapshot_dir)
    before = rows_per_day(read_snapshot(spark, path))
    refresh_snapshot(spark, prepare_movements(tables.scan_day(tables.raw_moves(spark, data_dir), as_of)), path)
    counted = spark.createDataFrame(list(before.items()), "day date, n long").select(
        "day", F.col("n").alias("rows_before"), F.lit(0).alias("rows_after"))
    after = read_snapshot(spark, path).groupBy(F.col("data").alias("day")).agg(F.count(F.lit(1)).alias("rows_after"))
    both = counted.unionByName(after.withColumn("rows_before", F.lit(0)))
    totals = both.groupBy("day").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    return totals.select("day", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
                         "rows_after")


DAILY_SNAPSHOT_JOB_SQL = (
    q.with_ctes(q.MOVES, "saved AS (SELECT DISTINCT * FROM (" + READ_SNAPSHOT_SQL + "))",
                "added AS (SELECT * FROM moves WHERE data = DATE '2025-03-14' EXCEPT SELECT * FROM saved)")
    + """SELECT data AS day, sum(o) AS rows_before, sum(1 - o) AS rows_added, count(*) AS rows_after
FROM (SELECT data, 1 AS o FROM saved UNION ALL SELECT data, 0 FROM added) GROUP BY data"""
)


def merged_days(spark: SparkSession, snapshot_dir: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge a maintained snapshot's small files; per day its rows, quantity and data files before and after."""
    before = [(r[DAY], r["files"]) for r in files_by_day(spark, snapshot_dir, FILE_SCHEMA, DAY).collect()]
    compact_snapshot(spark, snapshot_dir, target_bytes)
    counted = spark.createDataFrame(before, "_before date, files_before long").join(
        files_by_day(spark, snapshot_dir, FILE_SCHEMA, DAY), F.col("_before").eqNullSafe(F.col(DAY)))
    sums = read_snapshot(spark, snapshot_dir).groupBy(F.col(DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qtd").alias("qty"))
    return sums.join(counted, F.col("day").eqNullSafe(F.col("_before"))).select(
        "day", "rows", "qty", "files_before", F.col("files").alias("files_after"))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movement day: how the saved snapshot differs from the ledger of movements.  Repairs nothing."""
    ledger = prepare_movements(tables.raw_moves(spark, data_dir)).select(*COLUMNS)
    compared = compare_rows(ledger, read_saved_snapshot(spark, data_dir), "data", "qtd")
    return compared.withColumnRenamed("data", "day")


SNAPSHOT_AUDIT_SQL = (
    q.with_ctes(q.MOVES, "ledger AS (SELECT DISTINCT * FROM moves)",
                "saved AS (SELECT DISTINCT * FROM (" + READ_SNAPSHOT_SQL + "))",
                "missing AS (SELECT * FROM ledger EXCEPT SELECT * FROM saved)",
                "extra AS (SELECT * FROM saved EXCEPT SELECT * FROM ledger)",
                "changed AS (SELECT e.data FROM extra e SEMI JOIN ledger l ON "
                + " AND ".join(f"e.{c} IS NOT DISTINCT FROM l.{c}" for c in COLUMNS if c != "qtd") + ")")
    + """SELECT data AS day, sum(l) AS ledger_rows, sum(s) AS saved_rows, sum(m) AS missing_rows,
       sum(e) AS saved_only_rows, sum(c) AS changed_qtd_rows
FROM (SELECT data, 1 AS l, 0 AS s, 0 AS m, 0 AS e, 0 AS c FROM ledger
      UNION ALL SELECT data, 0, 1, 0, 0, 0 FROM saved UNION ALL SELECT data, 0, 0, 1, 0, 0 FROM missing
      UNION ALL SELECT data, 0, 0, 0, 1, 0 FROM extra UNION ALL SELECT data, 0, 0, 0, 0, 1 FROM changed)
GROUP BY data"""
)
