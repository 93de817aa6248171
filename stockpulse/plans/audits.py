"""Data-quality jobs and the busy-time report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.numbers import parsed_number
from stockpulse.functions.times import lenient_timestamp
from stockpulse.operators import audit
from stockpulse.operators.busy_time import busy_time
from stockpulse.operators.prepare import prepare_counts, prepare_movements, prepare_picks
from stockpulse.plans import sqltext as q
from stockpulse.sources import tables


def ranking_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers whom rankings split over several names, or merge with a namesake, per source.

    Rankings group by the prepared name; rows without a stored name or id are left out.
    """
    sources = [
        ("moves", tables.raw_moves(spark, data_dir), "Nome", prepare_movements, ("id_conferente", "conferente")),
        ("counts", tables.raw_counts(spark, data_dir), "Usuario", prepare_counts, ("worker_id", "worker")),
        ("picks", tables.raw_picks(spark, data_dir), "Nome", prepare_picks, ("worker_id", "worker")),
    ]
    named = [
        prepare(raw.where(F.col(name).isNotNull() & F.col("IdUsuario").isNotNull()))
        .select(F.lit(source).alias("source"), F.col(i).alias("worker_id"), F.col(n).alias("worker"))
        for source, raw, name, prepare, (i, n) in sources
    ]
    return audit.name_conflicts(reduce(DataFrame.unionByName, named))


RANKING_NAME_CONFLICTS_SQL = f"""
WITH named AS (
  SELECT 'moves' AS source, IdUsuario AS worker_id, {q.label('Nome')} AS worker FROM stock_moves WHERE Nome IS NOT NULL
  UNION ALL SELECT 'counts', IdUsuario, {q.name('Usuario')} FROM count_tasks WHERE Usuario IS NOT NULL
  UNION ALL SELECT 'picks', IdUsuario, {q.name('Nome')} FROM pick_tasks WHERE Nome IS NOT NULL),
known AS (SELECT * FROM named WHERE worker_id IS NOT NULL),
ids AS (SELECT source, worker_id, count(DISTINCT worker) AS names_of_id FROM known GROUP BY ALL),
names AS (SELECT source, worker, count(DISTINCT worker_id) AS ids_of_name FROM known GROUP BY ALL)
SELECT source, worker_id, worker, count(*) AS rows, names_of_id, ids_of_name
FROM known JOIN ids USING (source, worker_id) JOIN names USING (source, worker)
WHERE names_of_id > 1 OR ids_of_name > 1
GROUP BY ALL"""


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and end-time texts that preparation replaces by 0 or null, and whom that concerns."""
    moves = tables.raw_moves(spark, data_dir)
    counts = tables.raw_counts(spark, data_dir)
    return audit.unreadable_texts(moves, "Qtd", parsed_number("Qtd"), "DtNow", "IdUsuario").unionByName(
        audit.unreadable_texts(counts, "DtFim", lenient_timestamp("DtFim"), "DtInicio", "IdUsuario"))


UNREADABLE_VALUES_SQL = f"""
SELECT 'Qtd' AS column_name, Qtd AS value, count(*) AS rows, count(DISTINCT IdUsuario) AS workers,
       min(CAST(DtNow AS DATE)) AS first_day, max(CAST(DtNow AS DATE)) AS last_day
FROM stock_moves WHERE Qtd IS NOT NULL AND {q.number_text('Qtd', 'NULL')} IS NULL GROUP BY Qtd
UNION ALL
SELECT 'DtFim', DtFim, count(*), count(DISTINCT IdUsuario), min(CAST(DtInicio AS DATE)), max(CAST(DtInicio AS DATE))
FROM count_tasks WHERE DtFim IS NOT NULL AND {q.iso_timestamp('DtFim')} IS NULL GROUP BY DtFim"""


def worker_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker and day: time busy with picks and counts together, overlaps counted once."""
    picks = prepare_picks(tables.raw_picks(spark, data_dir))
    counts = prepare_counts(tables.raw_counts(spark, data_dir))
    return busy_time(
        picks.select("worker_id", "day", F.col("pick_started_at").alias("start"), F.col("scan_ended_at").alias("end"))
        .unionByName(counts.select("worker_id", "day", F.col("started_at").alias("start"),
                                   F.col("ended_at").alias("end")))
    )


WORKER_BUSY_TIME_SQL = q.with_ctes(q.PICKS, q.COUNTS) + """, t AS (
  SELECT worker_id, day, pick_started_at AS a, scan_ended_at AS b FROM picks
  UNION ALL SELECT worker_id, day, started_at, ended_at FROM counts),
k AS (SELECT *, row_number() OVER () AS id FROM t WHERE worker_id IS NOT NULL AND day IS NOT NULL AND b > a),
m AS (SELECT *, max(b) OVER (PARTITION BY worker_id, day ORDER BY a, b, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM k),
g AS (SELECT *, count(*) FILTER (seen IS NULL OR a > seen)
                OVER (PARTITION BY worker_id, day ORDER BY a, b, id ROWS UNBOUNDED PRECEDING) AS stretch FROM m),
s AS (SELECT worker_id, day, stretch, count(*) AS n, sum(epoch_us(b) - epoch_us(a)) AS us, min(a) AS a, max(b) AS b
      FROM g GROUP BY ALL)
SELECT worker_id, day, sum(n) AS tasks, sum(us) / 60000000.0 AS task_minutes,
       sum(epoch_us(b) - epoch_us(a)) / 60000000.0 AS busy_minutes, count(*) AS stretches,
       min(a) AS first_start, max(b) AS last_end
FROM s GROUP BY worker_id, day"""
