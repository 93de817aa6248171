"""Scoring jobs: weights, row-level points and the leaderboards built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpulse.functions.numbers import round_half_even
from stockpulse.functions.times import as_date, check_period, micros_to_minutes
from stockpulse.operators import activity
from stockpulse.operators.leaderboard import (
    labels, lead_stints, leaderboard, podium as top_places, with_lanes, worker_totals,
)
from stockpulse.operators.prepare import prepare_counts, prepare_movements, prepare_picks
from stockpulse.operators.scoring import DEFAULT_SCALE, scaled, score_movements
from stockpulse.operators.ranking import global_position
from stockpulse.operators.weights import DIMENSIONS, with_changes
from stockpulse.operators.weights import load_weights as prepared_weights
from stockpulse.plans import sqltext as q
from stockpulse.session import written
from stockpulse.sources import tables
from stockpulse.sources.schemas import PREPARED_MOVES

# Columns of a prepared movement table's files; the day is its partition directory.
PREPARED_FILE_SCHEMA = StructType([f for f in PREPARED_MOVES.fields if f.name != "data"])

# Standard report settings: the scoring year, the live board's day and the history fortnight.
YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2025, 12, 31)
LIVE_DAY = dt.date(2025, 3, 14)
MONTH_START = dt.date(2025, 3, 1)
MONTH_END = dt.date(2025, 3, 31)


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised weight table, read afresh on every run so edits apply at once."""
    return prepared_weights(tables.raw_weights(spark, data_dir))


def load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One factor per (dimension, normalised key); the first sheet row wins."""
    return weights(spark, data_dir)


def prepared_moves(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    branches: Sequence[str] | None = None,
    prepared_dir: str | None = None,
    seen: Observation | None = None,
) -> DataFrame:
    """Prepared movements, optionally of a day range (pushed into the scan) and of listed branches.

    With ``prepared_dir`` (a table written by ``ingest_movements``) the rows
    are read already prepared and the day range prunes whole day partitions;
    otherwise the raw movements are read and prepared on the fly.  ``seen``
    counts the period's ``rows`` as they are read, before any other filter.
    """
    if (start is None) != (end is None):
        raise ValueError("give both ends of the period, or neither for all movements")
    if prepared_dir is not None:
        moves = spark.read.schema(PREPARED_FILE_SCHEMA).parquet(prepared_dir).select(*PREPARED_MOVES.fieldNames())
        if start is not None:
            s, e = as_date(start), as_date(end)
            check_period(s, e)
            moves = moves.where(F.col("data").between(F.lit(s), F.lit(e)))
    else:
        raw = tables.raw_moves(spark, data_dir)
        if start is not None:
            raw = tables.scan_period(raw, start, end)
        moves = prepare_movements(raw)
    if seen is not None:
        moves = moves.observe(seen, F.count(F.lit(1)).alias("rows"))
    if branches is not None:
        moves = moves.where(F.col("local").isin(*branches)) if branches else moves.where(F.lit(False))
    return moves


def scored(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    branches: Sequence[str] | None = None,
    scale: float = DEFAULT_SCALE,
    prepared_dir: str | None = None,
    seen: Observation | None = None,
) -> DataFrame:
    moves = prepared_moves(spark, data_dir, start, end, branches, prepared_dir, seen)
    return score_movements(moves, weights(spark, data_dir), scale)


SCORED_COLUMNS = [
    "data_hora_mov", "data", "conferente", "local", "operacao", "grupo", "qtd", "movimentacoes",
    "fator_multiplicador", "branch_factor", "operation_factor", "group_factor", "raw_points", "points",
]


def scored_movements(spark: SparkSession, data_dir: str, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Every prepared movement with its three factors, raw points and scaled points."""
    return scored(spark, data_dir, scale=scale).select(*SCORED_COLUMNS)


def operation_scores(spark: SparkSession, data_dir: str, prepared_dir: str | None = None,
                     scale: float = DEFAULT_SCALE) -> DataFrame:
    """Movement rows, quantity and points per month and operation, over all movements.

    Rows without a movement time form months of their own, with null year and month.
    """
    sums = scored(spark, data_dir, scale=scale, prepared_dir=prepared_dir).groupBy(
        "ano", "mes", F.col("operacao").alias("operation")).agg(
        F.count(F.lit(1)).alias("movement_rows"), F.sum("qtd").alias("qty"), F.sum("raw_points").alias("_raw"))
    return sums.select("ano", "mes", "operation", "movement_rows", "qty",
                       round_half_even(scaled(F.col("_raw"), scale), 2).alias("points"))


OPERATION_SCORES_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + f"""
SELECT ano, mes, operacao AS operation, count(*) AS movement_rows, sum(qtd) AS qty,
       {q.rint('sum(raw_points) / 10', 2)} AS points
FROM scored GROUP BY ano, mes, operacao"""

SCORED_MOVEMENTS_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + """
SELECT data_hora_mov, data, conferente, local, operacao, grupo, qtd, movimentacoes, fator_multiplicador,
       branch_factor, operation_factor, group_factor, raw_points, raw_points / 10 AS points
FROM scored"""

LOAD_WEIGHTS_SQL = q.with_ctes(q.WEIGHTS) + "SELECT dimension, key, factor FROM weights"


def period_leaderboard(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = YEAR_START,
    end: dt.date | str = YEAR_END,
    branches: Sequence[str] | None = None,
    scale: float = DEFAULT_SCALE,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Workers ranked by weighted points over an inclusive day range."""
    return leaderboard(scored(spark, data_dir, start, end, branches, scale, prepared_dir), scale=scale)


PERIOD_LEADERBOARD_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + q.board(
    "data BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
)


PROPOSED = {("operation", "DEVOLUCAO"): 1.0, ("operation", "EXPEDICAO"): 1.25, ("branch", "CD SUL"): 2.0}


def weight_change_preview(
    spark: SparkSession,
    data_dir: str,
    changes: Mapping[tuple[str, str], float] = PROPOSED,
    start: dt.date | str = YEAR_START,
    end: dt.date | str = YEAR_END,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Each worker's points and position now and with changed factors, before anything is saved.

    ``changes`` maps (dimension, key) to the proposed factor.  Movements are read and summed once for both boards.
    """
    current = weights(spark, data_dir)
    now = scored(spark, data_dir, start, end, prepared_dir=prepared_dir).withColumn("_now", F.col("raw_points"))
    both = score_movements(now.drop("points", "raw_points", *[factor for _, factor in DIMENSIONS.values()]),
                           with_changes(current, changes))
    totals = written(worker_totals(both, extra={"_now": F.sum("_now")}).select(
        "worker", scaled(F.col("_now"), DEFAULT_SCALE).alias("now"), F.col("_total").alias("new")), "previewed-totals")
    placed = totals
    for name in ("now", "new"):
        placed = global_position(placed, [F.col(name).desc(), F.col("worker").asc()], name=f"position_{name}")
    points = [round_half_even(name).cast("long").alias(f"points_{name}") for name in ("now", "new")]
    return placed.select("worker", points[0], "position_now", points[1], "position_new",
                         (F.col("position_now") - F.col("position_new")).alias("places_gained"))


WEIGHT_CHANGE_PREVIEW_SQL = f"""
WITH a AS ({PERIOD_LEADERBOARD_SQL}),
b AS ({q.with_ctes(q.MOVES, q.WEIGHTS.replace("weights AS", "saved AS", 1), """proposed(dimension, key, factor) AS (
  VALUES ('operation', 'DEVOLUCAO', 1.0::DOUBLE), ('operation', 'EXPEDICAO', 1.25), ('branch', 'CD SUL', 2.0))""",
"""weights AS (SELECT * FROM saved ANTI JOIN proposed USING (dimension, key) UNION ALL SELECT * FROM proposed)""", q.SCORED)
+ q.board("data BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'")})
SELECT worker, a.points AS points_now, a.position AS position_now, b.points AS points_new, b.position AS position_new,
       a.position - b.position AS places_gained
FROM a JOIN b USING (worker)"""


def live_leaderboard(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | str = LIVE_DAY,
    branches: Sequence[str] | None = None,
    scale: float = DEFAULT_SCALE,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Today's board: one day's movements only, with race-chart lanes."""
    board = leaderboard(scored(spark, data_dir, as_of, as_of, branches, scale, prepared_dir), scale=scale)
    return with_lanes(board)


LIVE_LEADERBOARD_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + (
    "SELECT *, CAST(count(*) OVER () + 1 - position AS INTEGER) AS lane FROM ("
    + q.board("data = DATE '2025-03-14'")
    + ")"
)


def podium(spark: SparkSession, data_dir: str, as_of: dt.date | str = LIVE_DAY, places: int = 3) -> DataFrame:
    """The first three places of a day's board (fewer when fewer workers moved stock)."""
    board = leaderboard(scored(spark, data_dir, as_of, as_of))
    return top_places(board, places).select("position", "worker", "points", "movement_rows")


PODIUM_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + (
    "SELECT position, worker, points, movement_rows FROM (" + q.board("data = DATE '2025-03-14'") + ") WHERE position <= 3"
)


def leaderboard_labels(spark: SparkSession, data_dir: str, as_of: dt.date | str = LIVE_DAY) -> DataFrame:
    """Race-chart labels of a day's board, bottom lane first."""
    return labels(live_leaderboard(spark, data_dir, as_of))


LEADERBOARD_LABELS_SQL = (
    "SELECT worker, lane, worker || ' - Pontos: ' || " + q.thousands("points", ",")
    + " || ' - Mov.: ' || " + q.thousands("movement_rows", ",") + " AS label FROM (" + LIVE_LEADERBOARD_SQL + ")"
)


def monthly_leaderboard(spark: SparkSession, data_dir: str, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Workers ranked within each calendar month of movements; also sums the moves."""
    rows = scored(spark, data_dir, scale=scale).where(F.col("data_hora_mov").isNotNull())
    board = leaderboard(rows, by=("ano", "mes"), scale=scale, extra={"moves": F.sum("movimentacoes")})
    return board.select("ano", "mes", "position", "worker", "points", "movement_rows", "qty",
                        F.col("moves").cast("double").alias("moves"))


MONTHLY_LEADERBOARD_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + q.board(
    "data_hora_mov IS NOT NULL", by=("ano", "mes"), extra=", sum(movimentacoes) AS moves"
)


def branch_leaderboards(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = YEAR_START,
    end: dt.date | str = YEAR_END,
    scale: float = DEFAULT_SCALE,
) -> DataFrame:
    """One board per cleaned branch; a worker active in two branches appears in both."""
    rows = scored(spark, data_dir, start, end, scale=scale).withColumnRenamed("local", "branch")
    return leaderboard(rows, by=("branch",), scale=scale)


BRANCH_LEADERBOARDS_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + q.board(
    "data BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'", by=("local",)
).replace("SELECT local, ", "SELECT local AS branch, ", 1)


def daily_leaderboards(spark: SparkSession, data_dir: str, scale: float = DEFAULT_SCALE) -> DataFrame:
    """The live board backfilled for every day with movements."""
    rows = scored(spark, data_dir, scale=scale).where(F.col("data").isNotNull()).withColumnRenamed("data", "day")
    board = leaderboard(rows, by=("day",), scale=scale)
    return with_lanes(board, by=("day",)).select("day", "position", "worker", "points", "movement_rows", "qty", "lane")


DAILY_LEADERBOARDS_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + (
    "SELECT day, position, worker, points, movement_rows, qty, "
    "CAST(count(*) OVER (PARTITION BY day) + 1 - position AS INTEGER) AS lane FROM ("
    + q.board("data IS NOT NULL", by=("data",)).replace("SELECT data, ", "SELECT data AS day, ", 1)
    + ")"
)


def lead_changes(spark: SparkSession, data_dir: str, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Every day's race replayed: who led on points, from when until when, and with how many points they took the lead.

    The last stretch of a day has no end; its leader won the day.
    """
    return lead_stints(scored(spark, data_dir, scale=scale), scale)


LEAD_CHANGES_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED) + f""",
changes AS (
  SELECT data AS day, date_trunc('minute', data_hora_mov) AS minute, conferente AS worker, sum(raw_points) AS raw
  FROM scored WHERE data IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT day, minute, worker, sum(raw) OVER w / 10 AS total, lead(minute) OVER w AS until
  FROM changes WINDOW w AS (PARTITION BY day, worker ORDER BY minute)
), leaders AS (
  SELECT m.day, m.minute, t.worker, t.total
  FROM (SELECT DISTINCT day, minute FROM changes) m
  JOIN totals t ON t.day = m.day AND t.minute <= m.minute AND (t.until IS NULL OR t.until > m.minute)
  QUALIFY row_number() OVER (PARTITION BY m.day, m.minute ORDER BY t.total DESC, t.worker) = 1
), started AS (
  SELECT * FROM leaders
  QUALIFY worker IS DISTINCT FROM lag(worker) OVER (PARTITION BY day ORDER BY minute)
)
SELECT day, CAST(row_number() OVER w AS INTEGER) AS stint, worker, minute AS started_at,
       lead(minute) OVER w AS ended_at, CAST({q.rint('total')} AS BIGINT) AS points
FROM started WINDOW w AS (PARTITION BY day ORDER BY minute)"""


def branch_choices(spark: SparkSession, data_dir: str, as_of: dt.date | str = LIVE_DAY) -> DataFrame:
    """The live board's branch filter choices: distinct cleaned branches of the day."""
    moves = prepared_moves(spark, data_dir, as_of, as_of)
    return activity.choices(moves.select(F.col("local").alias("branch")), "branch")


BRANCH_CHOICES_SQL = q.with_ctes(q.MOVES) + """
SELECT CAST(row_number() OVER (ORDER BY local) AS INTEGER) AS position, local AS branch
FROM (SELECT DISTINCT local FROM moves WHERE data = DATE '2025-03-14')"""


def unmatched_weight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement branch, operation and group values that no weight row matches (they score 1)."""
    moves = prepared_moves(spark, data_dir)
    keyed = moves.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(dim).alias("dimension"), F.col(column).alias("value"))
                for dim, (column, _) in DIMENSIONS.items()
            ])
        ).alias("kv"),
        "qtd",
    ).select("kv.dimension", "kv.value", "qtd")
    per_value = keyed.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qtd").alias("qty")
    )
    known = weights(spark, data_dir).select("dimension", F.col("key").alias("value"))
    return per_value.join(known, ["dimension", "value"], "left_anti").select(
        "dimension", "value", F.col("rows").cast("long"), F.col("qty").cast("double")
    )


UNMATCHED_WEIGHT_KEYS_SQL = q.with_ctes(q.MOVES, q.WEIGHTS) + """,
kv AS (
  SELECT 'branch' AS dimension, local AS value, qtd FROM moves
  UNION ALL SELECT 'operation', operacao, qtd FROM moves
  UNION ALL SELECT 'group', grupo, qtd FROM moves
)
SELECT dimension, value, count(*) AS rows, sum(qtd) AS qty
FROM kv WHERE NOT EXISTS (SELECT 1 FROM weights w WHERE w.dimension = kv.dimension AND w.key = kv.value)
GROUP BY dimension, value"""


def worker_scorecard(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = MONTH_START,
    end: dt.date | str = MONTH_END,
    scale: float = DEFAULT_SCALE,
) -> DataFrame:
    """Per worker id: weighted points, completed picks and counts and their minutes.

    Each source is aggregated by worker id on its own (map-side partial
    aggregation), and the three small per-worker results are joined.
    """
    start, end = as_date(start), as_date(end)
    moves = (
        scored(spark, data_dir, start, end, scale=scale)
        .where(F.col("id_conferente").isNotNull())
        .groupBy(F.col("id_conferente").alias("worker_id"))
        .agg(F.sum("raw_points").alias("_raw"), F.count(F.lit(1)).alias("movement_rows"))
    )
    picks = activity.in_period(
        activity.pick_activity(prepare_picks(tables.raw_picks(spark, data_dir)), "full"), start, end
    )
    counts = activity.in_period(activity.count_activity(prepare_counts(tables.raw_counts(spark, data_dir))), start, end)

    def per_worker(df: DataFrame, n: str, us: str) -> DataFrame:
        return (
            df.where(F.col("worker_id").isNotNull())
            .groupBy("worker_id")
            .agg(F.count("duration_us").alias(n), F.sum("duration_us").alias(us))
        )

    joined = (
        moves.join(per_worker(picks, "picks", "_pick_us"), "worker_id", "full")
        .join(per_worker(counts, "counts", "_count_us"), "worker_id", "full")
    )
    total = scaled(F.coalesce(F.col("_raw"), F.lit(0.0)), scale)
    return joined.select(
        "worker_id",
        round_half_even(total, 2).alias("points"),
        F.coalesce("movement_rows", F.lit(0)).cast("long").alias("movement_rows"),
        F.coalesce("picks", F.lit(0)).cast("long").alias("picks"),
        round_half_even(F.coalesce(micros_to_minutes("_pick_us"), F.lit(0.0)), 4).alias("pick_minutes"),
        F.coalesce("counts", F.lit(0)).cast("long").alias("counts"),
        round_half_even(F.coalesce(micros_to_minutes("_count_us"), F.lit(0.0)), 4).alias("count_minutes"),
    )


WORKER_SCORECARD_SQL = q.with_ctes(q.MOVES, q.WEIGHTS, q.SCORED, q.PICKS, q.COUNTS) + f""",
m AS (SELECT id_conferente AS worker_id, sum(raw_points) AS raw, count(*) AS movement_rows FROM scored
      WHERE data BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND id_conferente IS NOT NULL GROUP BY 1),
p AS (SELECT worker_id, count(full_us) AS picks, sum(full_us) AS us FROM picks
      WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND worker_id IS NOT NULL GROUP BY 1),
c AS (SELECT worker_id, count(us) AS counts, sum(us) AS us FROM counts
      WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND worker_id IS NOT NULL GROUP BY 1),
ids AS (SELECT worker_id FROM m UNION SELECT worker_id FROM p UNION SELECT worker_id FROM c)
SELECT ids.worker_id, {q.rint('coalesce(m.raw, 0) / 10', 2)} AS points,
       coalesce(m.movement_rows, 0) AS movement_rows, coalesce(p.picks, 0) AS picks,
       {q.rint('coalesce(p.us, 0) / 60000000.0', 4)} AS pick_minutes, coalesce(c.counts, 0) AS counts,
       {q.rint('coalesce(c.us, 0) / 60000000.0', 4)} AS count_minutes
FROM ids LEFT JOIN m ON m.worker_id = ids.worker_id LEFT JOIN p ON p.worker_id = ids.worker_id
LEFT JOIN c ON c.worker_id = ids.worker_id"""
