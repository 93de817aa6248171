"""The live leaderboard maintained from the movement stream.

State holds unweighted sums per (day, worker, branch, operation, product
group): quantity x multiplier, quantity and movement rows.  Weights are
joined only when a day's board is published, so a weight edit rescores the
whole day the next time it is published, and no points are frozen in state.

Each micro-batch emits the state rows it changed (update mode).  The batch
is staged to Parquet (so the rest of the publication never recomputes the
stateful plan, even if an executor is lost), merged into a day-partitioned mirror
of the state, and the boards of the days it touched are recomputed from the
mirror and written with dynamic partition overwrite.  Every step replaces
data by key, so replaying a batch after a failure gives the same tables.

Late rows count toward their own movement day, however late they are, so every
day's state is kept.  It lies in RocksDB on the executors' disks and not in
their memory, and each batch saves only what it changed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators.leaderboard import leaderboard, with_lanes
from stockpulse.operators.prepare import prepare_movements
from stockpulse.operators.scoring import DEFAULT_SCALE
from stockpulse.operators.weights import attach_factors

KEYS = ["day", "worker", "branch", "operation", "product_group"]
BOARD_COLUMNS = ["day", "position", "worker", "points", "movement_rows", "qty", "lane"]
STATE_DIR = "state"
BOARDS_DIR = "boards"
UPDATES_DIR = "updates"

# Spark's disk-backed state store, checkpointed by its log of changes.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def movement_sums(raw_stream: DataFrame) -> DataFrame:
    """Running unweighted sums per (day, worker, branch, operation, group)."""
    moves = prepare_movements(raw_stream).where(F.col("data").isNotNull())
    sums = [
        F.sum(F.col("qtd") * F.col("fator_multiplicador")).alias("base_points"),
        F.sum("qtd").alias("qty"),
        F.count(F.lit(1)).alias("movement_rows"),
    ]
    labels = [
        F.col("conferente").alias("worker"),
        F.col("local").alias("branch"),
        F.col("operacao").alias("operation"),
        F.col("grupo").alias("product_group"),
    ]
    return moves.groupBy(F.col("data").alias("day"), *labels).agg(*sums)


def boards_from_sums(sums: DataFrame, weights: DataFrame, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Day boards from unweighted sums, with the weights applied now."""
    keyed = sums.select(
        "day",
        F.col("worker").alias("conferente"),
        F.col("branch").alias("local"),
        F.col("operation").alias("operacao"),
        F.col("product_group").alias("grupo"),
        "base_points",
        "qty",
        "movement_rows",
    )
    factored = attach_factors(keyed, weights).withColumn(
        "raw_points",
        F.col("base_points") * F.col("branch_factor") * F.col("operation_factor") * F.col("group_factor"),
    )
    board = leaderboard(factored, by=("day",), scale=scale, rows_col="movement_rows", qty_col="qty")
    return with_lanes(board, by=("day",)).select(*BOARD_COLUMNS)


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _overwrite(df: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions that ``df`` has rows for, with few files in each."""
    (df.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def _latest(state: DataFrame) -> DataFrame:
    """Each day's sums as its latest batch wrote them."""
    return state.join(state.groupBy("day").agg(F.max("batch").alias("batch")), ["day", "batch"])


def publisher(
    out_dir: str, load_weights: Callable[[SparkSession], DataFrame], scale: float = DEFAULT_SCALE
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that merges state updates and republishes touched days.

    A day's sums alternate between two slots: a batch writes the day's new
    sums over the older slot and leaves the one it read from, so a run that
    dies while writing loses nothing, and its batch can be replayed.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = os.path.join(out_dir, UPDATES_DIR)
        batch.write.mode("overwrite").parquet(staged)
        updates = spark.read.parquet(staged)
        days = [r[0] for r in updates.select("day").distinct().collect()]
        if not days:
            return
        state_path = os.path.join(out_dir, STATE_DIR)
        old = _read_partitioned(spark, state_path)
        if old is not None:
            old = _latest(old.where(F.col("day").isin(*days) & (F.col("batch") < batch_id)))
            free = old.groupBy("day").agg((1 - F.max("slot")).alias("slot"))
            kept = old.select(*updates.columns).join(updates.select(*KEYS), KEYS, "left_anti")
            merged = kept.unionByName(updates).join(free, "day", "left").fillna(0, ["slot"])
        else:
            merged = updates.withColumn("slot", F.lit(0))
        _overwrite(merged.withColumn("batch", F.lit(batch_id).cast("long")), state_path, "day", "slot")
        state = spark.read.parquet(state_path).where(F.col("day").isin(*days) & (F.col("batch") == batch_id))
        _overwrite(boards_from_sums(state, load_weights(spark), scale), os.path.join(out_dir, BOARDS_DIR), "day")

    return publish


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; a restarted one keeps what its checkpoint was begun with."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start(
    raw_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    load_weights: Callable[[SparkSession], DataFrame],
    trigger: dict | None = None,
    scale: float = DEFAULT_SCALE,
) -> StreamingQuery:
    """Start the leaderboard stream; by default it refreshes every 60 seconds."""
    writer = (
        movement_sums(raw_stream)
        .writeStream.queryName(f"leaderboard {out_dir}")
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publisher(out_dir, load_weights, scale))
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
    )
    with state_on_disk(raw_stream.sparkSession):
        return writer.start()


def read_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published boards, one partition per day."""
    boards = _read_partitioned(spark, os.path.join(out_dir, BOARDS_DIR))
    if boards is None:
        return spark.createDataFrame(
            [], "day date, position int, worker string, points bigint, movement_rows bigint, qty double, lane int"
        )
    return boards.select(*BOARD_COLUMNS)


def republish(spark: SparkSession, out_dir: str, load_weights: Callable[[SparkSession], DataFrame],
              scale: float = DEFAULT_SCALE) -> None:
    """Rescore every published day with the current weights (after a weight edit)."""
    state = _read_partitioned(spark, os.path.join(out_dir, STATE_DIR))
    if state is not None:
        boards = boards_from_sums(_latest(state), load_weights(spark), scale)
        _overwrite(boards, os.path.join(out_dir, BOARDS_DIR), "day")
