"""Streaming jobs run to completion over the data available now."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators.weights import load_weights
from stockpulse.session import fresh_dir
from stockpulse.sources import tables
from stockpulse.sources.streams import movement_table_stream
from stockpulse.streaming import leaderboard as live


def weights_loader(data_dir: str):
    """Reads and normalises the weight sheets each time a board is published."""

    def load(spark: SparkSession) -> DataFrame:
        return load_weights(tables.raw_weights(spark, data_dir))

    return load


def stream_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Run the live leaderboard over the movements available now and return every day's board.

    In production, start ``streaming.leaderboard.start`` with the default
    60-second trigger; this job processes what has arrived and stops.
    """
    out = out_dir or fresh_dir(spark, "live-leaderboard")
    source = movement_table_stream(spark, tables.table_path(data_dir, tables.MOVES_TABLE))
    query = live.start(
        source,
        out,
        os.path.join(out, "_checkpoint"),
        weights_loader(data_dir),
        trigger=trigger or {"availableNow": True},
    )
    query.awaitTermination()
    return live.read_boards(spark, out)
