"""Streams equal batch: micro-batches, restarts, late rows, repeats and weight edits."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockpulse.operators import snapshot
from stockpulse.operators.leaderboard import leaderboard, with_lanes
from stockpulse.operators.prepare import prepare_movements
from stockpulse.operators.scoring import score_movements
from stockpulse.operators.snapshot import read_snapshot, seed_snapshot
from stockpulse.operators.weights import load_weights
from stockpulse.sources import schemas
from stockpulse.sources.streams import movement_stream
from stockpulse.streaming import leaderboard as live
from stockpulse.streaming import snapshot as snapshot_stream

WEIGHTS_V1 = [("branch", 1, "north", 2.0), ("operation", 1, "padrao", 0.5), ("group", 1, "tools", 1.5)]
WEIGHTS_V2 = [("branch", 1, "north", 3.0), ("operation", 1, "padrao", 0.5), ("group", 1, "tools", 1.5)]


def _t(s):
    return dt.datetime.fromisoformat(s) if s else None


def _moves(rows):
    cols = {name: [] for name in schemas.RAW_MOVES.fieldNames()}
    for name, branch, group, qty, ts in rows:
        vals = {"Tipo": "E", "Grupo": group, "DtNow": _t(ts), "Curva": "A", "IdUsuario": 1, "Marca": "M",
                "Qtd": qty, "Produto": "P", "Empresa": branch, "Nome": name, "IdProduto": 2, "Movimentacoes": 1,
                "operacao": "PADRAO", "fator_multiplicador": 1.0}
        for k in cols:
            cols[k].append(vals[k])
    arrow_types = {"Tipo": pa.string(), "Grupo": pa.string(), "DtNow": pa.timestamp("us"), "Curva": pa.string(),
                   "IdUsuario": pa.int64(), "Marca": pa.string(), "Qtd": pa.string(), "Produto": pa.string(),
                   "Empresa": pa.string(), "Nome": pa.string(), "IdProduto": pa.int64(), "Movimentacoes": pa.int32(),
                   "operacao": pa.string(), "fator_multiplicador": pa.float64()}
    return pa.table({k: pa.array(v, type=arrow_types[k]) for k, v in cols.items()})


# Invented movements arriving in three files: the second carries a late row
# for the first day, the third repeats a row and has one without a time.
FILES = [
    [("ana", "north", "tools", "10", "2024-01-10 08:00:00"), ("bo", "south", "paint", "7", "2024-01-10 09:00:00")],
    [("Ana", "north", "tools", "4", "2024-01-10 10:00:00"), ("cy", "north", "tools", "1,5", "2024-01-11 08:00:00"),
     ("bo", "north", "tools", "3", "2024-01-11 09:00:00")],
    [("bo", "north", "tools", "3", "2024-01-11 09:00:00"), ("di", "north", "tools", "9", None),
     ("ana", "south", "tools", "2.5", "2024-01-09 23:00:00")],
]


def _write(folder, i, rows):
    pq.write_table(_moves(rows), os.path.join(folder, f"moves-{i:03d}.parquet"))


def _batch_boards(spark, folder, weights):
    raw = spark.read.schema(schemas.RAW_MOVES).parquet(folder)
    scored = score_movements(prepare_movements(raw), weights).where(F.col("data").isNotNull())
    board = leaderboard(scored.withColumnRenamed("data", "day"), by=("day",))
    return sorted(tuple(r) for r in with_lanes(board, by=("day",)).select(*live.BOARD_COLUMNS).collect())


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_leaderboard_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    weights_path = os.path.join(root, "weights")
    spark.createDataFrame(WEIGHTS_V1, schemas.RAW_WEIGHTS).write.parquet(weights_path)

    def load(session):
        return load_weights(session.read.parquet(weights_path))

    _write(landing, 0, FILES[0])
    _write(landing, 1, FILES[1])
    trigger = {"availableNow": True}
    _run(live.start(movement_stream(spark, landing, max_files=1), out, ckpt, load, trigger))
    assert sorted(tuple(r) for r in live.read_boards(spark, out).collect()) == _batch_boards(spark, landing, load(spark))

    assert glob.glob(os.path.join(ckpt, "state", "**", "*.changelog"), recursive=True)  # state lies in RocksDB

    _write(landing, 2, FILES[2])
    _run(live.start(movement_stream(spark, landing, max_files=1), out, ckpt, load, trigger))
    expected = _batch_boards(spark, landing, load(spark))
    assert sorted(tuple(r) for r in live.read_boards(spark, out).collect()) == expected

    _run(live.start(movement_stream(spark, landing, max_files=1), out, ckpt, load, trigger))
    assert sorted(tuple(r) for r in live.read_boards(spark, out).collect()) == expected

    spark.createDataFrame(WEIGHTS_V2, schemas.RAW_WEIGHTS).write.mode("overwrite").parquet(weights_path)
    live.republish(spark, out, load)
    rescored = _batch_boards(spark, landing, load(spark))
    assert rescored != expected
    assert sorted(tuple(r) for r in live.read_boards(spark, out).collect()) == rescored


def test_stream_equals_batch_in_any_session_zone(spark):
    root = tempfile.mkdtemp(prefix="stream-watermark-test-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    for i, rows in enumerate(FILES):
        _write(landing, i, rows)
    weights = load_weights(spark.createDataFrame(WEIGHTS_V1, schemas.RAW_WEIGHTS))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        query = live.start(movement_stream(spark, landing, max_files=1), out, ckpt, lambda s: weights,
                           {"availableNow": True})
        _run(query)
        got = sorted(tuple(r) for r in live.read_boards(spark, out).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == _batch_boards(spark, landing, weights)


def test_stream_snapshot_equals_batch_merge(spark):
    root = tempfile.mkdtemp(prefix="stream-snapshot-test-")
    landing, snap, ckpt = (os.path.join(root, n) for n in ("landing", "snapshot", "checkpoint"))
    os.makedirs(landing)
    for i, rows in enumerate(FILES):
        _write(landing, i, rows)
    seed = prepare_movements(spark.read.schema(schemas.RAW_MOVES).parquet(os.path.join(landing, "moves-000.parquet")))
    seed_snapshot(spark, seed, snap)
    _run(snapshot_stream.start(movement_stream(spark, landing, max_files=1), snap, ckpt))
    expected = prepare_movements(spark.read.schema(schemas.RAW_MOVES).parquet(landing)).distinct()
    got = read_snapshot(spark, snap)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    _run(snapshot_stream.start(movement_stream(spark, landing, max_files=1), snap, ckpt))
    assert read_snapshot(spark, snap).count() == expected.count()


def test_a_streamed_batch_is_shuffled_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-snapshot-test-")
    landing, snap = os.path.join(root, "landing"), os.path.join(root, "snapshot")
    os.makedirs(landing)
    _write(landing, 0, FILES[0])
    seed_snapshot(spark, prepare_movements(spark.read.schema(schemas.RAW_MOVES).parquet(landing)), snap)
    plans = []
    monkeypatch.setattr(snapshot, "TASK_ROWS", 1)
    monkeypatch.setattr(snapshot, "_write", lambda rows, *_: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()))
    _run(snapshot_stream.start(movement_stream(spark, landing), snap, os.path.join(root, "checkpoint")))
    assert [plan.count("- Exchange ") for plan in plans] == [1]


def test_second_snapshot_writer_cannot_start(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="stream-writer-test-")
    landing, snap = os.path.join(root, "landing"), os.path.join(root, "snapshot")
    os.makedirs(landing)
    _write(landing, 0, FILES[0])
    trigger = {"processingTime": "60 seconds"}
    first = snapshot_stream.start(movement_stream(spark, landing), snap, os.path.join(root, "c1"), trigger)
    try:
        with pytest.raises(Exception):
            snapshot_stream.start(movement_stream(spark, landing), snap, os.path.join(root, "c2"), trigger)
    finally:
        first.stop()
