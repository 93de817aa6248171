"""Snapshot merges: de-duplication, touched-day rewrites, empty input and unreadable files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpulse.operators import snapshot
from stockpulse.operators.snapshot import merge_distinct, read_snapshot, refresh_snapshot, seed_snapshot
from stockpulse.sources import schemas


def _row(worker, qty, ts):
    when = dt.datetime.fromisoformat(ts) if ts else None
    return ("E", "TOOLS", when, "A", 7, "M1", qty, "DRILL", "NORTH", worker, 3, 1.0, "PADRAO", 1.0,
            when.date() if when else None, when.year if when else None, when.month if when else None)


A = _row("ANA", 10.0, "2024-01-10 08:00:00")
A2 = _row("ANA", 12.0, "2024-01-10 08:00:00")
B = _row("BO", 5.0, "2024-01-11 09:00:00")
C = _row("CY", 1.0, "2024-01-12 10:00:00")
NO_DAY = _row("DI", 2.0, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PREPARED_MOVES)


def snap_dir():
    return os.path.join(tempfile.mkdtemp(prefix="snapshot-test-"), "snapshot")


def content(spark, path):
    return sorted((tuple(r) for r in read_snapshot(spark, path).collect()), key=str)


def files_of(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            full = os.path.join(root, n)
            out[full] = os.stat(full).st_mtime_ns
    return out


def test_merge_distinct_keeps_corrections(spark):
    got = merge_distinct(frame(spark, [A, B]), frame(spark, [B, C, A2])).collect()
    assert sorted(map(tuple, got), key=str) == sorted([A, B, C, A2], key=str)


def test_first_refresh_removes_copies(spark):
    path = snap_dir()
    refresh_snapshot(spark, frame(spark, [A, A, B]), path)
    assert content(spark, path) == sorted([A, B], key=str)


def test_refresh_merges_and_replay_changes_nothing(spark):
    path = snap_dir()
    seed_snapshot(spark, frame(spark, [A, B, NO_DAY]), path)
    days = refresh_snapshot(spark, frame(spark, [B, C, A2]), path)
    assert sorted(days) == [dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12)]
    expected = sorted([A, B, C, A2, NO_DAY], key=str)
    assert content(spark, path) == expected
    refresh_snapshot(spark, frame(spark, [B, C, A2]), path)
    assert content(spark, path) == expected


def test_rows_are_shuffled_once_to_be_compared_and_written(spark, monkeypatch):
    written = []
    monkeypatch.setattr(snapshot, "TASK_ROWS", 1)
    monkeypatch.setattr(snapshot, "_write", lambda rows, *_: written.append(rows))
    path = snap_dir()
    frame(spark, [A, B]).write.partitionBy("data").parquet(path)
    seed_snapshot(spark, frame(spark, [A, B]), snap_dir())
    refresh_snapshot(spark, frame(spark, [B, C]), path)
    plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in written]
    assert [plan.count("- Exchange ") for plan in plans] == [1, 1]


def test_days_larger_than_one_task(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "TASK_ROWS", 4)
    many = [_row(f"W{i}", float(i), "2024-01-10 08:00:00") for i in range(30)]
    path = snap_dir()
    seed_snapshot(spark, frame(spark, [*many[:20], *many[:5], A, B, NO_DAY]), path)
    refresh_snapshot(spark, frame(spark, [*many[10:], *many[25:], B, C, NO_DAY]), path)
    assert content(spark, path) == sorted([*many, A, B, C, NO_DAY], key=str)
    assert len([f for f in files_of(path) if "data=2024-01-11" in f and f.endswith(".parquet")]) == 1


def test_untouched_days_are_not_rewritten(spark):
    path = snap_dir()
    seed_snapshot(spark, frame(spark, [A, B, NO_DAY]), path)
    before = files_of(path)
    refresh_snapshot(spark, frame(spark, [C]), path)
    after = files_of(path)
    kept = [f for f in before if "data=2024-01-10" in f or "__HIVE_DEFAULT_PARTITION__" in f]
    assert kept and all(after.get(f) == before[f] for f in kept)


def test_no_incoming_rows_writes_nothing(spark):
    path = snap_dir()
    seed_snapshot(spark, frame(spark, [A, B]), path)
    before = files_of(path)
    assert refresh_snapshot(spark, frame(spark, []), path) == []
    assert files_of(path) == before


def test_unreadable_snapshot_fails_and_stays_untouched(spark):
    path = snap_dir()
    seed_snapshot(spark, frame(spark, [A, B]), path)
    # Deliberately corrupted file, made up for the test.
    bad = os.path.join(path, "data=2024-01-12", "part-corrupt.parquet")
    os.makedirs(os.path.dirname(bad))
    with open(bad, "wb") as f:
        f.write(b"not a parquet file")
    before = files_of(path)
    with pytest.raises(Exception):
        refresh_snapshot(spark, frame(spark, [C]), path)
    assert files_of(path) == before


def test_missing_snapshot_reads_empty_with_schema(spark):
    empty = read_snapshot(spark, os.path.join(tempfile.mkdtemp(), "absent"))
    assert empty.count() == 0 and empty.schema == schemas.PREPARED_MOVES


def test_zero_byte_snapshot_reads_empty(spark):
    folder = tempfile.mkdtemp()
    open(os.path.join(folder, "part-0.parquet"), "wb").close()
    assert read_snapshot(spark, folder).count() == 0


def test_fewer_columns_read_as_null(spark):
    folder = os.path.join(tempfile.mkdtemp(), "old")
    frame(spark, [A]).drop("marca").write.parquet(folder)
    row = read_snapshot(spark, folder).collect()[0]
    assert row.marca is None and row.conferente == "ANA"


def test_legacy_snapshot_day_becomes_a_date(spark):
    folder = os.path.join(tempfile.mkdtemp(), "legacy")
    legacy = frame(spark, [A]).withColumn("data", F.col("data").cast("timestamp_ntz"))
    legacy.write.parquet(folder)
    assert read_snapshot(spark, folder).collect()[0].data == dt.date(2024, 1, 10)


def test_reading_an_unreadable_snapshot_fails(spark):
    folder = tempfile.mkdtemp()
    # Deliberately corrupted file, made up for the test.
    with open(os.path.join(folder, "part-0.parquet"), "wb") as f:
        f.write(b"PAR1 but not really")
    with pytest.raises(Exception):
        read_snapshot(spark, folder).collect()


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(st.sampled_from([A, A2, B, C, NO_DAY]), max_size=6), min_size=1, max_size=3))
def test_refreshes_equal_the_distinct_union(spark, batches):
    path = snap_dir()
    for rows in batches:
        refresh_snapshot(spark, frame(spark, rows), path)
    merged = {r for rows in batches for r in rows}
    if not merged:
        assert not os.path.exists(path)
    else:
        assert content(spark, path) == sorted(merged, key=str)


def test_joined_texts_come_apart_as_they_were(spark):
    parts = ["", None, "a", " ", "\x01", "\x02", "\x02a", "\x02b", "\x01\x02", "\x02\x01a", "é中"]  # made up
    rows = [(a, b, c) for a in parts for b in parts for c in parts]
    texts = spark.createDataFrame(rows, "a string, b string, c string")
    joined = texts.withColumn("joined", snapshot.joined_texts(texts.columns))
    assert joined.select("joined").distinct().count() == len(rows)
    assert {tuple(r) for r in joined.select(*snapshot.parted_texts("joined", texts.columns)).collect()} == set(rows)


def test_rows_are_shuffled_with_their_texts_as_one(spark):
    rows = spark.createDataFrame([], schemas.PREPARED_MOVES)
    plan = snapshot._distinct_by_day(rows, {dt.date(2025, 1, 6): 1})._jdf.queryExecution().optimizedPlan()
    while "Repartition" not in plan.nodeName():
        plan = plan.children().apply(0)
    assert [f["type"] for f in json.loads(plan.schema().json())["fields"]].count("string") == 1
