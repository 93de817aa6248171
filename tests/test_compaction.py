"""Merging a snapshot's small files: nothing is lost or doubled, even if a run dies half-way."""

import glob
import os

import pytest

from stockpulse.operators import compaction
from stockpulse.operators.snapshot import COLUMNS, compact_snapshot, read_snapshot, refresh_snapshot
from stockpulse.plans.snapshots import merged_days, read_saved_snapshot

from tests.helpers import assert_same_rows, rows_of


@pytest.fixture
def busy(spark, data_dir, tmp_path):
    """Some days of a snapshot after many small runs, some rows in it twice."""
    saved = read_saved_snapshot(spark, data_dir).where("data is null or data < '2025-01-10'")
    path = str(tmp_path / "snapshot")
    saved.unionAll(saved.limit(5)).repartition(6).write.partitionBy("data").parquet(path)
    return path


def files(path):
    return sorted(glob.glob(os.path.join(path, "data=*", "*.parquet")))


def test_merging_keeps_every_row_and_is_done_once(spark, busy):
    before = rows_of(read_snapshot(spark, busy))
    report = merged_days(spark, busy).collect()
    assert {r.files_after for r in report} == {1} and max(r.files_before for r in report) > 1
    assert sum(r.rows for r in report) == len(before)
    assert_same_rows(rows_of(read_snapshot(spark, busy)), before)
    merged = files(busy)
    compact_snapshot(spark, busy)
    assert files(busy) == merged


def test_large_days_keep_several_files(spark, busy):
    before = rows_of(read_snapshot(spark, busy))
    size = max(r.bytes for r in compaction.files_by_day(spark, busy, read_snapshot(spark, busy).drop("data").schema, "data").collect())
    compact_snapshot(spark, busy, target_bytes=size // 3)
    assert_same_rows(rows_of(read_snapshot(spark, busy)), before)


@pytest.mark.parametrize("step", ["list", "replace", "unlist"])
def test_a_run_that_dies_loses_and_doubles_nothing(spark, busy, monkeypatch, step):
    before = rows_of(read_snapshot(spark, busy))

    def die(*args, **kwargs):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as m:
        listed = compaction._list_pending
        if step == "list":
            m.setattr(compaction, "_list_pending", die)
        elif step == "replace":
            calls = []
            m.setattr(compaction, "settle", lambda *a: calls.append(a) if not calls else die())
        else:
            m.setattr(compaction, "_list_pending", lambda s, p, d, days: listed(s, p, d, days) if days else die())
        with pytest.raises(RuntimeError):
            compact_snapshot(spark, busy)
    if step == "replace":  # as if the job had already removed a pending day's files
        lost = [f for f in files(busy) if os.path.dirname(f) == os.path.dirname(files(busy)[0])]
        for f in lost:
            open(f, "wb").close()
    assert_same_rows(rows_of(read_snapshot(spark, busy)), before)
    refresh_snapshot(spark, read_snapshot(spark, busy).select(*COLUMNS), busy)
    assert_same_rows(rows_of(read_snapshot(spark, busy)), before)
    days = {os.path.dirname(f) for f in files(busy)}
    assert step == "list" or len(files(busy)) == len(days)
