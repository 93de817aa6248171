"""The command-line runner: parameters are parsed by the job's defaults and results are written."""

from __future__ import annotations

import os

from stockpulse.__main__ import _value, main
from stockpulse.jobs import JOBS
from stockpulse.plans import history, reports, scoring


def test_catalogue_names_match_functions():
    assert all(job.__name__ == name for name, job in JOBS.items())
    assert {"period_leaderboard", "picking_report", "stream_leaderboard", "ingest_movements"} <= set(JOBS)


def test_parameters_follow_the_defaults():
    assert _value(reports.pick_product_ranking, "top_n", "5") == 5
    assert _value(scoring.period_leaderboard, "scale", "2.5") == 2.5
    assert _value(history.member_history, "branches", "CD NORTE,CD SUL") == ["CD NORTE", "CD SUL"]
    assert _value(history.member_history, "workers", "") == []
    assert _value(scoring.period_leaderboard, "start", "2025-02-01") == "2025-02-01"


def test_runner_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "podium")
    main(["podium", os.path.join(data_root, "sf0.001"), "--out", out, "--param", "as_of=2025-03-14"])
    written = spark.read.parquet(out)
    expected = scoring.podium(spark, os.path.join(data_root, "sf0.001"), as_of="2025-03-14")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
