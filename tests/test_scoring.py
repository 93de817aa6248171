"""Scoring, leaderboards and history on small hand-checked tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import history as hist
from stockpulse.operators.leaderboard import labels, lead_stints, leaderboard, podium, with_lanes
from stockpulse.operators.prepare import prepare_movements
from stockpulse.operators.scoring import score_movements
from stockpulse.operators.weights import load_weights

MOVES_DDL = "Nome string, Empresa string, Grupo string, Marca string, Curva string, Qtd string, Movimentacoes int, DtNow string"

# Invented movements: padded and mixed-case names, a quantity that is not a
# number, a null worker and a blank product class.
GOLDEN_MOVES = [
    (" ana ", "north", "tools", "m1", "a", "20", 2, "2024-01-10 08:00:00"),
    ("ANA", "south", "paint", "m2", " ", "20", 3, "2024-01-10 23:59:59"),
    ("Ana", "north", "other", "m1", "b", "x", 1, "2024-01-11 00:00:00"),
    ("j. silva", "east", "tools", "m1", None, "60", 4, "2024-01-11 09:00:00"),
    (None, "north", "paint", "m3", "c", "14", None, "2024-01-11 10:00:00"),
]

# Invented weights: a key repeated after normalisation (the first row wins,
# even with a null factor) and no row for the group 'other'.
GOLDEN_WEIGHTS = [
    ("branch", 1, " North", 2.0), ("branch", 2, "NORTH", 9.0),
    ("branch", 3, "south", None), ("branch", 4, "SOUTH", 5.0),
    ("operation", 1, "padrao", 0.5), ("group", 1, "tools", 1.5), ("group", 2, "paint", 0.5),
]


@pytest.fixture(scope="module")
def scored(spark):
    raw = spark.createDataFrame(GOLDEN_MOVES, MOVES_DDL).withColumn("DtNow", F.col("DtNow").cast("timestamp_ntz"))
    weights = load_weights(spark.createDataFrame(GOLDEN_WEIGHTS, "dimension string, seq long, key string, factor double"))
    return score_movements(prepare_movements(raw), weights).cache()


def test_points_per_row(scored):
    got = sorted((r.data_hora_mov, r.points) for r in scored.collect())
    assert [p for _, p in got] == pytest.approx([3.0, 0.5, 0.0, 4.5, 0.7])


def test_scoring_keeps_the_row_count(scored):
    assert scored.count() == len(GOLDEN_MOVES)


def test_weights_first_row_wins(spark):
    weights = load_weights(spark.createDataFrame(GOLDEN_WEIGHTS, "dimension string, seq long, key string, factor double"))
    got = {(r.dimension, r.key): r.factor for r in weights.collect()}
    assert got == {("branch", "NORTH"): 2.0, ("branch", "SOUTH"): 1.0, ("operation", "PADRAO"): 0.5,
                   ("group", "TOOLS"): 1.5, ("group", "PAINT"): 0.5}


def test_blank_weight_key_never_matches_null_fact(spark):
    weights = load_weights(spark.createDataFrame(
        [("branch", 1, None, 7.0), ("branch", 2, "", 3.0)], "dimension string, seq long, key string, factor double"))
    assert sorted(r.key for r in weights.collect()) == ["", "NAN"]
    raw = spark.createDataFrame([(None, "5"), ("", "5")], "Empresa string, Qtd string")
    scored = score_movements(prepare_movements(raw), weights)
    assert sorted(r.branch_factor for r in scored.collect()) == [1.0, 3.0]


def test_leaderboard_sorts_before_rounding(scored):
    board = with_lanes(leaderboard(scored))
    got = [(r.position, r.worker, r.points, r.movement_rows, r.qty, r.lane) for r in board.orderBy("position").collect()]
    assert got == [(1, "J. SILVA", 4, 1, 60.0, 3), (2, "ANA", 4, 3, 40.0, 2), (3, "NONE", 1, 1, 14.0, 1)]


def test_podium_and_labels(scored):
    board = with_lanes(leaderboard(scored))
    assert [r.worker for r in podium(board, 2).orderBy("position").collect()] == ["J. SILVA", "ANA"]
    got = {r.worker: r.label for r in labels(board).collect()}
    assert got["ANA"] == "ANA - Pontos: 4 - Mov.: 3"


def test_daily_history(scored):
    got = sorted(tuple(r) for r in hist.daily_history(scored).collect())
    assert got == [
        (dt.date(2024, 1, 10), "ANA", 5.0, 3.5, "NORTH, SOUTH", "PAINT, TOOLS", "M1, M2", "A"),
        (dt.date(2024, 1, 11), "ANA", 1.0, 0.0, "NORTH", "OTHER", "M1", "B"),
        (dt.date(2024, 1, 11), "J. SILVA", 4.0, 4.5, "EAST", "TOOLS", "M1", "NONE"),
        (dt.date(2024, 1, 11), "NONE", 0.0, 0.7, "NORTH", "PAINT", "M3", "C"),
    ]


def test_matrix_with_total(scored):
    history = hist.daily_history(scored)
    assert sorted(tuple(r) for r in hist.points_matrix(history).collect()) == [
        ("10/01/2024", "ANA", 3.5), ("10/01/2024", "J. SILVA", 0.0), ("10/01/2024", "NONE", 0.0),
        ("11/01/2024", "ANA", 0.0), ("11/01/2024", "J. SILVA", 4.5), ("11/01/2024", "NONE", 0.7),
        ("TOTAL", "ANA", 3.5), ("TOTAL", "J. SILVA", 4.5), ("TOTAL", "NONE", 0.7)]
    totals = {r.worker: (r.total, r.active_days) for r in hist.matrix_totals(history).collect()}
    assert totals == {"ANA": (3.5, 2), "J. SILVA": (4.5, 1), "NONE": (0.7, 1)}


def test_empty_matrix_stays_empty(scored):
    history = hist.daily_history(scored.where(F.lit(False)))
    assert hist.points_matrix(history).count() == 0


def test_worker_named_like_the_day_column(spark):
    history = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "DAY", 1.0), (dt.date(2024, 1, 1), "J. SILVA", 2.0)], "day date, worker string, points double")
    got = {(r.day, r.worker): r.points for r in hist.points_matrix(history).collect()}
    assert got[("TOTAL", "DAY")] == 1.0 and got[("TOTAL", "J. SILVA")] == 2.0


@pytest.mark.parametrize("scale,expected", [(0, 0.0), (1, 30.0), (-10, -3.0)])
def test_scale(spark, scale, expected):
    raw = spark.createDataFrame([GOLDEN_MOVES[0]], MOVES_DDL)
    weights = load_weights(spark.createDataFrame(GOLDEN_WEIGHTS, "dimension string, seq long, key string, factor double"))
    assert score_movements(prepare_movements(raw), weights, scale).collect()[0].points == expected


def test_prepare_is_idempotent(spark):
    raw = spark.createDataFrame(GOLDEN_MOVES, MOVES_DDL).withColumn("DtNow", F.col("DtNow").cast("timestamp_ntz"))
    once = prepare_movements(raw)
    twice = prepare_movements(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_operation_column_present_but_null_is_none(spark):
    raw = spark.createDataFrame([("5", None), ("5", " padrao ")], "Qtd string, operacao string")
    assert sorted(r.operacao for r in prepare_movements(raw).collect()) == ["NONE", "PADRAO"]
    assert prepare_movements(raw.drop("operacao")).collect()[0].operacao == "PADRAO"


def test_export_round_trip_keeps_text_exactly(spark, tmp_path):
    from stockpulse.sources.exports import read_headed_csv, write_headed_csv

    # Made-up labels with edge spaces, an empty string, nulls, a comma, quotes, a line break and backslashes.
    rows = [(1, " a "), (2, ""), (3, None), (4, 'x, "y"'), (5, "two\nlines"), (6, "\\N"), (7, "\\\\N"), (8, 'a\\"b, c\\')]
    df = spark.createDataFrame(rows, "n int, s string")
    path = write_headed_csv(df, str(tmp_path), "export_2024-01-01_2024-01-31", ["n"])
    assert path.endswith("export_2024-01-01_2024-01-31")
    back = read_headed_csv(spark, path, df.schema).orderBy("n").collect()
    assert [tuple(r) for r in back] == rows


def test_first_row_per_normalised_key_counts(spark):
    # Made-up sheets: keys repeated after normalisation, null factors, a blank and a null key, an unknown sheet.
    rows = [("branch", 1, " cd norte", 1.5), ("branch", 2, "CD NORTE", 9.0), ("branch", 3, None, 4.0), ("branch", 4, " ", 6.0),
            ("group", 3, "TOOLS", 9.0), ("group", 0, " tools", None), ("other", 1, "x", 2.0), ("operation", 1, "PADRAO", 0.0)]
    raw = spark.createDataFrame(rows, "dimension string, seq long, key string, factor double")
    got = {(r["dimension"], r["key"]): r["factor"] for r in load_weights(raw).collect()}
    assert {k: got[k] for k in (("branch", "CD NORTE"), ("group", "TOOLS"), ("operation", "PADRAO"))} == {
        ("branch", "CD NORTE"): 1.5, ("group", "TOOLS"): 1.0, ("operation", "PADRAO"): 0.0}
    assert len(got) == 5 and not any(dimension == "other" for dimension, _ in got)


def test_ingest_passes_unknown_columns_through(spark, tmp_path):
    from stockpulse.plans.ingest import ingest_movements
    from stockpulse.sources import schemas

    folder = tmp_path / "data"
    raw = spark.createDataFrame(GOLDEN_MOVES, MOVES_DDL).withColumn("DtNow", F.col("DtNow").cast("timestamp_ntz"))
    raw.withColumn("Lote", F.lit("L1")).write.parquet(str(folder / "stock_moves.parquet"))
    out = ingest_movements(spark, str(folder), out_dir=str(tmp_path / "out"))
    assert out.columns == schemas.PREPARED_MOVES.fieldNames() + ["Lote"]
    assert out.count() == len(GOLDEN_MOVES) and {r.Lote for r in out.collect()} == {"L1"}


def test_lead_changes_on_drops_and_ties(spark):
    # Invented race: BIA ties with ANA, falls back by a return, and a row without a time counts for nobody.
    rows = [("BIA", "2024-01-10 08:00:59", 50.0), ("ANA", "2024-01-10 10:30:00", 50.0), ("BIA", "2024-01-10 10:31:10", 30.0),
            ("BIA", "2024-01-10 23:59:59", -70.0), ("BIA", None, 900.0), ("ANA", "2024-01-11 00:00:00", -10.0)]
    scored = spark.createDataFrame(rows, "conferente string, at string, raw_points double").select(
        "*", F.col("at").cast("timestamp_ntz").alias("data_hora_mov"), F.col("at").cast("date").alias("data"))
    got = [(r.day.day, r.stint, r.worker, f"{r.started_at:%H:%M}", r.ended_at and f"{r.ended_at:%H:%M}", r.points)
           for r in lead_stints(scored).orderBy("day", "stint").collect()]
    assert got == [(10, 1, "BIA", "08:00", "10:30", 5), (10, 2, "ANA", "10:30", "10:31", 5), (10, 3, "BIA", "10:31", "23:59", 8),
                   (10, 4, "ANA", "23:59", None, 5), (11, 1, "ANA", "00:00", None, -1)]
