"""Tables of several files, and tables that lack or add an optional column, through the named jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stockpulse.functions import local_minute
from stockpulse.operators.ranking import global_position
from stockpulse.plans import reports, scoring, streams
from stockpulse.sources import tables

NAMES = [tables.MOVES_TABLE, tables.COUNTS_TABLE, tables.PICKS_TABLE, tables.WEIGHTS_TABLE]


def copied(spark, data_root, folder, **changes):
    """The sample tables, each as a folder of four files, some changed."""
    for name in NAMES:
        df = spark.read.parquet(tables.table_path(os.path.join(data_root, "sf0.001"), name))
        changes.get(name, lambda x: x)(df).repartition(4).write.parquet(tables.table_path(str(folder), name))
    return str(folder)


def test_stream_reads_a_table_of_several_files(spark, data_root, tmp_path):
    data_dir = copied(spark, data_root, tmp_path / "data")
    key = lambda df: sorted((r["day"], r["worker"], r["movement_rows"]) for r in df.collect())
    live = key(streams.stream_leaderboard(spark, data_dir))
    assert live and live == key(scoring.daily_leaderboards(spark, data_dir))


def test_moves_without_operation_have_the_default_one(spark, data_root, tmp_path):
    data_dir = copied(spark, data_root, tmp_path / "data", stock_moves=lambda df: df.drop("operacao"))
    assert {r["operacao"] for r in scoring.scored_movements(spark, data_dir).select("operacao").distinct().collect()} == {"PADRAO"}


def test_each_file_without_operations_has_the_default_one(spark, data_root, tmp_path):
    """Two files of one table, in either order: the newer one has operations, some of them null."""
    rows = spark.read.parquet(tables.table_path(os.path.join(data_root, "sf0.001"), tables.MOVES_TABLE)).limit(400)
    rows = rows.withColumn("operacao", F.when(F.col("IdProduto") % 2 == 0, "entrada")).persist()
    old, new = rows.where("IdUsuario % 3 = 0"), rows.where("IdUsuario % 3 <> 0")
    expected = {("PADRAO", old.count()), ("ENTRADA", new.where("operacao is not null").count()),
                ("NONE", new.where("operacao is null").count())}
    for order in ("ab", "ba"):
        table = tables.table_path(str(tmp_path / order), tables.MOVES_TABLE)
        old.drop("operacao", "fator_multiplicador").coalesce(1).write.parquet(os.path.join(table, f"part={order[0]}"))
        new.coalesce(1).write.parquet(os.path.join(table, f"part={order[1]}"))
        moves = scoring.prepared_moves(spark, str(tmp_path / order))
        assert {tuple(r) for r in moves.groupBy("operacao").count().collect()} == expected
        assert moves.where("operacao = 'PADRAO' and fator_multiplicador = 1").count() == old.count()


def test_branch_filter_spares_tables_without_branches(spark, data_root, tmp_path):
    data_dir = copied(spark, data_root, tmp_path / "data", pick_tasks=lambda df: df.drop("filial"),
                      count_tasks=lambda df: df.withColumn("filial", F.lit("Made-up branch")))
    chosen = reports.picking_report(spark, data_dir, branch="CD NORTE").collect()
    assert chosen == reports.picking_report(spark, data_dir).collect()
    assert [r["branch"] for r in reports.report_branch_choices(spark, data_dir).collect()] == ["Made-up branch"]
    assert reports.pick_report_by_branch(spark, data_dir).count() == 0


def test_positions_are_gapless_with_more_columns(spark):
    rows = spark.range(60_000).select(F.format_string("p%06d", "id").alias("product"), (F.hash("id") % 50).alias("processes"),
                                      F.rand(3).alias("extra"))
    for parts in (4, 16, 200):
        got = global_position(rows, [F.col("processes").desc(), F.col("product").asc()], partitions=parts).agg(
            F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(got) == (60_000, 1, 60_000)


def test_local_minute_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session)
            instant = spark.range(1).select(F.timestamp_seconds(F.lit(1_750_000_000)).alias("t"))  # 15:06:40 UTC
            assert instant.select(local_minute("t").alias("m")).first()["m"] == dt.datetime(2025, 6, 15, 12, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
