"""Helpers shared by the text operators: stored intermediate tables, text batches and gapless numbering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import fresh_dir

CHUNK_BYTES = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared location and read it back.

    The lineage ends there, so a lost executor costs a re-read and not a re-computation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text, under fixed names, with null texts as empty ones."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def keyed(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a number for each row, unique and the same at every read.

    It is made of the row's file and its place there. What isn't read from files is written first. The files are numbered in
    a table of one row each.
    """
    try:
        df.select("_metadata.row_index", "_metadata.file_path").schema
    except AnalysisException:
        df = stored(df, "rows")
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = stored(placed.select("_file").distinct().select(
        "_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number")), "files")
    return placed.join(files, "_file").select(
        *(df[c] for c in df.columns), (F.shiftleft("_number", 40) + F.col("_place")).alias(name))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column as one array, and the offsets that bound each row."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``most`` bytes: first row, end row, their bytes and offsets from 0."""
    data, offsets = utf8(column)
    row, n = 0, len(column)
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def attached(rows: DataFrame, facts: DataFrame, keys: list[str], count: str, share: int = 1000) -> DataFrame:
    """``rows`` (places: doc_id, start) with the columns of ``facts``, which has one row for each key; other rows go.

    ``count`` says how many of ``rows`` have the key. A key with over a ``share``-th of all is dealt over several parts,
    each with a copy of its facts, so no key is one task's work. There are at most ``share`` such keys, so their list is
    broadcast. ``facts`` is read three times; pass a stored table. ``rows`` is read once.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    parts = F.ceil(F.col(count) / max(total // share, 1)).cast("int")
    frequent = facts.select(*keys, parts.alias("_parts")).where("_parts > 1")
    dealt = rows.join(F.broadcast(frequent), keys, "left").withColumn("_part", F.coalesce(
        F.pmod(F.xxhash64("doc_id", "start"), F.col("_parts")).cast("int"), F.lit(0))).drop("_parts")
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copies, [*keys, "_part"]).drop("_part")


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, spread: int = 64) -> DataFrame:
    """Add ``name``: the row's place, gapless from 0, among the rows with equal ``keys``.

    Each key's rows are dealt over ``spread`` parts by a hash of ``order``. Rows are numbered within
    their part and moved by the sizes of the parts before it, so a hot key is never one task's work.
    ``df`` is read twice; pass a stored table. The table of sizes has ``spread`` rows for each key.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int")
    dealt = df.withColumn("_part", part)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys, "_part").count().select(
        *keys, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (dealt.withColumn("_row", F.row_number().over(within))
            .join(sizes, [*keys, "_part"])
            .withColumn(name, F.col("_before") + F.col("_row") - 1).drop("_part", "_row", "_before"))


def ranked(df: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``rank``, the row's place from 0 in ``order`` within its ``by`` group, and ``size``, the group's rows.

    Rows are range-partitioned and sorted once, then moved by the group's rows in earlier partitions, so a hot group
    spreads over many tasks. The ``by`` columns hold no nulls. The result is stored under ``name``.
    """
    keys = [F.col(c) for c in (*by, *order)]
    # Range bounds are sampled anew in each run of a plan, so rows and counts must come from one run.
    placed = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_id", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_id", 33)), f"{name}-sorted")
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*by, "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first")).select(
        *by, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"))
    return stored(placed.join(parts, [*by, "_part"]).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("rank"), "size"), name)
