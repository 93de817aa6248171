"""Exact duplicates against a history of digests behind a minimal perfect hash.

The history holds one entry per distinct text: its SHA-256 digest, the row that won, and how many rows had
it. It is cut into buckets by digest. Each bucket gets a minimal perfect hash whose slots hold full digests
and winner locators, so a lookup reads one slot and compares 32 bytes. Rows whose slot holds another digest
aren't in the history and are grouped among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import stored, text_rows
from stockpulse.llm.perfect_hash import build, slots

BUCKET_ROWS = 50_000
ENTRIES = "bucket int, parts int, winners binary, sizes binary, digests binary, levels array<binary>"


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and digest: the SHA-256 of the whole text in UTF-8, with A-Z in lower case. Null counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(t.lower()).digest() for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return text_rows(docs, id_col, text_col).mapInArrow(hashed, "doc_id long, digest binary")


def history(rows: DataFrame) -> DataFrame:
    """One entry per distinct digest: the winner (the largest id) and the number of rows."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count("*").alias("size"))


def bucket(digest: str, buckets: int) -> F.Column:
    """A digest's bucket, by its first 28 bits."""
    return F.pmod(F.conv(F.substring(F.hex(digest), 1, 7), 16, 10).cast("int"), F.lit(buckets))


def indexed(entries: DataFrame, buckets: int) -> DataFrame:
    """A row per bucket: its hash function, and its slots' digests, winners and sizes in slot order.

    ``parts`` is the number of tasks that look up in the bucket: one for every ``BUCKET_ROWS`` rows that its entries
    stand for, so that lookups of a text with very many copies are spread.
    """

    def built(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["digest"]), np.uint64).reshape(-1, 4)
        levels = build(keys)
        order = np.argsort(slots(levels, keys))
        packed = [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in levels]
        parts = 1 + int(group["size"].sum()) // BUCKET_ROWS
        row = (group["winner"].fillna(0).to_numpy(np.int64)[order].tobytes(), group["size"].to_numpy(np.int64)[order].tobytes(),
               keys[order].tobytes(), packed)
        return pd.DataFrame([(int(group["bucket"].iloc[0]), parts, *row)],
                            columns=["bucket", "parts", "winners", "sizes", "digests", "levels"])

    return entries.withColumn("bucket", bucket("digest", buckets)).groupBy("bucket").applyInPandas(built, ENTRIES)


def looked_up(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Every row with the winner and size of its text's entry; null where the history has no such text."""

    def found(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = left[["doc_id", "digest"]].assign(winner=pd.array([None] * len(left), "Int64"),
                                                size=pd.array([None] * len(left), "Int64"))
        if len(right) and len(left):
            entry = right.iloc[0]
            levels = [np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=int.from_bytes(x[:8], "little")).astype(bool)
                      for x in entry["levels"]]
            keys = np.frombuffer(b"".join(left["digest"]), np.uint64).reshape(-1, 4)
            slot = slots(levels, keys)
            held = np.frombuffer(entry["digests"], np.uint64).reshape(-1, 4)
            same = (slot >= 0) & (held[slot] == keys).all(axis=1)
            for name, values in (("winner", entry["winners"]), ("size", entry["sizes"])):
                out[name] = pd.array(np.frombuffer(values, np.int64)[slot], "Int64")
                out.loc[~same, name] = pd.NA
        return out

    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    shares = index.select("bucket", F.col("parts").alias("shares"))
    dealt = (rows.withColumn("bucket", bucket("digest", buckets)).join(shares, "bucket", "left")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("shares", F.lit(1))).cast("int")))
    return dealt.groupBy("bucket", "part").cogroup(copies.groupBy("bucket", "part")).applyInPandas(
        found, "doc_id long, digest binary, winner long, size long")


def duplicates(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """For every row the one that stays for its text: doc_id, digest, keep_id, group_size and kept.

    ``known`` is a history from earlier runs (digest, winner, size); its winners stay and its repeats go. Without it,
    the history is made of ``docs``. Texts that it lacks are grouped by themselves: the largest id stays.

    Texts are equal if they are after lower-casing A-Z; null counts as empty. Rows that share the winning id all
    stay. A null id never wins over another, and a group of only null ids stays whole. Other columns aren't read.
    """
    rows = stored(digests(docs, id_col, text_col), "digests")
    entries = stored(history(rows), "history") if known is None else known
    buckets = 1 + entries.count() // BUCKET_ROWS
    index = stored(indexed(entries.where("winner is not null"), buckets), "index")
    found = stored(looked_up(rows, index, buckets), "lookups")
    others = found.where("winner is null").select("doc_id", "digest")
    grouped = others.join(history(others), "digest")
    every = found.where("winner is not null").unionByName(grouped)
    return every.select("doc_id", "digest", F.col("winner").alias("keep_id"), F.col("size").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("winner")).alias("kept"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays among texts equal but for the case of A-Z."""
    found = duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
