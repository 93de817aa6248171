"""Weighted rendezvous hashing: every record picks its own shard, and a new shard only takes records in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import numbered, stored, text_rows

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, for which the key draws the best score.

    Each pair of key and shard draws a uniform number u, and the shard with the largest weight / -ln(u) wins.
    A shard so gets keys in proportion to its weight. The other shards' scores don't depend on it: adding one
    moves keys only into it, and removing one moves only its own keys. A shard of weight 0 gets none.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def score(shard: int, weight: float) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11).cast("double")
        return F.struct((F.lit(float(weight)) / -F.log((drawn + 0.5) / float(1 << 53))).alias("score"),
                        F.lit(-shard).alias("shard"))

    drawn = [score(i, w) for i, w in enumerate(weights) if w > 0]
    return -(F.greatest(*drawn) if len(drawn) > 1 else drawn[0])["shard"]


def sharded(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every record's shard and its slot there: doc_id, size, text_crc32, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes (null: none) plus 8 for the key. Slots run from 0 without gaps in each
    shard. ``grown_shard`` is the shard after one more of mean weight joins. Repeated keys go to one shard with a
    slot each; a null key is a key like any other. Other columns aren't read.
    """
    more = [*weights, sum(weights) / len(weights)]
    rows = stored(text_rows(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + 8).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), more).alias("grown_shard")), "shards")
    return numbered(rows, ["shard"], ["doc_id", "text_crc32", "size"], "slot")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 24 equal shards by their key."""
    rows = sharded(spark.read.parquet(f"{data_dir}/documents.parquet"), [1.0] * SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
