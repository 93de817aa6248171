"""From raw documents to packed training sequences: each stage is written and read again by the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import keyed, stored
from stockpulse.llm.decontamination import leaks
from stockpulse.llm.exact_dedup import duplicates
from stockpulse.llm.packing import packed
from stockpulse.llm.quality import accepted
from stockpulse.llm.simhash import near_duplicates


#: Rows are judged by a key of their own, so missing and shared ids can't spare or condemn a document.
ROW = "_row_key"


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key isn't among ``rejected``, without the key."""
    return rows.join(rejected, ROW, "left_anti").drop(ROW)


def one_of_each(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """One row of every group in ``groups`` (key, group): the one that the aggregate ``chosen`` returns the key of."""
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "members")
    return without(rows, members.join(members.groupBy("group").agg(chosen.alias(ROW)), ROW, "left_anti").select(ROW))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return accepted(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each set with equal texts, the one with the largest id."""
    rows = keyed(docs, ROW)
    groups = duplicates(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return one_of_each(rows, groups, F.max(F.struct("doc_id", ROW))[ROW])


def distant_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    rows = keyed(docs, ROW)
    groups = near_duplicates(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    return one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW])


def unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = keyed(docs, ROW)
    found = leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=ROW)
    return without(rows, found.select(F.col("doc_id").alias(ROW)).distinct())


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packed(docs)


STAGES = [("quality", good_quality), ("exact duplicates", distinct_texts), ("near duplicates", distant_texts),
          ("benchmark leaks", unleaked), ("packing", sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
