"""Text quality by a factorisation machine over hashed words, structure statistics and length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import chunks, text_rows
from stockpulse.llm.factorization import FactorizationMachine, fit
from stockpulse.llm.hashing import SPACED, words

BUCKETS = 256
#: At most this many labelled rows are learned from, chosen by a hash of their ids.
LABELLED = 12_000
THRESHOLD = 0.7
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "#$%&*@^~=+_", "<>{}[]()\\/", "'\"-:;"]
BYTE_CLASSES = np.array([[chr(b) in c if b < 128 else False for c in CLASSES] for b in range(256)], np.float64)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: hashed word frequencies, then shares of kinds of bytes, repeats and lengths."""
    texts = len(offsets) - 1
    start, end, hashed, bounds = words(data, offsets, SPACED, lower=True)
    count = np.diff(bounds)
    text = np.repeat(np.arange(texts), count)
    bucket = (hashed >> np.uint64(32)).astype(np.int64) % BUCKETS
    table = np.bincount(text * BUCKETS + bucket, minlength=texts * BUCKETS).reshape(texts, BUCKETS)
    total = np.maximum(count, 1)[:, None]
    kinds = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:])]) @ BYTE_CLASSES
    size = np.diff(offsets)
    again = np.zeros(len(hashed))
    again[1:] = (hashed[1:] == hashed[:-1]) & (text[1:] == text[:-1])
    structure = np.stack([np.log1p(size), np.log1p(count), size / total[:, 0],
                          np.bincount(text, again, texts) / total[:, 0], np.log1p(kinds[:, 3])], 1)
    return np.hstack([np.sqrt(table / total), np.sqrt(kinds / np.maximum(size, 1)[:, None]), structure])


def held_out(doc_id: Column) -> Column:
    """The quarter of the rows that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learned(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> FactorizationMachine:
    """A model of ``labels`` (doc_id, quality 0 or 1) over the texts of ``docs`` (doc_id, text)."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = (known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                x = features(data, offsets).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row:end], batch.column("quality")[row:end],
                                                  pa.array([r.tobytes() for r in x], pa.binary())], ["doc_id", "quality", "x"])

    rows = docs.join(F.broadcast(known), "doc_id").select("doc_id", "text", F.col("quality").cast("int")).mapInArrow(
        described, "doc_id long, quality int, x binary").toArrow().sort_by([("doc_id", "ascending"), ("x", "ascending")])
    width = BUCKETS + len(CLASSES) + 5
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, width).astype(np.float64)
    return fit(x, rows["quality"].to_numpy().astype(np.float64))


def scored(docs: DataFrame, labels: DataFrame, most: int = LABELLED, threshold: float = THRESHOLD, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Every text's quality: doc_id, held_out, score (0 to 1, higher for label 1) and predicted.

    The model learns from at most ``most`` labelled rows outside the held-out quarter; every text is scored whole, by its
    words and build alone. Null texts count as empty ones and get a score. Repeated rows score alike; of several labels for
    an id the smallest counts. A null id is never held out. Without labels all texts score 0.9. Other columns aren't read.
    """
    rows = text_rows(docs, id_col, text_col)
    model = learned(rows, labels, most)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row:end], pa.array(model.score(features(data, offsets)))],
                                                 ["doc_id", "score"])

    return rows.mapInArrow(judged, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, most: int = LABELLED, threshold: float = THRESHOLD, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, as they are.

    Each row is judged by its own text, so rows without an id or with a shared one are treated like any other. Scores are
    those of ``scored``.
    """
    model = learned(text_rows(docs, id_col, text_col), labels, most)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text_col), "")
            good = [model.score(features(data, offsets)) >= threshold for _, _, data, offsets in chunks(texts)]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(judged, docs.schema)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents, learned from the labelled ones."""
    return scored(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
