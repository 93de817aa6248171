"""Removal of passages that an earlier text already has, by hashes of blocks and of word windows.

The texts themselves are the reference. It is indexed by blocks: runs of word windows with one
content-defined anchor, each with its earliest place. A block that occurs earlier is repeated as a whole.
Where a block differs from every earlier one although its anchor is known, each window is looked up by
itself, so a repeat is found to the word, whatever blocks it begins and ends in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.blocks import covered, marked, open_windows, spread_out, suspects, word_units
from stockpulse.llm.common import attached, stored, text_rows
from stockpulse.llm.hashing import prefix, windows

GRAM = 6
BLANKS = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))
RESULT = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start:int,end:int>>"


def repeated_factors(docs: DataFrame, width: int) -> DataFrame:
    """Runs of word windows that also start earlier: doc_id, start and size in windows."""
    here = F.struct("doc_id", "start")
    blocks = suspects(docs, word_units, width, min(GRAM, width))
    blocks = stored(blocks.withColumn("known", here != F.col("first")).where("known or kinds > 1")
                    .select("doc_id", "anchor", "start", "size", "known"), "factors")

    def hashed(ids, data, offsets, text, anchor, start, size):
        values, bounds = word_units(data, offsets)
        owner, window = spread_out(start + bounds[text], size)
        content = windows(prefix(values), width, 3)[window]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[text[owner]], pa.int64()), pa.array(anchor[owner], pa.int64()),
             pa.array(content.view(np.int64)), pa.array(window - bounds[text[owner]], pa.int32())],
            ["doc_id", "anchor", "content", "start"])

    single = stored(open_windows(docs, blocks.where("not known").drop("known"), hashed,
                                 "doc_id long, anchor long, content long, start int"), "boundaries")
    first = stored(single.groupBy("anchor", "content").agg(F.min(here).alias("first"), F.count("*").alias("n"))
                   .where("n > 1"), "boundaries")
    late = attached(single, first, ["anchor", "content"], "n").where(here != F.col("first"))
    return (blocks.where("known").select("doc_id", "start", "size")
            .unionByName(late.select("doc_id", "start", F.lit(1).alias("size"))))


def without_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words that a repeated window of ``width`` words covers.

    Words are runs of anything but ASCII white space. A window is repeated if its words also start earlier:
    in a text with a smaller id, or earlier in the same text. Windows are judged on the input. Returned are
    doc_id, text (the kept words joined by one space), n_words, n_removed and spans, the removed runs of words.

    Null and empty texts have no words. Ids must be unique: rows that share one count as the same text, so
    copies under one id aren't earlier than each other. Rows with a null id come back whole. Other columns
    aren't read.
    """
    rows = text_rows(docs, id_col, text_col)
    found = repeated_factors(rows.where("doc_id is not null"), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                kept = text.encode().translate(BLANKS).strip()
                if b"  " in kept:
                    kept = b" ".join(kept.split())
                total, spans = kept.count(b" ") + bool(kept), covered(runs, width)
                if spans:
                    keep = np.ones(total, bool)
                    for start, end in spans:
                        keep[start:end] = False
                    kept = b" ".join(compress(kept.split(b" "), keep.tolist()))
                removed = sum(end - start for start, end in spans)
                out.append((doc_id, kept.decode(), total, removed, [{"start": s, "end": e} for s, e in spans]))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()),
                pa.array(columns[3], pa.int64()),
                pa.array(columns[4], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "text", "n_words", "n_removed", "spans"])

    return marked(rows, found).mapInArrow(cut, RESULT)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier passage of 20 words, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"),
                       F.size("spans").alias("n_spans"))
