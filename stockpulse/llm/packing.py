"""Packing whole documents into training sequences of a fixed length, with hardly any padding.

Documents are tokenized where they lie. The packing itself is worked out on the number of pieces per length,
which a table of a few thousand rows holds at any corpus size, and yields runs: so many pieces of one length
go to consecutive sequences. Each piece then finds its run by its length and its rank among equal lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm.bin_packing import pack
from stockpulse.llm.common import numbered, stored, text_rows
from stockpulse.llm.tokens import encoder

SEQUENCE = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
FIELDS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str) -> DataFrame:
    """Every document's ids with the end id, cut into pieces only where it is longer than a sequence.

    The first piece of a cut document is the one that may be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py()), END_ID], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    out.append((doc_id, piece, start, end - start, crc32(ids[start:end])))
                    piece, start, end = piece + 1, end, end + capacity
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))], FIELDS)

    return docs.mapInArrow(cut, PIECES)


def packed(docs: DataFrame, capacity: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text",
           tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document goes: its sequence and its offset there.

    Returned are doc_id, piece, start (the document's ids before it), length, ids_crc32, sequence_id and offset. A null
    or empty text is its end id alone. Repeated rows are packed each, null ids too. Other columns aren't read.
    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    pieces = stored(token_pieces(text_rows(docs, id_col, text_col), capacity, tokenizer_dir or os.environ["TOKENIZER_DIR"]),
                    "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = np.array(sorted(pack(counts, capacity).placed), np.int64).reshape(-1, 5)
    keys = runs[:, 0] << 48 | runs[:, 1]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            run = runs[np.searchsorted(keys, batch.column("length").to_numpy(zero_copy_only=False) << 48 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in FIELDS), pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])],
                [*FIELDS, "sequence_id", "offset"])

    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    return ranked.select(*FIELDS, "rank").mapInArrow(assigned, f"{PIECES}, sequence_id long, offset long")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"))
