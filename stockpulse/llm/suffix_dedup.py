"""Removal of byte strings that occur elsewhere, by suffix arrays with difference-cover sampling.

Sorting every suffix of a corpus would move many times its size. Equal strings share a content-defined
anchor, so only the pieces of text around repeated anchors need sorting, and pieces with different anchors
can be sorted apart. Pieces are dealt out by anchor. Each task sorts the suffixes of a few megabytes at a
time: sampled triples first, recursion on their names, then the merge with the remaining suffixes. Equal
strings are neighbours in that order, and comparing adjacent prefixes finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.blocks import byte_units, covered, marked, open_windows, suspects
from stockpulse.llm.common import attached, stored, text_rows, utf8
from stockpulse.llm.hashing import BYTE_VALUES, prefix, windows
from stockpulse.llm.suffix_array import repeated, suffix_array

GRAM = 50
SORTED_BYTES = 1 << 20
#: An anchor with more different pieces than this isn't sorted in one task; its windows are dealt out by hash.
CROWDED = 2000
#: Windows in a run of a crowded anchor.
RUN = 8
RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>"
PIECES = "doc_id long, anchor long, start int, piece binary, crowded boolean"
PLACES = "doc_id long, start int"


def pieces(ids, data, offsets, text, anchor, start, size, crowded, width) -> pa.RecordBatch:
    """The bytes under each block's windows."""
    begin = start + offsets[text]
    whole = data.tobytes()
    cut = [whole[a:b] for a, b in zip(begin.tolist(), (begin + size + width - 1).tolist())]
    return pa.RecordBatch.from_arrays([pa.array(ids[text], pa.int64()), pa.array(anchor, pa.int64()),
                                       pa.array(start, pa.int32()), pa.array(cut, pa.binary()),
                                       pa.array(crowded, pa.bool_())],
                                      ["doc_id", "anchor", "start", "piece", "crowded"])


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces as one sequence in which 0 ends each; every symbol's piece, and its place there."""
    data, offsets = utf8(column)
    lengths = np.diff(offsets) + 1
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner]
    text = np.zeros(len(owner), np.int16)
    text[place < lengths[owner] - 1] = data[offsets[0]:offsets[-1]].astype(np.int16) + 1
    return text, owner, place


def sorted_repeats(batch: pa.Table, width: int) -> pa.RecordBatch:
    """Places of the strings that occur more than once in these pieces."""
    batch = batch.combine_chunks()
    text, owner, place = joined(batch["piece"].combine_chunks())
    lengths = np.bincount(owner, minlength=batch.num_rows)
    order = suffix_array(text)
    order = order[place[order] + width < lengths[owner[order]]]
    found = repeated(text, order, width)
    return pa.RecordBatch.from_arrays(
        [pa.array(batch["doc_id"].to_numpy()[owner[found]], pa.int64()),
         pa.array(batch["start"].to_numpy()[owner[found]] + place[found], pa.int32())], ["doc_id", "start"])


def by_sorting(found: DataFrame, width: int) -> DataFrame:
    """Repeated strings among pieces, sorted a few anchors at a time."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else []
            ends = utf8(batch.column("piece"))[1]
            begin = 0
            for head in heads:
                same = head == 0 and held and held[-1].column("anchor")[-1].as_py() == anchors[0]
                if not same and size + ends[head] - ends[begin] >= SORTED_BYTES:
                    held.append(batch.slice(begin, head - begin))
                    yield sorted_repeats(pa.Table.from_batches(held), width)
                    held, size, begin = [], 0, head
            held.append(batch.slice(begin))
            size += ends[-1] - ends[begin]
        if size:
            yield sorted_repeats(pa.Table.from_batches(held), width)

    return found.repartition("anchor").sortWithinPartitions("anchor").select(
        "doc_id", "anchor", "start", "piece").mapInArrow(runs, PLACES)


def by_hash(found: DataFrame, width: int) -> DataFrame:
    """Repeated strings among the pieces of crowded anchors: short runs of windows, counted by content.

    Runs are cut at fixed distances from the anchor, so equal surroundings give equal runs, and a run that occurs twice
    is settled. Windows are counted one by one only for the different runs.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, anchor, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                sums = prefix(BYTE_VALUES[np.frombuffer(piece, np.uint8)])
                content = windows(sums, width, 3).view(np.int64)
                at = np.flatnonzero(windows(sums, min(GRAM, width), 1).view(np.int64)[len(content) - 1:] == anchor)[0]
                cuts = [0, *range((int(at) + len(content) - 1) % RUN or RUN, len(content), RUN), len(content)]
                out += [(doc_id, anchor, start + a, content[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.list_(pa.int64()))],
                                             ["doc_id", "anchor", "start", "content"])

    runs = stored(found.select("doc_id", "anchor", "start", "piece").mapInArrow(
        hashed, "doc_id long, anchor long, start int, content array<long>"), "runs")
    kinds = stored(runs.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")), "runs")
    settled = attached(runs, kinds.where("n > 1").drop("first"), ["anchor", "content"], "n").select(
        "doc_id", "start", F.size("content").alias("size"))
    single = kinds.select("anchor", "n", "first.*", F.posexplode("content").alias("at", "window"))
    often = stored(single.groupBy("anchor", "window").agg(F.sum("n").alias("all"), F.count_if(F.col("n") == 1).alias("once"))
                   .where("all > 1 and once > 0").drop("all"), "runs")
    return settled.unionByName(attached(single.where("n = 1"), often, ["anchor", "window"], "once").select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("size")))


def repeated_strings(docs: DataFrame, width: int) -> DataFrame:
    """Runs of byte windows that occur elsewhere: doc_id, start and size in windows."""
    blocks = suspects(docs, byte_units, width, min(GRAM, width))
    blocks = stored(blocks.withColumn("leads", F.struct("doc_id", "start") == F.col("first"))
                    .where("copies > 1 or kinds > 1")
                    .select("doc_id", "anchor", "start", "size", "copies", "kinds", "leads"), "repeats")
    # One copy of each different block stands for all of them.
    edges = blocks.where("leads and kinds > 1").select(
        "doc_id", "anchor", "start", "size", (F.col("kinds") > CROWDED).alias("crowded"))
    found = stored(open_windows(docs, edges, lambda *a: pieces(*a, width), PIECES), "pieces")
    places = by_sorting(found.where("not crowded"), width)
    return (blocks.where("copies > 1").select("doc_id", "start", "size")
            .unionByName(places.select("doc_id", "start", F.lit(1).alias("size")))
            .unionByName(by_hash(found.where("crowded"), width)))


def without_repeated_strings(docs: DataFrame, width: int = 200, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every text without the bytes that a repeated string of ``width`` UTF-8 bytes covers.

    A string is repeated if it also starts anywhere else, in another text or the same one; such places may
    overlap. Strings never cross texts and are judged on the input. All copies go, the first one too. Returned
    are doc_id, kept (the remaining bytes, which may cut a character), n_bytes, n_removed and spans, the
    maximal removed runs.

    Null texts are empty ones. Ids must be unique: repeats within rows that share an id are found, but each
    of those rows loses the runs of all of them. Rows with a null id come back whole. Other columns aren't read.
    """
    rows = text_rows(docs, id_col, text_col)
    found = repeated_strings(rows.where("doc_id is not null"), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                text = text.encode()
                spans = [(start, min(end, len(text))) for start, end in covered(runs, width)]
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc_id, kept, len(text), len(text) - len(kept), [{"start": s, "end": e} for s, e in spans]))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64()),
                pa.array(columns[3], pa.int64()),
                pa.array(columns[4], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "kept", "n_bytes", "n_removed", "spans"])

    return marked(rows, found).mapInArrow(cut, RESULT)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many bytes lie in strings of 200 bytes that occur elsewhere, and a digest of the rest."""
    kept = without_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
