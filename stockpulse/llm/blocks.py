"""Exact search for repeated windows, by blocks of windows that share a content-defined anchor.

Each window of ``width`` units (words or bytes) has as its anchor the gram with the smallest hash in it.
Equal windows have equal anchors. Consecutive windows with one anchor form a block, so a text has far
fewer blocks than windows. A window can only be repeated if its anchor is; a block that occurs as a
whole elsewhere settles all its windows at once. Only the blocks at the edges of a repeat, whose anchor
is repeated while the block is not, need a look at their windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.common import attached, chunks, stored
from stockpulse.llm.hashing import BYTE_VALUES, SPACED, prefix, spans, windows, words

BLOCKS = "doc_id long, anchor long, block long, start int, size int"
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value for each word, and the bounds of each text's words."""
    *_, values, bounds = words(data, offsets, SPACED)
    return values, bounds


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value for each byte, and the bounds of each text's bytes."""
    return BYTE_VALUES[data], offsets


def window_blocks(values: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor, block hash, first window and number of windows of every block."""
    sums = prefix(values)
    count = len(values) - width + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = windows(sums, gram, 1)
    places = len(grams).bit_length()
    low = np.uint64((1 << places) - 1)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)  # equal grams: the first one
    span, reach = width - gram + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & low).astype(np.int64)
    lengths = np.diff(bounds)
    whole = np.maximum(lengths - width + 1, 0)
    text = np.repeat(np.arange(len(lengths)), whole)
    first = np.concatenate([[0], np.cumsum(whole)])
    window = np.arange(first[-1]) - first[text] + bounds[text]
    if not len(window):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = at[window]
    head = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    size = np.diff(np.append(head, len(window)))
    begin = window[head]
    return (text[head], grams[at[head]].view(np.int64), spans(sums, begin, begin + size + width - 1, 2).view(np.int64),
            begin - bounds[text[head]], size)


def all_blocks(docs: DataFrame, units: Units, width: int, gram: int) -> DataFrame:
    """The blocks of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, end, data, offsets in chunks(batch.column("text")):
                text, anchor, block, start, size = window_blocks(*units(data, offsets), width, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row:end][text], pa.int64()), pa.array(anchor, pa.int64()), pa.array(block, pa.int64()),
                     pa.array(start, pa.int32()), pa.array(size, pa.int32())],
                    ["doc_id", "anchor", "block", "start", "size"])

    return docs.mapInArrow(cut, BLOCKS)


def suspects(docs: DataFrame, units: Units, width: int, gram: int) -> DataFrame:
    """The blocks whose anchor occurs more than once, with what is known of each.

    ``copies`` counts the block's occurrences, ``first`` is the earliest of them, and ``kinds`` counts the
    different blocks with the same anchor. Counts are combined before each shuffle and stored, so that the joins
    can deal frequent anchors and blocks over many tasks.
    """
    repeated = stored(all_blocks(docs, units, width, gram).groupBy("anchor").agg(F.count("*").alias("n"))
                      .where("n > 1"), "anchors")
    found = stored(attached(all_blocks(docs, units, width, gram), repeated, ["anchor"], "n").drop("n"), "blocks")
    different = stored(found.groupBy("anchor", "block").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")), "kinds")
    per_anchor = stored(different.groupBy("anchor").agg(F.count("*").alias("kinds")), "kinds")
    known = stored(attached(different.select("*", "first.*"), per_anchor, ["anchor"], "kinds")
                   .drop("doc_id", "start"), "kinds")
    return attached(found, known, ["anchor", "block"], "copies")


def open_windows(docs: DataFrame, edges: DataFrame, cut: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``cut`` to the texts that have unsettled blocks.

    ``edges`` has doc_id, anchor, start, size and what else ``cut`` needs. ``cut`` gets the ids, a chunk's bytes and
    offsets, and for each block the number of its text, its anchor, start and size, and the other columns.
    """
    columns = ["anchor", "start", "size", *(c for c in edges.columns if c not in ("doc_id", "anchor", "start", "size"))]
    lists = edges.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("edges"))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            column = batch.column("edges")
            items = column.flatten()
            anchor, start, size, *more = (items.field(k).to_numpy(zero_copy_only=False) for k in range(len(columns)))
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
            for row, end, data, offsets in chunks(batch.column("text")):
                own = slice(ends[row], ends[end])
                text = np.repeat(np.arange(end - row), np.diff(ends[row:end + 1]))
                yield cut(ids[row:end], data, offsets, text, anchor[own], start[own].astype(np.int64),
                          size[own].astype(np.int64), *(values[own] for values in more))

    return docs.join(lists, "doc_id").select("doc_id", "text", "edges").mapInArrow(opened, schema)


def spread_out(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each block: the block's number and the window's place."""
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + begin[owner]


def marked(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every text with ``found``, the sorted list of its repeated runs of windows (null: none)."""
    lists = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("found"))
    return docs.join(lists, "doc_id", "left").select("doc_id", "text", "found")


def covered(found: list[dict] | None, width: int) -> list[tuple[int, int]]:
    """The maximal runs of units under sorted runs of windows, as (start, end)."""
    out: list[tuple[int, int]] = []
    for run in found or ():
        start, end = run["start"], run["start"] + run["size"] + width - 1
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out
