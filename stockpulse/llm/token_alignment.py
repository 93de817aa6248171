"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Texts up to ``PIECE`` characters are tokenized whole. Longer ones are cut into byte ranges that any task can take:
each tokenizer's range ends where none of its tokens can reach across, so the ranges of both differ and groups may
cross them. The open runs at their edges are then joined as a tree (see ``fragments``).

Tokens don't go on from a word into the white space after it, so a text's words are aligned one by one, and each distinct word only once in a block of texts. A block keeps its words' links as places
in its own list of distinct token pairs, so only that list, and not every link, is shuffled to count pairs over the
corpus and to bring the counts back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import chain, count, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.common import chunks, stored, text_rows
from stockpulse.llm.fragments import Run, joined
from stockpulse.llm.tokens import byte_ranks, encoder, piece_encoder

PIECE = 1 << 16
BLOCK_BYTES = 1 << 23
FAN_IN = 16
#: Characters after the white space before them. Only a carriage return can share a token with what precedes it.
WORD = re.compile(r"\s+\S*(?:\r\s*\S*)*")
#: Words that are tokenized at a time.
WORDS = 4096
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
LISTS = {"left": "i4", "left_ends": "i8", "right": "i4", "right_ends": "i8"}
CUT = "doc_id long, row long, at long, left_from long, left string, right_from long, right string"
CUT_SCHEMA = pa.schema([(c, pa.string() if c in ("left", "right") else pa.int64())
                        for c in ("doc_id", "row", "at", "left_from", "left", "right_from", "right")])
RUNS = "row long, at long, whole boolean, begins boolean, left binary, left_ends binary, right binary, right_ends binary"
#: A text, as places in its block's list of words; or, with a null ``parts``, the lists of a block.
BLOCKS = ("block long, row long, place long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "parts array<int>, links array<array<int>>, pairs array<long>, times array<long>")
SCORED = "row long, place long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and the pairs of bytes that lie within a token of each."""

    def __init__(self, folder: str):
        self.left_ids = encoder(folder, special=False)
        self.pieces, right = piece_encoder(folder)
        ranks = byte_ranks(folder)
        left = sorted(ranks, key=ranks.get)
        self.tokens = left, right
        self.lengths = [np.array([len(t) for t in side], "i8") for side in self.tokens]
        self.inner = []
        for side in self.tokens:
            table = np.zeros((256, 256), bool)
            for token in side:
                table[list(token[:-1]), list(token[1:])] = True
            self.inner.append(table)
        names = [[f"{i}{mark}" for i in range(len(side)) for mark in marks] for side, marks in ((left, ",|"), (right, ",;"))]
        self.names = np.array(names[0] + names[1], object)
        self.lead = len(self.pieces.encode("\n"))

    def right_ids(self, text: str) -> list[int]:
        """The word-piece ids of a stretch of text, without the blank that the model puts before a text."""
        return self.pieces.encode("\n" + text)[self.lead:]  # a line break never joins its neighbours

    def whole(self, ids: list[int], text: str) -> bool:
        """Whether word pieces give back exactly ``text``."""
        return b"".join(map(self.tokens[1].__getitem__, ids)) == text.encode()

    def words(self, words: list[str]) -> tuple[list[int], list[int], list[int]]:
        """Both sides' ids of consecutive words, and each word's bytes: 0 for one that word pieces don't give back."""
        text = "".join(words)
        right = self.right_ids(text)
        if self.whole(right, text):
            return self.left_ids(text), right, [len(word.encode()) for word in words]
        if len(words) == 1:
            return [], [], [0]
        half = len(words) // 2
        return tuple(x + y for x, y in zip(self.words(words[:half]), self.words(words[half:])))

    def cut(self, text: str, at: int, side: int) -> int:
        """The first place from ``at`` on where no token of a side can reach across, whatever surrounds it."""
        while at < len(text) and (text[at - 1].isspace() or text[at] == "'" or self.inner[side][
                text[at - 1].encode()[-1], text[at].encode()[0]]):
            at += 1
        return at


@cache
def tokenizers(folder: str) -> Tokenizers:
    """Loaded once for each worker process."""
    return Tokenizers(folder)


def described_part(tools: Tokenizers, a: np.ndarray, b: np.ndarray, lengths: Sequence[int]) -> tuple[list, ...]:
    """As ``described``, for one part."""
    a_ends, b_ends = (np.cumsum(of[ids]) for of, ids in zip(tools.lengths, (a, b)))
    ends = [np.append(0, np.searchsorted(side, np.cumsum(lengths), "right")) for side in (a_ends, b_ends)]
    first = np.searchsorted(b_ends, a_ends - tools.lengths[0][a], "right")
    last = np.searchsorted(b_ends, a_ends)
    a_shared = b_ends[last] == a_ends
    b_shared = np.zeros(len(b), bool)
    b_shared[last[a_shared]] = True
    many = last - first + 1
    met = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
    pairs, links = np.unique(np.repeat(a, many) * len(tools.tokens[1]) + b[met], return_inverse=True)

    a_last, b_last = np.flatnonzero(a_shared), np.flatnonzero(b_shared)
    names = np.empty(len(a) + len(b), "i8")
    a_group, b_group = (np.cumsum(shared) - shared for shared in (a_shared, b_shared))
    names[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a * 2 + a_shared
    names[np.arange(len(b)) + a_last[b_group] + 1] = (len(tools.tokens[0]) + b) * 2 + b_shared
    texts = tools.names[names].tolist()

    link_ends, group_ends = (np.append(0, np.cumsum(x))[ends[0]] for x in (many, a_shared))
    name_ends = (ends[0] + ends[1]).tolist()
    groups = ["".join(texts[x:y])[:-1] for x, y in zip(name_ends, name_ends[1:])]
    return (*map(np.diff, ends), np.diff(group_ends), np.diff(link_ends), groups, links, pairs)


def described(tools: Tokenizers, parts: Iterable[tuple[Sequence[int], ...]]) -> tuple[list, ...]:
    """For consecutive words (or other whole groups), given in parts as the ids of both sides and the bytes of each word:
    n_a, n_b, n_groups, n_links, the groups as text, and the links as places in the list of distinct pairs that follows.

    Aligning takes many times the memory of its result, so only one part is aligned at a time.
    """
    numbers, groups, links, pairs, listed = [np.zeros((4, 0), "i8")], [], [np.zeros(0, "i4")], [np.zeros(0, "i8")], 0
    for left, right, lengths in parts:
        *some, names, met, distinct = described_part(tools, np.asarray(left, "i8"), np.asarray(right, "i8"), lengths)
        numbers.append(np.array(some))
        groups += names
        links.append((met + listed).astype("i4"))
        pairs.append(distinct)
        listed += len(distinct)
    pairs, places = np.unique(np.concatenate(pairs), return_inverse=True)
    return (*np.concatenate(numbers, axis=1), groups, places.astype("i4")[np.concatenate(links)], pairs)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values`` between consecutive ends."""
    return np.diff(np.append(0, np.cumsum(values))[ends])


def block_rows(block: int, rows: pa.Array, places: pa.Array, texts: Sequence[Sequence[int]],
               found: tuple[list, ...], digest: bool) -> Iterator[pa.RecordBatch]:
    """One block's texts, each made of described words, and after them the block's lists in a row of their own."""
    *numbers, groups, links, pairs = found
    ends = np.append(0, np.cumsum([len(x) for x in texts]))
    parts = np.fromiter(chain.from_iterable(texts), "i4", ends[-1])
    used = np.bincount(parts, minlength=len(groups))
    times = np.bincount(links, np.repeat(used, numbers[3]), len(pairs)).astype("i8")
    whole = (";".join(map(groups.__getitem__, x)) for x in texts)
    whole = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in whole] if digest else list(whole)
    schema = pa.schema([(c, pa.int64()) for c in ("block", "row", "place", *COUNTS)] + [
        ("groups", pa.string()), ("parts", pa.list_(pa.int32())), ("links", pa.list_(pa.list_(pa.int32()))),
        ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(rows), block)), rows, places, *(pa.array(sums(n[parts], ends)) for n in numbers),
         pa.array(whole, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(parts)),
         *(pa.nulls(len(rows), t) for t in schema.types[-3:])], schema=schema)
    words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(numbers[3])), pa.int32()), pa.array(links))
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (words, pa.array(pairs), pa.array(times))]
    yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.nulls(1, t) for t in schema.types[1:-3]), *lists], schema=schema)


def short_texts(texts: DataFrame, folder: str) -> DataFrame:
    """Blocks of texts that are tokenized whole. ``row`` is the text's id, and ``groups`` the digest of its groups."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, block = tokenizers(folder), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, _, _ in chunks(batch.column("text"), BLOCK_BYTES):
                place: defaultdict[str, int] = defaultdict(count().__next__)
                texts = [[place[word] for word in WORD.findall(" " + text)] if text else []
                         for text in batch.column("text")[start:end].to_pylist()]
                words = list(place)
                cuts = sorted({*range(0, len(words), WORDS), len(words), *(i + 1 for i, word in enumerate(words) if word[-1].isspace())})
                found = described(tools, (tools.words(words[a:b]) for a, b in zip(cuts, cuts[1:])))
                lost = set(np.flatnonzero(found[0] == 0).tolist())
                texts = [[] if lost and not lost.isdisjoint(text) else text for text in texts]
                rows = batch.column("doc_id")[start:end]
                yield from block_rows(block, rows, pa.nulls(len(rows), pa.int64()), texts, found, digest=True)
                block += 2

    return texts.mapInArrow(aligned, BLOCKS)


def cut_texts(texts: DataFrame, folder: str, size: int) -> DataFrame:
    """Long texts as stretches of about ``size`` characters, each with its own edges for either tokenizer."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers(folder)
        for batch in batches:
            for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row")), batch.column("text")):
                text, from_ = text.as_py(), [0, 0]
                edges = [[0, *(tools.cut(text, at, side) for at in range(size, len(text), size)), len(text)] for side in (0, 1)]
                for at in range(len(edges[0]) - 1):
                    parts = [text[e[at]:e[at + 1]] for e in edges]
                    yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "row": row, "at": at, "left_from": from_[0],
                                                       "left": parts[0], "right_from": from_[1], "right": parts[1]}], CUT_SCHEMA)
                    from_ = [f + len(p.encode()) + (at == 0) for f, p in zip(from_, parts)]

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, CUT)


def run_rows(row: int, at: int, runs: tuple[list[Run], list[Run]]) -> list[tuple]:
    return [(row, at, whole, run.begins, *(x.astype(t).tobytes() for x, t in zip(run[1:], LISTS.values())))
            for whole, some in zip((True, False), runs) for run in some]


def run_of(row: pd.Series | dict) -> Run:
    return Run(row["begins"], *(np.frombuffer(row[name], kind) for name, kind in LISTS.items()))


RUN_COLUMNS = ["row", "at", "whole", "begins", *LISTS]


def long_texts(texts: DataFrame, folder: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of whole groups of long texts, with the place of each in its text; and the row and doc_id of all of them."""

    def tokenized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = tokenizers(folder)
        for batch in batches:
            for x in batch.to_dict("records"):
                lead = " " * (x["at"] == 0)
                right, left = tools.right_ids(lead + x["right"]), tools.left_ids(lead + x["left"])
                if not tools.whole(right, lead + x["right"]):
                    yield pd.DataFrame([(x["row"], x["at"], None, None, None, None, None, None)], columns=RUN_COLUMNS)
                    continue
                ends = [np.cumsum(n[np.array(ids, int)]) + x[start] for n, ids, start in zip(
                    tools.lengths, (left, right), ("left_from", "right_from"))]
                run = Run(x["at"] == 0, np.array(left, int), ends[0], np.array(right, int), ends[1])
                yield pd.DataFrame(run_rows(x["row"], x["at"], joined([run])), columns=RUN_COLUMNS)

    def neighbours(group: pd.DataFrame) -> pd.DataFrame:
        runs = group.sort_values(["at", "begins"])
        at = int(runs["at"].iloc[0]) // FAN_IN
        return pd.DataFrame(run_rows(int(runs["row"].iloc[0]), at, joined([run_of(x) for x in runs.to_dict("records")])),
                            columns=RUN_COLUMNS)

    pieces = stored(cut_texts(texts, folder, size), "stretches")
    runs = stored(pieces.repartition("row", "at").mapInPandas(tokenized, RUNS), "runs")
    broken = runs.where("whole is null").select("row").distinct()
    runs = runs.join(broken, "row", "left_anti")
    whole, left_open, last = [runs.where("whole")], runs.where("not whole"), pieces.agg(F.max("at")).first()[0] or 0
    while last:
        level = stored(left_open.groupBy("row", F.floor(F.col("at") / FAN_IN)).applyInPandas(neighbours, RUNS), "joined-runs")
        whole, left_open, last = [*whole, level.where("whole")], level.where("not whole"), last // FAN_IN

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, block = tokenizers(folder), (TaskContext.get().partitionId() << 32) + 1
        for batch in batches:
            for start, end, _, _ in chunks(batch.column("left"), BLOCK_BYTES):
                part = [run_of(x) for x in batch.slice(start, end - start).to_pylist()]
                places = pa.array([int(run.left_ends[0]) for run in part], pa.int64())
                found = described(tools, ((run.left, run.right, [tools.lengths[0][run.left].sum()]) for run in part))
                yield from block_rows(block, batch.column("row")[start:end], places, [[i] for i in range(len(part))], found, digest=False)
                block += 2

    return reduce(DataFrame.unionByName, whole).mapInArrow(aligned, BLOCKS), pieces.where("at = 0").select("row", "doc_id")


def pair_counts(blocks: DataFrame, right_tokens: int) -> DataFrame:
    """Every linked pair of the corpus: pair, a_id, b_id, count, and whether no other pair of its b_id has more links."""
    listed = blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    counted = listed.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("count"))
    b_id = F.col("pair") % right_tokens
    return counted.select("pair", F.floor(F.col("pair") / right_tokens).alias("a_id"), b_id.alias("b_id"), "count",
                          (F.col("count") == F.max("count").over(Window.partitionBy(b_id))).alias("best"))


def with_counts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Every text of the blocks with the sums over its links of ``best`` and ``count``."""
    placed = blocks.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair"))
    known = placed.join(counts, "pair").select(F.col("block").alias("listed_in"), "place", "count", "best")

    def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))

    def summed(block: pa.Table, pairs: pa.Table) -> pa.Table:
        listed = block["parts"].is_null()
        texts, links = block.filter(pc.invert(listed)), flat(block.filter(listed)["links"].combine_chunks().flatten())
        parts = flat(texts["parts"].combine_chunks())
        columns = [texts[c] for c in ("row", "place", *COUNTS, "groups")]
        for name in ("best", "count"):
            values = np.zeros(len(pairs), "i8")
            values[pairs["place"].to_numpy()] = pairs[name].to_numpy()
            columns.append(pa.array(sums(sums(values[links[0]], links[1])[parts[0]], parts[1])))
        return pa.table(columns, ["row", "place", *COUNTS, "groups", "n_best", "count_sum"])

    return blocks.drop("pairs", "times").groupBy("block").cogroup(
        known.groupBy("listed_in")).applyInArrow(summed, SCORED)


def group_digests(parts: DataFrame) -> DataFrame:
    """The digest of each long text's groups, read in order and never held as a whole."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((row, groups.as_py()) for batch in batches for row, groups in zip(batch.column("row").to_pylist(), batch.column("groups")))
        for row, some in groupby(texts, lambda x: x[0]):
            digest = hashlib.sha256(next(some)[1].encode())
            for _, groups in some:
                digest.update(b";" + groups.encode())
            yield pa.RecordBatch.from_pylist([{"row": row, "groups_sha256": digest.hexdigest()}])

    return parts.select("row", "place", "groups").repartition("row").sortWithinPartitions("row", "place").select(
        "row", "groups").mapInArrow(hashed, "row long, groups_sha256 string")


def aligned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
            piece: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """Every row's alignment, and every pair of tokens that the corpus links.

    The byte-level tokenizer (a) reads a blank and the text, the word-piece one (b) the text, to which it adds the blank.
    The rows have doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256; the pairs a_id, b_id, count and
    best. Null and empty texts, and texts that the word pieces don't give back byte for byte, have no tokens: zeros and an
    empty digest. Repeated rows all count, null ids too. Other columns aren't read. ``tokenizer_dir`` defaults to
    $TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = text_rows(docs, id_col, text_col)
    size, numbers = F.length("text"), [*COUNTS, "n_best", "count_sum"]
    short = stored(short_texts(texts.where(size <= piece), folder), "short-texts")
    long, cut = long_texts(texts.where(size > piece), folder, piece)
    blocks = short.unionByName(stored(long, "long-texts"))
    counts = stored(pair_counts(blocks, len(piece_encoder(folder)[1])), "pair-counts")
    scored = stored(with_counts(blocks, counts), "aligned-texts")
    parts = scored.where("place is not null")
    whole = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in numbers]).join(group_digests(parts), "row")
    rows = scored.where("place is null").select(F.col("row").alias("doc_id"), *numbers, F.col("groups").alias("groups_sha256"))
    longer = cut.join(whole, "row", "left").fillna(0, numbers).fillna("", ["groups_sha256"])
    return rows.unionByName(longer.select(rows.columns)), counts.drop("pair")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the word-piece tokenizer cut every document, and how usual their links are."""
    return aligned(spark.read.parquet(f"{data_dir}/documents.parquet"))[0]
