"""Near-duplicates by SimHash fingerprints, searched through vantage-point trees.

Fingerprints that differ in at most k of 64 bits agree on at least one of k + 1 bit ranges. There is a tree
per range. Its upper part splits fingerprints by their range's Hamming distance to fixed vantage points: for equal
ranges these distances are equal, so the triangle bound leaves one shard to query in each tree and none beyond its
boundary. Within a shard, fingerprints with the same range are ordered by the full distance to a vantage point of
their own. Only those whose distances differ by at most k can be neighbours, and they are compared exactly. A range
with many fingerprints is first parted by further bits, in the same way.

Each shard reports a spanning set of links instead of all pairs, so a group of many near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import stored, text_rows
from stockpulse.llm.components import components

BITS = 64
SEED = 42
#: Fingerprints that are searched together from one vantage point; larger groups are parted by further bits.
CROWDED = 500
#: Vantage points of the upper part: bit patterns, cut to a range's width.
VANTAGE = (0x0000000000000000, 0x00FF00FF00FF00FF, 0x0F0F0F0F0F0F0F0F, 0x3333333333333333, 0x5555555555555555)


def fingerprint(text: bytes, shingle: int) -> int:
    """The bits that are set in more than half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashed = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(first, last)], "<u8")
    bits = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashed)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every text's word shingles; A-Z counts as a-z."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return text_rows(docs, id_col, text_col).mapInArrow(made, "doc_id long, fingerprint long")


def spanning_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links between places in ``prints`` that connect all within ``most`` bits, one less than each group has."""
    far = np.bitwise_count(prints ^ prints[0]).astype(np.int16)
    left = np.argsort(far, kind="stable")
    links = []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            lo, hi = np.searchsorted(far[left], [far[at] - most, far[at] + most + 1])
            near = np.bitwise_count(prints[left[lo:hi]] ^ prints[at]) <= most
            if near.any():
                new = left[lo:hi][near]
                links += [(int(at), int(x)) for x in new]
                reached += new.tolist()
                left = np.concatenate([left[:lo], left[lo:hi][~near], left[hi:]])
    return links


def spanning(links: np.ndarray, size: int) -> np.ndarray:
    """Those of ``links`` that connect what the ones before them leave apart."""
    above = list(range(size))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    kept = []
    for k, (a, b) in enumerate(links.tolist()):
        a, b = top(a), top(b)
        if a != b:
            above[a] = b
            kept.append(k)
    return links[kept]


def crowded_links(prints: np.ndarray, most: int) -> np.ndarray:
    """Links that connect all of many distinct ``prints`` within ``most`` bits, as pairs of places.

    The bits in which any of them differ are dealt into one more set than ``most``. Neighbours agree on a whole set, so each
    set parts the prints into smaller groups to search, and those that are still crowded are parted again.
    """
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    places = [b for b in range(BITS) if varying >> b & 1]
    if len(places) <= most:  # all are neighbours
        return np.stack([np.zeros(len(prints) - 1, np.int64), np.arange(1, len(prints))], 1)
    found = []
    for k in range(most + 1):
        agreed = prints & np.uint64(sum(1 << b for b in places[k::most + 1]))
        order = np.argsort(agreed, kind="stable")
        found.append(order[linked(agreed[order], prints[order], most)])
    return spanning(np.concatenate(found), len(prints))


def linked(ranges: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """Links within runs of equal ``ranges`` (sorted), as pairs of places."""
    heads = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]]))
    sizes = np.diff(np.append(heads, len(ranges)))
    few, many = (sizes > 2) & (sizes <= CROWDED), sizes > CROWDED
    pairs = heads[sizes == 2]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= most]
    found = [(h + a, h + b) for h, n in zip(heads[few].tolist(), sizes[few].tolist())
             for a, b in spanning_links(prints[h:h + n], most)]
    split = [h + crowded_links(prints[h:h + n], most) for h, n in zip(heads[many].tolist(), sizes[many].tolist())]
    return np.concatenate([np.stack([pairs, pairs + 1], 1), np.array(found, np.int64).reshape(-1, 2), *split])


def near_links(nodes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between the ``node`` ids of distinct fingerprints within ``most`` bits, enough to connect them."""
    cuts = [BITS * k // (most + 1) for k in range(most + 2)]
    trees = []
    for tree, (low, high) in enumerate(zip(cuts, cuts[1:])):
        mask = (1 << (high - low)) - 1
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask))
        trees.append(F.struct(F.lit(tree).alias("tree"), value.alias("range"), F.concat_ws(
            ",", *(F.bit_count(value.bitwiseXOR(F.lit(v & mask))) for v in VANTAGE)).alias("shard")))

    def links(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts)
        pairs = linked(rows["range"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), most)
        ids = rows["node"].to_numpy()
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, current = [], None  # rows of the range that the next batch may continue
        for batch in batches:
            ranges = batch["range"].to_numpy()
            if not len(ranges):
                continue
            if held and ranges[0] != current:
                yield links(held)
                held = []
            current = ranges[-1]
            ends = np.flatnonzero(ranges[1:] != ranges[:-1]) + 1
            if len(ends):
                yield links([*held, batch.iloc[:ends[-1]]])
                held, batch = [], batch.iloc[ends[-1]:]
            held.append(batch)
        if held:
            yield links(held)

    dealt = nodes.select("node", "fingerprint", F.explode(F.array(*trees)).alias("at")).select(
        "node", "fingerprint", "at.*")
    return (dealt.repartition("tree", "shard").sortWithinPartitions("tree", "range")
            .select("node", "fingerprint", "range").mapInPandas(searched, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document's fingerprint and its group: doc_id, fingerprint, component_id.

    Fingerprints link at ``most`` or fewer differing bits; a group is what links connect, named by its smallest id.
    Texts without words (null, empty, blank) have fingerprint 0 and link like others. Texts shorter than a shingle
    are one shingle. Rows that share an id belong to all their groups' union; a null id has a fingerprint but no group.
    Other columns aren't read.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    known = prints.where("doc_id is not null")
    nodes = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    shared = known.join(nodes, "fingerprint").where("doc_id <> node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    repeated = shared.join(nodes.select(F.col("node").alias("b")), "b", "left_semi")  # one id, several fingerprints
    groups = components(near_links(nodes, most).unionByName(repeated.select("a", "b")))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprints of 3-word shingles, grouped within 3 bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
