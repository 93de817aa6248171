"""Benchmark items that leaked into training text: BM25 retrieval, then a check of question and answer.

Word rarity and mean length are counted over all test items. Their inverted index travels to the tasks, where every
passage of every document is a query against it. Items are indexed by length class, and passages are as long as the class
asks and overlap, so that each possible leak lies whole in one. A passage that reaches the threshold for an item is a leak
only if it also has the item's word pairs, both those of its question and those of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.bm25 import B, K1, Index
from stockpulse.llm.common import chunks, stored, text_rows
from stockpulse.llm.hashing import PUNCTUATED, words

#: Words of all items in the index that a task holds, about 200 MB. Only a larger benchmark takes another pass over the
#: documents; what is found doesn't depend on it.
INDEXED_WORDS = 4_000_000
SCORE = 0.6
OVERLAP = 0.6
#: The last part of an item's words is its answer.
ANSWER = 0.25
#: Words in half a passage for the shortest items.
SHORTEST = 16
LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def word_pairs(hashed: np.ndarray) -> set[tuple[int, int]]:
    return set(zip(hashed[:-1].tolist(), hashed[1:].tolist()))


def parts(hashed: np.ndarray) -> tuple[set, set]:
    """The word pairs of an item's question and of its answer, the pair between them in both."""
    cut = max(1, len(hashed) - max(2, round(len(hashed) * ANSWER)))
    return word_pairs(hashed[:cut + 1]), word_pairs(hashed[cut - 1:])


def stride(length: Column) -> Column:
    """Half a passage's words for items of a length: the next power of two that leaves a quarter of room."""
    return F.greatest(F.lit(SHORTEST), F.pow(F.lit(2), F.ceil(F.log2(length * 1.25)))).cast("int")


def weighted(items: DataFrame) -> DataFrame:
    """The distinct items of two words or more: item_id, stride, words in order, distinct terms and their impacts.

    An impact is the term's BM25 weight as a share of the weights of all the item's terms.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                *_, found, bounds = words(data, offsets, PUNCTUATED, lower=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id")[row:end], pa.ListArray.from_arrays(bounds.astype(np.int32), found.view(np.int64))],
                    ["item_id", "words"])

    read = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    known = stored(read.mapInArrow(hashed, "item_id long, words array<long>").where("size(words) > 1")
                   .withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    count, mean = known.agg(F.count("*"), F.avg(F.size("words"))).first()
    each = known.select("item", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(
        "item", "length", "word").agg(F.count("*").alias("tf"))
    held = each.groupBy("word").agg(F.count("*").alias("held"))
    rarity = F.log1p((F.lit(count) - F.col("held") + 0.5) / (F.col("held") + 0.5))
    impact = rarity * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))
    terms = each.join(held, "word").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("word", impact.alias("impact")))).alias("terms"))
    return known.join(terms, "item").select("item_id", stride(F.size("words")).alias("stride"), "words",
                                            F.col("terms.word").alias("terms"), F.col("terms.impact").alias("impacts"))


def batches_of(items: Iterator, most_words: int) -> Iterator[list]:
    """Runs of items with ``most_words`` words at most, or of one item."""
    held, size = [], 0
    for item in items:
        if held and size + len(item["words"]) > most_words:
            yield held
            held, size = [], 0
        held.append((item["item_id"], item["stride"], np.array(item["words"], np.int64).view(np.uint64),
                     np.array(item["terms"], np.int64).view(np.uint64), np.array(item["impacts"]) / sum(item["impacts"])))
        size += len(item["words"])
    if held:
        yield held


def search(docs: DataFrame, items: list, score: float, overlap: float) -> DataFrame:
    """The leaks of ``items``, in order of their strides, into ``docs`` (doc_id, text)."""
    classes = []
    for size, same in groupby(items, key=lambda item: item[1]):
        ids, _, texts, *_ = zip(*(same := list(same)))
        classes.append((size, Index([item[3:] for item in same]), ids, texts))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(1 << 12)
        def asked(group: int, item: int) -> tuple[set, set]:
            return parts(classes[group][3][item])

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            out = []
            for row, _, data, offsets in chunks(batch.column("text")):
                *_, hashed, bounds = words(data, offsets, PUNCTUATED, lower=True)
                count = np.diff(bounds)
                text = np.repeat(np.arange(len(count)), count)
                for group, (size, index, items, _) in enumerate(classes):
                    # Segments of ``size`` words that begin anew with each text; a passage is two neighbours.
                    segments = -(-count // size)
                    first = np.cumsum(segments) - segments
                    starts = np.zeros(int(segments.sum()), bool)
                    starts[first[segments > 0]] = True
                    owner = np.repeat(np.arange(len(count)), segments)
                    segment = first[text] + (np.arange(len(hashed)) - bounds[text]) // size
                    for at, item, found in index.search(hashed, segment, starts, score):
                        of = owner[at]
                        begin = int(bounds[of] + (at - first[of]) * size)
                        passage = word_pairs(hashed[begin:min(begin + 2 * size, bounds[of + 1])])
                        question, answer = (len(p & passage) / len(p) for p in asked(group, item))
                        if question >= overlap and answer >= overlap:
                            out.append((ids[row + of], items[item], found, question, answer, begin - int(bounds[of])))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.float64()] * 3, pa.int64()))],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

    return docs.mapInArrow(passages, LEAKS)


def leaks(docs: DataFrame, items: DataFrame, score: float = SCORE, overlap: float = OVERLAP, id_col: str = "doc_id",
          text_col: str = "text", indexed_words: int = INDEXED_WORDS) -> DataFrame:
    """A row for every document and test item (item_id, text) that it contains.

    ``score`` is the least BM25 score of a passage, as a share of the item's score for its own text; ``overlap`` is the least
    share of the word pairs of the item's question (its first three quarters) and of its answer. ``first_word`` is where the
    best passage begins. Words are runs of digits, letters and anything outside ASCII, and A-Z counts as a-z.

    Null texts have no words, and items of fewer than two words never match. Repeated items and rows that share an id
    give one row. Null ids keep their leaks. Other columns aren't read. ``indexed_words`` bounds the index that a task
    holds and the items that the calling process handles at once, not what is found.
    """
    rows = text_rows(docs, id_col, text_col)
    found = rows.sparkSession.createDataFrame([], LEAKS)
    ordered = stored(weighted(items), "benchmark-index")
    for batch in batches_of(ordered.orderBy("stride", "item_id", "words").toLocalIterator(), indexed_words):
        found = found.unionByName(search(rows, batch, score, overlap))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap", (-F.col("first_word")).alias("at"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", "best.question_overlap", "best.answer_overlap", (-F.col("best.at")).alias("first_word"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items all documents contain."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
