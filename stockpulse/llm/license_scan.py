"""Licence notices in documents: exact phrases, and an exact set-similarity join against notice templates.

A template matches a text if some run of words in it, twice as long as the longest template, has at least
``threshold`` of the template's different words. Line breaks don't count, as notices are often wrapped. Texts are
cut into blocks that overlap, so that each run lies whole in one. All words are ordered by their frequency in the
corpus, rarest first. A matching block must then share one of the first few words of the template, its prefix.
Lengths and the places of the shared word in both orders rule out most of what is left before overlaps are counted,
first for the block and then for its runs. Everything is DataFrame expressions; the templates are a fixed list, so
no table is shuffled but the word counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import text_rows

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MARK = "\x01"  # no word has it


def lowered(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def spaced(text: Column) -> Column:
    """The words joined by single blanks."""
    return F.trim(F.regexp_replace(text, SEPARATORS, " "))


def phrase_places(line: Column, phrase: str) -> Column:
    """The numbers of the words at which a phrase starts, in a text of words joined by single blanks."""
    apart = F.concat(F.lit(" "), F.replace(line, F.lit(" "), F.lit("  ")), F.lit(" "))
    wanted = f" {phrase.replace(' ', '  ')} "
    marked = F.replace(apart, F.lit(wanted), F.lit(f" {MARK}{wanted[1:]}"))
    places = F.transform(F.split(F.trim(marked), "  "), lambda word, i: F.when(F.startswith(word, F.lit(MARK)), i.cast("long")))
    return F.when(F.contains(line, F.lit(phrase)), F.array_compact(places)).otherwise(F.array().cast("array<long>"))


def template_matches(docs: DataFrame, templates: Mapping[str, str], threshold: float) -> DataFrame:
    """doc_id, label and containment of every template that a document (doc_id, text) holds."""
    split = {label: re.sub(SEPARATORS, " ", text.lower()).split() for label, text in templates.items()}
    run = 2 * max(map(len, split.values()))
    sets = {label: sorted(set(words)) for label, words in split.items()}
    vocabulary = sorted(set().union(*sets.values()))
    texts = docs.select("doc_id", F.split(spaced(lowered(F.col("text"))), " ").alias("words"))
    counted = texts.select(F.explode("words").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count()
    often = {row["word"]: row["count"] for row in counted.collect()}  # at most one row per word of the templates
    order = sorted(vocabulary, key=lambda w: (often.get(w, 0), w))
    prefixes = []
    for label, words in sets.items():
        words = sorted(words, key=order.index)
        least = math.ceil(threshold * len(words) - 1e-9)
        prefixes += [(word, label, words, place, least) for place, word in enumerate(words[:len(words) - least + 1])]
    wanted = docs.sparkSession.createDataFrame(
        prefixes, "word string, label string, template array<string>, place int, least int")
    heads = sorted({p[0] for p in prefixes})
    has_head = F.arrays_overlap("words", F.array(*map(F.lit, heads)))
    blocks = texts.where(has_head).select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words"), F.lit(run)), lambda at: F.slice("words", at, 2 * run - 1))).alias("words"))
    near = blocks.where(has_head).select(
        "doc_id", "words", F.size(F.array_distinct("words")).alias("size"),
        F.array_intersect(F.array(*map(F.lit, order)), "words").alias("known"))
    pairs = near.select("doc_id", "words", "size", "known", F.posexplode("known").alias("at", "word")).join(F.broadcast(wanted), "word")
    possible = pairs.where((F.col("size") >= F.col("least")) & (
        1 + F.least(F.size("template") - F.col("place"), F.size("known") - F.col("at")) - 1 >= F.col("least") - F.col("place")))
    likely = possible.where(F.size(F.array_intersect("template", "known")) >= F.col("least"))
    shared = F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - run + 1)), lambda at: F.size(
        F.array_intersect("template", F.slice("words", at, run)))))
    return likely.select("doc_id", "label", "least", "template", shared.alias("shared")).where("shared >= least").select(
        "doc_id", "label", (F.col("shared") / F.size("template")).alias("containment"))


def licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
             threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's licence notices: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places where a phrase's words stand in a row, ``first_word`` and ``last_word`` are the smallest
    and largest of them in words from 0 (null: none). ``labels`` adds the templates found to the phrases' labels; both
    lists are distinct, sorted and joined by commas. ``score`` is the largest share of a template or phrase found.

    Words are runs of digits, letters and anything outside ASCII; A-Z counts as a-z. Null texts have no words. Rows that
    share an id also share the templates found, and rows with a null id get none. Other columns aren't read.
    """
    rows = text_rows(docs, id_col, text_col)
    line = spaced(lowered(F.col("text")))
    places = {p: phrase_places(F.col("line"), p) for p in phrases}
    base = rows.select("doc_id", line.alias("line")).select(
        "doc_id", F.when(F.col("line") == "", 0).otherwise(
            F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        F.concat(*places.values()).alias("places"),
        F.array_compact(F.array(*(F.when(F.size(found) > 0, F.lit(phrases[p])) for p, found in places.items()))).alias("base"))
    found = template_matches(rows, templates, threshold).groupBy("doc_id").agg(
        F.collect_set("label").alias("extra"), F.max("containment").alias("containment"))
    return base.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("extra", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
