"""Operators on whole documents, against plain restatements of their rules. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from stockpulse.llm.bin_packing import pack
from stockpulse.llm.components import components
from stockpulse.llm.decontamination import leaks
from stockpulse.llm.exact_dedup import duplicates, history, digests
from stockpulse.llm.license_scan import licences
from stockpulse.llm.packing import packed
from stockpulse.llm.perfect_hash import build, slots
from stockpulse.llm.quality import scored
from stockpulse.llm.sharding import sharded
from stockpulse.llm.simhash import linked, near_duplicates
from stockpulse.llm.tokens import encoder

SCHEMA = "doc_id long, text string, bucket string, rank string, size string"


def frame(spark, texts, start=0):
    rows = [(i, t, "clash", None, "clash") for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentences(seed, n=60):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgé") for _ in range(r.randrange(2, 8))) for _ in range(400)]
    return [" ".join(r.choice(words) for _ in range(r.randrange(1, 90))) for _ in range(n)]


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark):
    texts = [None, "", "é" * 9, *sentences(1, 300)]
    rows = sharded(frame(spark, texts), [1, 1, 2]).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8 for r in rows)
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {3}
    shards = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)]
    assert all(slots == list(range(len(slots))) for slots in shards)
    assert len(shards[2]) > 1.4 * len(shards[0])


def test_largest_id_of_equal_texts_stays(spark):
    texts = ["Same", None, "sAME", "É", "é", "", "other", "Same"] + ["many"] * 40
    found = {r["doc_id"]: r for r in duplicates(frame(spark, texts)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").encode().lower(), []).append(i)
    for key, ids in groups.items():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert bytes(found[i]["digest"]) == hashlib.sha256(key).digest()


def test_history_drops_repeats_and_groups_new_texts(spark):
    known = history(digests(frame(spark, ["old", "older"])))
    found = duplicates(frame(spark, ["OLD", "new", "new"], 10), known).collect()
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in found} == {10: (0, False), 11: (12, False), 12: (12, True)}


def test_fingerprints_and_groups(spark):
    texts = sentences(2, 80) + [None, " ", "one two"]
    texts += [t.upper().replace("É", "é") for t in texts[:5]] + [texts[k] + " tail" for k in range(5, 40)]

    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert [found[i]["fingerprint"] & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == group


@pytest.mark.parametrize("flips", [3, 6, 40])
def test_crowded_ranges_lose_no_link(flips):
    r = random.Random(flips)
    prints = sorted({sum(1 << b for b in r.sample(range(40), r.randrange(flips))) for _ in range(2500)})
    held = np.array(prints, np.uint64)
    links = linked(np.zeros(len(held)), held, 3)
    assert len(links) < len(held) and (np.bitwise_count(held[links[:, 0]] ^ held[links[:, 1]]) <= 3).all()
    group = np.arange(len(held))
    for a, b in links:
        group[group == group[b]] = group[a]
    for k in range(len(held)):
        near = np.bitwise_count(held ^ held[k]) <= 3
        assert (group[near] == group[k]).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 120)] + [(7, 7), (101, 100)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{k: 100 for k in range(100, 120)}}


def test_packing_is_gapless_and_tight(spark):
    texts = [None, "", *sentences(3, 50), "long text " * 300, "<|endoftext|>"]
    rows = packed(frame(spark, texts), 128).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 128 + 1


def test_packing_of_counts_uses_every_item():
    counts = {s: 7 * s % 23 * 1000 for s in range(1, 129)}
    found = pack(counts, 128)
    used = {}
    for size, _, items, *_ in found.placed:
        used[size] = used.get(size, 0) + items
    assert used == {s: n for s, n in counts.items() if n}
    # No packing has fewer bins than this: items over 128 - k go alone, those over 64 each open a bin, and the items from k
    # to 64 need what room is left there or more bins.
    fewest = 0
    for k in range(65):
        large = [(s, n) for s, n in counts.items() if 128 - k >= s > 64]
        room = sum((128 - s) * n for s, n in large)
        rest = sum(s * n for s, n in counts.items() if k <= s <= 64)
        fewest = max(fewest, sum(n for s, n in counts.items() if s > 64) + max(0, rest - room) / 128)
    assert found.bins <= 1.01 * fewest
    assert pack({}, 128).bins == 0


def test_leaks_are_found_and_clean_texts_left(spark):
    items = sentences(4, 30)
    clean = sentences(5, 30)
    texts = [f"{clean[0]} {items[3]}. {clean[1]}", items[4].upper().replace("É", "é"), *clean[2:], None, "",
             " ".join(items[5].split()[:len(items[5].split()) // 2])]
    long_items = {i for i, t in enumerate(items) if len(t.split()) > 8}
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items) if i in long_items] + [(99, None), (98, "")],
                                      "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaks(frame(spark, texts), benchmark).collect()}
    assert found == {(doc, item) for doc, item in ((0, 3), (1, 4)) if item in long_items}


def test_licence_phrases_and_templates(spark):
    texts = ["CC BY, cc-by; All rights\nreserved", "Licensed under the Apache License, Version 2.0", "accc by", None, "",
             "released under the mit license\nx", "license the under"]
    found = {r["doc_id"]: r for r in licences(frame(spark, texts)).collect()}
    first = found[0]
    assert (first["n_words"], first["n_base"], first["first_word"], first["last_word"]) == (7, 3, 0, 4)
    assert first["base_labels"] == first["labels"] == "cc-by,reserved"
    assert [found[i]["labels"] for i in range(1, 7)] == ["apache", "", "", "", "mit", ""]
    assert found[3]["n_words"] == 0 and found[3]["first_word"] is None


def test_wrapped_licence_notices(spark):
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted",
        "mpl": " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.",
        "mit": "Released\r\nunder\r\nthe\r\nMIT\r\nLicense"}
    cases = [(label, "some " * lead + notice + "\nmore" * 50) for lead in range(0, 80, 3) for label, notice in notices.items()]
    cases += [("", "Released under the MIT" + " word" * gap + " License") for gap in (30, 60, 90)]
    cases += [("mit", "some " * lead + "Released under the MIT" + " word" * 29 + " License") for lead in range(70)]
    found = {r["doc_id"]: r["labels"] for r in licences(frame(spark, [text for _, text in cases])).collect()}
    assert [found[i] for i in range(len(cases))] == [label for label, _ in cases]


def test_quality_of_held_out_texts(spark):
    good = sentences(6, 200)
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in sentences(7, 200)]
    docs = frame(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = [r for r in scored(docs, labels).collect()]
    assert len(found) == 402 and all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if r["held_out"] and r["doc_id"] < 400]
    assert len(held) > 50 and np.mean([r["predicted"] == (r["doc_id"] < 200) for r in held]) > 0.95
    assert all(r["score"] == pytest.approx(0.9) for r in scored(docs, labels.limit(0)).collect())


@pytest.mark.parametrize("operator", [
    lambda d: sharded(d, [1, 1]), duplicates, near_duplicates, packed, licences,
    lambda d: leaks(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: scored(d, d.selectExpr("doc_id", "1 quality"))])
def test_empty_tables_null_ids_and_repeated_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    rows = [(None, "a b c", None, None, None), (None, None, None, None, None), (4, "d e", None, None, None), (4, "d e", None, None, None)]
    assert operator(spark.createDataFrame(rows, SCHEMA)).count() in (2, 4)


def test_perfect_hash_parts_digests_that_share_words():
    keys = np.array([[1, 2, 3, 4], [1, 2, 3, 5], [1, 9, 3, 4], [7, 2, 3, 4]], np.uint64)
    levels = build(keys)
    assert sorted(slots(levels, keys)) == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        build(keys[[0, 1, 0]])


@pytest.mark.parametrize("text", [" " * 1_500_000, "a" + "\n" * 1_000_000 + "b"])
def test_very_long_blanks_get_the_ids_of_the_tokenizer(text):
    folder = os.environ["TOKENIZER_DIR"]
    named = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert encoder(folder)(text) == named.encode(text, add_special_tokens=False).ids
