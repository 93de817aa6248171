"""Repeated passages and byte strings against brute force, on small texts made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stockpulse.llm import suffix_dedup
from stockpulse.llm.substring_dedup import without_repeats
from stockpulse.llm.suffix_array import suffix_array
from stockpulse.llm.suffix_dedup import without_repeated_strings

SCHEMA = "doc_id long, text string, anchor string, start string"


def texts(seed: int) -> list[tuple]:
    """Texts that share passages of many lengths; some empty, null, repetitive, long or with odd white space."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randrange(1, 4)))
    shared = [[word() for _ in range(r.randrange(3, 14))] for _ in range(8)]
    out = [None, "", " \t\n", "a " * 60, "x y", "a " * 60]
    for _ in range(40):
        parts = [r.choice(shared) if r.random() < 0.4 else [word() for _ in range(r.randrange(0, 9))] for _ in range(6)]
        out.append(r.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    out += [out[10], out[11], " ".join(word() for _ in range(4000)) + str(out[12])]
    return [(i, t, "clash", None) for i, t in enumerate(out)]


@pytest.mark.parametrize("seed", [1, 2])
def test_words_in_repeated_windows_go(spark, seed):
    rows, width = texts(seed), 5
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                keep[i:i + width] = [False] * width
            seen.add(window)
        want[doc_id] = (" ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))
    got = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), width).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == want


@pytest.mark.parametrize("crowded", [0, 2000])
def test_bytes_in_repeated_strings_go(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "GRAM", 6)
    rows, width = texts(3), 12
    encoded = {i: (t or "").encode() for i, t, *_ in rows}
    often = Counter(t[k:k + width] for t in encoded.values() for k in range(len(t) - width + 1))
    want = {}
    for doc_id, text in encoded.items():
        keep = np.ones(len(text), bool)
        for k in range(len(text) - width + 1):
            if often[text[k:k + width]] > 1:
                keep[k:k + width] = False
        want[doc_id] = (np.frombuffer(text, np.uint8)[keep].tobytes(), len(text), int((~keep).sum()))
    got = without_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3), width).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"]) for r in got} == want


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert without_repeats(empty).count() == without_repeated_strings(empty).count() == 0
    same = "one two three four five six"
    odd = spark.createDataFrame([(None, same, None, None), (1, same, None, None), (2, same, None, None)], SCHEMA)
    assert {r["doc_id"]: r["n_removed"] for r in without_repeats(odd, 3).collect()} == {None: 0, 1: 0, 2: 6}


def test_suffix_array_equals_sorting():
    r = random.Random(5)
    for _ in range(500):
        text = np.array([r.randrange(r.choice([1, 2, 5])) for _ in range(r.randrange(40))], np.int64)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
