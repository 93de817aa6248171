"""Leaked benchmark items, against BM25 scores worked out pair by pair. All texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from stockpulse.llm.decontamination import leaks


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up():
    r = random.Random(11)
    vocabulary = ["".join(r.choice("abcdeé") for _ in range(r.randrange(2, 6))) for _ in range(300)]

    def some(n):
        return [vocabulary[int(300 * r.random() ** 2)] for _ in range(n)]

    items = [some(r.randrange(2, 90)) for _ in range(45)]
    texts = [some(r.randrange(1, 200)) for _ in range(40)]
    for item in items:  # whole and part copies between other words
        cut = r.randrange(len(item) + 1)
        texts += [some(r.randrange(60)) + item + some(9), some(20) + item[cut // 3:] + some(30), item[:cut]]
    return [" ".join(i) for i in items], [" ".join(t) for t in texts]


def expected(items, texts):
    """(document, item) -> best score, over all overlapping passages of the item's own length class."""
    held = [tokens(t) for t in items]
    mean = sum(map(len, held)) / len(held)
    df = Counter(w for item in held for w in set(item))
    found = {}
    for i, item in enumerate(held):
        weight = {w: math.log1p((len(held) - df[w] + .5) / (df[w] + .5)) * n * 2.2 / (n + 1.2 * (.25 + .75 * len(item) / mean))
                  for w, n in Counter(item).items()}
        size = 16
        while size < len(item) * 1.25:
            size *= 2
        cut = max(1, len(item) - max(2, round(len(item) / 4)))
        sides = [set(zip(item[:cut], item[1:cut + 1])), set(zip(item[cut - 1:], item[cut:]))]
        for d, text in enumerate(map(tokens, texts)):
            for at in range(0, len(text), size):
                passage = text[at:at + 2 * size]
                score = sum(weight[w] for w in set(passage) & set(item)) / sum(weight.values())
                pairs = set(zip(passage, passage[1:]))
                if round(score, 9) >= .6 and all(len(s & pairs) / len(s) >= .6 for s in sides):
                    found[d, i] = max(score, found.get((d, i), 0))
    return found


@pytest.mark.parametrize("indexed_words", [1, 700, 10 ** 6])
def test_leaks_equal_brute_force_for_any_index_size(spark, indexed_words):
    items, texts = made_up()
    docs = spark.createDataFrame([*enumerate(texts), (None, ""), (999, None)], "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*enumerate(items), (3, items[3]), (98, ""), (99, None), (97, "one")],
                                      "item_id long, text string")
    if indexed_words == 1:  # every item is an index of its own, so a few of them do
        items = items[:6]
        benchmark = benchmark.where("item_id < 6")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks(docs, benchmark, indexed_words=indexed_words).collect()}
    assert found == pytest.approx(expected(items, texts))
    assert len(found) > len(items)
