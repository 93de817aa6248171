"""The pivot index against a search of all pairs. All vectors are made up for these tests."""

import math

import numpy as np
import pytest

from stockpulse.llm import pivot_index
from stockpulse.llm.pivot_index import top_products

SCHEMA = "vec_id long, embedding array<float>, score string, row string"


def brute(rows, k, scale):
    """(query id, rank, id, score) from every pair of rows."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (query, q) in enumerate(kept):
        if query is not None and query % 3 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i is not None, i or 0)
                            for other, (i, v) in enumerate(kept) if other != at)
            out += [(query, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(scored[:k], 1)]
    return sorted(out, key=repr)


def clustered(n, seed=1):
    r = np.random.default_rng(seed)
    middles = r.normal(size=(5, 8)) * 3
    return [(i, [float(np.float32(x)) for x in middles[i % 5] + r.normal(size=8) / 4], "clash", "clash") for i in range(n)]


@pytest.mark.parametrize("k, some", [(4, 30), (20, 1 << 18), (200, 60)])
def test_hits_match_all_pairs(spark, monkeypatch, k, some):
    monkeypatch.setattr(pivot_index, "MOST", some)
    monkeypatch.setattr(pivot_index, "ANNULUS", 7)
    rows = clustered(150) + [(1000 + i, [1.0] * 8, None, None) for i in range(40)]
    rows += [(9, [0.5] * 8, None, None), (9, [0.5] * 8, None, None), (None, [0.5] * 8, None, None), (300, None, None, None),
             (303, [1.0, None] * 4, None, None), (306, [math.nan] * 8, None, None), (309, [math.inf] * 8, None, None),
             (312, [], None, None), (315, [2.0], None, None), (318, [0.1] * 9, None, None)]
    found = top_products(spark.createDataFrame(rows, SCHEMA).repartition(3), pivot_index.F.col("vec_id") % 3 == 0, k, 64.0)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute(rows, k, 64.0)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2 ** 27 + 16 * i), float(-i)], None, None) for i in range(12)] + [(12, [3e38, 1.0], None, None)]
    found = {(r.query_id, r.vec_id): r.score for r in top_products(
        spark.createDataFrame(rows, SCHEMA), pivot_index.F.col("vec_id") % 3 == 0, 20).collect()}
    assert found[3, 5] == (2 ** 27 + 48) * (2 ** 27 + 80) + 15
    assert found[3, 12] == 2 ** 63 - 1


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(3, [1.0], None, None)], SCHEMA)
    every = pivot_index.F.lit(True)
    assert top_products(one, every).count() == top_products(one.limit(0), every).count() == 0
