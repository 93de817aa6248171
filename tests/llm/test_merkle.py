"""The Merkle manifest against a plain restatement that builds every tree in memory."""

import hashlib
from itertools import groupby
from zlib import crc32

import pytest

from stockpulse.llm import merkle


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climbed(nodes, fanout):
    """The root over ``nodes`` and, for each, the siblings before and after on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, over = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for i, members in enumerate(owners[at:at + fanout]):
                for leaf in members:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(h("".join(run)))
            over.append(sum(owners[at:at + fanout], []))
        nodes, owners = above, over
    return nodes[0], paths


def brute(rows, fanout):
    """(doc_id, leaf) -> subroot, root and path."""
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    groups = [(s, list(g)) for s, g in groupby(ordered, key=lambda r: r[1])]
    trees = [climbed([r[2] for r in g], fanout) for _, g in groups]
    root, over = climbed([t[0] for t in trees], fanout)
    return sorted(((r[0], r[2], t[0], root, path + up) for (_, g), t, up in zip(groups, trees, over)
                   for r, path in zip(g, t[1])), key=repr)


@pytest.mark.parametrize("fanout, sizes", [(2, [1, 2, 3, 9, 5]), (3, [28, 1, 27, 4]), (16, [17, 300, 16]), (4, [1])])
def test_proofs_match_trees_built_in_memory(spark, fanout, sizes):
    names = [None, "", "b", "é", "=x"]
    rows = [(i if i % 7 else None, names[g], h(f"{g} {i // 2}")) for g, n in enumerate(sizes) for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, digest string")
    found = merkle.manifest(leaves, "source", "doc_id", fanout).collect()
    assert sorted(((r.doc_id, r.digest, *r.roots, [tuple(s) for s in r.path]) for r in found), key=repr) == brute(rows, fanout)


def test_changed_texts_fail_and_nulls_have_a_place(spark, tmp_path):
    rows = [(i, None if i == 3 else f"Text {i}" if i % 2 else f"text {i}", None if i % 5 == 0 else "en", f"s{i % 3}", i)
            for i in range(60)] + [(None, "No Id", "en", None, None), (4, "text 4", "en", "s1", 4)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = merkle.merkle_manifest(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    for r in found:
        changed = r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0 and r.doc_id % 2 and r.doc_id != 3
        assert r.verified == (not changed) == (r.folded_root == r.root)
    one = next(r for r in found if r.doc_id == 7)
    assert one.leaf == h("1:7" + "2:s1" + "2:en" + "1:7" + "6:Text 7")
    assert {r.leaf for r in found if r.doc_id is None} == {h("--2:en-5:No Id")}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, digest string")
    assert merkle.manifest(empty, "source", "doc_id").count() == 0
