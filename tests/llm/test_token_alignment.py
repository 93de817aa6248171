"""Token alignment against a plain restatement that compares all pairs of tokens. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from stockpulse.llm import token_alignment
from stockpulse.llm.fragments import Run, joined
from stockpulse.llm.token_alignment import aligned

SCHEMA = "doc_id long, text string, row string, place string"
ODD = [None, "", " ", "a▁b", "<|endoftext|> and <s>", "l'été d''un 's ''s", "tabs\t\t and   blanks \n\n\n x", "中文字符没有空格" * 9,
       "naïve café №5 🙂🙂", "same same same", "same same same", "x" * 90, " " * 70, "　a b\r\n", "5 000 000,00€ (100%)'s",
       "if (x);\r\n  y;\r\r \r}\r", "ends in blanks  ", "ends in blanks \n", "the a▁b the"]


def spans(tokens):
    """Each token's first byte and the byte after its last."""
    out, at = [], 0
    for ident, raw in tokens:
        out.append((ident, at, at + len(raw)))
        at += len(raw)
    return out


def brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]: b for b in range(128)}
    for char in range(128, 0x800):
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(char))[0][0]
        letters.update(zip(shown, chr(char).encode()))
    for char in "ࠀက 　䀀倀怀瀀耀退ꀀ뀀쀀퀀\U00010000\U00040000\U00080000\U000c0000\U00100000":
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)[0][0]
        letters.update(zip(shown, char.encode()))

    def piece(i):
        name = right.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    made, links = [], Counter()
    for text in texts:
        code = left.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(letters[c] for c in left.id_to_token(i))) for i in code.ids] if text else []
        b = [(i, piece(i)) for i in right.encode(text)] if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            made.append(None)
            continue
        a, b = spans(a), spans(b)
        met = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        links.update(met)
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in (a, b))
                  for lo, hi in zip([0, *ends], ends)]
        made.append((len(a), len(b), len(groups), met, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    top = Counter()
    for (_, b), n in links.items():
        top[b] = max(top[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if m is None else (*m[:3], len(m[3]), sum(links[x] == top[x[1]] for x in m[3]),
                                                     sum(links[x] for x in m[3]), m[4]) for m in made], links


@pytest.mark.parametrize("piece", [1 << 16, 40, 7])
def test_alignment_matches_all_pairs(spark, piece):
    r = random.Random(3)
    words = ["the", "quick", "naïve", "été", "don't", "x1", "2024", "--", "中文", "Straße", "internationalisation", "(a)", "'s"]
    texts = ODD + [" ".join(r.choice(words) for _ in range(r.randrange(1, 60))) for _ in range(25)]
    rows = [(i if i % 9 else None, t, "clash", None) for i, t in enumerate(texts)]
    found, pairs = aligned(spark.createDataFrame(rows, SCHEMA).repartition(3), piece=piece)
    expected, links = brute(texts)
    assert sorted((tuple(x) for x in found.collect()), key=repr) == sorted(((r[0], *e) for r, e in zip(rows, expected)), key=repr)
    assert {(p.a_id, p.b_id): p["count"] for p in pairs.collect()} == links


def test_joining_open_runs_is_associative():
    r = random.Random(5)
    for _ in range(300):
        ends = [np.array(sorted(r.sample(range(1, 40), r.randrange(0, 20))) + [40]) for _ in range(2)]
        cuts = [[0, *sorted(r.sample(range(1, 40), 4)), 40] for _ in range(2)]
        runs = []
        for i in range(5):
            parts = [e[(e > c[i]) & (e <= c[i + 1])] for e, c in zip(ends, cuts)]
            runs.append(Run(i == 0, parts[0], parts[0], parts[1], parts[1]))

        def groups(*parts):
            """Shared ends within whole groups, joined in the order that the nesting gives."""
            closed, still_open = [], []
            for part in parts:
                more, some = ([], [part]) if isinstance(part, Run) else part
                closed, still_open = closed + more, still_open + some
            more, still_open = joined(still_open)
            return closed + more, still_open

        a, b, c, d, e = runs
        results = [groups(a, b, c, d, e), groups(groups(groups(a, b), groups(c, d)), e), groups(a, groups(b, groups(c, groups(d, e))))]
        seen = [(sorted(x for run in closed for x in run.left), sorted(x for run in closed for x in run.right)) for closed, _ in results]
        assert seen[0] == seen[1] == seen[2] == (list(ends[0]), list(ends[1]))


def test_a_block_is_not_aligned_as_a_whole(monkeypatch):
    class Texts:
        """Gives the function that tasks run."""

        def mapInArrow(self, task, schema):
            return task

    monkeypatch.setattr(token_alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    folder, r = os.environ["TOKENIZER_DIR"], random.Random(7)
    token_alignment.tokenizers(folder)
    texts = [" ".join(f"{r.randrange(10 ** 6)}" for _ in range(500)) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    for _ in token_alignment.short_texts(Texts(), folder)(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * batch.nbytes


def test_empty_table(spark):
    found, pairs = aligned(spark.createDataFrame([], SCHEMA))
    assert found.count() == pairs.count() == 0
