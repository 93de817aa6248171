"""Chat formatting: conversations as one marked text each, with a loss mask aligned to token offsets.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break. Control strings are tokens of their own, so no
token holds both a part of a text and something beside it. Inside roles and texts a backslash is put between ``<`` and
``|`` (after any that are there), so no content can pass for a control string and ``turns`` gets back exactly what went in.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
VOCABULARY = "byte_bpe_50k.json"
SLICE = 64
FORMATTED = "conv_id long, text string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,end:int>>"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(conversation: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A whole conversation's text, and the place of each turn's text in it."""
    out, spans, at = [], [], 0
    for role, text in conversation:
        head = f"{START}{escaped(role)}{BETWEEN}"
        body = escaped(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at = spans[-1][1] + len(END) + 1
    return "".join(out), spans


def turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    found = re.findall(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(unescaped(role), unescaped(text)) for role, text in found]


def chat_tokenizer(tokenizer_dir: str) -> Tokenizer:
    """The byte-level tokenizer with the control strings as single tokens and offsets that keep white space."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([START, BETWEEN, END])
    return tokenizer


def aligned(offsets: Sequence[tuple[int, int]], spans: Sequence[tuple[int, int]]) -> tuple[list[bool], list[dict]]:
    """The tokens that meet the given spans of text, and the places of the text under them."""
    starts, ends = [a for a, _ in offsets], [b for _, b in offsets]
    mask, under = [False] * len(offsets), []
    for start, end in spans:
        first, last = bisect_right(ends, start), bisect_left(starts, end)
        if first < last and start < end:
            mask[first:last] = [True] * (last - first)
            under.append({"start": starts[first], "end": ends[last - 1]})
    return mask, under


def formatted(conversations: DataFrame, tokenizer_dir: str | None = None, learn: str = "assistant") -> DataFrame:
    """Every conversation as text, token ids, and a mask of the tokens to learn from (those of role ``learn``).

    ``conversations`` has a row per turn: conv_id, turn, role, text. Rows go by turn; equal or null turns (first) by
    role and text, and repeated rows all count. Null roles and texts are empty; rows without conv_id form one
    conversation. ``loss_spans`` are the places in ``text`` of the tokens in the mask, which together are exactly the texts
    to learn from. Other columns aren't read. ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")}
    whole = conversations.select(F.col("conv_id").cast("long"), F.struct("turn", *text.values()).alias("row")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(folder)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.iloc[at:at + SLICE]
                pairs = [[(r["role"], r["text"]) for r in rows] for rows in part["rows"]]
                made = [render(x) for x in pairs]
                out = []
                for conv, turn, (body, spans), code in zip(part["conv_id"], pairs, made, tokenizer.encode_batch(
                        [x for x, _ in made], add_special_tokens=False)):
                    mask, under = aligned(code.offsets, [s for s, (role, _) in zip(spans, turn) if role == learn])
                    out.append((conv, body, code.ids, mask, under))
                yield pd.DataFrame(out, columns=["conv_id", "text", "token_ids", "loss_mask", "loss_spans"]).astype(
                    {"conv_id": "Int64"})

    return whole.mapInPandas(encoded, FORMATTED)


def chat_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What each formatted conversation says when read back: its turns, and the text that is learned from."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv, text, spans in zip(batch["conv_id"], batch["text"], batch["loss_spans"]):
                said = turns(text)
                learned = "".join(unescaped(text[s["start"]:s["end"]]) for s in spans)
                out.append((conv, len(said), digest("".join(f"{role}\n{body}\n" for role, body in said)),
                            len(learned), digest(learned), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"]).astype({"conv_id": "Int64"})

    return formatted(conversations, tokenizer_dir).select("conv_id", "text", "loss_spans").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
