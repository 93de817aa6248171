"""The public vocabularies as encoders."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Callable
from functools import cache

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

VOCABULARY, RANKS, PIECES = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Strings that are one token wherever they stand in a text.
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary's tokenizer cuts a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_ranks(tokenizer_dir: str) -> dict[bytes, int]:
    """The byte-level vocabulary: each token's bytes and its id."""
    with open(os.path.join(tokenizer_dir, RANKS), "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(tokenizer_dir: str, special: bool = True) -> Callable[[str], list[int]]:
    """A function from a text to its ids, those that the vocabulary's tokenizer gives with its own settings.

    Without ``special``, the special strings are ordinary text.
    """
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=byte_ranks(tokenizer_dir),
                                 special_tokens=SPECIAL if special else {})

    @cache
    def patient() -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY))
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:  # about a million blanks in a row exceed the stack of the fast encoder's patterns
            return patient().encode(text, add_special_tokens=False).ids

    return encode


def piece_encoder(tokenizer_dir: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The word-piece model and the bytes that each of its ids stands for."""
    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECES))
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()
                   for name in names]
