"""Minimal perfect hashing of digests: n distinct keys get the slots 0 to n - 1, from a few bits each."""

from __future__ import annotations

import numpy as np

from stockpulse.llm.hashing import mixed

ROOM = 2
#: Far more levels than distinct keys ever need.
LEVELS = 400


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The cell of each key, a row of 64-bit words, in a level's bit array. Levels take the words in turn, so keys that
    share some of them still part."""
    return (mixed(keys[:, level % keys.shape[1]].copy(), level * 0x5851F42D4C957F2D % (1 << 64)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays for distinct keys. A key that has a cell to itself stays there; the others meet in the
    next, smaller array, until each has a cell. Equal keys are an error."""
    levels = []
    while len(keys):
        if len(levels) == LEVELS:
            raise ValueError("the keys of a perfect hash must be distinct")
        at = places(keys, len(levels), ROOM * len(keys))
        alone = np.bincount(at, minlength=ROOM * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 for some keys that weren't indexed, any slot for the rest of those."""
    out = np.full(len(keys), -1, np.int64)
    left, before = np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        at = places(keys[left], level, len(alone))
        hit = alone[at]
        out[left[hit]] = before + np.cumsum(alone)[at[hit]] - 1
        before += int(alone.sum())
        left = left[~hit]
    return out
