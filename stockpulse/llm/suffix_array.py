"""Suffix arrays by difference-cover sampling, vectorised."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of the suffixes of ``text`` (integers from 0) in sorted order.

    The suffixes that begin off every third place are sorted by their first three symbols. Ties are settled
    by recursion on the triples' names. One symbol and a known rank then sort the others, and both merge.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    symbols, names = np.unique(text, return_inverse=True)
    s = np.zeros(n + 3, np.int64)
    s[:n] = names + 1
    base = len(symbols) + 1
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([one, two])
    triples = (s[sampled] * base + s[sampled + 1]) * base + s[sampled + 2]
    order = np.argsort(triples, kind="stable")
    ordered = triples[order]
    named = np.empty(len(sampled), np.int64)
    named[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    if named.max() + 1 < len(sampled):
        order = suffix_array(named)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    rest = np.arange(0, n, 3)
    size = len(order) + 2
    by_one = s[:n] * size + rank[1:n + 1]
    rest = rest[np.argsort(by_one[rest], kind="stable")]
    known = sampled[order]
    known = known[known < n]
    ones, twos = known[known % 3 == 1], known[known % 3 == 2]
    # Against places 1, 4, ... a symbol and a rank decide; against places 2, 5, ... two symbols and a rank.
    by_two = (s[:n] * base + s[1:n + 1]) * size + rank[2:n + 2]
    before = np.searchsorted(by_one[ones], by_one[rest]) + np.searchsorted(by_two[twos], by_two[rest])
    out = np.empty(n, np.int64)
    taken = before + np.arange(len(rest))
    out[taken] = rest
    free = np.ones(n, bool)
    free[taken] = False
    out[free] = known
    return out


def repeated(text: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """Those of the sorted places ``order`` whose next ``width`` symbols a neighbour in ``order`` also has."""
    left, right = order[:-1], order[1:]
    for at in range(width):
        same = text[left + at] == text[right + at]
        if not same.all():
            left, right = left[same], right[same]
    return np.unique(np.concatenate([left, right]))
