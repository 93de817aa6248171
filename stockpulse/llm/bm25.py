"""An inverted BM25 index of short test items that takes whole text passages as queries, searched by block-max WAND."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

K1, B = 1.2, 0.75
#: Items that share one maximum per term.
BLOCK = 8
#: The most score that the lists which a passage skips may add up to, as a share of the threshold.
SKIPPED = 0.3
#: Cells of the table of bounds, and passages with a block of items, that are worked on at once.
CELLS, CANDIDATES = 1 << 22, 1 << 12


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``starts[i]``, ``starts[i] + 1``, ... of every run, one run after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class Index:
    """Items as sets of terms with impacts, the shares of an item's score for its own text.

    Terms are numbered by their largest impact. Each term's list holds the blocks that have it, with their maxima.
    """

    def __init__(self, items: Sequence[tuple[np.ndarray, np.ndarray]]):
        """``items`` are (word hashes, impacts); an item's hashes are distinct and its impacts sum to 1."""
        sizes = np.array([len(words) for words, _ in items])
        words, at = np.unique(np.concatenate([words for words, _ in items]), return_inverse=True)
        self.impacts = np.concatenate([impacts for _, impacts in items])
        top = np.zeros(len(words))
        np.maximum.at(top, at, self.impacts)
        order = np.argsort(top, kind="stable")
        number = np.empty(len(words), np.int64)
        number[order] = np.arange(len(words))
        self.words, self.number, self.top = words, number, top[order]
        self.terms = number[at]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.blocks = -(-len(items) // BLOCK)
        block = np.repeat(np.arange(len(items)) // BLOCK, sizes)
        lists, at = np.unique(self.terms * self.blocks + block, return_inverse=True)
        self.list_max = np.zeros(len(lists))
        np.maximum.at(self.list_max, at, self.impacts)
        term, self.list_block = np.divmod(lists, self.blocks)
        self.list_bounds = np.searchsorted(term, np.arange(len(words) + 1))

    def known(self, hashed: np.ndarray) -> np.ndarray:
        """The number of each word's term; -1 for words that no item has."""
        at = np.minimum(np.searchsorted(self.words, hashed), len(self.words) - 1)
        return np.where(self.words[at] == hashed, self.number[at], -1)

    def search(self, hashed: np.ndarray, segment: np.ndarray, starts: np.ndarray,
               least: float) -> Iterator[tuple[int, int, float]]:
        """All (segment, item, score) with a score of ``least`` or more for a segment together with the next one.

        ``hashed`` are the words in order of ``segment``; ``starts`` marks segments that begin a text, where no passage
        may end. Lists of terms too common to matter are skipped up to a pivot. The maxima of the other lists then decide
        which blocks can reach the threshold, and only the items of those are scored.
        """
        term = self.known(hashed)
        pairs = np.unique(segment[term >= 0] * len(self.words) + term[term >= 0])
        joined = np.append(~starts[1:], False)
        step = max(1, CELLS // self.blocks)
        for low in range(0, len(starts), step):
            high = min(low + step, len(starts))
            bound = self.bound(pairs, low, min(high + 1, len(starts)), least)
            if high == len(starts):
                bound = np.vstack([bound, np.zeros(self.blocks)])
            bound = bound[:-1] + np.where(joined[low:high, None], bound[1:], 0)
            at, block = np.nonzero(bound >= least - 1e-6)
            for k in range(0, len(at), CANDIDATES):
                yield from self.scored(pairs, at[k:k + CANDIDATES] + low, block[k:k + CANDIDATES], joined, least)

    def bound(self, pairs: np.ndarray, low: int, high: int, least: float) -> np.ndarray:
        """The most that any item of each block can score for each of the segments from ``low`` to before ``high``."""
        edges = np.searchsorted(pairs, np.array([low, high]) * len(self.words))
        segment, term = np.divmod(pairs[edges[0]:edges[1]], len(self.words))
        segment -= low
        # A segment's terms ascend by their largest impact, so the running sum bounds all lists up to the pivot.
        total = np.concatenate([[0], np.cumsum(self.top[term])])
        running = total[1:] - total[np.searchsorted(segment, segment)]
        skip = running <= SKIPPED * least / 2
        skipped = np.bincount(segment[skip], self.top[term[skip]], high - low)
        segment, term = segment[~skip], term[~skip]
        counts = self.list_bounds[term + 1] - self.list_bounds[term]
        read = ranges(self.list_bounds[term], counts)
        cell = np.repeat(segment, counts) * self.blocks + self.list_block[read]
        summed = np.bincount(cell, self.list_max[read], (high - low) * self.blocks)
        return summed.reshape(high - low, self.blocks) + skipped[:, None]

    def scored(self, pairs: np.ndarray, at: np.ndarray, block: np.ndarray, joined: np.ndarray,
               least: float) -> Iterator[tuple[int, int, float]]:
        """The exact scores of the blocks' items for the passages that begin at the segments ``at``."""
        items = len(self.bounds) - 1
        counts = np.minimum((block + 1) * BLOCK, items) - block * BLOCK
        item, at = ranges(block * BLOCK, counts), np.repeat(at, counts)
        sizes = self.bounds[item + 1] - self.bounds[item]
        place = ranges(self.bounds[item], sizes)
        row = np.repeat(np.arange(len(item)), sizes)

        def held(segment: np.ndarray) -> np.ndarray:
            wanted = segment[row] * len(self.words) + self.terms[place]
            return pairs[np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)] == wanted

        found = held(at) | (held(at + 1) & joined[at][row])
        # Rounded, so that the order of the sum can't decide at the threshold.
        scores = np.round(np.bincount(row, self.impacts[place] * found, len(item)), 9)
        for k in np.flatnonzero(scores >= least):
            yield int(at[k]), int(item[k]), float(scores[k])
