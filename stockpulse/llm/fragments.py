"""Two tokenizations of one text, aligned piece by piece.

A text's groups end wherever tokens of both sides end. A stretch of the text that was tokenized by itself yields whole
groups, which are final, and open runs at its edges: tokens before its first shared end and after its last one.
``joined`` puts the open runs of neighbouring stretches together. Its result is of the same form and doesn't depend on
the order in which neighbours are joined, so stretches of a very long text can be reduced as a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Consecutive tokens of both sides, each with the offset of its last byte's end in the whole text."""

    begins: bool  # a group is known to begin where the run does
    left: np.ndarray
    left_ends: np.ndarray
    right: np.ndarray
    right_ends: np.ndarray

    def part(self, after: float, upto: float, begins: bool = True) -> Run:
        """The tokens that end after one offset and up to another."""
        a, b = (slice(*np.searchsorted(ends, (after, upto), "right")) for ends in (self.left_ends, self.right_ends))
        return Run(begins, self.left[a], self.left_ends[a], self.right[b], self.right_ends[b])


def streaks(runs: Sequence[Run]) -> list[Run]:
    """Runs that go on from each other as one run."""
    starts = [i for i, run in enumerate(runs) if run.begins or i == 0]
    return [Run(runs[a].begins, *(np.concatenate(x) for x in list(zip(*runs[a:b]))[1:]))
            for a, b in zip(starts, [*starts[1:], len(runs)])]


def joined(runs: Sequence[Run]) -> tuple[list[Run], list[Run]]:
    """The whole groups within neighbouring open runs, and the runs that stay open: one at each edge at most."""
    closed, still_open, rest = [], [], None
    for run in streaks(runs):
        shared = np.intersect1d(run.left_ends, run.right_ends)
        first = -1 if run.begins else shared[0] if len(shared) else np.inf
        last = max(shared[-1], first) if len(shared) else first
        if not run.begins:
            still_open.append(run.part(-1, first, begins=False))
        if last > first:
            closed.append(run.part(first, last))
        rest = run.part(last, np.inf) if first < np.inf else None
    return closed, still_open + ([rest] if rest is not None else [])
