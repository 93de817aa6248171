"""Near-optimal packing of very many items with whole-number sizes, worked out on counts per size.

The work depends on how many different sizes there are, not on how many items. Equal items are handled in
runs: a run of bins with the same room takes a run of items at once.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np

GROUPS = 512
#: Sizes over this share of a bin count as large. Which share serves best depends on the mix of sizes.
SHARES = (2, 3, 4)


@dataclass
class Packing:
    """Bins as runs by free room, and where each run of equal items went."""

    capacity: int
    bins: int = 0
    free: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    #: size, rank of the first item among those of its size, items, first bin, place in the bin
    placed: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    used: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def place(self, size: int, items: int, first_bin: int, offset: int) -> None:
        """Put the next ``items`` of a size into consecutive bins, one in each."""
        self.placed.append((size, self.used[size], items, first_bin, offset))
        self.used[size] += items

    def fill(self, size: int, items: int, run: tuple[int, int], room: int) -> int:
        """Put as many equal items as fit into a run of bins with equal room; returns how many."""
        first, bins = run
        each = min(room // size, items)
        full = min(bins, items // each)
        for k in range(each):
            self.place(size, full, first, self.capacity - room + k * size)
        self.free[room - each * size].append((first, full))
        if full < bins:
            self.free[room].append((first + full, bins - full))
        return each * full

    def best_fit(self, size: int, items: int) -> None:
        """Put equal items where the least room is left that takes them; open bins for the rest."""
        while items:
            room = min((r for r, runs in self.free.items() if r >= size and runs), default=0)
            if room:
                items -= self.fill(size, items, self.free[room].pop(), room)
            else:
                bins = -(-items // (self.capacity // size))
                self.free[self.capacity].append((self.bins, bins))
                self.bins += bins


def fullest(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many of each size to take, of those left, to fill ``room`` as far as possible."""
    reached = np.full(room + 1, -1, np.int64)  # the size that completes a sum
    reached[0] = len(sizes)
    for k, size in enumerate(sizes):
        for _ in range(min(left[k], room // size)):
            sums = np.flatnonzero((reached[:-size] >= 0) & (reached[size:] < 0)) + size if size <= room else []
            if not len(sums):
                break
            reached[sums] = k
    at, take = int(np.flatnonzero(reached >= 0)[-1]), [0] * len(sizes)
    while at:
        take[reached[at]] += 1
        at -= sizes[reached[at]]
    return take


def pack(counts: dict[int, int], capacity: int) -> Packing:
    """Pack ``counts[size]`` items of each size (1 to ``capacity``) into few bins; the best of a few groupings."""
    return min((grouped(counts, capacity, capacity // share) for share in SHARES), key=lambda p: p.bins)


def grouped(counts: dict[int, int], capacity: int, small: int) -> Packing:
    """Pack by linear grouping of the sizes over ``small``.

    Large sizes are cut into groups of equally many items, and each is rounded up to its group's largest. With so
    few sizes left, the fullest configurations are chosen one after another, each for as many bins as its items last
    for. Actual items then take the rounded places, largest first, and the small sizes fill what is left by best fit.
    """
    packing = Packing(capacity)
    large = [(s, counts[s]) for s in sorted(counts, reverse=True) if s > small and counts[s]]
    total, groups, seen = sum(n for _, n in large), [], 0
    for size, items in large:
        if not groups or seen * GROUPS >= total * len(groups):
            groups.append([])
        groups[-1].append([size, items])
        seen += items
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
    while any(left):
        head = next(k for k, n in enumerate(left) if n)
        left[head] -= 1
        take = fullest(sizes, left, capacity - sizes[head])
        left[head] += 1
        take[head] += 1
        while (bins := min(left[k] // n for k, n in enumerate(take) if n)) == 0:
            short = next(k for k, n in enumerate(take) if n > left[k])
            take[short] = left[short]
        slots = [k for k, n in enumerate(take) for _ in range(n)]
        for k, n in enumerate(take):
            left[k] -= n * bins
        first = packing.bins
        packing.bins += bins
        # Bins whose places all take the same actual sizes form a run.
        runs = [[first, bins, 0]]
        for k in slots:
            cut = []
            for begin, many, offset in runs:
                while many:
                    size, items = groups[k][0]
                    part = min(items, many)
                    packing.place(size, part, begin, offset)
                    cut.append([begin, part, offset + size])
                    begin, many = begin + part, many - part
                    groups[k][0][1] -= part
                    if not groups[k][0][1]:
                        groups[k].pop(0)
            runs = cut
        for begin, many, offset in runs:
            packing.free[capacity - offset].append((begin, many))
    for size in sorted((s for s in counts if s <= small and counts[s]), reverse=True):
        packing.best_fit(size, counts[size])
    return packing
