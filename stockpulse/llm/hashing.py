"""Vectorised hashes of words and of windows over a sequence, for whole batches of texts at once.

A sequence's hash is a polynomial in an odd base modulo 2^64 over random values per unit, followed by
a bit mixer. Prefix sums give the hash of any window in constant time.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20250106).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: ``[^\x20\x09-\x0D]+``
SPACED = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Everything in ASCII but letters and digits.
PUNCTUATED = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 21), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective mixer of 64-bit values."""
    x = x + np.uint64(salt)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix(values: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial; entry i covers the units before i."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values))[:len(values)], out=out[1:])
    return out


def spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hashes of the units from ``start`` to before ``end``."""
    return mixed((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start], salt)


def windows(sums: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """The hash of every window of ``width`` units."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mixed((sums[width:] - sums[:n]) * powers(INVERSE, n)[:n], salt)


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; none crosses a text's bounds."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    step = np.diff(inside)
    begins, ends = step == 1, step == -1
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    joined = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    begins[joined] = ends[joined] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
          lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and the bounds of each text's words."""
    start, end = word_bounds(data, offsets, separators)
    values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
    return start, end, spans(prefix(values[data]), start, end), np.searchsorted(start, offsets)
