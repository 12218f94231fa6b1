"""64-bit hashes of words and word shingles.

Words are maximal runs of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  In shingles A-Z count as a-z.  A text's shingles are
all runs of five words; a shorter text is one shingle, and a text without
words has none.  Hashes depend on the words alone, so they agree across
tasks, runs and machines.
"""

from __future__ import annotations

import numpy as np

WORDS = 5

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] += _U64(32)
    return _mix(codes + _U64(1))


_VALUES = {lower: _byte_values(lower) for lower in (True, False)}
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        tables = []
        for factor in (_BASE, _BASE_INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One hash per word, in text order; with ``lower``, A-Z count as a-z."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _SPACES[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * powers[: len(data)], out=total[1:])
    return _mix((total[ends] - total[starts]) * inverses[starts])


def window_hashes(text: str | None, width: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``width`` words as written, in text order.

    Prefix sums of the polynomial give every window at once: a window is the
    difference of two of them, moved back to the start.
    """
    words = word_hashes(text, lower=False)
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[: len(words)], out=total[1:])
    return _mix((total[width:] - total[:n]) * inverses[:n])


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(WORDS, len(words))
    n = len(words) - span + 1
    h = np.full(n, span, np.uint64)
    for i in range(span):
        h = (h ^ words[i : i + n]) * _U64(_BASE)
        h ^= h >> _U64(29)
    h = _mix(h)
    h.sort()
    return h[np.concatenate([[True], h[1:] != h[:-1]])]
