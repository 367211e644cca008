"""64-bit hashes of words and of word windows, computed for many texts at once.

A word is a run of characters other than space and the ASCII controls 9 to 13. Hashes come from
prefix sums of a polynomial modulo 2**64, so a window of any length costs one subtraction.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, kept for the next call."""
    if len(_powers[base]) < count:
        steps = np.full(count + count // 4, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    for factor in MIX:
        values = (values ^ (values >> np.uint64(33))) * factor
    return values ^ (values >> np.uint64(33))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of values[start:end]."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in a row, words per text)."""
    coded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*coded, b""]), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.concatenate([[True], blank[:-1]]) if len(blank) else blank
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(blank & ~before)
    limits = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) + 1)
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    return _spans(data.astype(np.uint64) + np.uint64(1), starts, ends), counts


def hash_windows(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every window of ``size`` words within one text, index of the window's first word)."""
    room = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    starts = np.flatnonzero(room >= size)
    return _spans(words, starts, starts + size), starts
