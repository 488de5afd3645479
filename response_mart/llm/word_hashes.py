"""Hashes of words and of runs of words, a whole text at a time."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and of its inverse, as many as the longest input needs."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        return self.up, self.down


_known = _Powers()


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]``, equal for equal contents anywhere.

    For spans of up to some hundred values. Sums modulo a power of two cannot tell certain
    regular patterns of a thousand values and more apart; whole texts need a digest.
    """
    up, down = _known.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(text: str | None) -> np.ndarray:
    """One hash per word of a text; ASCII white space separates words."""
    return np.fromiter(map(xxh3_64_intdigest, (text or "").encode().split()), np.uint64)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words; none if there are fewer words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return hash_spans(words, starts, starts + length)
