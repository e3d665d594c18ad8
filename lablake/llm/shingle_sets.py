"""Shingle sets of texts and their minima under universal hashes, with numpy.

Words are hashed from running sums over the bytes of a text, so that no string
is built for a word. The functions run inside Spark tasks, one text at a time.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
_rng = np.random.default_rng(20_240_601)
#: A random number for each byte value, with A-Z equal to a-z.
_LETTER = _rng.integers(1, 2**63, 256, dtype=U64)
_LETTER[65:91] = _LETTER[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(1, 2**63, 64, dtype=U64) | U64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class ShingleHasher:
    """Hashes texts to their sets of ``n``-word shingles; keeps the powers it needs between texts."""

    def __init__(self, n: int):
        self.n = n
        self.powers = self.inverses = np.ones(1, U64)

    def _grow(self, length: int) -> None:
        if len(self.powers) < length:
            size = 1 << length.bit_length()
            steps = np.full(size, U64(_BASE))
            back = np.full(size, U64(pow(_BASE, -1, 2**64)))
            steps[0] = back[0] = U64(1)
            self.powers, self.inverses = np.cumprod(steps), np.cumprod(back)

    def words(self, text: str) -> np.ndarray:
        """A hash for each word of the text, in order."""
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        if not len(data):
            return np.empty(0, U64)
        self._grow(len(data) + 1)
        space = np.concatenate([[True], _IS_SPACE[data], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(_LETTER[data] * self.powers[: len(data)], dtype=U64)])
        return _mixed((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(U64))

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingles, sorted. A shorter text is one shingle; no words give none."""
        words = self.words(text or "")
        if not len(words):
            return words
        n = min(self.n, len(words))
        last = len(words) - n + 1
        runs = np.full(last, U64(n))
        for i in range(n):
            runs += words[i : i + last] * _PLACE[i]
        return np.unique(_mixed(runs))


class Minima:
    """Minima of a set under ``bands * rows`` universal hash functions."""

    def __init__(self, bands: int, rows: int):
        rng = np.random.default_rng(7)
        self.bands, self.rows = bands, rows
        self.factors = rng.integers(1, 2**63, bands * rows, dtype=U64) | U64(1)
        self.shifts = rng.integers(1, 2**63, bands * rows, dtype=U64)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(self.bands * self.rows, np.iinfo(np.uint64).max, U64)
        for at in range(0, len(shingles), 1024):  # keeps the products in cache, whatever the text's length
            some = shingles[at : at + 1024, None] * self.factors + self.shifts
            np.minimum(least, some.min(axis=0), out=least)
        return _mixed(least >> U64(32))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One number for each band; two sets share it when all minima of the band agree."""
        table = minima.reshape(self.bands, self.rows) * _PLACE[: self.rows]
        return _mixed(table.sum(axis=1, dtype=U64) + np.arange(self.bands, dtype=U64)).view(np.int64)
