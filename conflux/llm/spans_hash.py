"""64-bit hashes of any substrings of a byte string, all at once.

A polynomial over the bytes is summed once from the left; the hash of a
substring is a difference of two sums, moved to a common exponent and mixed.
Equal substrings have equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)
_byte_values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, factor in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
            values = np.full(size, factor, np.uint64)
            values[0] = 1
            globals()[name] = np.multiply.accumulate(values)


class SpanHashes:
    """Hashes of the substrings ``[start, end)`` of one byte array."""

    def __init__(self, data: np.ndarray):
        _grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values[data] * _powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by its start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * _inverses[:n]) if n > 0 else np.zeros(0, np.uint64)
