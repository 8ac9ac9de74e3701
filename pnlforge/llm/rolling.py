"""Prefix polynomial hashes over byte and word sequences, in numpy.

With ``P[i]`` the hash of the first ``i`` symbols, any stretch's hash follows
from two entries, so equal stretches are found without comparing symbols.
Arithmetic is modulo 2**64; results are mixed before use.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n + 1`` of each."""
    return _powers(max(1 << 16, 1 << int(n + 1).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]


class PrefixHashes:
    """Hashes of any stretch of one sequence of 64-bit symbol codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = powers(len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], dtype=np.uint64, out=self.sums[1:])

    def raw(self, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self._down[start]

    def of(self, start, end) -> np.ndarray:
        return mix(self.raw(start, end))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    out, span = x, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    if span < width:
        rest = width - span
        out = np.minimum(out[:-rest], out[rest:])
    return out
