"""64-bit hashes of substrings, for whole arrays of positions at once.

With a random number per byte value and the powers of an odd base, the hash of
any substring comes from two entries of a running sum. Equal strings have
equal hashes everywhere; two different strings share one with a chance of
about 2^-60."""

from __future__ import annotations

import numpy as np

from blockseal.llm.worker import worker_state

BASE = 0x9E3779B97F4A7C15 | 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a hash over all bits, for ordering and dealing out."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    letters = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    powers = np.full(size, BASE, dtype=np.uint64)
    powers[0] = 1
    return letters, np.cumprod(powers)


class SubstringHash:
    """Hashes of the substrings of ``data``."""

    def __init__(self, data: bytes):
        # the largest table so far serves all shorter texts; hashes do not
        # depend on the table's size
        size = 1 << max(22, len(data).bit_length())
        letters, self.powers = worker_state(("powers", size), lambda: _tables(size))
        self.data = np.frombuffer(data, dtype=np.uint8)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(letters[self.data] * self.powers[:len(data)][::-1], out=self.sums[1:])
        # position i carries the power n - 1 - i; this and the power of a
        # substring's start bring hashes of all places and texts to one scale
        self.scale = np.uint64(pow(BASE, 1 - len(data), 1 << 64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for arrays of places."""
        return (self.sums[end] - self.sums[start]) * self.powers[start] * self.scale

    def windows(self, size: int) -> np.ndarray:
        """Hash of every substring of ``size`` bytes."""
        n = max(0, len(self.data) - size + 1)
        return (self.sums[size:size + n] - self.sums[:n]) * self.powers[:n] * self.scale
