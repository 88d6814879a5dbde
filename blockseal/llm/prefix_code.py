"""Canonical length-limited prefix codes over integer symbols: building the
code from counts, packing symbols into bits and reading them back. All of it
is vectorised; reading walks many segments of a bit stream side by side, one
symbol of each per step, through a lookup table."""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol's code (0 for symbols that never occur): optimal
    among codes of at most ``limit`` bits, by package-merge."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    merged, is_leaf = leaves, [np.ones(len(leaves), dtype=bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        is_leaf.append(by_weight < len(leaves))
    take = 2 * (len(leaves) - 1)
    lengths = np.zeros(len(leaves), dtype=np.uint8)
    for level in reversed(is_leaf):
        singles = int(level[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes by length, then symbol; the lengths alone describe the code."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    code = 0
    for bits in range(1, int(lengths.max(initial=0)) + 1):
        symbols = np.flatnonzero(lengths == bits)
        codes[symbols] = np.arange(code, code + len(symbols), dtype=np.uint64)
        code = (code + len(symbols)) << 1
    return codes


class PrefixCode:
    """A code ready for packing and reading. Codes have at most 24 bits."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.codes = canonical_codes(lengths)
        self.table = None

    def pack(self, symbols: np.ndarray, every: int) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``symbols`` and the bit offset of every
        ``every``-th symbol."""
        bits = self.lengths[symbols]
        ends = np.cumsum(bits)
        starts = ends - bits
        word, shift = starts >> 5, (64 - bits - (starts & 31)).astype(np.uint64)
        spread = self.codes[symbols] << shift
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros((int(ends[-1]) >> 5) + 2, dtype=np.uint64)
        words[word[first]] = np.add.reduceat(spread >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(spread & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::every]

    def _build_table(self) -> None:
        self.width = int(self.lengths.max())
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        spans = 1 << (self.width - self.lengths[order])
        symbols = np.repeat(order, spans)
        self.table = np.zeros(1 << self.width, dtype=np.uint32)
        self.table[: len(symbols)] = symbols

    def unpack(self, stream: bytes, offsets: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """The symbols of each segment, given its bit offset and length."""
        if self.table is None:
            self._build_table()
        raw = np.frombuffer(stream + bytes(8), dtype=np.uint8).astype(np.uint32)
        words = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        longest_first = np.argsort(-counts, kind="stable")
        at = offsets[longest_first].astype(np.int64)
        left = counts[longest_first]
        steps = int(left[0]) if len(left) else 0
        out = np.empty((steps, len(at)), dtype=np.uint32)
        active = np.searchsorted(-left, -np.arange(steps), side="left")
        drop = np.uint32(32 - self.width)
        for step, n in enumerate(active.tolist()):
            here = at[:n]
            window = (words[here >> 3] << (here & 7).astype(np.uint32)) >> drop
            symbols = self.table[window]
            out[step, :n] = symbols
            here += self.lengths[symbols]
        lanes = np.ascontiguousarray(out.T)
        found: list = [None] * len(at)
        for lane, segment in enumerate(longest_first.tolist()):
            found[segment] = lanes[lane, : left[lane]]
        return found
