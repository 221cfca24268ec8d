"""Wavelet matrix: a sequence of ids as bit-planes that can be searched without unpacking.

Plane 0 holds the top bit of every id in order.  Each next plane holds the next
bit, after moving the ids whose last bit was 0 in front of those with 1.  A count
of ones before every 512th bit lets any position be followed from plane to plane,
which gives single ids, counts and positions of an id from the planes alone.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 512


def _sorted_by(bits: np.ndarray) -> np.ndarray:
    """Positions of the 0 bits, then of the 1 bits."""
    return np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])


class WaveletMatrix:
    def __init__(self, length: int, width: int, planes: bytes, ranks: bytes):
        """Wrap the stored form: ``width`` planes of ``length`` bits, and their counts of ones."""
        self.length, self.width = length, width
        self.planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(width, -1)
        self.zeros = length - self.ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        """Index non-negative ids below 2 ** width."""
        padded = -(-len(ids) // _BLOCK) * _BLOCK
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = np.zeros((width, padded // 8), np.uint8)
        ranks = np.zeros((width, padded // _BLOCK + 1), "<u4")
        for level in range(width):
            bits = (ids >> (width - 1 - level) & 1).astype(bool)
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            ones = np.bitwise_count(planes[level].view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1)
            ranks[level, 1:] = np.cumsum(ones)
            ids = ids.take(_sorted_by(bits))
        return cls(len(ids), width, planes.tobytes(), ranks.tobytes())

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.length).astype(bool)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // _BLOCK
        start = block * _BLOCK // 8
        whole, rest = divmod(at - block * _BLOCK, 8)
        count = int(self.ranks[level, block]) + int(np.bitwise_count(self.planes[level, start : start + whole]).sum())
        return count + (int(self.planes[level, start + whole]) >> (8 - rest)).bit_count() if rest else count

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) 0 or 1 of a plane."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        block = int(np.searchsorted(before, k, "right")) - 1
        start = block * _BLOCK // 8
        inside = np.unpackbits(self.planes[level, start : start + _BLOCK // 8]) == bit
        return block * _BLOCK + int(np.flatnonzero(inside)[k - before[block]])

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.width <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for level in reversed(range(self.width)):
            bits, below = self._bits(level), ids
            ids = np.empty_like(below)
            ids[_sorted_by(bits)] = below
            ids |= bits.astype(kind) << kind(self.width - 1 - level)
        return ids.astype(np.uint32)

    def __getitem__(self, at: int) -> int:
        """The id at one position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level in range(self.width):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level in range(self.width):
            low, high = self._rank(level, start), self._rank(level, end)
            one = value >> (self.width - 1 - level) & 1
            start, end = (int(self.zeros[level]) + low, int(self.zeros[level]) + high) if one else (start - low, end - high)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``end``."""
        low, high = self._range(value, start, self.length if end is None else end)
        return high - low if value >> self.width == 0 else 0

    def locate(self, value: int, k: int = 0) -> int:
        """Position of the k-th occurrence (from 0) of an id."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        at = self._range(value, 0, self.length)[0] + k
        for level in reversed(range(self.width)):
            bit = value >> (self.width - 1 - level) & 1
            at = self._select(level, bit, at - int(self.zeros[level]) * bit)
        return at
