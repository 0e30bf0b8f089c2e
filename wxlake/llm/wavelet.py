"""A wavelet matrix: the bit-planes of a sequence of numbers, with rank and select.

Plane by plane, from the highest bit, the sequence is split stably into the
numbers with a 0 and those with a 1.  The planes take as many bits as the
numbers themselves and answer, in a few vectorised steps, which number stands
at a position, how often a number occurs before it, and where its n-th
occurrence is.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], length: int):
        """``planes``: packed little-endian bits as uint64, highest bit first."""
        self.planes, self.length = planes, length
        self.before = []
        for plane in planes:
            counts = np.zeros(len(plane) + 1, np.int64)
            np.cumsum(np.bitwise_count(plane), out=counts[1:])
            self.before.append(counts)
        self.zeros = [length - int(counts[-1]) for counts in self.before]

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        return cls(cls.split(values, bits), len(values))

    @staticmethod
    def split(values: np.ndarray, bits: int) -> list[np.ndarray]:
        """The packed planes of ``values``."""
        planes = []
        for shift in range(bits - 1, -1, -1):
            ones = (values & values.dtype.type(1 << shift)).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8 + 8)).view(np.uint64))
            values = np.concatenate([values[~ones], values[ones]])
        return planes

    @staticmethod
    def join(planes: list[np.ndarray], length: int) -> np.ndarray:
        """The whole sequence back from its planes."""
        kind = np.uint16 if len(planes) <= 16 else np.uint32
        values = np.zeros(length, kind)
        for shift, plane in enumerate(reversed(planes)):
            ones = np.unpackbits(plane.view(np.uint8), count=length, bitorder="little").view(bool)
            above = np.empty(length, kind)
            zeros = length - int(np.count_nonzero(ones))
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | kind(1 << shift)
            values = above
        return values

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many ones plane ``level`` has before each position."""
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[level][word] + np.bitwise_count(self.planes[level][word] & low)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the positions ``at``."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level, plane in enumerate(self.planes):
            one = ((plane[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)
            ones = self._ones(level, at)
            at = np.where(one, self.zeros[level] + ones, at - ones)
            out = out * 2 + one
        return out

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each of ``values`` occurs before the position beside it."""
        values = np.asarray(values, np.int64)
        first, at = np.zeros(len(values), np.int64), np.asarray(at, np.int64)
        for level in range(len(self.planes)):
            one = (values >> (len(self.planes) - 1 - level)) & 1 == 1
            a, b = self._ones(level, first), self._ones(level, at)
            first = np.where(one, self.zeros[level] + a, first - a)
            at = np.where(one, self.zeros[level] + b, at - b)
        return at - first

    def select(self, value: int) -> np.ndarray:
        """All positions of ``value``, in order."""
        start, end = 0, self.length
        for level in range(len(self.planes)):
            a, b = self._ones(level, np.array([start, end]))
            one = value >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        at = np.arange(start, end)
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            bits = np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little")
            at = np.flatnonzero(bits == one)[at - (self.zeros[level] if one else 0)]
        return at
