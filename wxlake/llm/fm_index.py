"""A full-text index over a sequence of numbers.

The last column of the sorted suffixes is held as a wavelet matrix.  Backward
search narrows the range of suffixes that start with a phrase, one word at a
time, for many phrases at once; positions come from a sample of the suffix
array, by stepping back to the next sampled suffix.
"""

from __future__ import annotations

import numpy as np

from wxlake.llm.wavelet import WaveletMatrix

#: One text position in so many is stored.
SAMPLE = 8


def suffix_array(values: np.ndarray) -> np.ndarray:
    """The start of every suffix in order, by doubling the length compared.

    Every 0 counts as a different least number, so no comparison runs past it.
    """
    n = len(values)
    zeros = np.flatnonzero(values == 0)
    rank = values.astype(np.int64) + len(zeros)
    rank[zeros] = np.arange(len(zeros))
    length = 1
    while True:
        key = rank * (n + len(zeros) + int(values.max()) + 2)
        key[: n - length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        change = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(change)])
        length *= 2
        if change.all() or length >= n:
            return order


class FMIndex:
    def __init__(self, values: np.ndarray, symbols: int):
        """``values``: numbers from 1 to ``symbols``, with a 0 at the end of each text."""
        order = suffix_array(values)
        last = values[order - 1]
        self.columns = WaveletMatrix.of(last.astype(np.uint32), max(1, int(symbols).bit_length()))
        self.first = np.zeros(symbols + 2, np.int64)
        np.cumsum(np.bincount(values, minlength=symbols + 1), out=self.first[1:])
        # A phrase never runs over a 0, so stepping back ends there; positions after one are stored too.
        self.stored = (order % SAMPLE == 0) | (last == 0)
        self.place = np.cumsum(self.stored) - 1
        self.sample = order[self.stored]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases`` the range of suffixes that start with it."""
        start = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), self.columns.length, np.int64)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            start[alive] = self.first[symbol] + self.columns.rank(symbol, start[alive])
            end[alive] = self.first[symbol] + self.columns.rank(symbol, end[alive])
            alive = alive[start[alive] < end[alive]]
        return start, np.maximum(start, end)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The text positions of suffixes given by their place in the order."""
        out = np.zeros(len(suffixes), np.int64)
        left, at, steps = np.arange(len(suffixes)), suffixes.copy(), 0
        while len(left):
            done = self.stored[at]
            out[left[done]] = self.sample[self.place[at[done]]] + steps
            left, at = left[~done], at[~done]
            symbol = self.columns.access(at)
            at = self.first[symbol] + self.columns.rank(symbol, at)
            steps += 1
        return out
