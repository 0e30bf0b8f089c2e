"""Words, word hashes and word windows of many texts at once, as numpy arrays.

A text is read as UTF-8 bytes.  A word is a run of bytes that a 256-entry
table marks as word bytes, so rules such as "anything but ASCII white space"
hold for text in any script without decoding it.  Work arrays are bounded by
``SECTION`` bytes of text, whatever the length of one text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once.
SECTION = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def byte_table(separators: str | bytes) -> np.ndarray:
    """A table that marks every byte as a word byte except ``separators``."""
    table = np.ones(256, bool)
    table[list(separators.encode() if isinstance(separators, str) else separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII digits, lower-case ASCII letters and all non-ASCII characters.
ALPHANUMERIC = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(base: int) -> np.ndarray:
    table = np.full(SECTION + 1, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_POWER, _INVERSE_POWER = _powers(_MULTIPLIER), _powers(_INVERSE)


@dataclass
class Words:
    """The words of several texts, text after text.

    ``start`` and ``end`` are byte positions in ``data``, ``text`` the row of
    each word's text, ``first`` the number of words before each text (one
    entry more than texts).
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.zeros(len(self.start), np.uint64)
        at, base = 0, int(self.start[0]) if len(out) else 0
        while at < len(out):
            to = int(np.searchsorted(self.start, base + SECTION))
            codes = _BYTE_CODES[self.data[base : base + SECTION]]
            codes *= _POWER[: len(codes)]
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes, out=sums[1:])
            start, end = np.maximum(self.start[at:to], base) - base, np.minimum(self.end[at:to] - base, SECTION)
            part = (sums[end] - sums[start]) * _INVERSE_POWER[start]
            if self.start[at] < base:  # this word began in an earlier section
                part[:1] *= np.uint64(pow(_MULTIPLIER, int(base - self.start[at]), 1 << 64))
            out[at:to] += part
            runs_on = self.end[to - 1] > base + SECTION
            at = to - int(runs_on)
            base = base + SECTION if runs_on or at == len(out) else int(self.start[at])
        return mix(out)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split(texts: pa.Array, word_bytes: np.ndarray = SPACED, *, lower: bool = False) -> Words:
    """The words of each text; a null text has none.

    ``word_bytes`` is 0 for bytes between words.  Where it has several other
    values, a word also ends where the value changes.
    """
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    kind = word_bytes[data]
    inside = kind.astype(bool)
    change = np.ones(len(data) + 1, bool)  # a word never runs on into the next text
    if len(data):
        change[1:-1] = kind[1:] != kind[:-1]
        change[offsets] = True
    starts, ends = inside & change[:-1], inside & change[1:]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, across text borders too."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    count = len(hashes) - size + 1
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[k : k + count]
    return mix(out)


def give_back() -> None:
    """Return freed memory to the system: a worker lives on for many tasks of other kinds."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def pieces(batch: pa.RecordBatch, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``most`` bytes of ``column``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to
    give_back()
