"""Hashes of a corpus dealt into column blocks, packed for the shuffle.

The incidence of documents and word windows has one entry per word.  As
rows these entries would cost far more than the text.  Each task packs the
entries of a few megabytes of text into one record per column block instead:
the owners, how many entries each has there, and the entries' values.  What a
block finds goes back packed alike, to groups of owners with negative numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wxlake.llm.words import give_back

SCHEMA = "block int, owners binary, counts binary, hashes binary, extra binary"
ARROW = pa.schema([("block", pa.int32()), *((n, pa.binary()) for n in ("owners", "counts", "hashes", "extra"))])


def _pack(block: np.ndarray, owners: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """One record per block, of entries that come owner after owner."""
    if not len(block):
        return
    order = np.argsort(block, kind="stable")
    block, owners, values = block[order], owners[order], [v[order] for v in values]
    change = np.flatnonzero((block[1:] != block[:-1]) | (owners[1:] != owners[:-1])) + 1
    run = np.concatenate([[0], change, [len(block)]])
    counts = np.diff(run).astype(np.uint32)
    edges = np.append(np.flatnonzero(np.diff(block[run[:-1]].astype(np.int64), prepend=np.iinfo(np.int64).min)), len(counts))
    for a, b in zip(edges[:-1], edges[1:]):
        own = [v[run[a] : run[b]].tobytes() for v in values]
        yield int(block[run[a]]), owners[run[a:b]].tobytes(), counts[a:b].tobytes(), *own, *[None] * (2 - len(own))


def deal(hashes: np.ndarray, owners: np.ndarray, blocks: int, width: type) -> Iterator[tuple]:
    """Records of (hash, owner) entries for the block of each hash.

    A block is chosen by the upper half of a hash; ``width`` (``np.uint32``
    or ``np.uint64``) says how much of the hash is kept.
    """
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    return _pack(block.astype(np.uint16 if blocks <= 1 << 16 else np.int32), owners, hashes.astype(width))


def answer(owners: np.ndarray, hashes: np.ndarray, extra: np.ndarray, groups: int) -> Iterator[tuple]:
    """Records of what was found about each owner, for one of ``groups`` groups of owners."""
    order = np.argsort(owners, kind="stable")
    return _pack((-1 - owners[order] % groups).astype(np.int32), owners[order], hashes[order], extra[order])


def to_arrow(records: Iterator[tuple]) -> pa.Table:
    columns = list(zip(*records)) or [[]] * len(ARROW)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW)], ARROW)


def gather(records: pa.Table, width: type, extra: type | None = None) -> list[np.ndarray]:
    """The hashes, the owners and, if asked for, the extra values of one block's records."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x in records.column(name)), kind)

    found = [joined("hashes", width), np.repeat(joined("owners", np.int64), joined("counts", np.uint32))]
    return [*found, joined("extra", extra)] if extra else found


def exchange(dealt: DataFrame, find, collect, schema: str) -> DataFrame:
    """``find`` in every column block, then ``collect`` the answers of every group of owners."""

    def blockwise(key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return records
        found = to_arrow(find(records))
        give_back()
        return found

    def by_owner(key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
        return collect(records)

    return dealt.groupBy("block").applyInArrow(blockwise, SCHEMA).groupBy("block").applyInArrow(by_owner, schema)
