"""Removal of passages that an earlier document already has.

Every run of ``size`` words is an edge of a De Bruijn graph, between its
first and its last ``size - 1`` words.  An edge that several documents walk
along is a repeat, and its source is the least document that has it.  Edges
are dealt into blocks by hash; each block finds its repeated edges and their
sources.  Joined back to the documents, successive repeated edges with one
source compact into one span, which covers all words of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm import blocks
from wxlake.llm.store import shares
from wxlake.llm.words import pieces, split, windows

#: Megabytes of text whose edges one block holds.
BLOCK_MB = 12
#: Stands for a null doc_id: greater than all others.
_LAST = np.iinfo(np.int64).max


def _edges(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the text row of each window, and the windows before each text."""
    words = split(texts)
    grams = windows(words.hashes(), size)
    inside = words.text[: len(grams)] == words.text[size - 1 :] if len(grams) else np.empty(0, bool)
    rows = words.text[: len(grams)][inside]
    return grams[inside], rows, np.searchsorted(rows, np.arange(len(texts) + 1))


def _deal(size: int, count: int):
    """Per column block each edge once, with its least document here; the other documents repeat it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 4 << 20):
                ids = piece.column("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                grams, rows, _ = _edges(piece.column("text").take(pa.array(order)), size)
                owners = ids[order][rows]
                by_gram = np.argsort(grams, kind="stable")  # the least document of an edge comes first
                grams, owners = grams[by_gram], owners[by_gram]
                new = np.concatenate([[True], grams[1:] != grams[:-1]]) if len(grams) else np.empty(0, bool)
                source = owners[new][np.cumsum(new) - 1]
                again = owners > source
                back = np.argsort(owners[new], kind="stable")
                yield from blocks.to_arrow(
                    [
                        *blocks.deal(grams[new][back], owners[new][back], count, np.uint64),
                        *blocks.answer(owners[again], grams[again], source[again], count),
                    ]
                ).to_batches()

    return run


def _repeats(count: int):
    """Of one block's edges, those that a lesser document has too, with their source."""

    def find(records: pa.Table) -> Iterator[tuple]:
        grams, owners = blocks.gather(records, np.uint64)
        order = np.argsort(grams)
        grams, owners = grams[order], owners[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        source = np.repeat(np.minimum.reduceat(owners, first), np.diff(np.append(first, len(grams))))
        again = owners > source
        return blocks.answer(owners[again], grams[again], source[again], count)

    return find


def _by_document(records: pa.Table) -> pa.Table:
    edges, owners, sources = blocks.gather(records, np.uint64, np.int64)
    order = np.argsort(owners, kind="stable")
    edges, owners, sources = edges[order], owners[order], sources[order]
    first = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
    cuts = [*first.tolist(), len(owners)]
    return pa.table(
        {
            "id": pa.array(owners[first], pa.int64()),
            "edges": pa.array([edges[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "sources": pa.array([sources[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        }
    )


def _spans(edges: np.ndarray, hits: np.ndarray, sources: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(first word, word after the last, source) of each run of repeated edges with one source."""
    order = np.argsort(hits, kind="stable")
    hits, sources = hits[order], sources[order]
    at = np.minimum(np.searchsorted(hits, edges), len(hits) - 1)
    source = np.where(hits[at] == edges, sources[at], -1)
    found = hits[at] == edges
    cut = np.flatnonzero((source[1:] != source[:-1]) | (found[1:] != found[:-1])) + 1
    starts = np.concatenate([[0], cut])
    ends = np.append(cut, len(edges))
    return [(int(a), int(b) + size - 1, int(source[a])) for a, b in zip(starts, ends) if found[a]]


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts, hits = piece.column("text"), piece.column("edges").to_pylist()
                sources = piece.column("sources").to_pylist()
                marked = [i for i, x in enumerate(hits) if x]
                grams, _, before = _edges(texts.take(pa.array(marked, pa.int64())), size)
                spans: list[list] = [[] for _ in hits]
                for k, i in enumerate(marked):
                    if before[k] < before[k + 1]:
                        spans[i] = _spans(
                            grams[before[k] : before[k + 1]],
                            np.frombuffer(hits[i], np.uint64),
                            np.frombuffer(sources[i], np.int64),
                            size,
                        )
                total, kept = [], []
                for text, found in zip(texts, spans):
                    words = (text.as_py() or "").encode().split()
                    total.append(len(words))
                    if found:
                        left, at = [], 0
                        for a, b, _ in found:
                            left += words[at : max(at, a)]
                            at = max(at, b)
                        words = left + words[at:]
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        pa.array(total, pa.int64()),
                        pa.array([[{"start": a, "end": b, "source": c} for a, b, c in s] for s in spans], _SPANS),
                        pa.array(kept, pa.string()),
                    ],
                    ["doc_id", "n_words", "spans", "kept"],
                )

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("source", pa.int64())]))


def without_repeats(documents: DataFrame, *, size: int = 13) -> DataFrame:
    """Cut every passage of ``size`` words or more that a document with a lesser ``doc_id`` has too.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space.  Returns per row
    ``doc_id``, ``n_words``, ``spans`` (first word, word after the last, and
    the source document of each repeat; spans may overlap) and ``kept``, the
    remaining words with single spaces.  A null text has no words.  Rows that
    repeat a ``doc_id`` don't count as each other's source, and a null
    ``doc_id`` counts as the greatest.
    """
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("id"),
        "text",
    )
    count = shares(docs, "text", BLOCK_MB)
    dealt = docs.select("id", "text").mapInArrow(_deal(size, count), blocks.SCHEMA)
    repeats = blocks.exchange(dealt, _repeats(count), _by_document, "id long, edges binary, sources binary")
    return (
        docs.join(repeats, "id", "left")
        .select("doc_id", "text", "edges", "sources")
        .mapInArrow(
            _cut(size),
            "doc_id long, n_words long, spans array<struct<start: long, end: long, source: long>>, kept string",
        )
    )
