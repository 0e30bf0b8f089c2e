"""Benchmark passages inside training documents.

The benchmark's phrases are a bounded query set.  Each task indexes the
documents it reads, a few megabytes at a time, in an FM-index, searches all
phrases in it and merges the words they cover into spans.  Words that no
phrase has can't be part of one, so the index leaves out stretches between
them that are shorter than the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.fm_index import FMIndex
from wxlake.llm.words import ALPHANUMERIC, pieces, split

#: The most text, in megabytes, that a benchmark may have: its phrases are sent to every task.
BENCHMARK_MB = 256
#: Phrases searched at once.
PHRASES = 100_000


@dataclass
class Phrases:
    """Distinct phrases by length, as word numbers, and the items that have them."""

    words: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    item_of: np.ndarray
    first_item: np.ndarray
    items: list[str]

    @classmethod
    def of(cls, benchmark: DataFrame, size: int) -> Phrases:
        megabytes = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 2**20
        if megabytes > BENCHMARK_MB:
            raise ValueError(f"the benchmark has {megabytes:.0f} MB of text, more than {BENCHMARK_MB}; pass it in parts")
        rows = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").collect()
        items = sorted({r[0] for r in rows if r[0] is not None})
        number = {item: k for k, item in enumerate(items)}
        words = split(pa.array([r[1] for r in rows], pa.string()), ALPHANUMERIC, lower=True)
        known, codes = np.unique(words.hashes(), return_inverse=True)
        owners: dict[tuple[int, ...], set[int]] = {}
        for (item, _), a, b in zip(rows, words.first[:-1], words.first[1:]):
            sequence = (codes[a:b] + 1).tolist()
            for k in range(max(1, len(sequence) - size + 1) if sequence else 0):
                owners.setdefault(tuple(sequence[k : k + size]), set()).update([number[item]] if item is not None else [])
        by_length, item_of, first_item, at = {}, [], [0], 0
        for length in sorted({len(p) for p in owners}):
            found = [p for p in owners if len(p) == length]
            by_length[length] = np.array(found, np.int64), np.arange(at, at + len(found))
            at += len(found)
            for phrase in found:
                item_of += sorted(owners[phrase])
                first_item.append(len(item_of))
        return cls(known, by_length, np.array(item_of, np.int64), np.array(first_item), items)


def _occurrences(codes: np.ndarray, texts: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word positions, phrase numbers and the phrases' length, for all occurrences in the texts."""
    if not len(codes) or not phrases.by_length:
        return
    cut = np.concatenate([[True], (codes[1:] == 0) | (codes[:-1] == 0) | (texts[1:] != texts[:-1])])
    run = np.cumsum(cut) - 1
    keep = (codes > 0) & (np.bincount(run)[run] >= min(phrases.by_length))
    position = np.flatnonzero(keep)
    if not len(position):
        return
    # One 0 after each stretch.
    end = np.append(run[position[1:]] != run[position[:-1]], True)
    place = np.arange(len(position)) + np.cumsum(end) - end
    sequence = np.zeros(place[-1] + 2, np.int64)
    sequence[place] = codes[position]
    origin = np.zeros(len(sequence), np.int64)
    origin[place] = position
    index = FMIndex(sequence, len(phrases.words))
    for length, (rows, numbers) in phrases.by_length.items():
        for at in range(0, len(rows), PHRASES):
            start, stop = index.search(rows[at : at + PHRASES])
            count = stop - start
            if count.any():
                suffix = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield origin[index.locate(suffix)], np.repeat(numbers[at : at + PHRASES], count), length


def _search(phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Phrases = phrases.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split(piece.column("text"), ALPHANUMERIC, lower=True)
                n = len(words.start)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(own.words, hashes), max(0, len(own.words) - 1))
                codes = np.where(own.words[at] == hashes, at + 1, 0) if len(own.words) else np.zeros(n, np.int64)
                cover, pairs = np.zeros(n + 1, np.int64), []
                for position, phrase, length in _occurrences(codes, words.text, own):
                    np.add.at(cover, position, 1)
                    np.add.at(cover, position + length, -1)
                    count = own.first_item[phrase + 1] - own.first_item[phrase]
                    item = np.repeat(own.first_item[phrase] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    pairs.append(np.repeat(words.text[position], count) * len(own.items) + own.item_of[item])
                hit = np.cumsum(cover[:-1]) > 0
                edge = np.concatenate([[True], words.text[1:] != words.text[:-1]]) if n else np.empty(0, bool)
                starts = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
                ends = np.flatnonzero(hit & np.concatenate([edge[1:] | ~hit[1:], [True]])) if n else starts
                spans: list[list] = [[] for _ in range(piece.num_rows)]
                for a, b in zip(starts.tolist(), ends.tolist()):
                    row = words.text[a]
                    base = words.first[row]
                    spans[row].append({"start": a - base, "end": b + 1 - base})
                items: list[list] = [[] for _ in range(piece.num_rows)]
                for pair in np.unique(np.concatenate(pairs)).tolist() if pairs else []:
                    items[pair // len(own.items)].append(own.items[pair % len(own.items)])
                yield pa.RecordBatch.from_arrays(
                    [
                        *[piece.column(k) for k in range(piece.num_columns)],
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    [*piece.schema.names, "n_words", "spans", "items"],
                )

    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, *, size: int = 10) -> DataFrame:
    """Where documents repeat ``size`` consecutive words of a benchmark item.

    ``documents`` needs ``text``; ``benchmark`` needs ``item_id`` and
    ``text``.  Words are runs of ASCII letters and digits and of non-ASCII
    characters, with A-Z lower-cased.  An item with fewer words than ``size``
    counts as one phrase; an item or document without words, or a null text,
    matches nothing.  Returns the documents' columns with ``n_words``,
    ``spans`` (first word, word after the last; disjoint) and ``items`` (the
    ids found, as sorted text; a phrase of items without an id has none).
    """
    added = {"n_words", "spans", "items"}
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    docs = documents.select(*kept)
    phrases = documents.sparkSession.sparkContext.broadcast(Phrases.of(benchmark, size))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(
        _search(phrases),
        f"{schema}, n_words long, spans array<struct<start: long, end: long>>, items array<string>",
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            if spans:
                words = split(pa.array([text]), ALPHANUMERIC, lower=True)
                data, left, at = text.encode(), [], 0
                for span in spans:
                    left.append(data[at : words.start[span["start"]]])
                    at = int(words.end[span["end"] - 1])
                text = b"\n".join([*left, data[at:]]).decode().strip()
            texts.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def without_passages(documents: DataFrame, benchmark: DataFrame, *, size: int = 10) -> DataFrame:
    """The documents with all benchmark passages cut out of their texts.

    A cut leaves a line break.  Documents that had a passage and keep no
    text go; all other documents stay as they are, null texts included.
    """
    found = find_passages(documents, benchmark, size=size)
    cut = found.mapInArrow(_cut, found.schema)
    return cut.where("size(spans) = 0 or text <> ''").select(*[F.col(f"`{c}`") for c in found.columns[:-3]])


