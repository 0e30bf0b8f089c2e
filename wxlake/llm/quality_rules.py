"""Rules that reject documents, and lines that a host repeats across documents.

Menus, notices and other boilerplate stand in many documents of one host.
Each document's lines are hashed in a normal form, the distinct texts of a
host that have a line are counted, and lines above the limit don't count as
the document's own.  A document that keeps too few of its words is rejected;
the others can be had without those lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.llm.store import keep
from wxlake.llm.words import SPACED, byte_table, mix, pieces, split, windows

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: Lines compare with A-Z in lower case and every digit as 0.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[48:58] = 48


def _per_text(values: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(texts, values, count).astype(np.int64)


def _repeated_words(hashes: np.ndarray, texts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Words of each text in a window of ``size`` words that the text has twice or more."""
    grams = windows(hashes, size)
    if not len(grams):
        return np.zeros(count, np.int64)
    inside = texts[: len(grams)] == texts[size - 1 :]
    at = np.flatnonzero(inside)
    keys = mix(grams[at] + texts[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.union1d(order[1:][same], order[:-1][same])
    cover = np.zeros(len(hashes), bool)
    for k in range(size):
        cover[at[again] + k] = True
    return _per_text(cover, texts, count)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts, n = piece.column("text"), piece.num_rows
            words = split(texts, SPACED)
            hashes, data = words.hashes(), words.data
            # Code points are the bytes that don't continue one.
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
            length = points[words.end] - points[words.start]
            in_words = symbols[words.end] - symbols[words.start]

            lines = split(texts, byte_table("\n"))
            line_of = np.searchsorted(lines.start, words.start, "right") - 1
            own = np.bincount(line_of, minlength=len(lines.start))
            full = np.flatnonzero(own)
            exact = mix(lines.hashes()[full] + lines.text[full].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, first = np.unique(exact, return_index=True)
            again = np.ones(len(full), bool)
            again[first] = False

            words.data = _NORMAL[data]
            first_word = np.cumsum(own) - own
            place = (np.arange(len(hashes)) - first_word[line_of]).astype(np.uint64)
            parts = mix(words.hashes() + place * np.uint64(0xD1B54A32D192ED03))
            normal = np.add.reduceat(parts, first_word[full]) if len(full) else parts[:0]
            cuts = np.searchsorted(lines.text[full], np.arange(n + 1))
            text_key = _sum_per_text(mix(hashes + np.arange(len(hashes), dtype=np.uint64) - words.first[words.text].astype(np.uint64)), words.first)
            offsets = pa.array(cuts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    piece.column("host"),
                    piece.column("row_key"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(_per_text(length, words.text, n)),
                    pa.array(_per_text(in_words, words.text, n)),
                    pa.array(_per_text(again, lines.text[full], n)),
                    pa.array(_repeated_words(hashes, words.text, 3, n)),
                    pa.array(text_key.view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(normal.view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(own[full], pa.int64())),
                ],
                _COLUMNS,
            )


def _sum_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[first[1:]] - sums[first[:-1]]


_COLUMNS = [
    "doc_id", "host", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_key", "lines", "line_words",
]


def _row_key(host_col: str) -> Column:
    return F.xxhash64("doc_id", F.col(host_col).cast("string"), "text")


def apply_rules(
    documents: DataFrame,
    *,
    host_col: str = "source",
    least_words: int = 50,
    most_repeated_percent: int = 50,
    line_documents: int = 20,
    least_kept_percent: int = 50,
) -> DataFrame:
    """Measure every document and say whether it is kept.

    ``documents`` needs ``doc_id``, ``text`` and the host column.  Words are
    runs of anything but ASCII white space; a null text has none, and rows
    without a host share one.  ``base_failed`` documents have fewer than
    ``least_words`` words, or more than ``most_repeated_percent`` of them in
    three-word windows that occur twice or more.

    A line is boilerplate if more than ``line_documents`` different texts of
    its host have it, however many texts the host has; exact copies count once.  Other lines have
    ``n_own_words``.  A document that has fewer than ``least_words`` of them, or
    less than ``least_kept_percent`` of its words, is depleted and not ``kept``.  ``common_lines`` numbers the boilerplate among the
    text's lines that have words, from 0; ``row_key`` is a hash of the row.
    """
    docs = documents.select(
        "doc_id", F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), _row_key(host_col).alias("row_key"), "text"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.mapInArrow(
        _measure,
        f"doc_id {kind}, host string, row_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, text_key long, lines array<long>, line_words array<long>",
    )
    measured = measured.withColumn("row", F.monotonically_increasing_id())
    measured = keep(measured, "line-hashes")
    texts = measured.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    common = (
        texts.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > line_documents)
        .select("host", "line")
    )
    lost = (
        measured.select("row", "host", F.posexplode(F.arrays_zip("lines", "line_words")).alias("number", "l"))
        .select("row", "host", "number", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
        .join(common, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("lost"), F.sort_array(F.collect_list("number")).alias("numbers"))
    )
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    own = F.col("n_words") - F.coalesce("lost", F.lit(0))
    depleted = (own < least_words) | (100 * own < least_kept_percent * F.col("n_words"))
    return measured.join(lost, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        own.alias("n_own_words"),
        F.coalesce("numbers", F.array().cast("array<int>")).alias("common_lines"),
        "row_key",
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = []
            for text, common in zip(piece.column("text").to_pylist(), piece.column("common_lines_").to_pylist()):
                if common:
                    lines = text.split("\n")
                    full = [k for k, line in enumerate(lines) if line.strip(" \t\v\f\r")]
                    cut = {full[number] for number in common}
                    text = "\n".join(line for k, line in enumerate(lines) if k not in cut)
                texts.append(text)
            at = piece.schema.get_field_index("text")
            yield piece.set_column(at, piece.schema.field(at), pa.array(texts, piece.schema.field(at).type))


def without_common_lines(documents: DataFrame, *, host_col: str = "source", **limits: float) -> DataFrame:
    """The documents that ``apply_rules`` keeps, their texts without the host's boilerplate lines."""
    found = apply_rules(documents, host_col=host_col, **limits).where("kept")
    # Equal rows have equal verdicts; one of each is enough.
    found = found.select(F.col("row_key").alias("row_key_"), F.col("common_lines").alias("common_lines_")).dropDuplicates(["row_key_"])
    rows = documents.withColumn("row_key_", _row_key(host_col)).join(found, "row_key_")
    return rows.mapInArrow(_cut, rows.schema).select(*[F.col(f"`{c}`") for c in documents.columns])
