"""Byte-level BPE by a file of merge ranks: texts to token ids, and ids back to bytes.

A split pattern cuts a text into stretches, and each stretch is merged by
itself.  Long texts are encoded part by part.  They are cut only where the
pattern always ends a match, so the ids are those of the whole text:

* before white space that follows anything else, and
* between a letter or digit and a punctuation mark, for scripts that write no
  spaces.

Ids are decoded to bytes, not to text: a token may end inside a character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.words import pieces

#: How texts are split: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text, and ids, that are worked on at once.
PART = 1 << 19

_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SAFE = re.compile(
    f"(?<=[^{_WHITE}])(?=[{_WHITE}])"
    "|(?<=[0-9A-Za-z\\u3041-\\u3096\\u30a1-\\u30fa\\u4e00-\\u9fcc])(?=[!-/:-@\\[-`{-~\\u3001\\u3002\\uff01\\uff0c\\uff1f])"
)
#: The pattern's look-ahead can't step back over runs of white space of any length.
_LONG_SPACE = re.compile(f"[{_WHITE}]{{4096,}}")


class Codec:
    """Encodes and decodes by the rank file ``path``; lines hold a token in base64 and its id."""

    _own: dict[tuple[str, str], Codec] = {}

    def __init__(self, path: str, pattern: str):
        files, place = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        with files.open_input_stream(place) as file:
            lines = file.read().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
        self._split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, path: str, pattern: str = PATTERN) -> Codec:
        """This worker's codec for a rank file and split pattern."""
        if (path, pattern) not in cls._own:
            cls._own[path, pattern] = cls(path, pattern)
        return cls._own[path, pattern]

    def _parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        at = 0
        for run in _LONG_SPACE.finditer(text):
            # The last white space before a word belongs to what follows.
            end = run.end() - (run.end() < len(text))
            yield from self._short(text, at, run.start())
            yield self._whole, text[run.start() : end]
            at = end
        yield from self._short(text, at, len(text))

    def _short(self, text: str, at: int, end: int) -> Iterator[tuple[tiktoken.Encoding, str]]:
        while at < end:
            cut = _SAFE.search(text, at + PART, end) if end - at > PART else None
            to = cut.start() if cut else end
            yield self._split, text[at:to]
            at = to

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; strings of special tokens in it are ordinary text."""
        found = [how.encode_to_numpy(part, disallowed_special=()) for how, part in self._parts(text)]
        return np.concatenate(found) if found else np.empty(0, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``."""
        return b"".join(self._split.decode_bytes(ids[at : at + PART].tolist()) for at in range(0, len(ids), PART))


def encode_texts(documents: DataFrame, ranks: str, *, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole ``text``.

    A null or empty text has no ids; repeated rows stay repeated.  Every
    executor reads the rank file ``ranks``.  ``pattern`` must end a match at
    the two kinds of places named above and split white space as ``PATTERN``
    does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks, pattern)
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = [codec.encode(text or "") for text in piece.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encode_texts`` with the bytes that their ``ids`` stand for, ``data``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks)
        for batch in batches:
            lengths = batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            blocks = np.cumsum(lengths, dtype=np.int64) // PART
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(blocks)) + 1):
                part = batch.slice(rows[0], len(rows)) if len(rows) else batch
                data = [codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")
