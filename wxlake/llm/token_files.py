"""Token files: a corpus as token ids, in compact files that can be searched.

Documents are range-partitioned by ``doc_id``, and each task writes its ids
in order, a bounded number of tokens to a file.  A file holds a wavelet
matrix of the ids, so it answers which id stands at a position, how often an
id occurs and where, without a second copy of the ids:

=========  ==================================================
bytes      content
=========  ==================================================
8          ``TOKWAVE1``
8 x 3      numbers of documents, ids and bit-planes (uint64)
8 x docs   ids before the end of each document (uint64)
the rest   the bit-planes, highest bit first, 64-bit aligned
=========  ==================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.config import fresh_dir
from wxlake.llm.files import store, write_file
from wxlake.llm.store import keep, shares
from wxlake.llm.wavelet import WaveletMatrix
from wxlake.llm.words import give_back, pieces, split

MAGIC = b"TOKWAVE1"
#: Megabytes of text per partition, and ids per file.
PARTITION_MB, FILE_TOKENS = 64, 1 << 23
#: Encoded stretches of text, and ids of them, that a task remembers: about 50 MB.
REMEMBERED, REMEMBERED_IDS = 1 << 20, 1 << 22

#: Bytes after a space at which a text may be cut: no white space, and no first byte of any.
_CUT_BEFORE = np.ones(256, bool)
_CUT_BEFORE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False


class Encoder:
    """Encodes texts with a byte-level tokenizer, each different stretch once.

    Such a tokenizer starts a new token at every space before a visible
    character, so the texts can be cut there without changing any id.  Most
    stretches are words seen before.
    """

    _own: dict[str, Encoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Every character of a byte-level token stands for one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    @classmethod
    def of(cls, path: str) -> Encoder:
        """This worker's encoder for the tokenizer file ``path``."""
        if path not in cls._own:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
            cls._own[path] = cls(path)
        return cls._own[path]

    def forget(self) -> None:
        """Drop everything remembered; a worker outlives its tasks."""
        self.known = np.empty(0, np.uint64)
        self.start = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _ids(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches and the number of ids of each.

        Stretches that start with a space are encoded many at a time, and told
        apart again by the bytes that their tokens stand for.
        """
        edges = [i for i, stretch in enumerate(stretches) if i % 4096 == 0 or stretch[:1] != b" "]
        joined = [b"".join(stretches[a:b]).decode() for a, b in zip(edges, [*edges[1:], len(stretches)])]
        ids = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate(ids)
        ends = np.cumsum(self.bytes[ids])
        wanted = np.cumsum([len(stretch) for stretch in stretches])
        last = np.searchsorted(ends, wanted)
        if len(ids) and (last[-1] != len(ids) - 1 or (ends[last] != wanted).any()):
            raise ValueError("the tokenizer's tokens do not spell the text: it is not byte-level")
        return ids, np.diff(last, prepend=-1)

    def _learn(self, hashes: np.ndarray, stretches: list[bytes]) -> None:
        ids, count = self._ids(stretches)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(count) - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.known, self.ids = known[order], np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end`` after each text, and the number of ids per text."""
        stretches = split(texts, np.ones(256, bool))
        data = stretches.data
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & _CUT_BEFORE[data[1:]]
        cut[stretches.start] = True
        start = np.flatnonzero(cut)
        stretches.text = stretches.text[np.searchsorted(stretches.start, start, "right") - 1]
        stretches.end = np.append(start[1:], len(data)) if len(start) else start
        stretches.start = start
        hashes = stretches.hashes()
        different, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, different)
        new = np.append(self.known, np.uint64(0))[place] != different
        new |= place == len(self.known)
        if new.any():
            if len(self.known) + int(new.sum()) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
                self.forget()
                new[:] = True
            at, raw = where[new], data.tobytes()
            self._learn(
                different[new],
                [raw[a:b] for a, b in zip(stretches.start[at].tolist(), stretches.end[at].tolist())],
            )
            place = np.searchsorted(self.known, different)
        start, count = self.start[place][which], self.count[place][which]
        per_text = np.bincount(stretches.text, count, len(texts)).astype(np.int64) + 1
        out = np.full(int(per_text.sum()), end, np.uint32)
        to = np.cumsum(count) - count + stretches.text  # one end id per text before this one
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        out[np.repeat(to, count) + step] = self.ids[np.repeat(start, count) + step]
        return out, per_text


def _file(ids: np.ndarray, per_text: np.ndarray) -> Iterator[bytes]:
    bits = max(1, int(ids.max(initial=1)).bit_length())
    yield MAGIC + np.array([len(per_text), len(ids), bits], np.uint64).tobytes()
    yield np.cumsum(per_text).astype(np.uint64).tobytes()
    for plane in WaveletMatrix.split(ids.astype(np.uint16) if bits <= 16 else ids, bits):
        yield plane.tobytes()


def read_planes(folder: str, name: str) -> tuple[np.ndarray, list[np.ndarray], int]:
    """Of a token file: the ids before each document's end, the bit-planes, and the number of ids."""
    files, path = store(folder)
    with files.open_input_file(f"{path}/{name}") as file:
        data = file.read()
    if data[:8] != MAGIC:
        raise ValueError(f"{name} is not a token file")
    docs, length, bits = np.frombuffer(data, np.uint64, 3, 8).tolist()
    ends = np.frombuffer(data, np.int64, docs, 32)
    planes = np.frombuffer(data, np.uint64, offset=32 + 8 * docs).reshape(bits, -1)
    return ends, list(planes), length


def open_tokens(folder: str, name: str) -> WaveletMatrix:
    """A token file for access, counting and occurrence lookup."""
    _, planes, length = read_planes(folder, name)
    return WaveletMatrix(planes, length)


def _write(folder: str, tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder.of(tokenizer), TaskContext.get().partitionId()
        ids, counts, docs, number = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal number
            every = np.concatenate(counts)
            name = write_file(folder, f"tokens-{task:06d}-{number:04d}", _file(np.concatenate(ids), every))
            out = pa.RecordBatch.from_pydict(
                {"part": [task], "number": [number], "file": [name], "tokens": [int(every.sum())], "docs": [pa.concat_arrays(docs).to_pylist()]},
                pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("tokens", pa.int64()), ("docs", pa.list_(pa.int64()))]),
            )
            number += 1
            for kept in (ids, counts, docs):
                kept.clear()
            return out

        for batch in batches:
            for piece in pieces(batch, "text"):
                found, per_text = encoder.encode(piece.column("text"), end)
                ids.append(found.astype(np.uint16) if found.max() < 1 << 16 else found)
                counts.append(per_text)
                docs.append(piece.column("doc_id"))
                if sum(map(len, ids)) >= FILE_TOKENS:
                    yield flush()
        if docs:
            yield flush()
        encoder.forget()
        give_back()

    return run


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, *, end: int = 2) -> DataFrame:
    """Write the ids of all documents, in ascending ``doc_id`` order, to files in ``folder``.

    ``tokenizer`` is a byte-level tokenizer file that every executor has.  A
    null text is empty, ``end`` follows each document, and a null ``doc_id``
    comes first.  Returns the manifest: ``file``, ``start`` (ids in all files
    before it), ``tokens`` and ``docs`` (its ``doc_id`` values, in order).
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = docs.repartitionByRange(shares(docs, "text", PARTITION_MB), "doc_id").sortWithinPartitions("doc_id", "text")
    written = keep(
        ordered.mapInArrow(_write(folder, tokenizer, end), "part int, number int, file string, tokens long, docs array<long>"),
        "token-files",
    )
    # One row per file, so this window is small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return written.join(starts, "file").select("file", "start", "tokens", "docs")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends, planes, length = read_planes(folder, row["file"])
                ids = WaveletMatrix.join(planes, length)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["docs"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )
                give_back()

    return run


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the files in ``manifest``: ``doc_id``, ``start``, ``n_tokens`` and the ids' CRC-32."""
    parts = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(max(parts, 1), "file").mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_folder(documents: DataFrame) -> str:
    """A new folder for token files in the cluster's shared folder."""
    return fresh_dir(documents.sparkSession, "tokens")
