"""A quality score for documents, learnt from labelled ones.

Words get vectors by random indexing: each word bucket has a fixed sparse
random index vector, and a word's vector is the sum of the index vectors of
its neighbours over the whole corpus.  A document is the mean of its words'
vectors.  A network with one hidden layer turns that into a probability,
whose temperature is fitted on labelled documents it was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.store import keep
from wxlake.llm.words import ALPHANUMERIC, give_back, mix, pieces, split

#: Word buckets, the vectors' length, and neighbours on each side.
BUCKETS, SIZE, REACH = 1 << 14, 64, 2
#: Buckets whose vectors travel in one record.
_SLICE = 1 << 10
#: Labelled documents used for training at most, chosen by a hash of their doc_id.
TRAINING_ROWS = 20_000

#: Words are runs of letters and digits, or runs of other visible characters; case counts.
_KINDS = np.where(ALPHANUMERIC, 1, 2).astype(np.uint8)
_KINDS[65:91] = 1
_KINDS[:33] = 0


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text row of each word, and the words before each text."""
    words = split(texts, _KINDS)
    return (words.hashes() & np.uint64(BUCKETS - 1)).astype(np.int64), words.text, words.first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and two signs for each bucket's index vector."""
    bits = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64))
    places = np.stack([bits % np.uint64(SIZE), (bits >> np.uint64(20)) % np.uint64(SIZE)]).astype(np.int64)
    signs = np.stack([(bits >> np.uint64(40)) & np.uint64(1), (bits >> np.uint64(41)) & np.uint64(1)]).astype(np.float64)
    return places, 2 * signs - 1


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of neighbours' index vectors for each bucket, over all rows of this task."""
    places, signs = _index_vectors()
    total = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for piece in pieces(batch, "text"):
            bucket, text, _ = _buckets(piece.column("text"))
            for step in range(1, REACH + 1):
                one, other = bucket[:-step], bucket[step:]
                same = text[:-step] == text[step:]
                one, other = one[same], other[same]
                for a, b in ((one, other), (other, one)):
                    for place, sign in zip(places, signs):
                        total += np.bincount(a * SIZE + place[b], sign[b], BUCKETS * SIZE)
    sums = total.astype(np.float32).reshape(-1, _SLICE * SIZE)
    yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(sums)), pa.int32()), "sums": [s.tobytes() for s in sums]})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, number = np.zeros(_SLICE * SIZE), None
    for batch in batches:
        for number, sums in zip(batch.column("slice").to_pylist(), batch.column("sums")):
            total += np.frombuffer(sums.as_py(), np.float32)
    yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "sums": [total.astype(np.float32).tobytes()]})


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A vector of length 1 for each word bucket, from all texts; buckets without neighbours have 0."""
    sums = documents.select("text").mapInArrow(_neighbours, "slice int, sums binary")
    rows = sums.groupBy("slice").applyInArrow(_add, "slice int, sums binary").collect()
    vectors = np.zeros((BUCKETS // _SLICE, _SLICE * SIZE), np.float32)
    for row in rows:
        vectors[row["slice"]] = np.frombuffer(row["sums"], np.float32)
    vectors = vectors.reshape(BUCKETS, SIZE)
    # Frequent neighbours would make all vectors alike; their common direction goes.
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors / np.maximum(length, 1e-9)
    vectors -= vectors[length[:, 0] > 0].mean(0) if (length > 0).any() else 0
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(length > 1e-6, vectors / np.maximum(length, 1e-6), 0).astype(np.float32)


def _pool(vectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vectors.value
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 19):
                bucket, _, first = _buckets(piece.column("text"))
                count = np.diff(first)
                pooled = np.zeros((piece.num_rows, SIZE + 2), np.float32)
                full = np.flatnonzero(count)
                if len(full):
                    mean = np.add.reduceat(own[bucket], first[:-1][full], axis=0) / count[full, None]
                    pooled[full, :SIZE] = mean
                    pooled[full, SIZE] = np.linalg.norm(mean, axis=1)
                    pooled[full, SIZE + 1] = np.log1p(count[full])
                yield pa.RecordBatch.from_arrays(
                    [
                        *[piece.column(k) for k in range(piece.num_columns) if piece.schema.names[k] != "text"],
                        pa.array([p.tobytes() for p in pooled], pa.binary()),
                    ],
                    [*[c for c in piece.schema.names if c != "text"], "pooled"],
                )

    return run


@dataclass
class Network:
    """One hidden layer over standardised features; ``temperature`` divides the logit."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, *, hidden: int = 32, epochs: int = 40, seed: int = 7) -> Network:
        """Train on four fifths of the rows; fit the temperature on the rest."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        held, own = order[: len(x) // 5], order[len(x) // 5 :]
        mean, spread = x.mean(0), x.std(0) + 1e-3
        weights = [
            rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
            rng.normal(0, hidden**-0.5, hidden), np.zeros(1),
        ]
        net = cls(mean, spread, weights, 1.0)
        z = (x - mean) / spread
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            rng.shuffle(own)
            for at in range(0, len(own), 128):
                rows = own[at : at + 128]
                w1, b1, w2, b2 = weights
                h = np.maximum(z[rows] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (h > 0)
                gradients = [z[rows].T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logits = net.logits(x[held])
            choices = np.geomspace(0.25, 8, 60)
            loss = [np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean() for t in choices]
            net.temperature = float(choices[int(np.argmin(loss))])
        return net


def _score(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = network.value
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("pooled").to_pylist()), np.float32).reshape(-1, SIZE + 2)
            score = net.probabilities(x.astype(np.float64)) if isinstance(net, Network) else np.full(len(x), net)
            yield batch.drop_columns(["pooled"]).append_column("score", pa.array(score, pa.float64()))

    return run


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, *, least_score: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (0 or 1; other values are ignored, and 1 wins where a document
    has both).  The score is the probability of label 1; ``predicted`` is 1
    from ``least_score`` on.  A null text counts as empty and is scored too.
    Without labels of both kinds, every score is the share of label 1, or 1
    if there is no label at all.
    """
    context = documents.sparkSession.sparkContext
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    vectors = context.broadcast(word_vectors(docs))
    pooled = keep(docs.mapInArrow(_pool(vectors), f"doc_id {kind}, pooled binary"), "pooled")
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    rows = pooled.join(chosen, "doc_id").orderBy("doc_id", "pooled").collect()
    y = np.array([r["quality"] for r in rows], np.float64)
    if 0 < y.sum() < len(y):
        x = np.stack([np.frombuffer(r["pooled"], np.float32) for r in rows]).astype(np.float64)
        network = Network.fit(x, y)
    else:
        network = float(y.mean()) if len(y) else 1.0
    del rows
    give_back()
    scored = pooled.mapInArrow(_score(context.broadcast(network)), f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least_score).cast("int").alias("predicted")
    )
