"""Sampling a corpus to target shares of its sources, languages and topics.

The corpus is summed up by cell: a source, language and topic with its
tokens.  Iterative proportional fitting scales the cells' weights to each of
the three target distributions in turn until all hold at once.  A cell's weight
is how often each of its documents is taken on average: below 1 it is the
probability to be kept, above 1 documents repeat, up to a limit.

Topics are clusters of the words that documents use.  Their centres are
fitted on all documents: tasks assign stored word profiles and add them up.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.llm.store import keep
from wxlake.llm.words import ALPHANUMERIC, mix, pieces, split

_LOG = logging.getLogger(__name__)

#: The length of word profiles.
PROFILE = 64
#: Stored profiles and centres are whole numbers at these lengths: their sums and products are exact in any order.
_PROFILE_LENGTH, _CENTRE_LENGTH = (1 << 15) - 1, 1 << 30
#: Sums of profiles that tasks send to the driver at most in a round.
MOST_SUMS = 100_000
#: Cells (combinations of source, language and topic) that are fitted on the driver at most.
MOST_CELLS = 2_000_000


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words and its profile: how often it uses words of each hash class, at length 1."""
    words = split(texts, ALPHANUMERIC, lower=True)
    place = (mix(words.hashes()) % np.uint64(PROFILE)).astype(np.int64)
    counts = np.bincount(words.text * PROFILE + place, minlength=len(texts) * PROFILE).reshape(-1, PROFILE)
    scaled = np.sqrt(counts)
    return np.diff(words.first), scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            tokens, profiles = _profiles(piece.column("text"))
            stored = [p.tobytes() for p in np.rint(profiles * _PROFILE_LENGTH).astype(np.int16)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("source"), piece.column("lang"), pa.array(tokens, pa.int64()), pa.array(stored, pa.binary())],
                ["row", "source", "lang", "tokens", "profile"],
            )


def _numbers(profiles: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), np.int16).reshape(-1, PROFILE).astype(np.float64)


def _least_alike(centres: np.ndarray):
    """Finds each task's profile that is least like all ``centres``, the first in byte order of several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            profiles = batch.column("profile").to_pylist()
            if profiles:
                alike = (_numbers(profiles) @ centres.T).max(1, initial=0)
                least = alike.min()
                found = least, min(profiles[k] for k in np.flatnonzero(alike == least))
                best = min(best or found, found)
        if best:
            yield pa.RecordBatch.from_pydict({"alike": [float(best[0])], "profile": [best[1]]})

    return run


def _sums(centres: np.ndarray):
    """Adds up each task's profiles by their nearest centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centres)
        for batch in batches:
            if batch.num_rows:
                x = _numbers(batch.column("profile").to_pylist())
                own = np.argmax(x @ centres.T, 1)
                sums += (own == np.arange(len(centres))[:, None]).astype(np.float64) @ x
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    return run


def fit_topics(described: DataFrame, topics: int) -> np.ndarray:
    """Centres of ``topics`` clusters of all stored word profiles, at most one for each different profile.

    k-means runs until the centres stand still.
    """
    profiles = described.where("tokens > 0").select("profile").coalesce(max(1, MOST_SUMS // topics))
    chosen: list[bytes] = []
    while len(chosen) < topics:  # each next centre is the profile least like the others
        found = profiles.mapInArrow(_least_alike(_numbers(chosen)), "alike double, profile binary").collect()
        least = min(((r["alike"], bytes(r["profile"])) for r in found), default=None)
        if least is None or least[1] in chosen:
            break
        chosen.append(least[1])
    if not chosen:
        return np.zeros((1, PROFILE))
    centres, before = _numbers(chosen), -1.0
    centres = np.rint(centres / np.linalg.norm(centres, axis=1, keepdims=True) * _CENTRE_LENGTH)
    while True:
        rows = profiles.mapInArrow(_sums(centres), "sums binary").collect()
        sums = sum(np.frombuffer(r["sums"], np.float64).reshape(-1, PROFILE) for r in rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        # The summed lengths grow with every round that moves a centre.
        if length.sum() <= before:
            return centres
        before = length.sum()
        centres = np.where(length > 0, np.rint(sums / np.maximum(length, 1) * _CENTRE_LENGTH), centres)


def _assign(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.argmax(_numbers(batch.column("profile").to_pylist()) @ centres.T, 1)
            yield batch.drop_columns(["profile"]).append_column("topic", pa.array(own, pa.int32()))

    return run


def rake(
    tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], *, sample: float = 1.0, most: float = np.inf
) -> np.ndarray:
    """Weights that bring the cells' ``tokens`` to the ``targets``, in a sample ``sample`` times as large.

    ``groups`` has each cell's group number in every dimension and
    ``targets`` the groups' shares.  Cells that reach the weight ``most`` stay
    there and the others are scaled on.  Where the targets contradict each
    other, or need more than that, the shares come near them only.
    """
    weights = np.full(len(tokens), min(sample, most), np.float64)
    # The last step of a round is one group of all cells, which keeps the sample's size.
    steps = [*zip(groups, targets), (np.zeros(len(tokens), int), np.ones(1))]
    total = tokens.sum() * sample
    for _ in range(1_000):
        before = weights
        for group, target in steps:
            have = np.bincount(group, weights * tokens, len(target)) / total
            factor = np.divide(target, have, out=np.ones(len(target)), where=have > 0)
            weights = np.minimum(weights * factor[group], most)
        if np.abs(weights - before).max() < 1e-9:
            return weights
    _LOG.warning("the targets contradict each other or the limit of repeats; weights still move by %.2g", np.abs(weights - before).max())
    return weights


def _tempered(group: np.ndarray, tokens: np.ndarray, power: float) -> np.ndarray:
    share = np.bincount(group, tokens) / tokens.sum()
    flat = np.where(share > 0, share, 1) ** power * (share > 0)
    return flat / flat.sum()


def _report(name: str, values: list[str], wanted: np.ndarray, reached: np.ndarray) -> None:
    """Log the value whose share is furthest from its target, as a warning from half a percent on."""
    k = int(np.argmax(np.abs(reached - wanted)))
    level = logging.WARNING if abs(reached[k] - wanted[k]) > 0.005 else logging.INFO
    _LOG.log(level, "%s shares: furthest from its target is %s, wanted %.4f, reached %.4f", name, values[k], wanted[k], reached[k])


def _row_hash(documents: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in ("doc_id", "text") if c in documents.columns])


def _decide(
    documents: DataFrame, topics: int, power: float, targets: dict[str, dict[str, float]] | None, sample: float, repeats: float
) -> DataFrame:
    """Topic, tokens, weight and copies of each different row, by its hash, ``row``."""
    rows = documents.select(
        _row_hash(documents).alias("row"), F.col("source").cast("string"), F.col("lang").cast("string"), "text"
    )
    kinds = "row long, source string, lang string, tokens long"
    described = keep(rows.mapInArrow(_describe, f"{kinds}, profile binary"), "profiles")
    described = keep(described.mapInArrow(_assign(fit_topics(described, topics)), f"{kinds}, topic int"), "topics")
    cells = keep(described.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("all_tokens")), "cells")
    if cells.count() > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of source, language and topic; group the sources")
    table = cells.where("all_tokens > 0").orderBy("source", "lang", "topic").collect()
    weighted = []
    if table:
        tokens = np.array([c["all_tokens"] for c in table], np.float64)
        groups, shares, found = [], [], {}
        for name in ("source", "lang", "topic"):
            values = sorted({str(c[name]) for c in table})
            number = {value: k for k, value in enumerate(values)}
            group = np.array([number[str(c[name])] for c in table])
            wanted = (targets or {}).get(name)
            found[name] = values
            groups.append(group)
            shares.append(_tempered(group, tokens, power) if wanted is None else np.array([wanted[v] for v in values], np.float64))
        weights = rake(tokens, groups, shares, sample=sample, most=repeats)
        taken = (weights * tokens).sum()
        _LOG.info("the sample has %.4f of the corpus's tokens, wanted %.4f", taken / tokens.sum(), sample)
        for (name, values), group, wanted in zip(found.items(), groups, shares):
            _report(name, values, wanted, np.bincount(group, weights * tokens) / taken)
        weighted = [(c["source"], c["lang"], c["topic"], float(w)) for c, w in zip(table, weights)]
    by_cell = documents.sparkSession.createDataFrame(weighted, "s string, l string, t int, weight double")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("l")) & (F.col("topic") == F.col("t"))
    chance = F.pmod("row", F.lit(1 << 40)) / (1 << 40)
    decided = (
        described.join(by_cell, same, "left")
        .withColumn("weight", F.when(F.col("tokens") > 0, F.col("weight")).otherwise(1.0))
        .withColumn("copies", F.ceil(F.col("weight") - chance).cast("long"))
    )
    # Equal rows of one source and language are decided alike; one decision each is enough.
    return decided.groupBy("row").agg(*[F.max(c).alias(c) for c in ("topic", "tokens", "weight", "copies")])


def mix_weights(
    documents: DataFrame,
    *,
    topics: int = 8,
    power: float = 0.8,
    targets: dict[str, dict[str, float]] | None = None,
    sample: float = 1.0,
    repeats: float = 4.0,
) -> DataFrame:
    """A weight and a decision for every document.

    ``documents`` needs ``text``, ``source`` and ``lang``.  ``targets`` may
    give shares for ``source``, ``lang`` or ``topic``, for every value that
    occurs; without them a value's target is its own share to the power
    ``power``, which strengthens the rare ones.  A null source or language is a
    value of its own.

    The sample has ``sample`` times the corpus's tokens and takes no document
    more than ``repeats`` times; with 1, none repeats.  Shares that would need
    more come as near their targets as that allows, and the log says how near.

    Returns the columns of ``documents`` with ``topic``, ``tokens``,
    ``weight``, the average number of times that a document like this is taken,
    ``copies``, how often this one is, and ``kept``, whether it is at all.  They
    replace columns of these names.  The choice follows from a hash of the text
    and ``doc_id`` and the weight alone.  Documents without words are kept, once.
    """
    decided = _decide(documents, topics, power, targets, sample, repeats).withColumnRenamed("row", "row_of_mix")
    added = {"topic", "tokens", "weight", "kept", "copies"}
    names = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    rows = documents.select(*names, _row_hash(documents).alias("row_of_mix")).join(decided, "row_of_mix")
    return rows.withColumn("kept", F.col("copies") > 0).drop("row_of_mix")


def draw_sample(
    documents: DataFrame,
    *,
    topics: int = 8,
    power: float = 0.8,
    targets: dict[str, dict[str, float]] | None = None,
    sample: float = 1.0,
    repeats: float = 4.0,
) -> DataFrame:
    """The sample that :func:`mix_weights` decides on: its documents, some of them repeated, with their own columns."""
    decided = _decide(documents, topics, power, targets, sample, repeats).where("copies > 0")
    times = decided.select(F.col("row").alias("row_of_mix"), F.sequence(F.lit(1).cast("long"), "copies").alias("copies_of_mix"))
    names = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(*names, _row_hash(documents).alias("row_of_mix")).join(times, "row_of_mix")
    return rows.select(*names, F.explode("copies_of_mix").alias("copy_of_mix")).drop("copy_of_mix")
