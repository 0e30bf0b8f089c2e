"""Documents that share most of their word n-grams.

The documents and their distinct n-grams form a sparse 0/1 matrix; the
product with its transpose holds the size of every intersection.  Only
entries that can reach the wanted Jaccard similarity are ever computed:

1. The columns are dealt into blocks.  Each block counts, for every row, the
   entries whose column another row has too.  A partner must share at least
   ``percent`` of a row's n-grams, so rows with a lower total take no part
   in the product.  Rows with equal sets count as one.
2. Of each remaining row, only the rarest n-grams are needed to meet any
   partner: all but the share that the partner must have, and one more.
3. Rows that meet in a column are first multiplied with the most typical row
   of that column.  Rows that this links need no further product with each
   other.  What is left is every pair in a column from different groups; block
   by block, sketches of the rows bound its overlap from above, and only pairs
   that may be similar enough are multiplied in full.

Every link that is left out joins rows that are already in one group, so the
groups are those of the whole similarity join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm import blocks
from wxlake.llm.components import components
from wxlake.llm.store import keep, shares
from wxlake.llm.words import mix, pieces, split, windows

#: Megabytes of text whose n-grams one column block holds.
BLOCK_MB = 16
#: Bits of a row's sketch, and rows of a column that are multiplied at once with as many others.
SKETCH, PART_ROWS = 1024, 4096
#: Rows of 16 bytes that are broadcast to filter documents; more are joined by shuffle.
BROADCAST_ROWS = 500_000


def _sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    words = split(texts, lower=True)
    hashes = words.hashes()
    grams = windows(hashes, ngram)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= ngram:
            s = np.sort(grams[a : b - ngram + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            out.append(windows(hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(hashes[:0])
    return out


def _set_key(grams: np.ndarray) -> int:
    """One number for a set; equal sets have equal numbers."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _rows(ngram: int):
    """Per document its set's size and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = _sets(piece.column("text"), ngram)
                sizes, keys = pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), sizes, keys], ["doc_id", "n_shingles", "key"])

    return run


def _deal(ngram: int, count: int):
    """The n-grams of each different set for their column blocks, and what is known here already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = {_set_key(s): s for s in _sets(piece.column("text"), ngram) if len(s)}
                if not sets:
                    continue
                keys = np.array(list(sets), np.int64)
                grams = np.concatenate(list(sets.values()))
                row = np.repeat(np.arange(len(keys)), [len(s) for s in sets.values()])
                order = np.argsort(grams)
                same = grams[order[1:]] == grams[order[:-1]]
                shared = np.zeros(len(grams), bool)
                shared[order[1:][same]] = True
                shared[order[:-1][same]] = True
                here = np.bincount(row[shared], minlength=len(keys))
                # What several rows have here is known to be shared: owner 0 passes it on once.
                known = np.unique(grams[shared])
                yield from blocks.to_arrow(
                    [
                        *blocks.deal(grams[~shared], keys[row[~shared]], count, np.uint32),
                        *blocks.deal(known, np.zeros(len(known), np.int64), count, np.uint32),
                        *blocks.answer(keys, here, np.ones(len(keys), np.int64), count),
                    ]
                ).to_batches()

    return run


def _shared_counts(count: int):
    """Per row of one column block, how many of its entries other rows have too."""

    def find(records: pa.Table) -> Iterator[tuple]:
        hashes, owners = blocks.gather(records, np.uint32)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        alone = np.minimum.reduceat(owners, first) == np.maximum.reduceat(owners, first)
        alone &= np.add.reduceat(owners == 0, first) == 0
        shared = np.repeat(~alone, np.diff(np.append(first, len(hashes)))) & (owners != 0)
        keys, counts = np.unique(owners[shared], return_counts=True)
        return blocks.answer(keys, counts.astype(np.int64), np.zeros(len(keys), np.int64), count)

    return find


def _totals(records: pa.Table) -> pa.Table:
    """Per row its shared entries, and in how many pieces of the input they were counted."""
    counts, owners, times = blocks.gather(records, np.int64, np.int64)
    keys, which = np.unique(owners, return_inverse=True)
    sums = [np.bincount(which, v, len(keys)).astype(np.int64) for v in (counts, times)]
    return pa.table({"key": keys, "shared": sums[0], "times": sums[1]})


def _matrix(ngram: int):
    """The n-grams of the rows that take part, and a sketch: the parity of their number in each of its bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = _sets(piece.column("text"), ngram)
                # Where a doc_id repeats, the join also brought texts with other sets.
                own = [(k, s) for k, s in zip(piece.column("key").to_pylist(), sets) if _set_key(s) == k]
                parity = [np.bincount((s % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1 for _, s in own]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k for k, _ in own], pa.int64()),
                        pa.array([s.view(np.int64) for _, s in own], pa.list_(pa.int64())),
                        pa.array([np.packbits(p.astype(np.uint8)).tobytes() for p in parity], pa.binary()),
                    ],
                    ["key", "grams", "sketch"],
                )

    return run


def _near(percent: int, nearest: bool):
    """Pairs of one column block product that may be similar enough, from different groups.

    Every bit in which two sketches differ stands for an n-gram that only one
    row has.  With ``nearest``, each row comes with its best partner only.
    """

    def product(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        parts, keys, roots, sizes = ([r[k] for r in rows] for k in (0, 1, 2, 3))
        keys, roots, sizes, parts = np.array(keys), np.array(roots), np.array(sizes), np.array(parts)
        if (roots == roots[0]).all():
            return
        bits = np.frombuffer(b"".join(r[4] for r in rows), np.uint64).reshape(len(rows), -1)
        two = parts.max() > parts.min()  # rows of two parts of the column: each pair across them only
        for i in range(len(rows)):
            differ = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(1, dtype=np.int64)
            both = sizes[i + 1 :] + sizes[i]
            # |x and y| = (both - differing) / 2, and |x or y| = (both + differing) / 2
            fits = (100 * (both - differ) >= percent * (both + differ)) & (roots[i + 1 :] != roots[i])
            if two:
                fits &= parts[i + 1 :] != parts[i]
            found = np.flatnonzero(fits)
            if nearest and len(found):
                found = found[[np.argmin(differ[found])]]
            for j in found.tolist():
                a, b = int(keys[i]), int(keys[i + 1 + j])
                yield min(a, b), max(a, b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("column", "part", "key", "root", "size", "sketch")
        rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names)))
        found: set[tuple[int, int]] = set()

        def pairs() -> pa.RecordBatch:
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for _, group in groupby(rows, lambda r: r[0]):
            own = [r[1:] for r in group]
            if len(own) > 1:
                found.update(product(own))
            if len(found) > 100_000:
                yield pairs()
                found.clear()
        yield pairs()

    return run


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs of keys ``a``, ``b`` whose similarity is at least ``percent``."""
    left = rows.select(F.col("key").alias("a"), F.col("grams").alias("x"))
    right = rows.select(F.col("key").alias("b"), F.col("grams").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", both)
        .where(100 * F.col("both") >= percent * (F.size("x") + F.size("y") - F.col("both")))
        .select("a", "b")
    )


def similar_documents(documents: DataFrame, *, ngram: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer than ``ngram`` words has its whole word sequence as its
    one n-gram; a null text or one without words has none and is linked with
    nothing.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` of the linked group.  Rows that
    repeat a ``doc_id`` count as documents of their own; a null ``doc_id``
    never names a group that has another one.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    count = shares(docs, "text", BLOCK_MB)
    rows = keep(docs.mapInArrow(_rows(ngram), "doc_id long, n_shingles long, key long"), "ngram-rows")
    shared = blocks.exchange(
        docs.select("text").mapInArrow(_deal(ngram, count), blocks.SCHEMA),
        _shared_counts(count),
        _totals,
        "key long, shared long, times long",
    )
    totals = rows.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("size"))
    taking_part = keep(
        totals.join(shared, "key")
        .where(100 * F.col("shared") >= percent * F.col("size") * F.col("times"))
        .select("key", "least_id"),
        "ngram-taking-part",
    )
    roots = _groups(docs, taking_part, ngram, percent)
    named = (
        totals.join(roots, totals["key"] == roots["node"], "left")
        .select("key", "least_id", F.coalesce("root", "key").alias("root"))
    )
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = named.join(least, "root").select("key", "component_id")
    return rows.join(groups, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _groups(docs: DataFrame, taking_part: DataFrame, ngram: int, percent: int) -> DataFrame:
    """``node`` and ``root`` for the set keys that are linked with another one."""
    wanted = taking_part.withColumnRenamed("least_id", "doc_id")
    if taking_part.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"])).select("key", "text")
    matrix = keep(texts.mapInArrow(_matrix(ngram), "key long, grams array<long>, sketch binary"), "ngram-matrix")

    entries = matrix.select("key", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    column = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    met = entries.join(column, "gram").groupBy("key", "size").agg(
        F.sort_array(F.collect_set(F.struct("rows", "gram"))).alias("common")
    )
    # n-grams of one row only come first and meet nobody.
    needed = F.expr(f"size - ceil(size * {percent} / 100) + 1 - (size - size(common))").cast("int")
    probes = keep(
        met.withColumn("needed", needed)
        .where("needed > 0")
        .select("key", "size", (F.col("size") - F.size("common")).alias("own"), F.explode(F.slice("common", 1, F.col("needed"))).alias("e"))
        .select("key", "size", "own", F.col("e.gram").alias("gram")),
        "ngram-probes",
    )
    # The row with the fewest n-grams of its own resembles the most others.
    centre = probes.groupBy("gram").agg(F.min_by("key", F.struct("own", "key")).alias("b"))
    stars = probes.join(centre, "gram").where("key <> b").select(F.col("key").alias("a"), "b").distinct()
    links = keep(_linked(stars, matrix, percent), "ngram-links")
    # First each row's nearest partner in another group, then every pair that is still open.
    for nearest in (True, False):
        more = _linked(_open_pairs(probes, matrix, components(links), percent, nearest), matrix, percent)
        links = keep(links.union(more), "ngram-links")
    return components(links)


def _open_pairs(probes: DataFrame, matrix: DataFrame, roots: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of rows that meet in a column, may be similar enough and are in different groups.

    A column with many rows is dealt into parts, and each task multiplies two
    of them at a time.
    """
    grouped = probes.join(roots, probes["key"] == roots["node"], "left").select(
        "gram", "key", "size", F.coalesce("root", "key").alias("root")
    )
    columns = (
        grouped.groupBy("gram")
        .agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low <> high")
        .select("gram", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        grouped.join(columns, "gram")
        .withColumn("part", part)
        .withColumn("other", other)
        .select(
            F.xxhash64("gram", F.least("part", "other"), F.greatest("part", "other")).alias("column"),
            "part", "key", "root", "size",
        )
        .join(matrix.select("key", "sketch"), "key")
        .repartition("column")
        .sortWithinPartitions("column")
    )
    return dealt.select("column", "part", "key", "root", "size", "sketch").mapInArrow(_near(percent, nearest), "a long, b long").distinct()
