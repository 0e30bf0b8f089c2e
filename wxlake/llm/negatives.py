"""Hard negatives for contrastive training: near an anchor, but of another label.

The vectors are indexed once, in a tree of hyperplanes
(``wxlake.llm.hyperplane_tree``) whose root has its subtrees in files of the
shared folder.  A search asks the subtree next to the query first; the others
are visited only if the distance ranges stored at the root leave room for a
better result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.config import fresh_dir
from wxlake.llm.files import store, write_file
from wxlake.llm.hyperplane_tree import NONE, Tree, distances, exact_type, lengths, possible, spread
from wxlake.llm.store import keep

#: Vectors that the root's split points are chosen from; every vector is indexed.
SAMPLE = 2048
#: The root's least and greatest number of split points.
POINTS = 16, 256
#: Vectors of a subtree: an equal share of all for this many tasks, within these limits.
SHARES, LEAST, MOST = 48, 256, 1 << 15
#: Queries that search a subtree together.
TOGETHER = 4096

_QUERY = "query long, row long, label long, same boolean, low long, high long, vector binary"
_FOUND = "query long, score long, found_row long, found_id long"


@dataclass
class Index:
    """The root of a tree; ``cells`` says which split point owns each subtree."""

    folder: str
    files: list[str]
    points: np.ndarray
    cells: np.ndarray
    ranges: np.ndarray
    norms: np.ndarray

    def subtree(self, number: int) -> Tree:
        files, path = store(self.folder)
        with files.open_input_file(f"{path}/{self.files[number]}") as file:
            return Tree.load(file.read())


def _matrix(packed: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(len(packed), -1).astype(kind)


def _pack(scale: float, dimension: int):
    """Vectors as whole numbers; shorter ones end in zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, dimension), np.int64)
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            rows[np.arange(dimension) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], batch.schema.names)

    return run


def build_index(vectors: DataFrame, count: int, kind: type) -> Index | None:
    """Index the rows of ``vectors``: ``row``, ``vec_id``, ``label`` and the packed ``vector``."""
    sample = vectors.orderBy(F.xxhash64("row")).select("vector").limit(SAMPLE).toArrow().column("vector")
    sample = _matrix(sample, kind)
    points = sample[spread(sample, int(np.clip(count // MOST, *POINTS)))]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = distances(_matrix(batch.column("vector"), kind), points).argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *batch.columns], ["cell", *batch.schema.names])

    schema = "cell int, row long, vec_id long, label long, vector binary"
    dealt = keep(vectors.select("row", "vec_id", "label", "vector").mapInArrow(nearest, schema), "vectors-by-cell")
    # A crowded cell has several subtrees.
    size = max(min(max(-(-count // SHARES), LEAST), MOST), count // 4096)
    parts = [1] * len(points)
    for cell, rows in dealt.groupBy("cell").count().collect():
        parts[cell] = -(-rows // size)
    part = F.pmod(F.xxhash64("row"), F.element_at(F.lit(parts), F.col("cell") + 1))
    folder = fresh_dir(vectors.sparkSession, "vector-index")

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        data = _matrix(rows.column("vector"), kind)
        apart, sizes = distances(data, points), lengths(data)
        tags = np.stack([rows.column(name).to_numpy() for name in ("row", "vec_id", "label")], 1)
        name = write_file(folder, f"cell-{key[0].as_py():03d}", [Tree(data, tags).dump()])
        limits = np.concatenate([apart.min(0), apart.max(0), [sizes.min(), sizes.max()]])
        return pa.table({"cell": pa.array([key[0].as_py()], pa.int32()), "file": [name], "limits": [limits.tolist()]})

    built = dealt.withColumn("part", part).groupBy("cell", "part").applyInArrow(build, "cell int, file string, limits array<double>")
    # One row per subtree, of which there are a few thousand at most.
    rows = sorted(keep(built, "vector-index-root").collect(), key=lambda row: row["file"])
    limits = np.array([row["limits"] for row in rows]).T
    return Index(folder, [row["file"] for row in rows], points, np.array([row["cell"] for row in rows]), limits[:-2].reshape(2, len(points), -1), limits[-2:])


def search(index: Index, queries: DataFrame, count: int, kind: type, most: int) -> DataFrame:
    """The first ``most`` results of every one of about ``count`` queries, best first by ``rank``."""
    blocks = -(-count // TOGETHER)

    def route(near: bool):
        """Queries for the subtrees next to them, or for all others that may hold results."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    vectors = _matrix(part.column("vector"), kind)
                    distance = distances(vectors, index.points)
                    own = index.cells == distance.argmin(1)[:, None]
                    low, high = part.column("low").to_numpy(), part.column("high").to_numpy()
                    found, _ = possible(distance, lengths(vectors), index.ranges, index.norms, low, high)
                    query, subtree = np.nonzero(found & (own == near))
                    sent = part.take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([pa.array(subtree, pa.int32()), *sent.columns], ["subtree", *sent.schema.names])

        return run

    def look(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
        row, label, same, low, high = (asked.column(name).to_numpy() for name in ("row", "label", "same", "low", "high"))
        scores, tags = index.subtree(key[0].as_py()).search(_matrix(asked.column("vector"), kind), row, label, same, low, high, most)
        query, place = np.nonzero(scores != NONE)
        found = tags[query, place]
        return pa.table({"query": asked.column("query").take(pa.array(query)), "score": scores[query, place], "found_row": found[:, 0], "found_id": found[:, 1]})

    def asked(queries: DataFrame, near: bool) -> DataFrame:
        sent = queries.mapInArrow(route(near), f"subtree int, {_QUERY}")
        return sent.groupBy("subtree", F.pmod(F.xxhash64("query"), F.lit(blocks))).applyInArrow(look, _FOUND)

    first = Window.partitionBy("query").orderBy(F.desc("score"), "found_id", "found_row")
    near = keep(asked(queries, True), "near-vectors")
    ranked = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") == most)
    queries = queries.join(ranked.select("query", F.col("score").alias("reached")), "query", "left")
    queries = queries.withColumn("low", F.greatest("low", "reached")).select(*(f.split()[0] for f in _QUERY.split(", ")))
    found = near.union(asked(queries, False)).withColumn("rank", F.row_number().over(first))
    return found.where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels within a window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a
    condition on its columns.  Scores are inner products of the components
    ``floor(scale * x)``.  An anchor's positives are the ``positives`` other
    rows of its label with the greatest scores; a negative scores from ``low``
    to ``high`` percent of the positive.  Ties go to the smaller ``vec_id``.

    Rows with a null label or embedding, or a null or non-finite component, take no part.
    Each repeat of a row is a row of its own.  A shorter embedding counts as
    ending in zeros.  Scores past 64 bits are an error.
    """
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("label").isNotNull() & F.forall("embedding", component))
    usable = usable.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    rows = keep(usable, "vectors")
    largest = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(F.floor(x * scale).cast("double"))))
    count, asked, dimension, top = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(largest)).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not asked:
        return vectors.sparkSession.createDataFrame([], result)
    dimension = max(dimension, 1)
    kind = exact_type(dimension, top)
    packed = keep(rows.mapInArrow(_pack(scale, dimension), "row long, vec_id long, label long, anchor boolean, vector binary"), "packed-vectors")
    index = build_index(packed, count, kind)

    asking = packed.where("anchor").select("row", "vec_id", "label", "vector")
    every = np.iinfo(np.int64)
    queries = asking.select(
        F.col("row").alias("query"), "row", "label", F.lit(True).alias("same"), F.lit(every.min + 1).alias("low"), F.lit(every.max).alias("high"), "vector"
    )
    near = search(index, queries, asked, kind, positives).select(F.col("query").alias("row"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Below a negative score, a share of it is greater than itself: no row fits.
    pairs = near.where("positive_score >= 0").join(asking, "row").withColumn("query", F.monotonically_increasing_id())
    pairs = keep(pairs, "positives")
    queries = pairs.select(
        "query", "row", "label", F.lit(False).alias("same"),
        F.expr(f"({low} * positive_score + 99) div 100").alias("low"), F.expr(f"({high} * positive_score) div 100").alias("high"), "vector",
    )
    found = search(index, queries, asked * positives, kind, negatives)
    return found.join(pairs.select("query", "vec_id", "positive_id", "positive_score"), "query").select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
