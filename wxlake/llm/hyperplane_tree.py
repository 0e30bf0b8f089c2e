"""A multiway tree over whole-number vectors that finds inner products within a window.

Each split point owns the vectors nearest to it, so hyperplanes part its
subtree from its siblings'.  For every split point and sibling subtree, a node
stores the least and greatest distance between them.  A query knows its own
distance to a split point; by the triangle inequality, a sibling whose range
misses the ring of distances that the query's window allows holds no result.
Leaves are compared exactly.

Inner products follow from distances by
``2 * product = |query|^2 + |vector|^2 - distance^2``.
"""

from __future__ import annotations

import io

import numpy as np

#: Split points of a node, vectors of a leaf, and vectors compared with all queries at once.
SPLITS, LEAF, SLICE = 16, 256, 1024
#: Any score is greater.
NONE = np.iinfo(np.int64).min


def exact_type(dimension: int, largest: float) -> type:
    """The fastest type that holds all inner products exactly."""
    bound = dimension * int(largest) ** 2
    if bound >= 1 << 63:
        raise ValueError("components are too large: inner products pass 64 bits")
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Squared lengths."""
    return np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = lengths(a)[:, None] + lengths(b) - 2.0 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def spread(vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of up to ``count`` different vectors that lie far apart, each farthest from those before it."""
    chosen = [0]
    near = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and near.max() > 0.5:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return np.array(chosen)


def possible(distance: np.ndarray, size: np.ndarray, ranges: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Which subtrees may hold a score from ``low`` to ``high`` for each query, and the greatest score there.

    ``distance`` is queries x split points, ``ranges`` holds the least and
    greatest distances (2 x split points x subtrees), ``norms`` the least and
    greatest squared lengths (2 x subtrees).
    """
    near = np.zeros((len(distance), norms.shape[1]))
    far = np.full_like(near, np.inf)
    for own, least, most in zip(distance.T[:, :, None], *ranges):
        np.maximum(near, own - most, out=near)
        np.maximum(near, least - own, out=near)
        np.minimum(far, own + most, out=far)
    slack = 0.01 + 1e-9 * (size[:, None] + norms[1])
    greatest = (size[:, None] + norms[1] - near**2) / 2 + slack
    least = (size[:, None] + norms[0] - far**2) / 2 - slack
    return (greatest >= low[:, None]) & (least <= high[:, None]), greatest


class Tree:
    """A tree over ``vectors``; ``tags`` holds three whole numbers for each: row, id and label."""

    def __init__(self, vectors: np.ndarray, tags: np.ndarray):
        self.vectors, self.tags = vectors, tags
        #: Of each node: its split points, the children's rows, and the children's nodes (-1: a leaf).
        self.points, self.spans, self.nodes = [], [], []
        self.ranges, self.norms = [], []
        self._split(0, len(vectors))

    def _split(self, start: int, end: int) -> int:
        rows = self.vectors[start:end]
        if len(rows) <= LEAF:
            return -1
        sample = rows[:: -(-len(rows) // 1024)]
        points = sample[spread(sample, SPLITS)]
        if len(points) < 2 and not distances(rows, points).any():
            return -1
        apart = distances(rows, points)
        child = apart.argmin(1)
        order = np.argsort(child, kind="stable")
        self.vectors[start:end], self.tags[start:end] = rows[order], self.tags[start:end][order]
        apart, sizes = apart[order], lengths(self.vectors[start:end])
        edges = np.flatnonzero(np.diff(child[order], prepend=-1))
        ends = np.append(edges[1:], len(rows))
        if len(edges) < 2:
            return -1
        number = len(self.nodes)
        self.points.append(points)
        self.ranges.append(np.stack([np.minimum.reduceat(apart, edges).T, np.maximum.reduceat(apart, edges).T]))
        self.norms.append(np.stack([np.minimum.reduceat(sizes, edges), np.maximum.reduceat(sizes, edges)]))
        self.spans.append(np.stack([edges + start, ends + start], 1))
        self.nodes.append(None)
        self.nodes[number] = np.array([self._split(a, b) for a, b in self.spans[number].tolist()])
        return number

    def dump(self) -> bytes:
        out = io.BytesIO()
        parts = {f"{name}{i}": x for name in ("points", "spans", "nodes", "ranges", "norms") for i, x in enumerate(getattr(self, name))}
        np.savez(out, vectors=self.vectors, tags=self.tags, **parts)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Tree:
        tree = cls.__new__(cls)
        with np.load(io.BytesIO(data)) as parts:
            tree.vectors, tree.tags = parts["vectors"], parts["tags"]
            count = sum(name.startswith("nodes") for name in parts)
            for name in ("points", "spans", "nodes", "ranges", "norms"):
                setattr(tree, name, [parts[f"{name}{i}"] for i in range(count)])
        return tree

    def search(self, queries: np.ndarray, row: np.ndarray, label: np.ndarray, same: np.ndarray, low: np.ndarray, high: np.ndarray, most: int):
        """The first ``most`` results of each query: scores and tags, unused places marked ``NONE``.

        A result has the query's label if ``same``, else another one, a score
        from ``low`` to ``high``, and is not the query's own ``row``.  Greater
        scores come first, then smaller ids.
        """
        self._best = np.full((len(queries), most), NONE), np.zeros((len(queries), most, 3), np.int64)
        self._query = queries, lengths(queries), row, label, same, low, high
        every = np.arange(len(queries))
        if self.nodes:
            self._visit(0, every)
        else:
            self._compare(0, len(self.vectors), every)
        return self._best

    def _visit(self, number: int, active: np.ndarray) -> None:
        queries, size, *_, low, high = self._query
        distance = distances(queries[active], self.points[number])
        found, greatest = possible(distance, size[active], self.ranges[number], self.norms[number], low[active], high[active])
        for child in np.argsort(-np.where(found, greatest, 0).sum(0)).tolist():
            # What has been found so far may rule the subtree out by now.
            left = active[found[:, child] & (greatest[:, child] >= self._best[0][active, -1])]
            if not len(left):
                continue
            if self.nodes[number][child] < 0:
                self._compare(*self.spans[number][child], left)
            else:
                self._visit(int(self.nodes[number][child]), left)

    def _compare(self, start: int, end: int, active: np.ndarray) -> None:
        queries, _, row, label, same, low, high = self._query
        scores, tags = self._best
        most = scores.shape[1]
        for at in range(start, end, SLICE):
            here = self.tags[at : min(at + SLICE, end)]
            found = (queries[active] @ self.vectors[at : at + len(here)].T).astype(np.int64)
            fits = (found >= np.maximum(low[active], scores[active, -1])[:, None]) & (found <= high[active, None])
            fits &= ((here[:, 2] == label[active, None]) == same[active, None]) & (here[:, 0] != row[active, None])
            if len(here) > most:
                found = np.where(fits, found, NONE)
                fits &= found >= np.partition(found, len(here) - most, 1)[:, len(here) - most, None]
            query, column = np.nonzero(fits)
            if not len(query):
                continue
            # Merge with what these queries have already.
            again = np.unique(query)
            owner = np.concatenate([query, np.repeat(again, most)])
            score = np.concatenate([found[query, column], scores[active[again]].ravel()])
            tag = np.concatenate([here[column], tags[active[again]].reshape(-1, 3)])
            order = np.lexsort((tag[:, 0], tag[:, 1], ~score, owner))
            first = np.searchsorted(owner[order], again)
            kept = order[first[:, None] + np.arange(most)]
            scores[active[again]], tags[active[again]] = score[kept], tag[kept]
