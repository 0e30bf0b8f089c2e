"""Hard negatives against comparing every anchor with every row; all vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxlake.llm import hyperplane_tree, negatives

SCHEMA = "vec_id long, label int, embedding array<float>, row int, vector string"


def _by_hand(rows, every, scale=256):
    whole = lambda v: [math.floor(scale * float(np.float32(x))) for x in v]
    usable = [(i, label, whole(v)) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (anchor, own, a) in enumerate(usable):
        if anchor is None or anchor % every:
            continue
        scored = [(-sum(x * y for x, y in zip(a, v)), i, label) for place, (i, label, v) in enumerate(usable) if place != at]
        scored.sort(key=lambda x: (x[0], x[1]))
        for score, positive, _ in [x for x in scored if x[2] == own][:5]:
            fits = [x for x in scored if x[2] != own and 50 * -score <= 100 * -x[0] <= 95 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:3], 1)]
    return sorted(out)


def _rows(dimension, count, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dimension)] for _ in range(9)]
    rows = []
    for number in range(count):
        centre = rng.choice(centres)
        v = [c + rng.gauss(0, 0.4) for c in centre]
        size = math.sqrt(sum(x * x for x in v)) if number % 5 else 1
        rows.append((number, rng.randrange(4), [round(x / size, 1) for x in v]))
    return rows


ODD = [
    (5000, None, [1.0, 0.0]), (5010, 1, None), (5020, 1, [float("nan"), 1.0]), (5030, 1, [None, 1.0]),
    (5040, 2, [float("inf"), 1.0]), (5050, 2, []), (5060, 2, [0.5]), (5070, 77, [0.5, 0.5]), (5080, 1, [0.0, 0.0]),
]


@pytest.mark.parametrize(("dimension", "count", "leaf"), [(3, 900, 8), (12, 700, 20), (2, 60, 256)])
def test_negatives_equal_comparing_all(spark, monkeypatch, dimension, count, leaf):
    monkeypatch.setattr(negatives, "LEAST", leaf * 3)
    rows = _rows(dimension, count, count) + ODD
    rows += [(6000 + i, i % 3, [0.5, 0.5]) for i in range(200)] + rows[:30]  # one very common vector, and repeats
    vectors = spark.createDataFrame([(*row, 1, "clash") for row in rows], SCHEMA).repartition(4)
    found = negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _by_hand(rows, 10)


@pytest.mark.parametrize("scale", [1, 1 << 14, 1 << 27])
def test_tree_equals_comparing_all(monkeypatch, scale):
    monkeypatch.setattr(hyperplane_tree, "LEAF", 10)
    rng = np.random.default_rng(4)
    data = rng.integers(-9, 9, (800, 4)) * scale
    data[100:300] = data[0]
    kind = hyperplane_tree.exact_type(4, 9 * scale)
    tags = np.stack([np.arange(800), rng.permutation(800), rng.integers(0, 3, 800)], 1)
    tree = hyperplane_tree.Tree(data.astype(kind), tags.copy())
    tree = hyperplane_tree.Tree.load(tree.dump())
    assert len(tree.nodes) > 5
    asked = data[::20]
    row, label, same = tags[::20, 0], tags[::20, 2], np.arange(40) % 2 == 0
    low, high = np.full(40, -20 * scale**2), np.full(40, 90 * scale**2)
    scores, found = tree.search(asked.astype(kind), row, label, same, low, high, 6)
    for i in range(40):
        products = data @ asked[i]
        fits = (products >= low[i]) & (products <= high[i]) & ((tags[:, 2] == label[i]) == same[i]) & (tags[:, 0] != row[i])
        best = sorted((-int(s), int(t)) for s, t in zip(products[fits], tags[fits, 1]))[:6]
        assert [(-int(s), int(t)) for s, t in zip(scores[i], found[i, :, 1]) if s != hyperplane_tree.NONE] == best


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.mine_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0
    alone = spark.createDataFrame([(50, 1, [1.0], 0, "")], SCHEMA)
    assert negatives.mine_negatives(alone, F.col("vec_id") % 50 == 0).count() == 0


def test_scores_past_64_bits_are_an_error():
    with pytest.raises(ValueError, match="64 bits"):
        hyperplane_tree.exact_type(64, 2**31)
