"""Candidate pairs against comparing every pair; all places are made up for the tests."""

import math
import random
from decimal import Decimal

import pytest

from wxlake.operators.places import plain_name, same_place_candidates

DDL = "source string, id string, city string, latitude decimal(10,8), longitude decimal(11,8)"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _km(a, b):
    x, y = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in ([math.radians(v) for v in place] for place in (a, b)))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def _every_pair(rows, km, edits):
    rows = sorted(r for r in rows if None not in r and abs(r[3]) <= 90 and abs(r[4]) <= 180)
    for k, a in enumerate(rows):
        for b in rows[k + 1 :]:
            distance, letters = _km(a[3:], b[3:]), _edits(plain_name(a[2]), plain_name(b[2]))
            if a[2:] != b[2:] and distance <= km and letters <= edits:
                yield (*a[:2], *b[:2]), (distance, letters)


def test_names_in_plain_form():
    assert plain_name(" SAINT-Étienne  du\tBois ") == "saint etienne du bois"
    assert plain_name("Zürich") == plain_name("Zürich") == "zurich"
    assert plain_name("-") == plain_name("") == ""


@pytest.mark.parametrize("km,edits", [(1, 2), (0, 0), (300, 3)])
def test_equal_comparing_every_pair(spark, km, edits):
    rng = random.Random(3)
    rows = [("registry", "none", None, Decimal(1), Decimal(1)), ("registry", "lost", "Aba", None, Decimal(1)), ("registry", "off", "Aba", Decimal(91), Decimal(1))]
    for number in range(60):
        name = "".join(rng.choice("abé -") for _ in range(rng.randrange(8)))
        latitude, longitude = rng.choice([(0, 180), (89.999, 5), (12.5, 7), (rng.uniform(-90, 90), rng.uniform(-180, 180))])
        for source in ("registry", "dimension", "dimension"):
            written = rng.choice([name, name.upper(), name + "x", "a" + name, name[1:], "quite different"])
            east = longitude + rng.choice([0, 0, 0.004, 0.02])
            place = [Decimal(f"{v:.8f}") for v in (latitude, east - 360 if east > 180 else east)]
            rows.append((source, f"{len(rows)}", written, *place))
    found = same_place_candidates(spark.createDataFrame(rows, DDL), km=km, edits=edits).collect()
    expected = dict(_every_pair(rows, km, edits))
    assert {tuple(r)[:4] for r in found} == set(expected) and len(found) == len(expected)
    for row in found:
        distance, letters = expected[tuple(row)[:4]]
        assert row.name_distance == letters and row.distance_km == pytest.approx(distance, abs=1e-5)
