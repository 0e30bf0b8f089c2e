"""Neighbouring sites against measuring every pair; sites and readings are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from wxlake.operators.nearby import neighbour_temperatures, neighbours, site_coordinates


def _km(a, b):
    """By the angle between two directions from the globe's centre."""
    x, y = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))] for p, q in (a, b))
    chord = math.dist(x, y)
    return 2 * 6371 * math.asin(min(1, chord / 2))


def _pairs(sites, km):
    return sorted((s, t) for s, a in sites.items() for t, b in sites.items() if s != t and _km(a, b) <= km)


@pytest.mark.parametrize("km", [0, 30, 1000, 9000, 30000])
def test_neighbours_equal_all_pairs(spark, km):
    rng = random.Random(km)
    sites = {f"S{i}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)}
    sites |= {f"P{i}": (rng.choice([-1, 1]) * rng.uniform(89, 90), rng.uniform(-180, 180)) for i in range(15)}
    sites |= {f"M{i}": (rng.uniform(-3, 3), rng.choice([-180, 180, 179.9, -179.95])) for i in range(15)}
    sites |= {"N": (90, 0), "N2": (90, 77), "T": (10, 10), "T2": (10, 10), "Z": (0, 0)}
    frame = spark.createDataFrame([(s, *map(float, p)) for s, p in sites.items()], "site string, latitude double, longitude double")
    assert sorted(map(tuple, neighbours(frame, km).collect())) == _pairs(sites, km)


def _check(found, readings, registry, km=1000, degrees=10):
    sites = {}
    for site, lat, lon in registry:
        if site is not None and None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            place = float(lat), float(lon)
            sites[site] = min(sites.get(site, place), place)
    days = defaultdict(list)
    for site, when, temperature in readings:
        if site in sites and temperature is not None and math.isfinite(temperature):
            days[site, when.date()].append(temperature)
    mean = {key: sum(v) / len(v) for key, v in days.items()}
    near = defaultdict(list)
    for s, t in _pairs(sites, km):
        near[s].append(t)
    got = {(r.site, r.date): r for r in found.collect()}
    assert got.keys() == mean.keys()
    for (site, date), row in got.items():
        others = [mean[t, date] for t in near[site] if (t, date) in mean]
        assert row.temperature_avg == pytest.approx(mean[site, date]) and row.neighbours == len(others)
        if others:
            average = sum(others) / len(others)
            assert row.neighbour_avg == pytest.approx(average, abs=1e-9)
            assert row.suspect == (abs(mean[site, date] - average) > degrees)
        else:
            assert row.neighbour_avg is None and row.suspect is None
    return got


def test_temperatures_against_neighbours(spark):
    registry = [("A", 50.0, 179.9), ("B", 50.0, -179.9), ("C", 0.0, 0.0), ("D", None, 1.0), ("E", 91.0, 1.0), ("B", 60.0, 0.0), (None, 1.0, 1.0)]
    noon = dt.datetime(2025, 1, 1, 12)
    readings = [("A", noon, 30.0), ("A", noon, 20.0), ("B", noon, 5.0), ("B", noon + dt.timedelta(1), 5.0), ("C", noon, None), ("C", noon, float("nan"))]
    readings += [("C", noon, 1.0), ("D", noon, 1.0), ("E", noon, 1.0), ("X", noon, 1.0), (None, noon, 1.0), ("A", noon, float("inf"))]
    found = neighbour_temperatures(
        spark.createDataFrame(readings, "site string, timestamp timestamp, temperature float"),
        spark.createDataFrame(registry, "site_code string, latitude double, longitude double"),
    )
    got = _check(found, readings, registry)
    assert got["A", noon.date()].suspect and got["C", noon.date()].suspect is None


def test_no_registry(spark):
    registry = spark.createDataFrame([], "site_code string, latitude double, longitude double")
    assert site_coordinates(registry).count() == 0
