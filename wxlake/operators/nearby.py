"""Comparing sites with the sites around them.

Distances are great-circle distances on a sphere.  Sites are put into cubes of
space as wide as the straight line between two points at the greatest distance,
so every neighbour of a site is in its own cube or one next to it.  Cubes know
no 180° meridian and no poles, and turn the distance join into an equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Distance of two points, each given by latitude and longitude in degrees."""
    (lat_a, lon_a), (lat_b, lon_b) = [(F.radians(lat), F.radians(lon)) for lat, lon in (a, b)]
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def site_coordinates(registry: DataFrame) -> DataFrame:
    """``site``, ``latitude`` and ``longitude`` of registered sites that lie on the globe.

    A site registered several times counts once, with its southernmost, then westernmost, place.
    """
    placed = registry.where("latitude between -90 and 90 and longitude between -180 and 180 and site_code is not null")
    place = F.min(F.struct(*[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")])).alias("place")
    return placed.groupBy(F.col("site_code").alias("site")).agg(place).select("site", "place.*")


def neighbours(sites: DataFrame, km: float) -> DataFrame:
    """Every ``site`` with each other site at most ``km`` away, ``neighbour``."""
    # A little wider than needed, so that rounding never puts neighbours two cubes apart.
    width = 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2) * 1.000001 + 0.001
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    placed = sites.select("site", "latitude", "longitude", *[F.floor(axis * EARTH_KM / width).alias(n) for axis, n in zip(axes, "xyz")])
    around = placed
    for axis in "xyz":
        steps = F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)]))
        around = around.withColumn(axis, steps)
    others = placed.select(F.col("site").alias("neighbour"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *"xyz")
    near = great_circle_km((F.col("latitude"), F.col("longitude")), (F.col("lat"), F.col("lon"))) <= km
    return around.join(others, list("xyz")).where((F.col("site") != F.col("neighbour")) & near).select("site", "neighbour")


def neighbour_temperatures(readings: DataFrame, registry: DataFrame, *, km: float = 1000, degrees: float = 10) -> DataFrame:
    """Each site's daily mean temperature beside the mean of its neighbours' that day.

    ``suspect`` marks days that differ by more than ``degrees``; without
    neighbours that day it is null, as is ``neighbour_avg``.  Readings of
    sites without a place on the globe and without a finite temperature are left out.
    """
    sites = site_coordinates(registry)
    temperature = F.col("temperature").cast("double")
    finite = readings.where(temperature.isNotNull() & ~F.isnan(temperature) & (F.abs(temperature) < float("inf")))
    daily = finite.groupBy("site", F.to_date("timestamp").alias("date")).agg(F.avg(temperature).alias("temperature_avg"))
    daily = daily.join(sites.select("site"), "site", "left_semi")
    beside = daily.select(F.col("site").alias("neighbour"), "date", F.col("temperature_avg").alias("other")).join(neighbours(sites, km), "neighbour")
    # One row for each site and day, with what its neighbours add.
    both = daily.select("site", "date", "temperature_avg", F.lit(None).cast("double").alias("other"))
    both = both.unionByName(beside.select("site", "date", F.lit(None).cast("double").alias("temperature_avg"), "other"))
    found = both.groupBy("site", "date").agg(
        F.max("temperature_avg").alias("temperature_avg"), F.count("other").alias("neighbours"), F.avg("other").alias("neighbour_avg")
    )
    apart = F.abs(F.col("temperature_avg") - F.col("neighbour_avg"))
    return found.where("temperature_avg is not null").withColumn("suspect", apart > degrees)
