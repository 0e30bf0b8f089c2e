"""Finding records of one place whose name or coordinates are written differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.operators.nearby import great_circle_km, neighbours

#: Hyphen-minus, hyphen and non-breaking hyphen.
_HYPHENS = str.maketrans(dict.fromkeys("-‐‑", " "))


def plain_name(name: str) -> str:
    """A name without case, accents, hyphens and spare white space."""
    letters = unicodedata.normalize("NFD", name.casefold())
    bare = "".join(c for c in letters if not unicodedata.combining(c))
    return " ".join(unicodedata.normalize("NFC", bare).translate(_HYPHENS).split())


@F.pandas_udf(T.StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def same_place_candidates(records: DataFrame, *, km: float = 1, edits: int = 2) -> DataFrame:
    """Pairs of records at most ``km`` apart whose names differ by at most ``edits`` characters.

    ``records`` has ``source``, ``id``, ``city``, ``latitude`` and ``longitude``.
    Records without a city or a place on the globe are left out, and pairs that
    agree exactly in city and coordinates are no candidates.  Each pair comes
    once, the smaller source and id first.  Records written alike are compared
    as one.
    """
    placed = records.where("city is not null and latitude between -90 and 90 and longitude between -180 and 180")
    placed = placed.select(F.struct("source", "id").alias("record"), F.struct("city", "latitude", "longitude").alias("place"))
    degrees = [F.col(f"place.{c}").cast("double").alias(c) for c in ("latitude", "longitude")]
    places = placed.select("place").distinct().select("place", *degrees, _plain("place.city").alias("name"))
    sites = places.select(F.struct("place", "name").alias("site"), "latitude", "longitude")
    near = neighbours(sites, km).where(F.col("site.place") < F.col("neighbour.place"))
    one, other = [tuple(F.col(f"{side}.place.{c}").cast("double") for c in ("latitude", "longitude")) for side in ("site", "neighbour")]
    alike = near.select(
        F.col("site.place").alias("place"),
        F.col("neighbour.place").alias("other"),
        great_circle_km(one, other).alias("distance_km"),
        F.levenshtein("site.name", "neighbour.name").alias("name_distance"),
    ).where(F.col("name_distance") <= edits)
    pairs = alike.join(placed, "place").join(placed.select(F.col("place").alias("other"), F.col("record").alias("record_b")), "other")
    first, second = F.least("record", "record_b"), F.greatest("record", "record_b")
    return pairs.select(
        first["source"].alias("source_a"),
        first["id"].alias("id_a"),
        second["source"].alias("source_b"),
        second["id"].alias("id_b"),
        "distance_km",
        "name_distance",
    )
