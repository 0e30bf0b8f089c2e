"""Calendar parts and French labels of the hourly time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names, Monday first (weekday 1 = Lundi ... 7 = Dimanche).
DAY_NAMES = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]

# Month names, January first.
MONTH_NAMES = [
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
]

# Meteorological season of each month, January first: Hiver December to
# February, Printemps March to May, Été June to August, Automne September
# to November.
SEASON_BY_MONTH = [
    "Hiver", "Hiver", "Printemps", "Printemps", "Printemps", "Été",
    "Été", "Été", "Automne", "Automne", "Automne", "Hiver",
]


def _label(labels: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index)


def weekday(date: Column) -> Column:
    """ISO weekday, 1 = Monday to 7 = Sunday."""
    return (F.weekday(date) + 1).cast("int")


def day_name(date: Column) -> Column:
    return _label(DAY_NAMES, weekday(date))


def month_name(month: Column) -> Column:
    return _label(MONTH_NAMES, month)


def season(month: Column, labels: list[str] | None = None) -> Column:
    """Season label of a month number; ``labels`` maps months 1-12."""
    return _label(labels or SEASON_BY_MONTH, month)


def time_id(hour_start: Column) -> Column:
    """yyyyMMddHH of a UTC hour as an integer."""
    return F.date_format(hour_start, "yyyyMMddHH").cast("int")


def time_id_hour(time_id_col: Column) -> Column:
    """Start of the UTC hour a yyyyMMddHH key names; null if it is no real hour."""
    text = time_id_col.cast("string")
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMddHH"))
    return F.when(
        (F.length(text) == 10) & (F.date_format(parsed, "yyyyMMddHH") == text), parsed
    )


def time_id_date(time_id_col: Column) -> Column:
    """Calendar date of a yyyyMMddHH key."""
    return F.to_date(time_id_hour(time_id_col))


def time_id_month(time_id_col: Column) -> Column:
    """Month number (1-12) of a yyyyMMddHH key, read from its digits."""
    return (F.floor(time_id_col / 10000) % 100).cast("int")
