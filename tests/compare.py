"""Comparing a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "poll_locations", "dw_location", "api_responses", "topic_messages", "lake_readings",
    "dw_measurement",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, int):
        return _norm(float(v), digits) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, digits: int = 9) -> None:
    names, expected = duckdb_rows(folder, sql)
    got = spark_df.select(*names).collect()
    a, b = normalise([tuple(r) for r in got], digits), normalise(expected, digits)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; e.g. missing {list(missing)[:3]} "
        f"extra {list(extra)[:3]}"
    )
