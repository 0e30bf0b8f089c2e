"""The warehouse load against a plain-Python application of its rules."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np
import pyarrow.parquet as pq
import pytest

from wxlake.operators import warehouse as wh
from wxlake.plans import warehouse_jobs

FIXED = [("temperature", "temperature", 5, 2), ("humidity", "humidity", 5, 2),
         ("windSpeed", "wind_speed", 6, 2), ("cloudCover", "cloud_cover", 5, 2),
         ("rainIntensity", "rain_intensity", 8, 3)]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _fit(d, precision, scale):
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return q if len(q.as_tuple().digits) <= precision and abs(q) < Decimal(10) ** (precision - scale) else None


def _fixed(v, precision, scale):
    """(decimal or None, code or None) for a float measure."""
    if v is None:
        return None, None
    if math.isnan(v) or math.isinf(v):
        return None, "invalid"
    d = _fit(Decimal(str(np.float32(v))), precision, scale)
    return d, None if d is not None else "overflow"


def _coord(v, precision):
    try:
        return _fit(Decimal(repr(v)), precision, 8)
    except InvalidOperation:
        return None


def _default_site(folder):
    seen, counts = set(), Counter()
    for r in _table(folder, "topic_messages"):
        k = (r["topic"], r["partition"], r["offset"])
        if r["topic"] == "weather_obs" and k not in seen:
            seen.add(k)
            if r["key"] is not None:
                counts[r["key"].decode()] += 1
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def _locations(folder):
    existing = {(r["latitude"], r["longitude"]): r["location_id"] for r in _table(folder, "dw_location")}
    chosen = {}
    for r in _table(folder, "poll_locations"):
        lat, lon = r["latitude"], r["longitude"]
        if lat is None or lon is None or not (-90 <= lat <= 90) or not (-180 <= lon <= 180):
            continue
        if (lat, lon) not in chosen or r["site_code"] < chosen[(lat, lon)]["site_code"]:
            chosen[(lat, lon)] = r
    def ok(r):
        return (r["city"] is not None and len(r["city"]) <= 100 and r["country"] is not None
                and len(r["country"]) <= 100 and (r["region"] is None or len(r["region"]) <= 100)
                and (r["zone_type"] is None or len(r["zone_type"]) <= 20))
    nxt = max(existing.values()) + 1
    ids = dict(existing)
    for pair in sorted(p for p, r in chosen.items() if ok(r) and p not in existing):
        ids[pair] = nxt
        nxt += 1
    return ids


@pytest.fixture(scope="module")
def expected(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    loaded = {r["source_file"] for r in _table(folder, "dw_measurement") if r["source_file"] is not None}
    ids = _locations(folder)
    site = _default_site(folder)
    reg = {r["site_code"]: r for r in _table(folder, "poll_locations")}[site]
    rejects, best = Counter(), {}
    for r in _table(folder, "lake_readings"):
        if r["source_file"] in loaded:
            continue
        codes = set()
        if r["timestamp"] is None:
            codes.add("null_time")
        if r["latitude"] is None and r["longitude"] is None:
            pair = (reg["latitude"], reg["longitude"])
        else:
            pair = (None if r["latitude"] is None else _coord(r["latitude"], 10),
                    None if r["longitude"] is None else _coord(r["longitude"], 11))
        loc = ids.get(pair)
        if loc is None:
            codes.add("unknown_location")
        values = []
        for wire, col, p, s in FIXED:
            d, code = _fixed(r[wire], p, s)
            if code:
                codes.add(f"{col}_{code}")
            values.append(d)
        if codes:
            rejects[(r["source_file"], r["timestamp"], tuple(sorted(codes)))] += 1
            continue
        ts = r["timestamp"].astimezone(dt.timezone.utc)
        mid = loc * 2**32 + int(ts.timestamp() // 1)
        key = (r["source_file"], tuple((0, 0) if v is None else (1, v) for v in values))
        if mid not in best or key < best[mid][0]:
            best[mid] = (key, (mid, int(ts.strftime("%Y%m%d%H")), loc, *values, r["source_file"]))
    return folder, rejects, {m: row for m, (_, row) in best.items()}


def test_rejects_match(spark, expected):
    folder, rejects, _ = expected
    got = Counter(
        (r.source_file, r.timestamp, tuple(r.reasons))
        for r in warehouse_jobs.warehouse_rejects(spark, folder).collect()
    )
    exp = Counter({(f, None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None), c): n
                   for (f, t, c), n in rejects.items()})
    assert got == exp


def test_facts_match(spark, expected):
    folder, _, facts = expected
    got = wh.load_facts(warehouse_jobs.resolved_lake(spark, folder, None)).collect()
    rows = {r.measure_id: (r.measure_id, r.time_id, r.location_id, r.temperature, r.humidity, r.wind_speed,
                           r.cloud_cover, r.rain_intensity, r.source_file) for r in got}
    assert rows == facts
    assert {r.api_source for r in got} == {"weather_api"}
