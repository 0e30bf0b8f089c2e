"""The topic jobs against a plain-Python reading of the same records.

The Python side applies the parsing rules directly with the json module:
one JSON object or six nulls; numbers widen to float (overflow to
infinity); the texts "NaN", "Infinity" and "-Infinity" give those values
and other text gives null; ISO-8601 times shift to UTC by their offset and
zone-less times are UTC; a JSON integer time is epoch seconds.
"""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from wxlake.operators import topic as ops
from wxlake.plans import topic_jobs

MEASURES = ["temperature", "humidity", "windSpeed", "cloudCover", "rainIntensity"]
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def _measure(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        with np.errstate(over="ignore"):
            return float(np.float32(v))
    if isinstance(v, str):
        return SPECIAL.get(v)
    return None


def _time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def parse(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    return {**{m: _measure(obj.get(m)) for m in MEASURES}, "timestamp": _time(obj.get("timestamp"))}


def records(folder, topic="weather_obs"):
    t = pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if r["topic"] != topic or k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-6 * max(1.0, abs(a))


def _utc(t):
    return None if t is None else t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def test_site_readings_match(spark, folder):
    recs = records(folder)
    keys = defaultdict(int)
    for r in recs:
        if r["key"] is not None:
            keys[r["key"].decode()] += 1
    default = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    groups = defaultdict(list)
    for r in recs:
        p = parse(r["value"])
        if p is None or p["timestamp"] is None:
            continue
        site = r["key"].decode() if r["key"] is not None else default
        groups[(site, p["timestamp"])].append((r["partition"], r["offset"], p))
    got = {(x.site, x.timestamp): x for x in topic_jobs.site_readings(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        part, off, p = min(rs, key=lambda x: (x[0], x[1]))
        row = got[k]
        assert (row.partition, row.offset, row.copies) == (part, off, len(rs))
        for m in MEASURES:
            assert _close(row[m], p[m]), (k, m, row[m], p[m])


def test_activity_and_lag_bands_match(spark, folder):
    recs = records(folder)
    act = defaultdict(lambda: {"records": 0, "values": defaultdict(int), "readings": set(), "late": 0})
    bands = defaultdict(lambda: [0, None])
    edges = [(86400, "over_1d"), (3600, "1h_1d"), (600, "10m_1h"), (60, "1m_10m"), (0, "under_1m")]
    for r in recs:
        site = r["key"].decode() if r["key"] is not None else None
        p = parse(r["value"])
        ts = p["timestamp"] if p else None
        a = act[site]
        a["records"] += 1
        a["values"][r["value"]] += 1
        created = _utc(r["timestamp"])
        if ts is not None:
            a["readings"].add(ts)
            if created > ts + dt.timedelta(minutes=10):
                a["late"] += 1
            lag = (created - ts) / dt.timedelta(microseconds=1)
            band = next((name for lo, name in edges if lag >= lo * 1_000_000), "negative")
            b = bands[(site, band)]
            b[0] += 1
            b[1] = lag if b[1] is None else max(b[1], lag)
    got = {x.site: x for x in topic_jobs.site_activity_summary(spark, folder).collect()}
    assert set(got) == set(act)
    for site, a in act.items():
        row = got[site]
        resent = sum(n - 1 for n in a["values"].values())
        assert (row.records, row.resent, row.readings, row.late) == (a["records"], resent, len(a["readings"]), a["late"])
    lag_rows = {(x.site, x.band): (x.records, x.max_lag_seconds) for x in topic_jobs.late_arrival_profile(spark, folder).collect()}
    assert lag_rows == {k: (n, math.floor(mx / 1_000_000)) for k, (n, mx) in bands.items()}


def test_quarantine_matches(spark, folder):
    recs = records(folder)
    expect = {}
    for r in recs:
        v = r["value"]
        if v is None or v == b"":
            continue
        try:
            obj = json.loads(v.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            expect[(r["partition"], r["offset"])] = "malformed_json"
            continue
        if not isinstance(obj, dict):
            expect[(r["partition"], r["offset"])] = "malformed_json"
            continue
        bad = any(obj.get(m) is not None and _measure(obj[m]) is None for m in MEASURES)
        bad = bad or (obj.get("timestamp") is not None and _time(obj["timestamp"]) is None)
        if bad:
            expect[(r["partition"], r["offset"])] = "bad_field"
    got = {(x.partition, x.offset): x.reason for x in topic_jobs.quarantine_report(spark, folder).collect()}
    assert got == expect


def test_one_shuffle_plan_gives_the_same_readings(spark, folder):
    a = topic_jobs.site_readings(spark, folder)
    b = topic_jobs.site_readings(spark, folder, one_shuffle=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
