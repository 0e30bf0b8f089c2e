"""Topic transforms on small hand-made records, including odd ones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wxlake.operators import topic as ops
from wxlake.schemas import TOPIC_RECORD

T0 = dt.datetime(2025, 3, 1, 12, 0)


def rec(key, value, partition, offset, ts, topic="weather_obs"):
    return (
        None if key is None else key.encode(),
        None if value is None else value.encode(),
        topic, partition, offset, ts, 0,
    )


def reading(temp, when="2025-03-01T12:00:00Z"):
    return f'{{"temperature": {temp}, "humidity": 50, "timestamp": "{when}"}}'


@pytest.fixture(scope="module")
def records(spark):
    # Topic records made up for the test, including a copy, a resend, a keyless
    # record and malformed values (a quoted word, an array, empty and null).
    rows = [
        rec("ST-1", reading(10), 0, 5, T0),
        rec("ST-1", reading(10), 0, 5, T0),  # a whole-row copy of the record above
        rec("ST-1", reading(10), 1, 2, T0 + dt.timedelta(minutes=30)),  # resent, later, late
        rec("ST-1", reading(11, "2025-03-01T13:00:00Z"), 0, 6, T0 + dt.timedelta(hours=1, seconds=5)),
        rec(None, reading(12), 3, 1, T0 + dt.timedelta(days=2)),  # keyless legacy producer
        rec("ST-2", '{"temperature": "hot", "timestamp": "2025-03-01T12:00:00Z"}', 2, 9, T0),
        rec("ST-2", '[{"temperature": 1}]', 2, 10, T0),
        rec("ST-2", "", 2, 11, T0),
        rec("ST-2", None, 2, 12, T0),
        rec("ST-2", reading(9, "2025-03-01T12:01:00Z"), 2, 13, T0 - dt.timedelta(minutes=1)),
        rec("ST-3", reading(1), 4, 1, T0, topic="weather_obs_staging"),
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_weather_records_drop_copies_and_other_topics(records):
    assert ops.weather_records(records).count() == 9


def test_site_readings_merge_resends(records):
    r = ops.weather_records(records)
    got = {(x.site, x.timestamp): x for x in ops.site_readings(r, "ST-1").collect()}
    first = got[("ST-1", T0)]
    assert (first.partition, first.offset, first.copies) == (0, 5, 3)  # two keyed + keyless
    assert ("ST-2", T0) not in got or got[("ST-2", T0)].temperature is None
    assert got[("ST-1", T0 + dt.timedelta(hours=1))].temperature == 11.0


def test_site_activity(records):
    got = {x.site: x for x in ops.site_activity(ops.weather_records(records)).collect()}
    a = got["ST-1"]
    assert (a.records, a.resent, a.readings, a.late) == (3, 1, 2, 1)
    assert got[None].records == 1 and got[None].late == 1


def test_late_bands(records):
    got = {(x.site, x.band): (x.records, x.max_lag_seconds) for x in ops.late_arrival_profile(ops.weather_records(records)).collect()}
    assert got[("ST-1", "under_1m")] == (2, 5)
    assert got[("ST-1", "10m_1h")] == (1, 1800)
    assert got[(None, "over_1d")] == (1, 172800)
    assert got[("ST-2", "negative")] == (1, -120)


def test_quarantine_reasons(records):
    got = {(x.partition, x.offset): x.reason for x in ops.quarantined(ops.weather_records(records)).collect()}
    assert got == {(2, 9): "bad_field", (2, 10): "malformed_json"}


def test_field_inventory(records):
    rows = ops.field_inventory(ops.weather_records(records, None)).collect()
    got = {(x.topic, x.field, x.json_type): x.records for x in rows}
    assert got[("weather_obs", "temperature", "number")] == 5
    assert got[("weather_obs_staging", "temperature", "number")] == 1
    assert got[("weather_obs", "temperature", "string")] == 1
    assert got[("weather_obs", None, "invalid")] == 3


def test_heavy_hitters_and_sample_are_exact_and_repeatable(spark, records):
    r = ops.weather_records(records)
    got = {x.site: x.records_estimate for x in ops.heavy_hitters(r, 0.2).collect()}
    assert got == {"ST-1": 3, "ST-2": 5}
    df = spark.range(20000).select(F.col("id").cast("string").alias("site"), F.current_timestamp().alias("timestamp"))
    a = ops.sample_rows(df.repartition(3), ["site"], 0.01, 42).collect()
    b = ops.sample_rows(df.repartition(7), ["site"], 0.01, 42).collect()
    assert sorted(x.site for x in a) == sorted(x.site for x in b)
    assert abs(len(a) - 200) <= 4 * math.sqrt(0.01 * 0.99 * 20000) + 1


def test_percentiles_within_rank_error(spark):
    vals = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([("S", v) for v in vals], "site string, t double")
    row = ops.approx_percentiles(df, ["site"], "t", [0.1, 0.5, 0.9], 0.01, ["p10", "p50", "p90"]).first()
    ordered = sorted(vals)
    for p, v in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
        below = sum(1 for x in ordered if x < v) / len(vals)
        at_or_below = sum(1 for x in ordered if x <= v) / len(vals)
        assert below - 0.01 <= p <= at_or_below + 0.01


def test_distinct_hours_estimate(spark):
    rows = [rec("S", reading(1, (T0 + dt.timedelta(minutes=20 * i)).strftime("%Y-%m-%dT%H:%M:%SZ")), 0, i, T0) for i in range(6000)]
    r = ops.weather_records(spark.createDataFrame(rows, TOPIC_RECORD))
    row = ops.approx_distinct_hours(r, None).first()
    assert row.records == 6000 and abs(row.hours_estimate - 2000) <= 0.05 * 2000 + 1


def test_misra_gries_heavy_hitters_bounds(spark):
    import random

    from wxlake.operators.sketches import heavy_hitters

    rnd = random.Random(9)
    # Made-up keys for the test: one key with a third of the rows, a few
    # medium keys, a long tail and nulls.
    keys = ["hot"] * 30000 + [f"m{i}" for i in range(5) for _ in range(1500)]
    keys += [f"t{rnd.randrange(20000)}" for _ in range(60000)] + [None] * 1200
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "site string").repartition(7)
    n = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    got = {r.site: r.records_estimate for r in heavy_hitters(df, "site", 0.01, 0.001).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if k in got:
            assert c >= (0.01 - 0.001) * n
            assert c - 0.001 * n <= got[k] <= c


def test_heavy_hitter_methods_agree_on_stored_topic(spark, data_dir):
    import os

    from wxlake.plans import topic_jobs

    folder = os.path.join(data_dir, "sf0.01")
    exact = {r.site: r.records_estimate for r in topic_jobs.heavy_hitter_sites(spark, folder).collect()}
    sketch = {r.site: r.records_estimate for r in topic_jobs.heavy_hitter_sites(spark, folder, method="sketch").collect()}
    n = topic_jobs.records(spark, folder).count()
    assert set(exact) <= set(sketch)
    for site, est in sketch.items():
        assert est >= (0.01 - 0.001) * n
        if site in exact:
            assert exact[site] - 0.001 * n <= est <= exact[site]
