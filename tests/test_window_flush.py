"""Hourly windows of a topic that arrives in many files, in any order."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wxlake.operators.topic import most_frequent_key, parsed_records, weather_records
from wxlake.plans import stream_jobs


def _windows(spark, folder):
    records = weather_records(spark.read.parquet(f"{folder}/topic_messages.parquet"))
    found = defaultdict(list)
    for r in parsed_records(records, most_frequent_key(records)).where("timestamp is not null").collect():
        found[r.site, r.timestamp.replace(minute=0, second=0, microsecond=0)].append((r.timestamp, r.temperature))
    return found


def _assert_equal(df, windows):
    got = {(r.site, r.window_start): (r.readings, r.temperature_avg) for r in df.collect()}
    assert df.count() == len(got) and got.keys() == windows.keys()
    for key, rows in windows.items():
        known = [t for _, t in rows if t is not None]
        assert got[key][0] == len(rows)
        if not known:
            assert got[key][1] is None
        elif all(map(math.isfinite, known)):
            assert got[key][1] == pytest.approx(sum(known) / len(known))


@pytest.mark.parametrize("order", ["rand(3)"])
def test_order_and_batch_size_do_not_matter(spark, odd, tmp_path, order):
    path = f"{tmp_path}/topic_messages.parquet"
    records = spark.read.parquet(f"{odd}/topic_messages.parquet").withColumn("_at", F.expr(order))
    records.repartitionByRange(6, "_at").drop("_at").write.parquet(path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 6
    windows = _windows(spark, tmp_path)
    _assert_equal(stream_jobs.stream_hourly_site_means(spark, str(tmp_path), max_per_trigger=2), windows)
    greatest = max(when for rows in windows.values() for when, _ in rows)
    last = {k: v for k, v in windows.items() if k[1] + dt.timedelta(hours=1) > greatest - dt.timedelta(hours=2)}
    assert last
    _assert_equal(stream_jobs.stream_window_flush(spark, str(tmp_path), max_per_trigger=2), last)
