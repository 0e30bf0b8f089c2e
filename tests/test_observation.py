"""Parsing topic values and API bodies; fixed-point conversion."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wxlake.config import use_utc
from wxlake.functions.observation import body_observation, observation_columns, parse_observation
from wxlake.operators.topic import classify_faults
from wxlake.streaming.fan_out import documents

# Values as a producer might send them; the odd ones are made up for the test.
VALUES = {
    "full": '{"temperature": 27.1, "humidity": 80, "windSpeed": 4.5, "cloudCover": 35, '
    '"rainIntensity": 0, "timestamp": "2025-08-05T12:00:00Z"}',
    "offset": '{"temperature": 1, "timestamp": "2025-08-05T14:00:00+02:00"}',
    "epoch": '{"timestamp": 1754395200}',
    "no_zone": '{"timestamp": "2025-08-05T12:00:00"}',
    "text": '{"temperature": "hot", "humidity": 5}',
    "quoted": '{"temperature": "1.5", "humidity": 5}',
    "nan": '{"temperature": "NaN", "humidity": "Infinity"}',
    "huge": '{"temperature": 1e50}',
    "soon": '{"timestamp": "soon", "temperature": 3}',
    "truncated": '{"temperature": 2',
    "array": '[{"temperature": 2}]',
    "empty": "",
    "bom": '﻿{"temperature": 1.5}',
    "repeated": '{"temperature": 1, "temperature": 2}',
    "case": '{"Temperature": 4}',
    "pretty": '{\n  "temperature": 7,\n  "humidity": 9\n}\n',
    "null": None,
    "trailing": '{"temperature": 1} trailing',
    "two": '{"temperature": 1}{"temperature": 2}',
    "single_quotes": "{'temperature': 1}",
    "bare_nan": '{"temperature": NaN, "humidity": 5}',
    "time_of_day": '{"temperature": 1, "timestamp": "12:30"}',
    "nested": '{"temperature": 1, "place": {"name": "}"}}',
}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(k, v) for k, v in VALUES.items()], "k string, v string")
    rows = df.select("k", *observation_columns(parse_observation(F.col("v")))).collect()
    return {r["k"]: r for r in rows}


def test_full_reading(parsed):
    r = parsed["full"]
    assert r["humidity"] == 80.0 and r["timestamp"] == dt.datetime(2025, 8, 5, 12)
    assert abs(r["temperature"] - 27.1) < 1e-5


def test_times_are_utc(parsed):
    assert parsed["offset"]["timestamp"] == dt.datetime(2025, 8, 5, 12)
    assert parsed["epoch"]["timestamp"] == dt.datetime(2025, 8, 5, 12)
    assert parsed["no_zone"]["timestamp"] == dt.datetime(2025, 8, 5, 12)


def test_bad_field_is_null_and_others_kept(parsed):
    for k in ("text", "quoted"):
        assert parsed[k]["temperature"] is None and parsed[k]["humidity"] == 5.0
    assert parsed["soon"]["timestamp"] is None and parsed["soon"]["temperature"] == 3.0


def test_text_that_is_not_one_strict_object_gives_nulls(parsed):
    for k in ("trailing", "two", "single_quotes", "bare_nan"):
        assert list(parsed[k])[1:] == [None] * 6, k
    assert parsed["time_of_day"]["timestamp"] is None and parsed["time_of_day"]["temperature"] == 1.0
    assert parsed["nested"]["temperature"] == 1.0


def test_every_reader_judges_values_alike(spark):
    use_utc(spark)
    records = spark.createDataFrame(
        [("weather_obs", 0, i, k, v) for i, (k, v) in enumerate(VALUES.items())],
        "topic string, partition int, offset long, k string, v string",
    ).withColumn("value", F.col("v").cast("binary"))
    reasons = {r.k: r.reason for r in classify_faults(records).collect()}
    failed = {r.offset for r in documents(records).where("payload LIKE '%_jsonparsefailure%'").collect()}
    malformed = {"truncated", "bom", "trailing", "two", "single_quotes", "bare_nan"}
    assert {k for k, r in reasons.items() if r == "malformed_json"} == malformed | {"array"}
    assert {k for k, r in reasons.items() if r == "bad_field"} == {"text", "quoted", "soon", "time_of_day"}
    assert {list(VALUES)[i] for i in failed} == malformed | {"empty", "null"}


def test_special_numbers(parsed):
    assert math.isnan(parsed["nan"]["temperature"]) and parsed["nan"]["humidity"] == math.inf
    assert parsed["huge"]["temperature"] == math.inf


@pytest.mark.parametrize("k", ["truncated", "array", "empty", "bom", "null", "case"])
def test_unreadable_values_give_six_nulls(parsed, k):
    assert all(parsed[k][c] is None for c in parsed[k].asDict() if c != "k")


def test_repeated_key_keeps_last_and_layout_does_not_matter(parsed):
    assert parsed["repeated"]["temperature"] == 2.0
    assert parsed["pretty"]["temperature"] == 7.0 and parsed["pretty"]["humidity"] == 9.0


def test_body_extraction(spark):
    bodies = [
        ('{"data":{"time":"2025-08-05T12:00:00Z","values":{"temperature":27.1,"humidity":80,"x":1}}}',),
        ('{"data":{"values":{"temperature":"12.5","humidity":"NaN"}}}',),
        ('{"data": null}',),
        ("{}",),
        ("<html>oops</html>",),
    ]
    rows = spark.createDataFrame(bodies, "body string").select(*body_observation(F.col("body"))).collect()
    assert rows[0]["temperature"] == 27.1 and rows[0]["humidity"] == 80.0
    assert rows[0]["timestamp"] == "2025-08-05T12:00:00Z"
    assert rows[1]["temperature"] is None and rows[1]["humidity"] is None
    for r in rows[2:]:
        assert all(v is None for v in r)
