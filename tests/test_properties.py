"""Laws: round trips, splits that lose nothing, idempotent loads."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from wxlake.functions.observation import observation_columns, parse_observation, value_text
from wxlake.operators import warehouse as wh
from wxlake.plans.warehouse_jobs import load_into
from wxlake.schemas import LAKE, MEASURES
from wxlake.sources import api
from wxlake.sources.topic import read_topic

# Stored API responses, made up for the test: a full body, a body with a
# quoted number, an empty object, a null data member, a truncated body, an
# HTML error page and a response that never came.
RESPONSES = [
    (1, "ST-1", 200, '{"data":{"time":"2025-08-05T14:00:00+02:00","values":{"temperature":27.1,"humidity":80,'
     '"windSpeed":4.5,"cloudCover":35,"rainIntensity":0,"uvIndex":3}}}'),
    (2, "ST-1", 200, '{"data":{"time":"2025-08-05T16:00:00Z","values":{"temperature":"27.5","humidity":null}}}'),
    (3, "ST-2", 200, "{}"),
    (4, "ST-2", 200, '{"data": null}'),
    (5, "ST-2", 200, '{"data":{"time":"2025-08-05T18:00:00Z","val'),
    (6, "ST-3", 429, "<html>too many</html>"),
    (7, "ST-3", None, None),
]


def _responses(spark):
    rows = [
        (rid, site, None, None, dt.datetime(2025, 8, 5, rid), 1, status, body)
        for rid, site, status, body in RESPONSES
    ]
    return spark.createDataFrame(rows, api.RESPONSE_DDL)


def test_publish_then_parse_is_identity(spark, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    published = api.publish(_responses(spark), f"{root}/topic", f"{root}/failed")
    expected = {r.response_id: r for r in published.collect()}
    assert sorted(expected) == [1, 2, 3, 4, 5]
    records = read_topic(spark, f"{root}/topic", topic="weather_obs")
    assert records.filter(F.col("key").isNotNull()).count() == 0
    back = records.select(F.from_json(value_text(F.col("value")), "temperature double, humidity double, windSpeed double, cloudCover double, rainIntensity double, timestamp string").alias("v")).select("v.*").collect()
    assert sorted((tuple(r) for r in back), key=repr) == sorted((tuple(r)[2:] for r in expected.values()), key=repr)
    failed = {r.response_id: r.status_code for r in spark.read.parquet(f"{root}/failed").collect()}
    assert failed == {6: 429, 7: None}
    offsets = sorted((r.partition, r.offset) for r in records.collect())
    assert len(set(offsets)) == 5


def _lake(spark):
    t = dt.datetime(2024, 5, 1, 10, 30)
    rows = [
        (20.0, 50.0, 1.0, 10.0, 0.0, t, 10.0, 20.0, "f1.parquet"),
        (20.0, 50.0, 1.0, 10.0, 0.0, t, 10.0, 20.0, "f1.parquet"),
        (21.0, 55.0, 2.0, 11.0, 0.5, t + dt.timedelta(hours=2), 10.0, 20.0, "f1.parquet"),
        (float("nan"), 50.0, 1.0, 10.0, 0.0, t, 10.0, 20.0, "f2.parquet"),
        (1000.0, 50.0, 1.0, 10.0, 0.0, t, 10.0, 20.0, "f2.parquet"),
        (None, None, None, None, None, None, None, None, "f2.parquet"),
        (19.0, 40.0, 3.0, 12.0, 0.0, t, None, None, "f2.parquet"),
        (18.0, 40.0, 3.0, 12.0, 0.0, t, 55.0, 55.0, "f3.parquet"),
    ]
    return spark.createDataFrame(rows, LAKE)


def _registry(spark):
    from decimal import Decimal

    return spark.createDataFrame(
        [("ST-1", "Alpha", "R", "C", Decimal("10.00000000"), Decimal("20.00000000"), "urbain"),
         ("ST-2", "Beta", "R", "C", Decimal("11.00000000"), Decimal("21.00000000"), "rural")],
        "site_code string, city string, region string, country string, latitude decimal(10,8), longitude decimal(11,8), zone_type string",
    )


def test_accepted_plus_rejected_is_the_input(spark):
    lake = _lake(spark)
    from wxlake.schemas import DIM_LOCATION

    dims = wh.build_location_dimension(_registry(spark), spark.createDataFrame([], DIM_LOCATION))
    resolved = wh.resolve_lake(lake, dims, ("11.00000000", "21.00000000"))
    accepted = resolved.filter(F.size("reasons") == 0).count()
    rejected = wh.warehouse_rejects(resolved).count()
    assert accepted + rejected == lake.count() and rejected == 4


@pytest.mark.parametrize("order", [("a", "b"), ("b", "a")])
def test_loading_in_two_steps_equals_one_load(spark, tmp_path, order):
    """Files a and b report the same place and second with different values."""
    base = _lake(spark).where("timestamp IS NOT NULL").limit(0)
    when = dt.datetime(2024, 5, 1, 10)
    rows = [
        {"temperature": t, "timestamp": when + dt.timedelta(hours=h), "source_file": f}
        for f, t, h in [("a", 1.0, 0), ("b", 2.0, 0), ("a", 3.0, 1), ("b", 4.0, 2)]
    ]
    lake = base.unionByName(spark.createDataFrame(rows, LAKE).select(*base.columns))
    found = []
    for steps in ([("a", "b")], [(f,) for f in order]):
        schema = f"wx_test_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {schema} LOCATION '{tmp_path}/{schema}'")
        for files in steps:
            load_into(spark, schema, lake.where(F.col("source_file").isin(*files)), _registry(spark), "ST-2")
        facts = spark.table(f"{schema}.fact_measurement").select("measure_id", "temperature", "source_file")
        found.append(sorted(map(tuple, facts.collect())))
    assert found[0] == found[1] and len(found[0]) == 3


def test_second_load_adds_nothing(spark, tmp_path):
    schema = f"wx_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{tmp_path}/{schema}'")
    lake, registry = _lake(spark), _registry(spark)
    first = load_into(spark, schema, lake, registry, "ST-2").count()
    second = load_into(spark, schema, lake, registry, "ST-2").count()
    counts = {t: spark.table(f"{schema}.{t}").count() for t in ("dim_time", "dim_location", "fact_measurement", "load_rejects")}
    assert first == 3 and second == 0
    assert counts == {"dim_time": 2, "dim_location": 2, "fact_measurement": 3, "load_rejects": 4}
    facts = spark.table(f"{schema}.fact_measurement")
    refs = wh.check_references(facts, spark.table(f"{schema}.dim_location"))
    assert refs.count() == 0
    assert facts.join(spark.table(f"{schema}.dim_time"), "time_id", "left_anti").count() == 0


def test_parse_is_stable_under_reencoding(spark):
    values = ['{"temperature": 1.5, "humidity": 80, "timestamp": "2025-01-01T00:00:00Z"}', '{"temperature": "NaN"}', "{}"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(*observation_columns(parse_observation(F.col("v"))))
    again = once.select(F.to_json(F.struct(*MEASURES, "timestamp"), {"ignoreNullFields": "false"}).alias("v")).select(
        *observation_columns(parse_observation(F.col("v")))
    )
    assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))


def _fake_transport(batches):
    """A stand-in for the weather service, made up for the test: site ST-2
    is rate limited, every other site gets a fixed reading."""
    import pandas as pd

    for pdf in batches:
        ok = pdf["site_code"] != "ST-2"
        yield pd.DataFrame(
            {
                "response_id": pd.Series([None] * len(pdf), dtype="Int64"),
                "site_code": pdf["site_code"],
                "latitude": pdf["latitude"],
                "longitude": pdf["longitude"],
                "requested_at": pd.Timestamp("2025-08-05T12:00:00Z"),
                "attempt": 1,
                "status_code": ok.map({True: 200, False: 429}).astype("Int64"),
                "body": ok.map({True: '{"data":{"time":"2025-08-05T12:00:00Z","values":{"temperature":21.5}}}',
                                False: '{"error":"rate limited"}'}),
            }
        )


def test_polling_runs_in_tasks(spark):
    got = {r.site_code: r for r in api.fetch_responses(_registry(spark), _fake_transport, partitions=2).collect()}
    assert set(got) == {"ST-1", "ST-2"}
    assert got["ST-1"].status_code == 200 and got["ST-2"].status_code == 429
    assert got["ST-1"].response_id is not None and got["ST-1"].response_id != got["ST-2"].response_id


def test_retry_polls_only_failed_sites(spark):
    first = api.fetch_responses(_registry(spark), _fake_transport, partitions=2)
    again = api.retry_failed(first, _registry(spark), _fake_transport, partitions=2).collect()
    assert [(r.site_code, r.attempt, r.status_code) for r in again] == [("ST-2", 2, 429)]
