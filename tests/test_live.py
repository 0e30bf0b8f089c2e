"""Consumers that run until stopped; records and responses are made up for the tests."""

import datetime as dt
import time
import uuid

import pytest
from pyspark.sql import functions as F

from wxlake.plans import stream_jobs
from wxlake.schemas import TOPIC_RECORD
from wxlake.sources.topic import read_topic_stream
from wxlake.streaming import live
from wxlake.streaming.runner import Consumer, run

T0 = dt.datetime(2025, 3, 1)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_a_failed_consumer_is_an_error(spark, work):
    spark.createDataFrame([(None, b"{}", "t", 0, 1, T0, 0)], TOPIC_RECORD).write.parquet(f"{work}/topic")

    def fail(batch, batch_id):
        raise ValueError("no room")

    stream = read_topic_stream(spark, f"{work}/topic")
    writer = stream.writeStream.foreachBatch(fail).option("checkpointLocation", f"{work}/checkpoint")
    consumer = Consumer(writer, f"{work}/checkpoint", "0 seconds")
    with pytest.raises(RuntimeError, match="no room"):
        while True:
            consumer.check()
            time.sleep(0.1)
    with pytest.raises(RuntimeError, match="no room"):
        consumer.stop()


def _rows(df):
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in df.columns]
    return sorted(map(tuple, df.groupBy(*key).count().collect()))


def test_every_destination_holds_every_reading(spark, odd):
    found = stream_jobs.run_live_consumers(spark, odd).cache()
    published = stream_jobs.publish_readings(spark, odd)
    lake = _rows(found.where("destination = 'lake'").drop("destination"))
    assert sum(row[-1] for row in lake) == published.count() > 0
    for name in ("index", "list"):
        assert _rows(found.where(F.col("destination") == name).drop("destination")) == lake
    want = published.select([c for c in found.columns if c != "destination"])
    want = want.select([F.col(c).cast(found.schema[c].dataType) for c in want.columns])
    assert _rows(want) == lake


def test_instalments_without_readings(spark, work, odd):
    responses = spark.read.parquet(f"{odd}/api_responses.parquet").where("status_code <> 200")
    live.publish_to_consumers(spark, [responses, responses], work, topic="weather_obs")
    assert live.arrived(spark, work) == 0
