"""Results that must not depend on how the input is split."""

import os

import pytest

from wxlake.config import fresh_dir
from wxlake.plans import stream_jobs


@pytest.fixture(scope="module")
def split_topic(spark, sf001):
    """The stored topic in six files ordered by partition and offset, so times jump between micro-batches."""
    path = fresh_dir(spark, "split-topic")
    topic = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    topic.repartitionByRange(6, "partition", "offset").write.parquet(path)
    return path


def test_a_failed_publish_still_checks_the_sinks(spark, sf001, monkeypatch):
    checks = []
    monkeypatch.setattr(stream_jobs, "arrived_sinks", lambda *a: checks.append(a) or [])
    monkeypatch.setattr(stream_jobs.api_source, "publish", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stream_jobs.poll_publish_ingest_cycle(spark, sf001, retries=0)
    assert len(checks) == 1


def test_a_publish_that_fails_after_its_append_adds_no_rows(spark, sf001, monkeypatch):
    publish, calls = stream_jobs.api_source.publish, []

    def fails_once(*args, **kwargs):
        done = publish(*args, **kwargs)
        calls.append(1)
        if len(calls) == 1:
            raise OSError("lost after the append")
        return done

    monkeypatch.setattr(stream_jobs.api_source, "publish", fails_once)
    monkeypatch.setattr(stream_jobs, "run_fan_out", lambda *a: None)
    lake = stream_jobs.poll_publish_ingest_cycle(spark, sf001)
    responses = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    assert len(calls) == 2
    assert lake.count() == responses.where("status_code = 200").count()
