"""Keyed tables under merges; rows are made up for the tests."""

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wxlake.config import fresh_dir
from wxlake.plans import stream_jobs, topic_jobs

SCHEMA = StructType([StructField("value", LongType()), StructField("key", StringType())])


def _add(spark, table, batch, **rows):
    table.append(spark.createDataFrame([(k, v) for k, v in rows.items()], "key string, value long"), batch)


def _values(rows):
    found = [(r.key, r.value) for r in rows.collect()]
    assert len(found) == len(dict(found))
    return dict(found)


def test_streamed_readings_equal_those_of_one_pass(spark, sf001):
    want = topic_jobs.site_readings(spark, sf001)
    landing = fresh_dir(spark, "topic-files")
    spark.read.parquet(f"{sf001}/topic_messages.parquet").repartition(5).write.parquet(landing)
    site = topic_jobs.resolve_default_site(topic_jobs.records(spark, sf001), None)
    found = stream_jobs.maintain_site_readings(spark, landing, site, max_per_trigger=1, merge_after=2)
    assert found.dtypes == want.dtypes
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
