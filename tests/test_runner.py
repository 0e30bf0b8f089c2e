"""Stream progress and step retries."""

import time

import pytest

from wxlake.config import fresh_dir
from wxlake.streaming.runner import input_rows, run, with_retry


def test_rows_are_counted_beyond_the_progress_that_spark_keeps(spark):
    work = fresh_dir(spark, "progress")
    spark.range(60).repartition(6).write.parquet(f"{work}/in")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "4")
    try:
        rows = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        slow = rows.writeStream.foreachBatch(lambda batch, number: time.sleep(1.2 + 0 * batch.count()))
        query = run(slow.option("checkpointLocation", f"{work}/checkpoint"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert len(query.recentProgress) < 6 and input_rows(query) == 60


def test_retry_once_then_succeed_or_raise():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("first attempt fails")
        return "ok"

    assert with_retry(flaky, retries=1) == "ok" and len(calls) == 2

    def broken():
        raise ValueError("always fails")

    with pytest.raises(ValueError):
        with_retry(broken, retries=1)
