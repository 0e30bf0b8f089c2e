"""Compaction and backfill outputs: contents, layout and ranges."""

import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wxlake.plans import lake_jobs, stream_jobs
from wxlake.schemas import LAKE_COLUMNS


def _multiset(df):
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in df.columns]
    return sorted(map(tuple, df.groupBy(*key).count().collect()))


def test_compaction_keeps_rows_and_partitions_by_date(spark, sf001, tmp_path):
    path = str(tmp_path / uuid.uuid4().hex)
    out = lake_jobs.compact_lake_by_date(spark, sf001, target_rows=50, path=path)
    lake = spark.read.parquet(os.path.join(sf001, "lake_readings.parquet"))
    expected = lake.withColumn("date", F.to_date("timestamp"))
    assert _multiset(out.select(*LAKE_COLUMNS, "date")) == _multiset(expected.select(*LAKE_COLUMNS, "date"))
    dirs = [d for d in os.listdir(path) if d.startswith("date=")]
    assert "date=__HIVE_DEFAULT_PARTITION__" in dirs
    assert len(dirs) == expected.select("date").distinct().count()
    sizes = []
    for d in dirs:
        for f in os.listdir(os.path.join(path, d)):
            if f.endswith(".parquet"):
                sizes.append(pq.ParquetFile(os.path.join(path, d, f)).metadata.num_rows)
    assert max(sizes) <= 50
    day = out.filter(F.col("date") == "2024-05-10")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert day.count() == expected.filter(F.col("date") == "2024-05-10").count()


def test_backfill_reads_exactly_the_ranges(spark, sf001):
    ranges = {0: (1100, 1200), 3: (1500, 10**9)}
    got = stream_jobs.backfill_offset_range(spark, sf001, ranges=ranges).collect()
    rows = pq.read_table(os.path.join(sf001, "topic_messages.parquet"), columns=["topic", "partition", "offset"]).to_pylist()
    expect = {
        (r["partition"], r["offset"])
        for r in rows
        if r["topic"] == "weather_obs" and r["partition"] in ranges
        and ranges[r["partition"]][0] <= r["offset"] < ranges[r["partition"]][1]
    }
    assert sorted((r.partition, r.offset) for r in got) == sorted(expect)
