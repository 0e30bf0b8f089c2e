"""Values of jobs that no exact SQL states, against plain readings of the same tables."""

import math
from bisect import bisect_left, bisect_right

import duckdb
import pytest

from wxlake.plans import lake_jobs, stream_jobs, topic_jobs


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return topic_jobs.site_readings(spark, sf001).collect()


def _mean(values):
    kept = [v for v in values if v is not None and math.isfinite(v)]
    return sum(kept) / len(kept) if kept else None


def test_latest_reading_is_the_newest_of_its_site(spark, sf001, readings):
    newest = {}
    for r in readings:
        if r.site not in newest or r.timestamp > newest[r.site].timestamp:
            newest[r.site] = r
    found = topic_jobs.latest_reading_per_site(spark, sf001).collect()
    key = lambda r: (r.site, r.timestamp, r.partition, r.offset)
    assert sorted(map(key, found)) == sorted(map(key, newest.values()))


def test_lake_quantiles_stay_within_the_rank_error(spark, sf001):
    for row in lake_jobs.approx_lake_measure_quantiles(spark, sf001, rank_error=0.01).collect():
        sql = f"SELECT {row.measure}::DOUBLE FROM '{sf001}/lake_readings.parquet' WHERE NOT isnan({row.measure})"
        values = sorted(v for (v,) in duckdb.sql(sql).fetchall())
        assert row.n_values == len(values) > 0
        for share, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            low, high = bisect_left(values, value), bisect_right(values, value)
            assert low < high
            assert low - 1 <= (share + 0.01) * len(values) and high + 1 >= (share - 0.01) * len(values)


def test_ingest_verification_counts_every_distinct_record(spark, sf001):
    sql = f"""SELECT count(DISTINCT ("partition", "offset")), count(*)
              FROM '{sf001}/topic_messages.parquet' WHERE topic = 'weather_obs'"""
    ((distinct, stored),) = duckdb.sql(sql).fetchall()
    (row,) = stream_jobs.ingest_verification(spark, sf001).collect()
    assert (row.lake_rows, row.records_read, row.matches) == (distinct, distinct, True)
    assert row.stream_input_rows >= stored
