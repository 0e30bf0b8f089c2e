"""The fact table by date and place; facts are made up for the tests."""

import datetime as dt
import uuid

from wxlake.operators import warehouse as ops
from wxlake.plans import warehouse_jobs
from wxlake.schemas import FACT_COLUMNS

T0, T1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)


def _facts(spark):
    rows = [
        (1, 2025010100, 1, T0, "a"), (2, 2025010100, 1, T1, "a"), (3, 2025010101, 2, T0, "a"), (4, 2025010101, 2, None, "a"),
        (5, 2025010200, 1, T1, None), (6, 2025010200, 1, T0, None), (7, 2025013200, 1, T0, "b"), (8, 2025010300, 9, T0, "b"),
        (9, 2025010300, 1, T1, "b"), (10, 2025010300, 1, None, "c"), (11, 2025010300, 1, T1, "A"),
    ]
    return spark.createDataFrame(rows, "measure_id long, time_id int, location_id int, loaded_at timestamp, source_file string")


def test_first_loads_that_resolve_are_kept(spark):
    places = spark.createDataFrame([(1,), (2,)], "location_id int")
    kept, unresolved = ops.tidy_facts(_facts(spark), places)
    # The first load of "b" was of facts that do not resolve; it still is the first.
    assert sorted(r.measure_id for r in kept.collect()) == [1, 3, 4, 5, 6, 10, 11]
    assert {r.measure_id: r.problems for r in unresolved.collect()} == {7: ["invalid_time"], 8: ["missing_location"]}
    again, none = ops.tidy_facts(kept, places)
    assert sorted(map(str, again.collect())) == sorted(map(str, kept.collect())) and none.count() == 0


def test_filters_read_few_files(spark, sf001):
    schema = f"tidy_{uuid.uuid4().hex[:8]}"
    facts = warehouse_jobs.reorganize_fact_table(spark, sf001, schema)
    assert facts.columns == ["date", *FACT_COLUMNS]
    day = facts.groupBy("date").count().orderBy("count", ascending=False).first()["date"]
    one = spark.table(f"{schema}.fact_by_date").where(f"date = '{day}'")
    assert "PartitionFilters: [isnotnull(date" in one._jdf.queryExecution().toString()
    files = {r[0] for r in one.selectExpr("_metadata.file_path").distinct().collect()}
    assert len(files) == 1
    refused = spark.table(f"{schema}.fact_quarantine")
    assert refused.count() == warehouse_jobs.check_fact_references(spark, sf001).count()


def test_large_dates_are_split_by_place(spark, tmp_path):
    rows = [(dt.date(2025, 1, 1 + i % 2), i, i % 50, 0) for i in range(1000)]
    facts = spark.createDataFrame(rows, "date date, measure_id long, location_id int, time_id int")
    warehouse_jobs.write_by_date_and_place(facts, f"{tmp_path}/facts", rows_per_file=100)
    stored = spark.read.parquet(f"{tmp_path}/facts")
    spans = stored.selectExpr("_metadata.file_path f", "date", "location_id p").groupBy("f", "date").agg({"p": "min", "*": "count"}).collect()
    assert len(spans) > 6 and max(r["count(1)"] for r in spans) <= 200
    assert stored.where("date = '2025-01-01' and location_id = 4").selectExpr("_metadata.file_path").distinct().count() <= 2
