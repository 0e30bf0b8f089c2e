"""Physical plans: pushdown, pruning, broadcast dimensions, no Python stages."""

import pytest

from wxlake.operators import warehouse as wh
from wxlake.plans import lake_jobs, topic_jobs, warehouse_jobs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_query_pushes_the_date_range_and_broadcasts_locations(spark, sf001):
    plan = _plan(warehouse_jobs.star_query(spark, sf001))
    assert "GreaterThanOrEqual(time_id,2024030100)" in plan and "LessThanOrEqual(time_id,2024053123)" in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    plan = _plan(warehouse_jobs.hottest_readings_per_country(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(lake_jobs.hourly_location_means(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "source_file" not in schema
    plan = _plan(topic_jobs.partition_offset_summary(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "value" not in schema.split("ReadSchema")[1]


def test_load_plan_has_no_python(spark, sf001):
    resolved = warehouse_jobs.resolved_lake(spark, sf001, None)
    plan = _plan(wh.load_facts(resolved))
    assert not [n for n in PYTHON_NODES if n in plan]
