"""Jobs that SQL can state exactly, checked against DuckDB on the same tables."""

import pytest

from tests.compare import assert_same
from wxlake.plans import api_jobs, lake_jobs, topic_jobs, warehouse_jobs

CASES = [
    (api_jobs.api_status_daily, api_jobs.API_STATUS_DAILY_SQL),
    (api_jobs.daily_poll_completeness, api_jobs.DAILY_POLL_COMPLETENESS_SQL),
    (api_jobs.retry_outcomes, api_jobs.RETRY_OUTCOMES_SQL),
    (api_jobs.site_coverage, api_jobs.SITE_COVERAGE_SQL),
    (lake_jobs.hourly_location_means, lake_jobs.HOURLY_LOCATION_MEANS_SQL),
    (lake_jobs.measure_null_profile, lake_jobs.MEASURE_NULL_PROFILE_SQL),
    (lake_jobs.lake_file_inventory, lake_jobs.LAKE_FILE_INVENTORY_SQL),
    (lake_jobs.time_series_bucketed, lake_jobs.TIME_SERIES_BUCKETED_SQL),
    (lake_jobs.dashboard_latest_readings, lake_jobs.DASHBOARD_LATEST_READINGS_SQL),
    (lake_jobs.dedupe_readings, lake_jobs.DEDUPE_READINGS_SQL),
    (lake_jobs.duplicate_reading_report, lake_jobs.DUPLICATE_READING_REPORT_SQL),
    (lake_jobs.dashboard_temperature_humidity, lake_jobs.DASHBOARD_TEMPERATURE_HUMIDITY_SQL),
    (warehouse_jobs.reorganize_fact_table, warehouse_jobs.REORGANIZE_FACT_TABLE_SQL),
    (warehouse_jobs.check_fact_references, warehouse_jobs.CHECK_FACT_REFERENCES_SQL),
    (warehouse_jobs.build_location_dimension, warehouse_jobs.BUILD_LOCATION_DIMENSION_SQL),
    (warehouse_jobs.upsert_location_dimension, warehouse_jobs.UPSERT_LOCATION_DIMENSION_SQL),
    (warehouse_jobs.warehouse_rejects, warehouse_jobs.WAREHOUSE_REJECTS_SQL),
    (topic_jobs.partition_offset_summary, topic_jobs.PARTITION_OFFSET_SUMMARY_SQL),
    (warehouse_jobs.hottest_readings_per_country, warehouse_jobs.HOTTEST_READINGS_PER_COUNTRY_SQL),
    (warehouse_jobs.daily_location_summary, warehouse_jobs.DAILY_LOCATION_SUMMARY_SQL),
    (warehouse_jobs.seasonal_zone_summary, warehouse_jobs.SEASONAL_ZONE_SUMMARY_SQL),
    (warehouse_jobs.load_audit, warehouse_jobs.LOAD_AUDIT_SQL),
    (warehouse_jobs.lake_fact_reconciliation, warehouse_jobs.LAKE_FACT_RECONCILIATION_SQL),
    (warehouse_jobs.check_unique_keys, warehouse_jobs.CHECK_UNIQUE_KEYS_SQL),
    (warehouse_jobs.registry_rejects, warehouse_jobs.REGISTRY_REJECTS_SQL),
    (warehouse_jobs.build_time_dimension, warehouse_jobs.BUILD_TIME_DIMENSION_SQL),
    (warehouse_jobs.monthly_location_climate, warehouse_jobs.MONTHLY_LOCATION_CLIMATE_SQL),
    (warehouse_jobs.star_query, warehouse_jobs.STAR_QUERY_SQL),
    (warehouse_jobs.warehouse_monthly_rollup, warehouse_jobs.WAREHOUSE_MONTHLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_star_query_over_dates_that_hold_facts(spark, sf001):
    sql = warehouse_jobs.STAR_QUERY_SQL.replace("2024-03-01", "2020-01-01").replace("2024-05-31", "2030-12-31")
    rows = warehouse_jobs.star_query(spark, sf001, dates=("2020-01-01", "2030-12-31"))
    assert rows.count() > 0
    assert_same(rows, sf001, sql)


def test_profile_lake_matches_reference_sql(spark, sf001):
    assert_same(lake_jobs.profile_lake(spark, sf001, show_preview=False), sf001, lake_jobs.PROFILE_LAKE_SQL, 6)


def test_create_warehouse_schema_lists_adopted_tables(spark, sf001):
    import uuid

    schema = f"wx_new_{uuid.uuid4().hex[:8]}"
    sql = warehouse_jobs.CREATE_WAREHOUSE_SCHEMA_SQL.replace("weather_dw", schema)
    assert_same(warehouse_jobs.create_warehouse_schema(spark, sf001, schema=schema), sf001, sql)
    again = warehouse_jobs.create_warehouse_schema(spark, sf001, schema=schema)
    assert_same(again, sf001, sql)


def test_lake_row_count_and_preview(spark, sf001):
    assert_same(lake_jobs.lake_row_count(spark, sf001), sf001, lake_jobs.LAKE_ROW_COUNT_SQL)
    assert_same(lake_jobs.lake_preview(spark, sf001), sf001, lake_jobs.LAKE_PREVIEW_SQL)
    rows = lake_jobs.lake_preview(spark, sf001).collect()
    assert len(rows) == 20
    times = [r.timestamp for r in rows]
    assert times[: times.count(None)] == [None] * times.count(None)
