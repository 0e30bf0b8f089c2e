"""Jobs over the Parquet lake (table ``lake_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.config import fresh_dir, use_utc
from wxlake.operators import lake as ops
from wxlake.sources.tables import read_table


def lake(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "lake_readings")


def profile_lake(
    spark: SparkSession, folder: str, show_preview: bool = True, preview_rows: int = 20
) -> DataFrame:
    """Row count, a printed preview and per-measure statistics in one pass."""
    readings = lake(spark, folder)
    if show_preview:
        ops.preview(readings, preview_rows).show(preview_rows, truncate=False)
    return ops.describe_measures(readings)


def hourly_location_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean measures per stored location and UTC hour."""
    return ops.hourly_location_means(lake(spark, folder))


def measure_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaNs, infinities and empty rows per month and measure."""
    return ops.measure_null_profile(lake(spark, folder))


def lake_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per lake file: rows, all-null rows, distinct rows, reading-time range."""
    return ops.file_inventory(lake(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One lake reading per location and second, by a fixed rule."""
    return ops.dedupe_readings(lake(spark, folder))


def duplicate_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Location-seconds holding more than one reading, repeats vs conflicts."""
    return ops.duplicate_report(lake(spark, folder))


def time_series_bucketed(
    spark: SparkSession,
    folder: str,
    measures: tuple[str, ...] = ("temperature", "humidity"),
    bucket: str = "1 hour",
) -> DataFrame:
    """Chosen measures averaged per epoch-aligned time bucket."""
    return ops.time_series(lake(spark, folder), list(measures), bucket)


def dashboard_latest_readings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The newest ``n`` lake readings, ranked."""
    return ops.latest_readings(lake(spark, folder), n)


def dashboard_temperature_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and humidity against reading time for every timed row."""
    return ops.time_series(lake(spark, folder), ["temperature", "humidity"], None)


def compact_lake_by_date(
    spark: SparkSession, folder: str, target_rows: int = 100_000, path: str | None = None
) -> DataFrame:
    """Copy the lake into a new table partitioned by reading date."""
    return ops.compact_by_date(lake(spark, folder), path or fresh_dir(spark, "lake-by-date"), target_rows)


def approx_lake_measure_quantiles(spark: SparkSession, folder: str, rank_error: float = 0.01) -> DataFrame:
    """Approximate quartiles of every lake measure."""
    return ops.measure_quantiles(lake(spark, folder), rank_error)


# Reference SQL (DuckDB) for the jobs above, over tables registered under
# their names; timestamps are read in UTC.
HOURLY_LOCATION_MEANS_SQL = """
SELECT latitude, longitude, date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start,
       count(*) AS rows,
       avg(CAST(temperature AS DOUBLE)) AS temperature, avg(CAST(humidity AS DOUBLE)) AS humidity,
       avg(CAST(windSpeed AS DOUBLE)) AS windSpeed, avg(CAST(cloudCover AS DOUBLE)) AS cloudCover,
       avg(CAST(rainIntensity AS DOUBLE)) AS rainIntensity
FROM lake_readings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

MEASURE_NULL_PROFILE_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *,
         (temperature IS NULL AND humidity IS NULL AND windSpeed IS NULL AND cloudCover IS NULL
          AND rainIntensity IS NULL AND "timestamp" IS NULL) AS empty
  FROM lake_readings),
u AS (
  SELECT month, empty, 'temperature' AS measure, temperature AS v FROM m
  UNION ALL SELECT month, empty, 'humidity', humidity FROM m
  UNION ALL SELECT month, empty, 'windSpeed', windSpeed FROM m
  UNION ALL SELECT month, empty, 'cloudCover', cloudCover FROM m
  UNION ALL SELECT month, empty, 'rainIntensity', rainIntensity FROM m)
SELECT month, measure, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(v)) AS nans, count(*) FILTER (WHERE isinf(v)) AS infinite,
       count(*) FILTER (WHERE empty) AS empty_rows
FROM u GROUP BY 1, 2
"""

LAKE_FILE_INVENTORY_SQL = """
WITH v AS (
  SELECT temperature, humidity, windSpeed, cloudCover, rainIntensity, "timestamp", latitude,
         longitude, source_file, count(*) AS n
  FROM lake_readings GROUP BY ALL)
SELECT source_file, sum(n) AS rows,
       coalesce(sum(n) FILTER (WHERE temperature IS NULL AND humidity IS NULL AND windSpeed IS NULL
                      AND cloudCover IS NULL AND rainIntensity IS NULL AND "timestamp" IS NULL), 0)
         AS null_rows,
       count(*) AS distinct_rows,
       min(timezone('UTC', "timestamp")) AS min_time, max(timezone('UTC', "timestamp")) AS max_time
FROM v GROUP BY 1
"""

TIME_SERIES_BUCKETED_SQL = """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS bucket_start, count(*) AS rows,
       avg(CAST(temperature AS DOUBLE)) AS temperature, avg(CAST(humidity AS DOUBLE)) AS humidity
FROM lake_readings WHERE "timestamp" IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DASHBOARD_LATEST_READINGS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, temperature, humidity, windSpeed, cloudCover,
       rainIntensity, timezone('UTC', "timestamp") AS "timestamp", latitude, longitude, source_file
FROM lake_readings
WINDOW w AS (ORDER BY "timestamp" DESC NULLS LAST, source_file NULLS FIRST,
             temperature NULLS FIRST, humidity NULLS FIRST, windSpeed NULLS FIRST,
             cloudCover NULLS FIRST, rainIntensity NULLS FIRST, latitude NULLS FIRST,
             longitude NULLS FIRST)
QUALIFY rank <= 20
"""

PROFILE_LAKE_SQL = """
WITH n AS (SELECT count(*) AS rows FROM lake_readings),
u AS (
  SELECT 'temperature' AS measure, CAST(temperature AS DOUBLE) AS v FROM lake_readings
  UNION ALL SELECT 'humidity', CAST(humidity AS DOUBLE) FROM lake_readings
  UNION ALL SELECT 'windSpeed', CAST(windSpeed AS DOUBLE) FROM lake_readings
  UNION ALL SELECT 'cloudCover', CAST(cloudCover AS DOUBLE) FROM lake_readings
  UNION ALL SELECT 'rainIntensity', CAST(rainIntensity AS DOUBLE) FROM lake_readings)
SELECT measure, any_value(n.rows) AS rows, count(v) AS count, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM u, n GROUP BY measure
"""

DEDUPE_READINGS_SQL = """
SELECT latitude, longitude, timezone('UTC', "timestamp") AS "timestamp",
       first(temperature ORDER BY temperature NULLS FIRST, humidity NULLS FIRST,
             windSpeed NULLS FIRST, cloudCover NULLS FIRST, rainIntensity NULLS FIRST,
             source_file NULLS FIRST) AS temperature,
       first(humidity ORDER BY temperature NULLS FIRST, humidity NULLS FIRST,
             windSpeed NULLS FIRST, cloudCover NULLS FIRST, rainIntensity NULLS FIRST,
             source_file NULLS FIRST) AS humidity,
       first(windSpeed ORDER BY temperature NULLS FIRST, humidity NULLS FIRST,
             windSpeed NULLS FIRST, cloudCover NULLS FIRST, rainIntensity NULLS FIRST,
             source_file NULLS FIRST) AS windSpeed,
       first(cloudCover ORDER BY temperature NULLS FIRST, humidity NULLS FIRST,
             windSpeed NULLS FIRST, cloudCover NULLS FIRST, rainIntensity NULLS FIRST,
             source_file NULLS FIRST) AS cloudCover,
       first(rainIntensity ORDER BY temperature NULLS FIRST, humidity NULLS FIRST,
             windSpeed NULLS FIRST, cloudCover NULLS FIRST, rainIntensity NULLS FIRST,
             source_file NULLS FIRST) AS rainIntensity,
       first(source_file ORDER BY temperature NULLS FIRST, humidity NULLS FIRST,
             windSpeed NULLS FIRST, cloudCover NULLS FIRST, rainIntensity NULLS FIRST,
             source_file NULLS FIRST) AS source_file,
       count(*) AS copies
FROM lake_readings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""


def lake_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake row counted, all-null rows included (one row)."""
    return ops.row_count(lake(spark, folder))


LAKE_PREVIEW_ORDER = ["timestamp", "source_file", "latitude", "longitude", "temperature", "humidity",
                      "windSpeed", "cloudCover", "rainIntensity"]


def lake_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """``n`` lake rows in a repeatable order (oldest readings first)."""
    from pyspark.sql import functions as F

    order = [F.asc_nulls_first(c) for c in LAKE_PREVIEW_ORDER]
    return lake(spark, folder).orderBy(*order).limit(n)


LAKE_ROW_COUNT_SQL = """
SELECT count(*) AS rows FROM lake_readings
"""

DUPLICATE_READING_REPORT_SQL = """
WITH t AS (SELECT * FROM lake_readings WHERE "timestamp" IS NOT NULL),
k AS (
  SELECT latitude, longitude, "timestamp", count(*) AS rows, count(DISTINCT source_file) AS files
  FROM t GROUP BY 1, 2, 3 HAVING count(*) >= 2),
v AS (
  SELECT latitude, longitude, "timestamp", count(*) AS versions FROM (
    SELECT DISTINCT latitude, longitude, "timestamp", temperature, humidity, windSpeed, cloudCover,
           rainIntensity FROM t) GROUP BY 1, 2, 3)
SELECT k.latitude, k.longitude, timezone('UTC', k."timestamp") AS "timestamp", k.rows, v.versions,
       k.files, v.versions > 1 AS conflicting
FROM k JOIN v ON k.latitude IS NOT DISTINCT FROM v.latitude
  AND k.longitude IS NOT DISTINCT FROM v.longitude AND k."timestamp" = v."timestamp"
"""

DASHBOARD_TEMPERATURE_HUMIDITY_SQL = """
SELECT timezone('UTC', "timestamp") AS "timestamp", temperature, humidity
FROM lake_readings WHERE "timestamp" IS NOT NULL
"""

LAKE_PREVIEW_SQL = """
SELECT temperature, humidity, windSpeed, cloudCover, rainIntensity, timezone('UTC', "timestamp") AS "timestamp",
       latitude, longitude, source_file
FROM lake_readings
ORDER BY "timestamp" NULLS FIRST, source_file NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
         temperature NULLS FIRST, humidity NULLS FIRST, windSpeed NULLS FIRST, cloudCover NULLS FIRST,
         rainIntensity NULLS FIRST
LIMIT 20
"""
