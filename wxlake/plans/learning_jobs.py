"""Model jobs: climate clusters, next-hour forecast, wet-reading check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.config import use_utc, work_root
from wxlake.operators import learning as ops
from wxlake.plans.topic_jobs import site_readings
from wxlake.sources.tables import read_table


def climate_clusters(spark: SparkSession, folder: str, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means climate types of warehouse locations by monthly mean temperature."""
    use_utc(spark)
    work_root(spark)
    profiles = ops.monthly_profiles(read_table(spark, folder, "dw_measurement"), read_table(spark, folder, "dw_location"))
    return ops.kmeans_clusters(profiles, k, seed)


def next_hour_temperature_forecast(
    spark: SparkSession, folder: str, split: str = "2025-07-01", default_site: str | None = None
) -> DataFrame:
    """Forecast of each site's next hourly mean temperature, with persistence."""
    work_root(spark)
    return ops.forecast_next_hour(site_readings(spark, folder, default_site), split)


def wet_reading_classifier(spark: SparkSession, folder: str, split: str = "2025-07-01") -> DataFrame:
    """Probability that a lake reading is wet, from its other measures."""
    use_utc(spark)
    work_root(spark)
    return ops.wet_classifier(read_table(spark, folder, "lake_readings"), split)
