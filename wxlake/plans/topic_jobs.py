"""Jobs over the message topic (table ``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.config import use_utc
from wxlake.operators import topic as ops
from wxlake.sources.tables import read_table

TOPIC = "weather_obs"


def records(spark: SparkSession, folder: str, topic: str | None = TOPIC) -> DataFrame:
    """Distinct records of ``topic`` from the stored topic export."""
    use_utc(spark)
    return ops.weather_records(read_table(spark, folder, "topic_messages"), topic)


def resolve_default_site(recs: DataFrame, default_site: str | None) -> str | None:
    """Site of keyless records: as given, else the most frequent key."""
    return default_site if default_site is not None else ops.most_frequent_key(recs)


def default_site_column(recs: DataFrame, default_site: str | None):
    """Site of keyless records for a batch plan: as given, else the most
    frequent key looked up inside the plan."""
    return default_site if default_site is not None else ops.most_frequent_key_column(recs)


def site_readings(
    spark: SparkSession,
    folder: str,
    default_site: str | None = None,
    topic: str = TOPIC,
    one_shuffle: bool = False,
) -> DataFrame:
    """Keyed reading table: one reading per site and reading time, resends merged.

    ``one_shuffle`` parses values in the scan and shuffles once by (site,
    reading time), the better plan for a topic stored in many files.
    """
    recs = records(spark, folder, topic)
    site = default_site_column(recs, default_site)
    if one_shuffle:
        rows = read_table(spark, folder, "topic_messages").filter(F.col("topic") == topic)
        return ops.site_readings_one_shuffle(rows, site)
    return ops.site_readings(recs, site)


def site_activity_summary(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Per key: records, resends, distinct readings, late records, reading-time range."""
    return ops.site_activity(records(spark, folder, topic))


def late_arrival_profile(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Records and greatest lag per key and band of reading-to-record delay."""
    return ops.late_arrival_profile(records(spark, folder, topic))


def latest_reading_per_site(
    spark: SparkSession, folder: str, default_site: str | None = None
) -> DataFrame:
    """Newest reading of every site, for a current-conditions view."""
    return ops.latest_per_site(site_readings(spark, folder, default_site))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, gaps, keyless records and time range."""
    use_utc(spark)
    return ops.partition_offsets(read_table(spark, folder, "topic_messages"))


def message_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields that values carry, per topic and JSON type."""
    return ops.field_inventory(records(spark, folder, None))


def quarantine_report(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Records whose value could not be read fully (batch view of the quarantine)."""
    return ops.quarantined(records(spark, folder, topic))


def heavy_hitter_sites(
    spark: SparkSession,
    folder: str,
    share: float = 0.01,
    error: float = 0.001,
    topic: str = TOPIC,
    method: str = "exact",
) -> DataFrame:
    """Keys that send at least ``share`` of all records.

    ``exact`` counts in Spark's hash aggregate, combined in every task
    before the shuffle: memory per task grows with the distinct keys it
    sees (registered sites) and spills beyond that.  ``sketch`` folds each
    task into a Misra-Gries summary of 1/``error`` counters, for key spaces
    too large to count; its estimates stay within ``error`` of the share.
    """
    from wxlake.operators.sketches import heavy_hitters

    recs = records(spark, folder, topic)
    if method == "exact":
        return ops.heavy_hitters(recs, share)
    sites = recs.select(F.col("key").cast("string").alias("site"))
    return heavy_hitters(sites, "site", share, error)


def approx_distinct_hours_per_site(
    spark: SparkSession, folder: str, default_site: str | None = None, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct UTC hours with readings, per site."""
    recs = records(spark, folder)
    return ops.approx_distinct_hours(recs, default_site_column(recs, default_site), rsd)


def approx_temperature_percentiles(
    spark: SparkSession,
    folder: str,
    default_site: str | None = None,
    probs: tuple[float, ...] = (0.1, 0.5, 0.9),
    rank_error: float = 0.01,
) -> DataFrame:
    """Approximate temperature percentiles per site over finite readings."""
    from wxlake.functions.fixed_point import is_finite

    readings = site_readings(spark, folder, default_site)
    finite = readings.filter(F.col("temperature").isNotNull() & is_finite(F.col("temperature")))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return ops.approx_percentiles(finite, ["site"], "temperature", list(probs), rank_error, names)


def sample_readings_per_site(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.01,
    seed: int = 42,
    default_site: str | None = None,
) -> DataFrame:
    """Reproducible Bernoulli sample of site readings, same fraction per site."""
    return ops.sample_rows(
        site_readings(spark, folder, default_site), ["site", "timestamp"], fraction, seed
    )


# Reference SQL (DuckDB) for partition_offset_summary, over tables registered
# under their names; timestamps are read in UTC.
PARTITION_OFFSET_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       count(*) FILTER (WHERE key IS NULL) AS keyless,
       min(timezone('UTC', "timestamp")) AS first_ts, max(timezone('UTC', "timestamp")) AS last_ts
FROM r GROUP BY 1, 2
"""
