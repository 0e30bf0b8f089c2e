"""Transforms over message-topic records.

Inputs are records in Kafka's column layout.  Most jobs first keep one row
per record (:func:`wxlake.sources.topic.distinct_records`), then parse each
value as an observation.  A keyless record comes from the legacy producer,
which polls one site; jobs that need a site for it take ``default_site``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.jsonvalues import json_type, object_fields, parse_json_value
from wxlake.functions.observation import (
    CORRUPT,
    parse_observation,
    parse_observation_checked,
    site_of_key,
    value_text,
)
from wxlake.schemas import MEASURES
from wxlake.sources.topic import distinct_records

READING_COLUMNS = ["site", "timestamp", *MEASURES, "partition", "offset", "copies"]


def weather_records(topic_df: DataFrame, topic: str | None = "weather_obs") -> DataFrame:
    """Distinct records of one topic (all topics when ``topic`` is None)."""
    if topic is not None:
        topic_df = topic_df.filter(F.col("topic") == topic)
    return distinct_records(topic_df)


def most_frequent_key(records: DataFrame) -> str | None:
    """The key carried by the most records (ties: the smallest), as text."""
    row = (
        records.filter(F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("site"))
        .count()
        .orderBy(F.desc("count"), F.asc("site"))
        .first()
    )
    return row["site"] if row else None


def most_frequent_key_column(records: DataFrame) -> Column:
    """The most frequent key (ties: the smallest) as a scalar subquery, so
    the lookup runs inside the query that uses it."""
    top = (
        records.filter(F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("site"))
        .count()
        .orderBy(F.desc("count"), F.asc("site"))
        .limit(1)
        .select("site")
    )
    return top.scalar()


def parsed_records(records: DataFrame, default_site: str | Column | None = None) -> DataFrame:
    """Each record with its site and its value parsed as an observation."""
    obs = parse_observation(value_text(F.col("value")))
    return records.select(
        site_of_key(F.col("key"), default_site).alias("site"),
        "partition",
        "offset",
        F.col("timestamp").alias("record_ts"),
        *[obs[m].alias(m) for m in MEASURES],
        obs["timestamp"].alias("timestamp"),
    )


def site_readings(records: DataFrame, default_site: str | Column | None) -> DataFrame:
    """One reading per (site, reading time).

    ``records`` are distinct records.  The record with the smallest
    (partition, offset) supplies the measures; ``copies`` counts the
    records that reported the reading, resends included.  Records without
    a reading time are left out.
    """
    p = parsed_records(records, default_site).filter(F.col("timestamp").isNotNull())
    g = p.groupBy("site", "timestamp").agg(
        F.min(F.struct("partition", "offset", *MEASURES)).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(
        "site",
        "timestamp",
        *[F.col(f"first.{m}").alias(m) for m in MEASURES],
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "copies",
    )


def site_readings_one_shuffle(topic_rows: DataFrame, default_site: str | Column | None) -> DataFrame:
    """:func:`site_readings` over rows that may hold copies, with one shuffle.

    Values are parsed in the scan tasks and rows are shuffled once, by (site,
    reading time): copies of a record meet in the same task and are dropped
    there, so the shuffle carries parsed fields instead of raw values.  This
    suits topics stored in many files; with very few input files the scan
    tasks, and so the parsing, are few.
    """
    obs = parse_observation(value_text(F.col("value")))
    p = topic_rows.select(
        site_of_key(F.col("key"), default_site).alias("site"),
        obs["timestamp"].alias("timestamp"),
        "topic",
        "partition",
        "offset",
        *[obs[m].alias(m) for m in MEASURES],
    ).filter(F.col("timestamp").isNotNull())
    distinct = (
        p.repartition("site", "timestamp")
        .groupBy("site", "timestamp", "topic", "partition", "offset")
        .agg(*[F.first(m).alias(m) for m in MEASURES])
    )
    g = distinct.groupBy("site", "timestamp").agg(
        F.min(F.struct("partition", "offset", *MEASURES)).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(
        "site",
        "timestamp",
        *[F.col(f"first.{m}").alias(m) for m in MEASURES],
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "copies",
    )


def latest_per_site(readings: DataFrame) -> DataFrame:
    """The reading with the greatest time of every site."""
    rest = [c for c in readings.columns if c not in ("site", "timestamp")]
    g = readings.groupBy("site").agg(F.max(F.struct("timestamp", *rest)).alias("last"))
    return g.select("site", *[F.col(f"last.{c}").alias(c) for c in ["timestamp", *rest]])


def site_activity(records: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """Per key: records, resends, distinct readings, late records, time range.

    One pass: records are first grouped by (key, value), which counts
    resends (equal values of one key) and late records; equal values carry
    the same reading time, so the per-key step takes distinct readings and
    the time range from those groups.
    """
    obs = parse_observation(value_text(F.col("value")))
    late = F.col("timestamp") > obs["timestamp"] + F.expr(
        f"INTERVAL {int(late_after_minutes)} MINUTES"
    )
    by_value = records.groupBy(F.col("key").cast("string").alias("site"), "value").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(late, 1).otherwise(0)).alias("_late"),
        F.first(obs["timestamp"]).alias("_reading"),
    )
    return by_value.groupBy("site").agg(
        F.sum("_n").cast("long").alias("records"),
        F.sum(F.col("_n") - 1).cast("long").alias("resent"),
        F.countDistinct("_reading").alias("readings"),
        F.sum("_late").cast("long").alias("late"),
        F.min("_reading").alias("first_reading"),
        F.max("_reading").alias("last_reading"),
    )


# Lag bands between reading time and record time, as (name, lower bound in
# seconds, inclusive); the first band takes every negative lag.
LAG_BANDS = [
    ("negative", None),
    ("under_1m", 0),
    ("1m_10m", 60),
    ("10m_1h", 600),
    ("1h_1d", 3600),
    ("over_1d", 86400),
]


def late_arrival_profile(records: DataFrame) -> DataFrame:
    """Records and greatest lag per key and lag band."""
    obs = parse_observation(value_text(F.col("value")))
    lag_us = F.unix_micros(F.col("timestamp")) - F.unix_micros(obs["timestamp"])
    base = records.select(
        F.col("key").cast("string").alias("site"), lag_us.alias("lag_us")
    ).filter(F.col("lag_us").isNotNull())
    band = F.lit(LAG_BANDS[0][0])
    for name, lower in LAG_BANDS[1:]:
        band = F.when(F.col("lag_us") >= F.lit(lower * 1_000_000), F.lit(name)).otherwise(band)
    return (
        base.withColumn("band", band)
        .groupBy("site", "band")
        .agg(F.count(F.lit(1)).alias("records"), F.max("lag_us").alias("_max_us"))
        .select(
            "site",
            "band",
            "records",
            F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        )
    )


def partition_offsets(topic_df: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, gaps, keyless records, time range."""
    r = distinct_records(topic_df)
    return (
        r.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum(F.when(F.col("key").isNull(), 1).otherwise(0)).cast("long").alias("keyless"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
        .select(
            "topic", "partition", "records", "min_offset", "max_offset", "gaps",
            "keyless", "first_ts", "last_ts",
        )
    )


def field_inventory(records: DataFrame) -> DataFrame:
    """Top-level fields carried by record values, by topic and JSON type.

    Values that are not one JSON object form one row per topic with field
    null and type ``invalid``.
    """
    fields = object_fields(parse_json_value(value_text(F.col("value"))))
    base = records.select("topic", F.col("timestamp").alias("ts"), fields.alias("fields"))
    valid = base.filter(F.col("fields").isNotNull()).select(
        "topic", "ts", F.explode("fields").alias("field", "v")
    ).select("topic", "ts", "field", json_type(F.col("v")).alias("json_type"))
    invalid = base.filter(F.col("fields").isNull()).select(
        "topic", "ts", F.lit(None).cast("string").alias("field"), F.lit("invalid").alias("json_type")
    )
    return (
        valid.unionByName(invalid)
        .groupBy("topic", "field", "json_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def classify_faults(records: DataFrame) -> DataFrame:
    """Each record with ``reason``: malformed_json, bad_field or null.

    malformed_json: a non-empty value that is not one JSON object.
    bad_field: an object in which a schema field holds a value that cannot
    become its type.  Missing keys, nulls, unknown keys, "NaN", huge numbers
    and epoch-second times are not faults.
    """
    text = value_text(F.col("value"))
    checked = parse_observation_checked(text)
    is_obj = object_fields(parse_json_value(text)).isNotNull()
    reason = F.when(
        text.isNotNull() & (F.length(text) > 0) & ~is_obj, F.lit("malformed_json")
    ).when(is_obj & checked[CORRUPT].isNotNull(), F.lit("bad_field"))
    return records.withColumn("reason", reason)


def quarantined(records: DataFrame) -> DataFrame:
    """Records whose value could not be read fully, with raw text and reason."""
    return (
        classify_faults(records)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", value_text(F.col("value")).alias("value"), "reason")
    )


def heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys sending at least ``share`` of all records, most active first.

    Counts are combined map-side, one counter per key and task, so the
    shuffle carries one row per key per task whatever the skew; the counts
    are exact and so within any error bound.  The total is a scalar subquery,
    so no task ever holds every key's count.
    """
    counts = records.groupBy(F.col("key").cast("string").alias("site")).agg(
        F.count(F.lit(1)).alias("records_estimate")
    )
    total = records.agg(F.count(F.lit(1))).scalar()
    return (
        counts.filter(F.col("records_estimate") >= F.lit(share) * total)
        .orderBy(F.desc("records_estimate"), F.asc_nulls_first("site"))
    )


def approx_distinct_hours(
    records: DataFrame, default_site: str | Column | None, rsd: float = 0.01
) -> DataFrame:
    """Per site: records with a reading time and a HyperLogLog++ estimate of
    the distinct UTC hours they cover."""
    p = parsed_records(records, default_site).filter(F.col("timestamp").isNotNull())
    return p.groupBy("site").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.date_trunc("hour", "timestamp"), rsd).alias("hours_estimate"),
    )


def approx_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    probs: list[float],
    rank_error: float,
    names: list[str],
) -> DataFrame:
    """Greenwald-Khanna percentiles per group, with rank error well inside
    ``rank_error``; values are taken from the data."""
    accuracy = max(100, int(math.ceil(10.0 / rank_error)))
    v = F.col(value).cast("double")
    g = df.groupBy(*group_cols).agg(
        F.count(v).alias("n_values"),
        F.percentile_approx(v, list(probs), accuracy).alias("_q"),
    )
    return g.select(
        *group_cols,
        "n_values",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )


def sample_rows(df: DataFrame, key_cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row key and the seed, so the same input and
    seed give the same sample whatever the partitioning.
    """
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(int(seed)))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))
    return df.filter(u < F.lit(float(fraction)))
