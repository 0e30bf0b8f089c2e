"""Transforms over stored API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.observation import body_observation


def is_success(status) -> object:
    """True for status 200; false for any other status and for no response."""
    return F.coalesce(status == 200, F.lit(False))


def keep_successful(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into (status 200, everything else)."""
    ok = is_success(F.col("status_code"))
    return responses.filter(ok), responses.filter(~ok)


def extract_observation(ok: DataFrame) -> DataFrame:
    """The five measures (double) and the reading-time text of each body.

    A missing key, an explicit null or a non-number gives null for that
    field; ``{}``, ``{"data": null}``, empty, truncated or non-object bodies
    give six nulls and the row is kept.
    """
    return ok.select("response_id", "site_code", *body_observation(F.col("body")))


def status_daily(responses: DataFrame) -> DataFrame:
    """Requests per site, UTC day and status, with their share of the day."""
    counts = responses.groupBy(
        "site_code", F.to_date("requested_at").alias("date"), "status_code"
    ).agg(F.count(F.lit(1)).alias("requests"))
    day = Window.partitionBy("site_code", "date")
    return counts.withColumn(
        "share", (F.col("requests") / F.sum("requests").over(day)).cast("double")
    )


def retry_outcomes(responses: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Retries counted by the status of the failure they repeat and their own.

    A retry (attempt 2) is paired with the latest attempt-1 request of its
    site that is earlier and at most ``within_minutes`` before it.  The
    pairing is an as-of join on time buckets as wide as the window: each
    retry meets only the first attempts of its own and the previous bucket,
    so a busy site never forms one large group.
    """
    width_us = int(within_minutes) * 60 * 1_000_000

    def bucket(c):
        return F.floor(F.unix_micros(c) / F.lit(width_us)).cast("long")

    retries = responses.filter(F.col("attempt") == 2).select(
        "response_id", "site_code", F.col("requested_at").alias("r_at"),
        F.col("status_code").alias("r_status"),
    )
    firsts = responses.filter(F.col("attempt") == 1).select(
        "site_code", F.col("requested_at").alias("o_at"),
        F.col("status_code").alias("o_status"), bucket(F.col("requested_at")).alias("b"),
    )
    probes = retries.select(
        "response_id", "site_code", "r_at",
        F.explode(F.array(bucket(F.col("r_at")), bucket(F.col("r_at")) - 1)).alias("b"),
    )
    window = F.expr(f"INTERVAL {int(within_minutes)} MINUTES")
    pairs = probes.join(firsts, ["site_code", "b"]).filter(
        (F.col("o_at") < F.col("r_at")) & (F.col("o_at") >= F.col("r_at") - window)
    )
    best = pairs.groupBy("response_id").agg(
        F.max(F.struct("o_at", F.col("o_status").isNull().alias("_none"), "o_status")).alias("orig")
    )
    paired = retries.join(best, "response_id", "left")
    original = (
        F.when(F.col("orig").isNull(), F.lit("unmatched"))
        .when(F.col("orig.o_status").isNull(), F.lit("none"))
        .otherwise(F.col("orig.o_status").cast("string"))
    )
    retry = F.coalesce(F.col("r_status").cast("string"), F.lit("none"))
    return paired.groupBy(original.alias("original_status"), retry.alias("retry_status")).agg(
        F.count(F.lit(1)).alias("retries")
    )


def poll_completeness(responses: DataFrame, expected: int = 12) -> DataFrame:
    """Per site and UTC day: polls, retries, successes against ``expected``."""
    ok = F.sum(F.when(is_success(F.col("status_code")), 1).otherwise(0)).cast("long")
    g = responses.groupBy("site_code", F.to_date("requested_at").alias("date")).agg(
        F.sum(F.when(F.col("attempt") == 1, 1).otherwise(0)).cast("long").alias("requests"),
        F.sum(F.when(F.col("attempt") == 2, 1).otherwise(0)).cast("long").alias("retries"),
        ok.alias("ok"),
    )
    return g.select(
        "site_code", "date", "requests", "retries", "ok",
        F.lit(int(expected)).alias("expected"),
        (F.least(F.col("ok"), F.lit(expected)) / F.lit(float(expected))).alias("completeness"),
    )


def site_coverage(registry: DataFrame, responses: DataFrame, records: DataFrame) -> DataFrame:
    """Per site code seen in the registry, the API responses or the topic
    keys: whether it is registered, its requests and successes, and its
    topic records.  Sites polled but never published, or publishing without
    being registered, stand out."""
    reg = registry.select("site_code").distinct().withColumn("registered", F.lit(True))
    api = responses.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(is_success(F.col("status_code")), 1).otherwise(0)).cast("long").alias("ok_responses"),
    )
    topic = (
        records.filter(F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("site_code"))
        .agg(F.count(F.lit(1)).alias("topic_records"))
    )
    j = reg.join(api, "site_code", "full_outer").join(topic, "site_code", "full_outer")
    return j.select(
        "site_code",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("ok_responses", F.lit(0)).cast("long").alias("ok_responses"),
        F.coalesce("topic_records", F.lit(0)).cast("long").alias("topic_records"),
    )
