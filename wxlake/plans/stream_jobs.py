"""Streaming and delivery jobs over the stored topic export.

The stored ``topic_messages`` table stands in for the broker: jobs read it
as a file stream from its first record, run until it is drained, and return
what their sinks hold.  Every run writes below a fresh folder of the shared
work root.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.config import fresh_dir, use_utc
from wxlake.operators.difference import differing_rows
from wxlake.operators.topic import weather_records
from wxlake.plans.topic_jobs import TOPIC, records, resolve_default_site
from wxlake.schemas import KEYED_READING, OBSERVATION_COLUMNS
from wxlake.sources import api as api_source
from wxlake.sources import sinks
from wxlake.sources.tables import read_table, table_path
from wxlake.sources.topic import read_topic_stream
from wxlake.streaming import backfill as bf
from wxlake.streaming import fan_out as fo
from wxlake.streaming import ingest, live, state, views
from wxlake.streaming.merged import MergedTable
from wxlake.streaming.runner import input_rows, with_retry

log = logging.getLogger(__name__)


def _stream(spark: SparkSession, location: str, topic: str | None = TOPIC, max_per_trigger=None):
    use_utc(spark)
    return read_topic_stream(spark, location, topic=topic, max_per_trigger=max_per_trigger)


def _topic(folder: str) -> str:
    return table_path(folder, "topic_messages")


def run_ingest(
    spark: SparkSession,
    topic_location: str,
    lake_path: str,
    checkpoint: str,
    *,
    topic: str = TOPIC,
    every: str = "5 seconds",
    duration: float | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the topic into the lake, then re-read the lake and report its
    row count against the records the stream read."""
    query = ingest.ingest_to_lake(
        _stream(spark, topic_location, topic, max_per_trigger), lake_path, checkpoint,
        every=every, duration=duration,
    )
    report = ingest.verify_ingest(spark, lake_path, input_rows(query)).first()
    log.info("lake holds %s rows; the stream read %s records", report["lake_rows"], report["records_read"])
    return ingest.read_lake(spark, lake_path)


def ingest_topic_to_lake(
    spark: SparkSession, folder: str, topic: str = TOPIC, duration: float | None = None
) -> DataFrame:
    """Stream the topic into a checkpointed Parquet lake; returns the lake."""
    work = fresh_dir(spark, "ingest")
    return run_ingest(spark, _topic(folder), f"{work}/lake", f"{work}/checkpoint", topic=topic, duration=duration)


def ingest_verification(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Ingest the topic, then compare the lake's row count with the records
    the stream read and with the distinct records of the topic."""
    work = fresh_dir(spark, "verify")
    query = ingest.ingest_to_lake(
        _stream(spark, _topic(folder), topic), f"{work}/lake", f"{work}/checkpoint"
    )
    distinct = weather_records(read_table(spark, folder, "topic_messages"), topic).count()
    report = ingest.verify_ingest(spark, f"{work}/lake", distinct)
    return report.withColumn("stream_input_rows", F.lit(input_rows(query)).cast("long"))


def topic_lake_difference(spark: SparkSession, folder: str, lake: DataFrame, topic: str = TOPIC, most: int = 100_000) -> DataFrame:
    """Readings that ``lake`` holds more or less often than the topic has sent them.

    Readings are compared by their six fields.  More than about ``most`` of
    them are an error, never an incomplete list.
    """
    sent = ingest.lake_rows(records(spark, folder, topic))
    found = differing_rows(sent, lake, OBSERVATION_COLUMNS, most=most)
    return found.withColumnsRenamed({"expected_rows": "topic_rows", "actual_rows": "lake_rows"})


def quarantine_malformed_messages(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Ingest with a quarantine of unreadable records; returns the quarantine."""
    work = fresh_dir(spark, "quarantine")
    ingest.ingest_with_quarantine(
        _stream(spark, _topic(folder), topic), f"{work}/lake", f"{work}/quarantine", f"{work}/checkpoint"
    )
    quarantine = ingest.read_committed(spark, f"{work}/quarantine", f"{work}/lake")
    return quarantine.select("topic", "partition", "offset", "value", "reason")


def run_fan_out(spark: SparkSession, topic_location: str, root: str, topic: str = TOPIC) -> None:
    fo.fan_out(_stream(spark, topic_location, topic), root, f"{root}/_checkpoint")


def fan_out_to_sinks(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Deliver every record to the index, list and console sinks; returns
    the documents each sink holds."""
    root = fresh_dir(spark, "sinks")
    run_fan_out(spark, _topic(folder), root, topic)
    return sinks.read_sinks(spark, root, "weather_data", "weather_data")


def sink_arrival(spark: SparkSession, root: str, pattern: str = "weather*", settle_seconds: float = 1.0) -> DataFrame:
    """Named sinks matching ``pattern`` and their document counts.

    Waits ``settle_seconds`` first; any failure is logged and gives an empty
    result, so a scheduled cycle never fails on this check.
    """
    time.sleep(settle_seconds)
    try:
        return sinks.sink_inventory(spark, root, pattern)
    except Exception:
        log.warning("sink arrival check failed", exc_info=True)
        return spark.createDataFrame([], "kind string, name string, documents bigint")


def check_sink_arrival(
    spark: SparkSession, folder: str, pattern: str = "weather*", settle_seconds: float = 1.0
) -> DataFrame:
    """Fan the topic out, then list the matching sinks with their counts."""
    root = fresh_dir(spark, "sinks")
    run_fan_out(spark, _topic(folder), root)
    return sink_arrival(spark, root, pattern, settle_seconds)


def publish_readings(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Publish status-200 responses as topic records; returns what was published."""
    use_utc(spark)
    work = fresh_dir(spark, "publish")
    responses = read_table(spark, folder, "api_responses")
    return api_source.publish(responses, f"{work}/topic", f"{work}/failed", topic=topic)


def poll_publish_ingest_cycle(spark: SparkSession, folder: str, topic: str = TOPIC, retries: int = 1) -> DataFrame:
    """Publish stored responses, deliver them to the sinks, then ingest the topic.

    Each step is retried after a failure.  Every attempt to publish writes a
    topic folder of its own, so a failed one leaves no records behind.  The
    sinks' arrival is checked whatever came of publishing and never fails the
    cycle; publishing and the ingest do.
    """
    use_utc(spark)
    work = fresh_dir(spark, "cycle")
    responses = read_table(spark, folder, "api_responses")

    def publish() -> str:
        target = fresh_dir(spark, "cycle-topic")
        api_source.publish(responses, target, f"{target}-failed", topic=topic)
        return target

    try:
        published = with_retry(publish, retries=retries, name="publish")
        try:
            run_fan_out(spark, published, f"{work}/sinks")
        except Exception:
            log.warning("delivery to the sinks failed", exc_info=True)
    finally:
        log.info("sinks after publish: %s", arrived_sinks(spark, f"{work}/sinks"))
    return with_retry(
        lambda: run_ingest(spark, published, f"{work}/lake", f"{work}/checkpoint", topic=topic),
        retries=retries, name="ingest",
    )


def arrived_sinks(spark: SparkSession, root: str) -> list:
    """The sinks with their counts, or nothing if they can't be read."""
    try:
        return sink_arrival(spark, root).collect()
    except Exception:
        log.warning("sink arrival check failed", exc_info=True)
        return []


def run_live_consumers(
    spark: SparkSession, folder: str, topic: str = TOPIC, instalments: int = 2, patience: float = 600
) -> DataFrame:
    """Publish stored responses while the lake ingest and the sink delivery are running.

    Both consumers start before anything is published and run until they are
    stopped.  Responses are published in ``instalments``; each follows once
    the one before has arrived everywhere.  Returns the readings that the lake, the
    index and the list hold afterwards.
    """
    use_utc(spark)
    work = fresh_dir(spark, "live")
    responses = read_table(spark, folder, "api_responses")
    share = F.pmod(F.xxhash64("response_id"), F.lit(instalments))
    parts = [responses.where(share == number) for number in range(instalments)]
    live.publish_to_consumers(
        spark, parts, work, topic=topic, patience=patience,
        after_publish=lambda: log.info("sinks after publish: %s", arrived_sinks(spark, f"{work}/sinks")),
    )
    return live.read_destinations(spark, work)


def fetch_responses(
    spark: SparkSession,
    folder: str,
    base_url: str | None = None,
    partitions: int = 8,
    store: str | None = None,
) -> DataFrame:
    """Poll every registered site once and store each raw response.

    Responses come from the weather service when ``base_url`` is given,
    else from the stored responses.  They are appended to ``store`` before
    anything reads them, so a task retry never repeats a stored request;
    returns the responses as stored.
    """
    use_utc(spark)
    sites = read_table(spark, folder, "poll_locations")
    if base_url:
        fetched = api_source.fetch_responses(sites, api_source.http_transport(base_url), partitions)
    else:
        fetched = api_source.replay_responses(sites, read_table(spark, folder, "api_responses"))
    store = store or fresh_dir(spark, "responses")
    fetched.write.mode("append").parquet(store)
    return spark.read.schema(api_source.RESPONSE_DDL).parquet(store)


def maintain_site_readings(
    spark: SparkSession, location: str, default_site: str, max_per_trigger: int | None = None, merge_after: int = 20
) -> DataFrame:
    """Stream a topic into a table of one reading per site and reading time, merged as it grows."""
    work = fresh_dir(spark, "merged-readings")
    table = MergedTable(spark, f"{work}/table", KEYED_READING, ["site", "timestamp"])
    stream = _stream(spark, location, max_per_trigger=max_per_trigger)
    views.keyed_readings(stream, default_site, table, f"{work}/checkpoint", merge_after=merge_after)
    return table.read()


def _hourly_windows(
    spark: SparkSession, folder: str, default_site: str | None, delay: str, max_per_trigger: int | None
) -> DataFrame:
    """All hourly windows of the drained topic, the last of them closed by a clock tick."""
    site = resolve_default_site(records(spark, folder), default_site)
    work = fresh_dir(spark, "hourly-means")

    def consume() -> None:
        clock = views.start_clock(spark, f"{work}/clock")
        stream = _stream(spark, _topic(folder), max_per_trigger=max_per_trigger)
        views.hourly_site_means(stream, site, f"{work}/out", f"{work}/checkpoint", clock=clock, delay=delay)

    consume()
    views.tick(spark, f"{work}/clock")
    consume()
    return spark.read.schema(views.HOURLY_MEANS).parquet(f"{work}/out")


def stream_hourly_site_means(
    spark: SparkSession,
    folder: str,
    default_site: str | None = None,
    delay: str = "2 hours",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly mean temperature per site over event time with a watermark.

    After the topic is drained the job's own clock ticks to the end of time,
    which closes and emits every remaining window.
    """
    return _hourly_windows(spark, folder, default_site, delay, max_per_trigger).drop("latest")


def stream_window_flush(
    spark: SparkSession,
    folder: str,
    default_site: str | None = None,
    delay: str = "2 hours",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The newest hourly windows, which stay open when the topic is drained until the clock ticks.

    Fails if the tick leaves a window open.
    """
    windows = _hourly_windows(spark, folder, default_site, delay, max_per_trigger)
    return views.last_windows(windows, delay).drop("latest")


def stream_dedupe_readings(spark: SparkSession, folder: str, default_site: str | None = None) -> DataFrame:
    """Each site and reading time passed once; returns the passed rows."""
    site = resolve_default_site(records(spark, folder), default_site)
    work = fresh_dir(spark, "dedupe")
    views.dedupe_readings(_stream(spark, _topic(folder)), site, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_latest_per_site(spark: SparkSession, folder: str, default_site: str | None = None) -> DataFrame:
    """Current conditions per site, maintained by the stream."""
    site = resolve_default_site(records(spark, folder), default_site)
    work = fresh_dir(spark, "latest")
    views.latest_per_site(_stream(spark, _topic(folder)), site, f"{work}/table", f"{work}/checkpoint")
    return state.read_current(spark, f"{work}/table", ["site"])


def stream_site_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and malformed values per topic, key and record hour."""
    work = fresh_dir(spark, "hourly-counts")
    views.site_hourly_counts(_stream(spark, _topic(folder), None), f"{work}/table", f"{work}/checkpoint")
    return state.read_current(spark, f"{work}/table", ["topic", "site", "hour_start"])


def backfill_offset_range(
    spark: SparkSession, folder: str, ranges: dict[int, tuple[int, int]] | None = None, topic: str = TOPIC
) -> DataFrame:
    """Re-ingest offset ranges into a side table.

    Without ``ranges`` every partition is read from the lower median of its
    offsets to its end.
    """
    use_utc(spark)
    if ranges is None:
        ranges = bf.lower_median_ranges(weather_records(read_table(spark, folder, "topic_messages"), topic))
    side = fresh_dir(spark, "backfill")
    return bf.backfill(spark, ranges, side, location=_topic(folder), topic=topic).select(
        "partition", "offset", "temperature", "humidity", "windSpeed", "cloudCover", "rainIntensity", "timestamp"
    )



