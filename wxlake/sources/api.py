"""The weather API: polling every registered site, and publishing readings.

Polling runs as ``mapInPandas`` over the registry, so concurrency is the
number of partitions; the API key is read inside the task from the
environment and never enters a column or a log line.  Task retries repeat
requests, so responses are stored before anything reuses them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.observation import encode_observation
from wxlake.operators.api import extract_observation, keep_successful
from wxlake.schemas import API_RESPONSE, MEASURES
from wxlake.sources.topic import write_topic

RESPONSE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in API_RESPONSE.fields)


def http_transport(
    base_url: str, key_variable: str = "WEATHER_API_KEY", timeout: float = 10.0
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A transport that GETs ``base_url?location=<lat>,<lon>&apikey=<key>``."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.error
        import urllib.request

        key = os.environ.get(key_variable, "")
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for lat, lon in zip(pdf["latitude"], pdf["longitude"]):
                url = f"{base_url}?location={lat},{lon}&apikey={key}"
                times.append(pd.Timestamp.now(tz="UTC"))
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        statuses.append(resp.status)
                        bodies.append(resp.read().decode("utf-8", "replace"))
                except urllib.error.HTTPError as err:
                    statuses.append(err.code)
                    bodies.append(err.read().decode("utf-8", "replace"))
                except Exception:
                    statuses.append(None)
                    bodies.append(None)
            yield pd.DataFrame(
                {
                    "response_id": pd.Series([None] * len(pdf), dtype="Int64"),
                    "site_code": pdf["site_code"],
                    "latitude": pdf["latitude"],
                    "longitude": pdf["longitude"],
                    "requested_at": times,
                    "attempt": 1,
                    "status_code": pd.Series(statuses, dtype="Int64"),
                    "body": bodies,
                }
            )

    return fetch


def fetch_responses(
    locations: DataFrame,
    transport: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    partitions: int = 8,
) -> DataFrame:
    """One raw response per registered site, with its status."""
    sites = locations.select("site_code", "latitude", "longitude").repartition(partitions)
    out = sites.mapInPandas(transport, RESPONSE_DDL)
    return out.withColumn("response_id", F.xxhash64("site_code", "requested_at"))


def retry_failed(
    responses: DataFrame,
    locations: DataFrame,
    transport: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    partitions: int = 8,
) -> DataFrame:
    """Poll again, as attempt 2, every site whose attempt-1 response failed.

    Meant to run a few minutes after the first pass (the schedule waits,
    not the tasks), so no executor sleeps between attempts.
    """
    failed = responses.filter((F.col("attempt") == 1) & ~F.coalesce(F.col("status_code") == 200, F.lit(False)))
    sites = locations.join(failed.select("site_code").distinct(), "site_code", "left_semi")
    return fetch_responses(sites, transport, partitions).withColumn("attempt", F.lit(2))


def replay_responses(locations: DataFrame, stored: DataFrame) -> DataFrame:
    """Responses answered from stored ones: each site's latest stored response
    (no response for a site that was never polled)."""
    latest = stored.groupBy("site_code").agg(
        F.max(F.struct("requested_at", "response_id", "attempt", "status_code", "body")).alias("r")
    )
    j = locations.select("site_code", "latitude", "longitude").join(latest, "site_code", "left")
    return j.select(
        F.col("r.response_id").alias("response_id"),
        "site_code",
        "latitude",
        "longitude",
        F.col("r.requested_at").alias("requested_at"),
        F.coalesce(F.col("r.attempt"), F.lit(1)).alias("attempt"),
        F.col("r.status_code").alias("status_code"),
        F.col("r.body").alias("body"),
    )


#: What is kept of a failed response.
FAILED_COLUMNS = ["response_id", "site_code", "requested_at", "attempt", "status_code"]


def publish(
    responses: DataFrame,
    topic_path: str,
    failed_path: str,
    *,
    topic: str = "weather_obs",
    published_at: Column | None = None,
) -> DataFrame:
    """Publish each status-200 response as one keyless JSON record.

    Failed responses (any other status, or none) go to ``failed_path`` with
    their status.  Returns the extracted readings that were published.
    """
    ok, failed = keep_successful(responses)
    failed.select(*FAILED_COLUMNS).write.mode("append").parquet(failed_path)
    readings = extract_observation(ok)
    messages = readings.select("response_id", encode_observation(*MEASURES, "timestamp").alias("value"))
    write_topic(messages, topic_path, topic, order_by=["response_id"], published_at=published_at)
    return readings
