"""The lake ingest and the sink delivery, side by side, while readings are published.

Below ``work``: ``topic``, ``lake`` and ``sinks``.  Each consumer has its own
checkpoint and reads the topic at its own pace.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.schemas import TOPIC_RECORD
from wxlake.sources import api, sinks
from wxlake.sources.topic import read_topic, read_topic_stream
from wxlake.streaming import batches, fan_out, ingest
from wxlake.streaming.runner import Consumer

INDEX = LIST = "weather_data"


def start_consumers(spark: SparkSession, work: str, topic: str, every: str = "1 second") -> list[Consumer]:
    """Start both consumers on the topic below ``work``, which may still be empty."""
    spark.createDataFrame([], TOPIC_RECORD).write.mode("append").parquet(f"{work}/topic")

    def records() -> DataFrame:
        return read_topic_stream(spark, f"{work}/topic", topic=topic)

    lake, delivery = f"{work}/lake-checkpoint", f"{work}/sinks-checkpoint"
    return [
        Consumer(ingest.lake_writer(records(), f"{work}/lake", lake, has_copies=False), lake, every),
        Consumer(
            fan_out.delivery_writer(
                records(), f"{work}/sinks", delivery, index=INDEX, list_key=LIST, console_rows=0, has_copies=False
            ),
            delivery,
            every,
        ),
    ]


def _held(read: Callable[[], DataFrame]) -> int:
    try:
        return read().count()
    except AnalysisException as error:
        if not batches.is_missing(error):
            raise
        return 0


def arrived(spark: SparkSession, work: str) -> int:
    """Readings that every destination holds by now."""
    log = sinks.commit_log(f"{work}/sinks")
    return min(
        _held(lambda: ingest.read_lake(spark, f"{work}/lake")),
        _held(lambda: batches.read(spark, f"{work}/sinks/index/{INDEX}", log)),
        _held(lambda: batches.read(spark, f"{work}/sinks/list/{LIST}", log)),
    )


def publish_to_consumers(
    spark: SparkSession,
    instalments: Iterable[DataFrame],
    work: str,
    *,
    topic: str,
    after_publish: Callable[[], object] = lambda: None,
    patience: float = 600,
) -> None:
    """Publish API responses to running consumers, then stop these.

    The next instalment follows once the last has arrived in every
    destination.  A consumer that fails, or delivers nothing new for
    ``patience`` seconds, is an error.
    """
    consumers = start_consumers(spark, work, topic)
    try:
        for responses in instalments:
            api.publish(responses, f"{work}/topic", f"{work}/failed", topic=topic)
            after_publish()
            published = read_topic(spark, f"{work}/topic", topic=topic).count()
            held, since = -1, time.monotonic()
            while (now := arrived(spark, work)) < published:
                for consumer in consumers:
                    consumer.check()
                if now > held:
                    held, since = now, time.monotonic()
                if time.monotonic() - since > patience:
                    raise TimeoutError(f"{now} of {published} readings arrived everywhere")
                time.sleep(0.5)
    finally:
        _stop_all(consumers)


def _stop_all(consumers: list[Consumer]) -> None:
    """Stop every consumer, also if stopping one of them fails."""
    if consumers:
        try:
            consumers[0].stop()
        finally:
            _stop_all(consumers[1:])


def read_destinations(spark: SparkSession, work: str) -> DataFrame:
    """The readings in the lake, the index and the list, by ``destination``."""
    log = sinks.commit_log(f"{work}/sinks")
    found = ingest.read_lake(spark, f"{work}/lake").select(F.lit("lake").alias("destination"), "*")
    for name, path in (("index", f"index/{INDEX}"), ("list", f"list/{LIST}")):
        documents = sinks.read_documents(spark, f"{work}/sinks/{path}", log)
        readings = ingest.lake_rows(documents.select(F.col("payload").alias("value")))
        found = found.unionByName(readings.select(F.lit(name).alias("destination"), "*"))
    return found
