"""API responses followed as they are stored, each reading published once.

Below ``root``: ``topic`` (records in message-bus layout), ``readings`` (what
was published, by response), ``failed`` (responses without status 200) and
``ends`` (each topic partition's last offset, where the next micro-batch goes
on).  A micro-batch writes all four and then commits them together, so one that
is repeated after a crash adds nothing; :func:`read_published` and its like see
committed rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wxlake.functions.observation import encode_observation
from wxlake.operators.api import extract_observation, keep_successful
from wxlake.schemas import API_RESPONSE, MEASURES, TOPIC_RECORD
from wxlake.sources.api import FAILED_COLUMNS
from wxlake.sources.topic import next_records
from wxlake.streaming import batches
from wxlake.streaming.runner import run

_ENDS = T.StructType([TOPIC_RECORD["partition"], TOPIC_RECORD["offset"]])


def store_responses(responses: DataFrame, folder: str, at_most: int = 100_000) -> None:
    """Add responses to a folder that is followed, in files of ``at_most`` each."""
    rows = responses.select(*API_RESPONSE.names)
    rows.write.mode("append").option("maxRecordsPerFile", int(at_most)).parquet(folder)


def follow_responses(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    *,
    topic: str,
    partitions: int = 12,
    max_files: int = 1,
    every: str = "5 seconds",
    duration: float | None = None,
) -> StreamingQuery:
    """Publish every response in ``folder`` that no earlier run on ``checkpoint`` has.

    Responses may arrive in any order.  A micro-batch takes ``max_files`` files,
    so at most that many times the responses that :func:`store_responses` puts
    into one.  Each file is read by one task: for large arrivals, store smaller
    files and take as many at a time as there are cores, or more.
    """
    log = f"{root}/commits"

    def publish(responses: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, log, batch_id):
            return
        responses = responses.persist()
        try:
            write(responses, batch_id, batches.new_attempt())
        finally:
            responses.unpersist()

    def write(responses: DataFrame, batch_id: int, attempt: str) -> None:
        ok, failed = keep_successful(responses)
        readings = extract_observation(ok)
        value = encode_observation(*MEASURES, "timestamp").alias("value")
        messages = readings.select(F.lit(None).cast("binary").alias("key"), "response_id", value)
        ends = batches.read_one(spark, f"{root}/ends", log, batch_id - 1, _ENDS)
        if ends is None:  # the first micro-batch, or the first since ends are kept
            ends = batches.read(spark, f"{root}/topic", log, TOPIC_RECORD).select(*_ENDS.names)
        records = next_records(messages, ends, topic, partitions, ["response_id"])
        batches.write(records, f"{root}/topic", batch_id, attempt)
        added = spark.read.schema(_ENDS).parquet(batches.folder(f"{root}/topic", batch_id, attempt))
        ends = ends.union(added).groupBy("partition").agg(F.max("offset").alias("offset"))
        batches.write(ends.coalesce(1), f"{root}/ends", batch_id, attempt)
        batches.write(readings, f"{root}/readings", batch_id, attempt)
        batches.write(failed.select(*FAILED_COLUMNS), f"{root}/failed", batch_id, attempt)
        batches.commit(spark, log, batch_id, attempt)

    stream = spark.readStream.schema(API_RESPONSE).option("maxFilesPerTrigger", max_files).parquet(folder)
    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run(writer, every, duration)


def read_published(spark: SparkSession, root: str, what: str = "readings") -> DataFrame:
    """Committed rows of ``readings``, ``failed`` or ``topic``."""
    return batches.read(spark, f"{root}/{what}", f"{root}/commits").drop("batch")
