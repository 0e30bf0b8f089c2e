"""The message topic, read from Kafka or from Parquet files in Kafka's layout.

Records carry Spark's Kafka columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  A folder (or a
single exported file) of Parquet in that layout stands in for the broker:
the same jobs run on it in batch and as a file stream, and a producer
(:func:`write_topic`) appends to it with per-partition offsets.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators.keys import consecutive_ids
from wxlake.schemas import TOPIC_RECORD

RECORD_KEY = ["topic", "partition", "offset"]


def stream_path(location: str) -> str:
    """Path for Spark's file stream source.

    The file source lists a folder or a glob; a single exported file is
    turned into a glob that matches just that file.
    """
    location = location.rstrip("/")
    if location.endswith(".parquet"):
        return f"{location[:-1]}[{location[-1]}]"
    return location


def read_topic(
    spark: SparkSession,
    location: str | None = None,
    *,
    servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Batch read of every record of ``topic`` (all topics if None)."""
    if servers:
        df = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
            .load()
        )
    else:
        df = spark.read.schema(TOPIC_RECORD).parquet(location)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return df


def read_topic_stream(
    spark: SparkSession,
    location: str | None = None,
    *,
    servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
    tolerate_data_loss: bool = False,
) -> DataFrame:
    """Streaming read of ``topic`` from the earliest offset.

    ``max_per_trigger`` caps a micro-batch: offsets for Kafka, files for the
    Parquet stand-in.  Lost offsets fail the query unless
    ``tolerate_data_loss`` is set.
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(not tolerate_data_loss).lower())
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
    df = reader.parquet(stream_path(location))
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return df


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows equal in topic, partition and offset are copies."""
    return records.dropDuplicates(RECORD_KEY)


def write_topic(
    messages: DataFrame,
    location: str | None,
    topic: str,
    *,
    partitions: int = 12,
    order_by: list[str] | None = None,
    published_at: Column | None = None,
    key: Column | None = None,
    servers: str | None = None,
) -> DataFrame | None:
    """Append ``messages`` (a ``value`` column) to the topic.

    With ``servers`` the records go to Kafka, which assigns partitions and
    offsets.  Otherwise they are appended to the file-backed topic at
    ``location``: keyed records go to partition ``hash(key) mod
    partitions``, keyless ones are spread by ``order_by`` columns, and
    offsets continue each partition's log consecutively in ``order_by``
    order; the topic as it stands after the append is returned.
    """
    spark = messages.sparkSession
    order_by = order_by or []
    key_col = key if key is not None else F.lit(None).cast("binary")
    if servers:
        (
            messages.select(key_col.alias("key"), F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return None
    try:
        existing = read_topic(spark, location, topic=topic)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        existing = spark.createDataFrame([], TOPIC_RECORD)
    records = next_records(messages.withColumn("key", key_col), existing, topic, partitions, order_by, published_at)
    records.write.mode("append").parquet(location)
    return read_topic(spark, location, topic=topic)


def next_records(
    messages: DataFrame, existing: DataFrame, topic: str, partitions: int, order_by: list[str], published_at: Column | None = None
) -> DataFrame:
    """The records that ``messages`` (``key`` and ``value``) become after the ``existing`` ones of a file-backed topic."""
    spread = F.xxhash64(*[F.col(c) for c in order_by]) if order_by else F.rand(7)
    staged = messages.withColumn(
        "partition",
        F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions)))
        .otherwise(F.pmod(spread, F.lit(partitions)))
        .cast("int"),
    )
    base = existing.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))
    ordered = consecutive_ids(staged, order_by or ["partition"], group_cols=["partition"], name="_seq")
    return (
        ordered.join(base, "partition", "left")
        .select(
            F.col("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.col("partition"),
            (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_seq")).cast("long").alias("offset"),
            (published_at if published_at is not None else F.current_timestamp()).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
    )


__all__ = [
    "RECORD_KEY",
    "distinct_records",
    "next_records",
    "read_topic",
    "read_topic_stream",
    "stream_path",
    "write_topic",
]
