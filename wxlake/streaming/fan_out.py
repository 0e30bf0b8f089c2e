"""A second consumer: every topic record to a search index, a list store
and the console, parsed without a schema.

It runs on its own checkpoint, independent of the lake ingest.  A value
that is valid JSON is kept with every field and type as sent; a top-level
array gives one document per element; anything else gives
``{"message": <raw text>, "tags": ["_jsonparsefailure"]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wxlake.functions.jsonvalues import parse_json_value
from wxlake.functions.observation import value_text
from wxlake.sources import sinks
from wxlake.streaming import batches
from wxlake.sources.topic import RECORD_KEY
from wxlake.streaming.ingest import distinct_stream_records
from wxlake.streaming.runner import run


def documents(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, element, payload) for each record."""
    text = value_text(F.col("value"))
    v = parse_json_value(text)
    kind = F.schema_of_variant(v)
    base = records.select(*RECORD_KEY, text.alias("_text"), v.alias("_v"), kind.alias("_kind"))
    arrays = base.filter(F.col("_kind").startswith("ARRAY")).select(
        *RECORD_KEY, F.posexplode(F.col("_v").try_cast("array<variant>")).alias("element", "_e")
    ).select(*RECORD_KEY, F.col("element").cast("int"), F.to_json("_e").alias("payload"))
    single = base.filter(F.col("_v").isNotNull() & ~F.col("_kind").startswith("ARRAY")).select(
        *RECORD_KEY, F.lit(0).alias("element"), F.to_json("_v").alias("payload")
    )
    failure = F.to_json(
        F.struct(F.col("_text").alias("message"), F.array(F.lit("_jsonparsefailure")).alias("tags")),
        {"ignoreNullFields": "false"},
    )
    failed = base.filter(F.col("_v").isNull()).select(
        *RECORD_KEY, F.lit(0).alias("element"), failure.alias("payload")
    )
    return arrays.unionByName(single).unionByName(failed)


def delivery_writer(
    records: DataFrame,
    root: str,
    checkpoint: str,
    *,
    index: str = "weather_data",
    list_key: str = "weather_data",
    console_rows: int = 20,
    index_client=None,
    list_client=None,
    has_copies: bool = True,
) -> DataStreamWriter:
    """The stream that delivers every record to the three sinks, not yet started."""
    spark = records.sparkSession
    sinks.register_sink(spark, root, "index", index, f"{root}/index/{index}")
    sinks.register_sink(spark, root, "list", list_key, f"{root}/list/{list_key}")

    log = sinks.commit_log(root)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, log, batch_id):
            return
        attempt = batches.new_attempt()
        docs = documents(batch).persist()
        try:
            sinks.write_index(docs, root, index, batch_id, attempt, index_client)
            sinks.write_list(docs, root, list_key, batch_id, attempt, list_client)
            sinks.write_console(docs, root, batch_id, attempt, console_rows)
            batches.commit(spark, log, batch_id, attempt)
        finally:
            docs.unpersist()

    return (
        distinct_stream_records(records, has_copies)
        .writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
    )


def fan_out(
    records: DataFrame,
    root: str,
    checkpoint: str,
    *,
    every: str = "5 seconds",
    duration: float | None = None,
    **sinks_and_clients,
) -> StreamingQuery:
    """Deliver every record to the three sinks, one micro-batch at a time (:func:`delivery_writer`)."""
    return run(delivery_writer(records, root, checkpoint, **sinks_and_clients), every, duration)
