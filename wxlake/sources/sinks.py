"""Downstream sinks of the fan-out: a search index, a list store, the console.

Without live services the index and the list are folders below a sink root,
``index/<name>`` and ``list/<key>``, written one attempt per micro-batch
(:mod:`wxlake.streaming.batches`) and committed in ``<root>/_commits``; a
replayed micro-batch is skipped and leaves every sink as it was.  A small
registry table (``_sinks``) records each named sink, which is what an
arrival check lists.  Live services plug in as callables that receive a
partition's rows, one bulk request per partition; documents carry ids
derived from their record, so a re-sent batch overwrites itself there.
"""

from __future__ import annotations

import fnmatch
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.streaming import batches

log = logging.getLogger(__name__)

DOC_KEY = ["topic", "partition", "offset", "element"]
DOCUMENT_COLUMNS = DOC_KEY + ["payload"]


def document_id():
    """Id of a document, derived from its record so that a replay overwrites."""
    return F.concat_ws(
        "-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"),
        F.col("element").cast("string"),
    )


def register_sink(spark: SparkSession, root: str, kind: str, name: str, path: str) -> None:
    spark.createDataFrame([(kind, name, path)], "kind string, name string, path string").write.mode(
        "append"
    ).parquet(f"{root}/_sinks")


def commit_log(root: str) -> str:
    return f"{root}/_commits"


def write_index(docs: DataFrame, root: str, name: str, batch_id: int, attempt: str, client=None) -> None:
    """Index documents under ``name``; ``client(rows)`` sends them to a live index."""
    if client is not None:
        docs.withColumn("_id", document_id()).foreachPartition(client)
        return
    batches.write(docs.withColumn("_id", document_id()), f"{root}/index/{name}", batch_id, attempt)


def write_list(docs: DataFrame, root: str, key: str, batch_id: int, attempt: str, client=None) -> None:
    """Push entries onto the list ``key`` in offset order within each partition.

    A live list needs one sender per topic partition to keep that order; files
    keep it by name, so a large partition is split over tasks by offset.
    """
    if client is not None:
        docs.repartition("topic", "partition").sortWithinPartitions("offset", "element").foreachPartition(client)
        return
    ordered = docs.orderBy("topic", "partition", "offset", "element")
    batches.write(ordered, f"{root}/list/{key}", batch_id, attempt)


def write_console(docs: DataFrame, root: str, batch_id: int, attempt: str, rows: int = 20) -> None:
    """Print the batch's documents and keep a log of everything printed."""
    if rows > 0:
        docs.show(rows, truncate=False)
    batches.write(docs, f"{root}/console", batch_id, attempt)


def read_documents(spark: SparkSession, path: str, log: str) -> DataFrame:
    """Committed documents of a sink folder, one per document id."""
    return batches.read(spark, path, log).dropDuplicates(DOC_KEY).select(*DOCUMENT_COLUMNS)


def read_sinks(spark: SparkSession, root: str, index: str, list_key: str) -> DataFrame:
    """Every document of the three sinks, labelled by sink."""
    log = commit_log(root)
    parts = [
        read_documents(spark, f"{root}/index/{index}", log).withColumn("sink", F.lit("index")),
        read_documents(spark, f"{root}/list/{list_key}", log).withColumn("sink", F.lit("list")),
        read_documents(spark, f"{root}/console", log).withColumn("sink", F.lit("console")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).select("sink", *DOCUMENT_COLUMNS)


def sink_inventory(spark: SparkSession, root: str, pattern: str = "weather*") -> DataFrame:
    """Named sinks matching the glob ``pattern`` (case-sensitive), with the
    number of documents each holds.  No match is an empty result."""
    out = "kind string, name string, documents bigint"
    try:
        registry = spark.read.parquet(f"{root}/_sinks").distinct().collect()
    except Exception:
        return spark.createDataFrame([], out)
    matched = sorted(
        {(r["kind"], r["name"], r["path"]) for r in registry if fnmatch.fnmatchcase(r["name"], pattern)}
    )
    parts = []
    for kind, name, path in matched:
        try:
            docs = read_documents(spark, path, commit_log(root))
        except Exception:
            log.warning("sink %s/%s is registered but holds nothing yet", kind, name)
            continue
        parts.append(
            docs.agg(F.count(F.lit(1)).alias("documents")).select(
                F.lit(kind).alias("kind"), F.lit(name).alias("name"), "documents"
            )
        )
    if not parts:
        return spark.createDataFrame([], out)
    return reduce(lambda a, b: a.unionByName(b), parts)
