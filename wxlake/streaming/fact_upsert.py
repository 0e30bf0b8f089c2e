"""Continuous warehouse load from lake files as they land.

Each micro-batch applies the batch load's rules to its files and records
its candidates under its batch id; the fact is the winner per measure_id
over all recorded candidates (smallest source_file, then smallest
measures), so it equals one batch load over the same files whatever the
file order or batch size.  Each batch's outputs are one committed attempt
(:mod:`wxlake.streaming.batches`), and a replayed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxlake.operators import warehouse as wh
from wxlake.schemas import FACT_COLUMNS, FACT_MEASUREMENT, LAKE
from wxlake.streaming import batches
from wxlake.streaming.runner import run

_MEASURE_COLS = [c for _, c, _, _ in wh.FACT_MEASURES]


def upsert_facts(
    lake_files: DataFrame,
    registry: DataFrame,
    dim_location: DataFrame,
    fact: DataFrame,
    default_pair: tuple | None,
    root: str,
    checkpoint: str,
    *,
    loaded_at: Column | None = None,
    every: str = "5 seconds",
    duration: float | None = None,
) -> StreamingQuery:
    """Stream lake files into the fact below ``root``."""
    spark = lake_files.sparkSession
    locations = wh.build_location_dimension(registry, dim_location).checkpoint()
    locations.filter("is_new").drop("is_new").write.mode("append").parquet(
        f"{root}/dim_location_new/run={batches.new_attempt()}"
    )
    loaded = fact.select("source_file").filter(F.col("source_file").isNotNull()).distinct().checkpoint()

    log = f"{root}/_commits"

    def load(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, log, batch_id):
            return
        attempt = batches.new_attempt()
        fresh = batch.join(loaded, "source_file", "left_anti").select(*[f.name for f in LAKE.fields])
        resolved = wh.resolve_lake(fresh, locations, default_pair).persist()
        try:
            facts = wh.load_facts(resolved, loaded_at).persist()
            hours = wh.time_dimension(
                facts.select(F.to_timestamp(F.col("time_id").cast("string"), "yyyyMMddHH").alias("hour_start"))
            )
            batches.write(hours, f"{root}/dim_time", batch_id, attempt)
            batches.write(wh.warehouse_rejects(resolved), f"{root}/rejects", batch_id, attempt)
            batches.write(facts, f"{root}/candidates", batch_id, attempt)
            batches.commit(spark, log, batch_id, attempt)
            facts.unpersist()
        finally:
            resolved.unpersist()

    writer = lake_files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return run(writer, every, duration)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact as merged so far: one winner per measure_id."""
    cands = batches.read(spark, f"{root}/candidates", f"{root}/_commits", FACT_MEASUREMENT)
    rest = [c for c in FACT_COLUMNS if c not in ("measure_id", "source_file", *_MEASURE_COLS)]
    g = cands.groupBy("measure_id").agg(
        F.min(F.struct("source_file", *_MEASURE_COLS, *rest)).alias("w")
    )
    return g.select("measure_id", *[F.col(f"w.{c}").alias(c) for c in FACT_COLUMNS if c != "measure_id"]).select(
        *FACT_COLUMNS
    )


def read_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Hours added by the stream, one row per time_id."""
    return batches.read(spark, f"{root}/dim_time", f"{root}/_commits").drop("batch").dropDuplicates(["time_id"])
