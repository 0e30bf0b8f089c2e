"""Keyed tables maintained by micro-batches, as changelogs.

A stateful query in update mode emits, per micro-batch, the keys whose
value changed, with their new value (the running state lives in the
query's checkpoint).  Each batch appends those rows as one committed
attempt (:mod:`wxlake.streaming.batches`), so a batch writes only what
changed and a replayed batch is skipped.  The table is the newest row of
every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.streaming import batches


def _log(root: str) -> str:
    return f"{root}/_commits"


def append_changes(updates: DataFrame, root: str, batch_id: int) -> None:
    """Record the rows a micro-batch changed (once per batch id)."""
    spark = updates.sparkSession
    if batches.is_committed(spark, _log(root), batch_id):
        return
    attempt = batches.new_attempt()
    batches.write(updates, root, batch_id, attempt)
    batches.commit(spark, _log(root), batch_id, attempt)


def read_current(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest row of every key (from the latest batch that changed it)."""
    log = batches.read(spark, root, _log(root))
    rest = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
