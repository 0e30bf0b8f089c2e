"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.config import fresh_dir


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The result has no lineage: losing an executor never recomputes it, and
    several later steps see the same rows.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shares(df: DataFrame, text_col: str, megabytes: int) -> int:
    """How many shares of about ``megabytes`` of text ``df`` has.

    Small inputs get up to a dozen shares, so that several cores have work.
    """
    row = df.agg(F.sum(F.octet_length(text_col))).first()
    least = min(12, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return max(least, -(-int(row[0] or 0) // (megabytes << 20)))
