"""Mergeable frequency summaries (Misra-Gries) over DataFrame partitions.

Each task folds its rows, one Arrow batch at a time, into at most ``k``
counters; a key's counter undercounts it by at most (rows seen) / (k + 1).
Summaries of all tasks are merged by summing per key, so a merged counter
undercounts by at most N / (k + 1) over N rows, and memory stays at k
counters per task whatever the number of keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NULL = "\u0000null"


def _fold(counters: dict, counts: pd.Series, k: int) -> dict:
    for key, n in counts.items():
        counters[key] = counters.get(key, 0) + int(n)
    if len(counters) > k:
        cut = sorted(counters.values(), reverse=True)[k]
        counters = {key: n - cut for key, n in counters.items() if n > cut}
    return counters


def _summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        seen = 0
        for pdf in batches:
            keys = pdf["item"].fillna(_NULL)
            seen += len(keys)
            counters = _fold(counters, keys.value_counts(), k)
        items = [None if key == _NULL else key for key in counters]
        yield pd.DataFrame(
            {
                "item": pd.Series(items + [None], dtype="object"),
                "count": pd.Series(list(counters.values()) + [0], dtype="int64"),
                "rows": pd.Series([0] * len(items) + [seen], dtype="int64"),
                "is_total": [False] * len(items) + [True],
            }
        )

    return summarise


def heavy_hitters(items: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the rows.

    Every value with at least ``share * N`` rows is returned, none with
    fewer than ``(share - error) * N``, and each estimate lies within
    ``error * N`` below the true count.
    """
    k = int(math.ceil(1.0 / error))
    summary = items.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _summaries(k), "item string, count long, rows long, is_total boolean"
    )
    merged = summary.groupBy("item", "is_total").agg(
        F.sum("count").alias("estimate"), F.sum("rows").alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    return (
        merged.withColumn("_n", total)
        .filter(~F.col("is_total"))
        .filter(F.col("estimate") >= F.lit(share - error) * F.col("_n"))
        .select(F.col("item").alias(column), F.col("estimate").alias("records_estimate"))
        .orderBy(F.desc("records_estimate"), F.asc_nulls_first(column))
    )
