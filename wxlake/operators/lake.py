"""Transforms over lake readings (the six observation fields plus
``latitude``, ``longitude`` and ``source_file``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.schemas import LAKE, LAKE_COLUMNS, MEASURES, OBSERVATION_COLUMNS

_INF = float("inf")


def _stack(pairs: list[tuple[str, list[str]]], label: str) -> str:
    """A ``stack(...)`` expression turning per-measure columns into rows."""
    parts = []
    for name, cols in pairs:
        parts.append(f"'{name}'")
        parts.extend(f"`{c}`" for c in cols)
    width = len(pairs[0][1])
    return f"stack({len(pairs)}, {', '.join(parts)}) as ({label}, {', '.join(f'_c{i}' for i in range(width))})"


def row_count(lake: DataFrame) -> DataFrame:
    """Lake rows, all-null rows included."""
    return lake.agg(F.count(F.lit(1)).alias("rows"))


def preview(lake: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """``n`` lake rows; in a repeatable order when ``order_by`` is given."""
    return (lake.orderBy(*order_by) if order_by else lake).limit(n)


def describe_measures(lake: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Rows, non-null count, mean, sample stddev, min and max per measure.

    One aggregate over the lake computes every statistic; the result is then
    reshaped to one row per measure.  IEEE rules apply: NaN ranks above every
    number, so it makes mean, stddev and max NaN while min ignores it.
    """
    measures = measures or MEASURES
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [
            F.count(v).alias(f"{m}__count"),
            F.avg(v).alias(f"{m}__mean"),
            F.stddev_samp(v).alias(f"{m}__stddev"),
            F.min(v).alias(f"{m}__min"),
            F.max(v).alias(f"{m}__max"),
        ]
    stats = ["count", "mean", "stddev", "min", "max"]
    one = lake.agg(*aggs)
    expr = _stack([(m, [f"{m}__{s}" for s in stats]) for m in measures], "measure")
    out = one.selectExpr("rows", expr)
    return out.select(
        "measure",
        "rows",
        F.col("_c0").cast("long").alias("count"),
        *[F.col(f"_c{i}").cast("double").alias(s) for i, s in enumerate(stats) if i > 0],
    )


def hourly_location_means(lake: DataFrame) -> DataFrame:
    """Mean measures per stored coordinate pair and UTC hour."""
    return (
        lake.filter(F.col("timestamp").isNotNull())
        .groupBy("latitude", "longitude", F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.avg(F.col(m).cast("double")).alias(m) for m in MEASURES],
        )
    )


def _all_null(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def measure_null_profile(lake: DataFrame) -> DataFrame:
    """Per UTC month and measure: nulls, NaNs, infinities and empty rows."""
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    empty = _all_null(OBSERVATION_COLUMNS)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(empty, 1).otherwise(0)).alias("empty_rows"),
    ]
    for m in MEASURES:
        c = F.col(m)
        aggs += [
            F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"{m}__nulls"),
            F.sum(F.when(F.isnan(c), 1).otherwise(0)).alias(f"{m}__nans"),
            F.sum(F.when(F.abs(c) == F.lit(_INF), 1).otherwise(0)).alias(f"{m}__infinite"),
        ]
    stats = ["nulls", "nans", "infinite"]
    per_month = lake.groupBy(month).agg(*aggs)
    expr = _stack([(m, [f"{m}__{s}" for s in stats]) for m in MEASURES], "measure")
    out = per_month.selectExpr("month", "rows", "empty_rows", expr)
    return out.select(
        "month",
        "measure",
        F.col("rows").cast("long").alias("rows"),
        *[F.col(f"_c{i}").cast("long").alias(s) for i, s in enumerate(stats)],
        F.col("empty_rows").cast("long").alias("empty_rows"),
    )


def file_inventory(lake: DataFrame) -> DataFrame:
    """Per lake file: rows, all-null rows, distinct rows and reading-time range.

    Rows equal in all nine columns (null equal to null, NaN equal to NaN, as
    Spark's grouping treats them) count once in ``distinct_rows``.
    """
    empty = _all_null(OBSERVATION_COLUMNS)
    versions = lake.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(empty, F.col("_n")).otherwise(0)).cast("long").alias("null_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
    )


LOCATION_SECOND = ["latitude", "longitude", "timestamp"]


def dedupe_readings(lake: DataFrame) -> DataFrame:
    """One reading per (latitude, longitude, timestamp), null equal to null.

    The row with the smallest (measures..., source_file), nulls first and NaN
    above every number, is kept whole; ``copies`` counts the key's rows.
    """
    g = (
        lake.filter(F.col("timestamp").isNotNull())
        .groupBy(*LOCATION_SECOND)
        .agg(
            F.min(F.struct(*MEASURES, "source_file")).alias("kept"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    return g.select(
        *LOCATION_SECOND,
        *[F.col(f"kept.{c}").alias(c) for c in MEASURES + ["source_file"]],
        "copies",
    )


def duplicate_report(lake: DataFrame) -> DataFrame:
    """Location-seconds holding two or more readings: rows, versions, files."""
    timed = lake.filter(F.col("timestamp").isNotNull())
    counts = timed.groupBy(*LOCATION_SECOND).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")
    ).filter(F.col("rows") >= 2)
    versions = (
        timed.groupBy(*LOCATION_SECOND, *MEASURES)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*[F.col(c).alias(f"_v_{c}") for c in LOCATION_SECOND])
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    on = reduce(
        lambda a, b: a & b, [counts[c].eqNullSafe(versions[f"_v_{c}"]) for c in LOCATION_SECOND]
    )
    joined = counts.join(versions, on, "inner")
    return joined.select(
        *[counts[c] for c in LOCATION_SECOND],
        "rows",
        "versions",
        "files",
        (F.col("versions") > 1).alias("conflicting"),
    )


def time_series(
    lake: DataFrame, measures: list[str] | None = None, bucket: str | None = "1 hour"
) -> DataFrame:
    """Chart series: per epoch-aligned UTC bucket, rows and mean measures.

    With ``bucket`` None every timed row is returned unaggregated.
    """
    measures = measures or ["temperature", "humidity"]
    timed = lake.filter(F.col("timestamp").isNotNull())
    if bucket is None:
        return timed.select("timestamp", *measures).orderBy("timestamp")
    start = F.window("timestamp", bucket)["start"].alias("bucket_start")
    return (
        timed.groupBy(start)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.avg(F.col(m).cast("double")).alias(m) for m in measures],
        )
        .orderBy("bucket_start")
    )


def latest_readings(lake: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` readings by reading time, ranked 1..n.

    Ties fall to source_file and then the values, ascending with nulls first
    (NaN ranks above every number), so the ranking is total.
    """
    tie = ["source_file", *MEASURES, "latitude", "longitude"]
    order = [F.desc_nulls_last("timestamp")] + [F.asc_nulls_first(c) for c in tie]
    top = lake.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LAKE_COLUMNS)


def compact_by_date(lake: DataFrame, path: str, target_rows: int = 100_000) -> DataFrame:
    """Rewrite ``lake`` as a table partitioned by UTC reading date.

    Each date is spread over ``ceil(rows / target_rows)`` files by a hash of
    the row, so files hold about ``target_rows`` rows and a busy date never
    lands in one task.  Returns the new table as read back.
    """
    dated = lake.withColumn("date", F.to_date("timestamp"))
    per_date = dated.groupBy(F.col("date").alias("_date")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(float(target_rows))).cast("long").alias("_files")
    )
    on = F.col("date").eqNullSafe(F.col("_date"))
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in LAKE_COLUMNS]), F.col("_files"))
    staged = dated.join(per_date, on, "inner").select(
        *LAKE_COLUMNS, "date", shard.alias("_shard")
    )
    (
        staged.repartition("date", "_shard")
        .drop("_shard")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", int(target_rows))
        .partitionBy("date")
        .parquet(path)
    )
    spark = lake.sparkSession
    schema = T.StructType(LAKE.fields + [T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def measure_quantiles(lake: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate quartiles of every measure in one pass over the lake.

    Values are non-null and non-NaN (infinities included); each quantile is
    a value from the data within ``rank_error`` of its rank.
    """
    accuracy = max(100, int(10.0 / rank_error))
    aggs = []
    for m in MEASURES:
        v = F.col(m).cast("double")
        kept = F.when(~F.isnan(v), v)
        aggs += [
            F.count(kept).alias(f"{m}__n"),
            F.percentile_approx(kept, [0.25, 0.5, 0.75], accuracy).alias(f"{m}__q"),
        ]
    one = lake.agg(*aggs)
    expr = _stack([(m, [f"{m}__n", f"{m}__q"]) for m in MEASURES], "measure")
    out = one.selectExpr(expr)
    return out.select(
        "measure",
        F.col("_c0").cast("long").alias("n_values"),
        *[F.col("_c1")[i].cast("double").alias(n) for i, n in enumerate(["q1", "median", "q3"])],
    )
