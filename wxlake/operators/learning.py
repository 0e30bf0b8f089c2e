"""Models over the readings: climate clusters, next-hour forecast, wet check.

Training and scoring run on Spark ML; only small model state (k centroids,
a handful of means) ever reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.calendar import time_id_month
from wxlake.functions.fixed_point import is_finite
from wxlake.operators.series import hourly_means
from wxlake.operators.warehouse import located_facts

MONTHS = list(range(1, 13))


# ------------------------------------------------------------ clusters


def monthly_profiles(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per location: mean temperature of each calendar month (m1..m12);
    locations missing a month are left out."""
    f = located_facts(fact.filter(F.col("temperature").isNotNull()), dim_location)
    p = (
        f.withColumn("_month", time_id_month(F.col("time_id")))
        .groupBy("location_id")
        .pivot("_month", MONTHS)
        .agg(F.avg(F.col("temperature").cast("double")))
    )
    p = p.select("location_id", *[F.col(str(m)).alias(f"m{m}") for m in MONTHS])
    return p.dropna()


def _distance(centroid: list[float]) -> Column:
    return F.sqrt(
        sum((F.col(f"m{m}") - F.lit(float(c))) ** 2 for m, c in zip(MONTHS, centroid))
    )


def _assign(centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid, ties to the lower index."""
    dists = F.array(*[_distance(c) for c in centroids])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _own_distance(centroids: list[list[float]]) -> Column:
    """Distance to the centroid of the row's own cluster."""
    return F.element_at(F.array(*[_distance(c) for c in centroids]), F.col("cluster") + 1)


def _means(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f"m{m}").alias(f"m{m}") for m in MONTHS]).collect()
    return {int(r["cluster"]): [float(r[f"m{m}"]) for m in MONTHS] for r in rows}


def kmeans_clusters(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means on the monthly profiles, iterated to a fixed point.

    Spark ML's k-means|| seeds the centroids; Lloyd steps then repeat until
    no location changes cluster, so every centroid is the mean of its
    members and every location sits with its nearest centroid (ties to
    the lower cluster number).  Emptied clusters are re-seeded with the
    locations farthest from their own centroids, each with a different
    profile; ``k`` is lowered to the number of different profiles.
    """
    feats = profiles.checkpoint()
    n = feats.count()
    out = "location_id int, cluster int, distance double, total_wcss double"
    if n == 0:
        return feats.sparkSession.createDataFrame([], out)
    names = [f"m{m}" for m in MONTHS]
    k = max(1, min(k, feats.select(*names).distinct().count()))
    if k == 1:
        centroids = [list(_means(feats.withColumn("cluster", F.lit(0)), 1)[0])]
    else:
        vec = VectorAssembler(inputCols=[f"m{m}" for m in MONTHS], outputCol="features").transform(feats)
        model = KMeans(k=k, seed=seed, maxIter=50).fit(vec)
        centroids = [list(map(float, c)) for c in model.clusterCenters()]
    centroids += [centroids[0]] * (k - len(centroids))
    changed = 1
    while changed:
        assigned = feats.withColumn("cluster", _assign(centroids))
        means = _means(assigned, k)
        empty = [i for i in range(k) if i not in means]
        if empty:
            far = assigned.withColumn("_d", _own_distance(centroids)).groupBy(*names).agg(F.max("_d").alias("_d"))
            for i, row in zip(empty, far.orderBy(F.desc("_d"), *names).limit(len(empty)).collect()):
                means[i] = [float(row[m]) for m in names]
        updated = [means[i] for i in range(k)]
        changed = (
            feats.select((_assign(centroids) != _assign(updated)).alias("c")).filter("c").count()
        )
        changed += len(empty)
        centroids = updated
    final = feats.withColumn("cluster", _assign(centroids))
    scored = final.withColumn("distance", _own_distance(centroids))
    wcss = scored.agg(F.sum(F.col("distance") ** 2).alias("w")).first()["w"]
    return scored.select(
        "location_id", F.col("cluster").cast("int"), "distance", F.lit(float(wcss)).alias("total_wcss")
    )


# ------------------------------------------------------------ forecast


def _shifted(h: DataFrame, hours: int, name: str) -> DataFrame:
    return h.select(
        F.col("site").alias(f"_s{hours}"),
        (F.col("hour_start") + F.expr(f"INTERVAL {hours} HOURS")).alias(f"_h{hours}"),
        F.col("hourly_mean").alias(name),
    )


def forecast_next_hour(readings: DataFrame, split: str = "2025-07-01") -> DataFrame:
    """Forecast each site's hourly mean temperature from earlier hours.

    Features, all from before the target hour: the previous three hours,
    the same hour a day earlier, and the hour of day.  A linear model trained
    on target hours before ``split`` scores every later (site, hour) whose
    previous hour has a value; persistence is the previous hour's mean.
    Hourly means and features are checkpointed: the lag joins and the
    model's passes then read them instead of re-parsing the topic.
    """
    h = hourly_means(readings).select("site", "hour_start", "hourly_mean").checkpoint()
    x = h
    for lag, name in [(1, "lag1"), (2, "lag2"), (3, "lag3"), (24, "lag24")]:
        s = _shifted(h, lag, name)
        x = x.join(s, (x["site"] == s[f"_s{lag}"]) & (x["hour_start"] == s[f"_h{lag}"]), "left").drop(
            f"_s{lag}", f"_h{lag}"
        )
    cut = F.lit(split).cast("timestamp")
    x = x.withColumn("_hod", F.hour("hour_start")).filter(F.col("lag1").isNotNull())
    feats = x.select(
        "site",
        "hour_start",
        F.col("hourly_mean").alias("actual"),
        F.col("lag1").alias("persistence"),
        F.col("lag1"),
        F.coalesce("lag2", "lag1").alias("f_lag2"),
        F.coalesce("lag3", "lag2", "lag1").alias("f_lag3"),
        F.coalesce("lag24", "lag1").alias("f_lag24"),
        F.sin(F.col("_hod") * F.lit(2 * math.pi / 24)).alias("f_sin"),
        F.cos(F.col("_hod") * F.lit(2 * math.pi / 24)).alias("f_cos"),
    )
    feats = feats.checkpoint()
    inputs = ["lag1", "f_lag2", "f_lag3", "f_lag24", "f_sin", "f_cos"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="actual", predictionCol="forecast", regParam=0.01),
        ]
    )
    model = pipe.fit(feats.filter(F.col("hour_start") < cut))
    scored = model.transform(feats.filter(F.col("hour_start") >= cut))
    return scored.select("site", "hour_start", "actual", "forecast", "persistence")


# ---------------------------------------------------------- classifier


FEATURES = ["temperature", "humidity", "windSpeed", "cloudCover"]


def wet_classifier(lake: DataFrame, split: str = "2025-07-01") -> DataFrame:
    """Score each evaluation reading's probability of rain from its other
    measures and hour of day (never from the rain value itself).

    Gradient-boosted trees are trained on readings before ``split``;
    non-finite temperature or wind values are replaced by training means.
    The feature table is checkpointed once, since training passes over it
    many times.
    """
    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & is_finite(F.col(c))

    rows = lake.filter(
        F.col("timestamp").isNotNull() & finite("rainIntensity") & finite("humidity") & finite("cloudCover")
    )
    cut = F.lit(split).cast("timestamp")
    train = rows.filter(F.col("timestamp") < cut)
    means = train.agg(*[F.avg(F.when(finite(c), F.col(c).cast("double"))).alias(c) for c in FEATURES]).first()
    feats = rows.select(
        "timestamp", "latitude", "longitude", "source_file",
        (F.col("rainIntensity") > 0).alias("label"),
        *[
            F.when(finite(c), F.col(c).cast("double")).otherwise(F.lit(float(means[c] or 0.0))).alias(f"f_{c}")
            for c in FEATURES
        ],
        F.hour("timestamp").cast("double").alias("f_hour"),
    )
    feats = feats.checkpoint()
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES] + ["f_hour"], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="_y", maxIter=20, maxDepth=4, seed=11)
    fit_rows = feats.filter(F.col("timestamp") < cut).withColumn("_y", F.col("label").cast("double"))
    model = Pipeline(stages=[assembler, gbt]).fit(fit_rows)
    scored = model.transform(feats.filter(F.col("timestamp") >= cut))
    return scored.select(
        "timestamp", "latitude", "longitude", "source_file", "label",
        vector_to_array("probability")[1].alias("score"),
    )
