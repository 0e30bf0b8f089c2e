"""Model jobs: the laws of the clustering and the quality bars."""

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wxlake.operators import learning


def test_kmeans_is_a_fixed_point(spark):
    # Monthly profiles made up for the test: four noisy groups.
    rng = np.random.default_rng(5)
    centers = rng.normal(0, 10, size=(4, 12))
    rows = []
    for i in range(120):
        c = centers[i % 4] + rng.normal(0, 1.5, size=12)
        rows.append((i, *map(float, c)))
    cols = "location_id int, " + ", ".join(f"m{m} double" for m in range(1, 13))
    profiles = spark.createDataFrame(rows, cols)
    got = learning.kmeans_clusters(profiles, k=6, seed=3).collect()
    x = np.array([r[1:] for r in sorted(rows)])
    assign = np.array([r.cluster for r in sorted(got, key=lambda r: r.location_id)])
    assert set(assign) == set(range(6))
    cent = np.array([x[assign == j].mean(axis=0) for j in range(6)])
    d = np.sqrt(((x[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2))
    assert (d.argmin(axis=1) == assign).all()
    dist = np.array([r.distance for r in sorted(got, key=lambda r: r.location_id)])
    assert np.allclose(dist, d[np.arange(len(x)), assign], rtol=1e-6)
    assert got[0].total_wcss == pytest.approx(float((dist**2).sum()), rel=1e-6)


def test_wet_classifier_auc(spark, data_dir):
    lake = spark.read.parquet(os.path.join(data_dir, "sf0.01", "lake_readings.parquet"))
    scored = learning.wet_classifier(lake)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(
        scored.withColumn("y", F.col("label").cast("double"))
    )
    assert auc >= 0.70
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_forecast_beats_persistence(spark, data_dir):
    from wxlake.plans.learning_jobs import next_hour_temperature_forecast

    f = next_hour_temperature_forecast(spark, os.path.join(data_dir, "sf0.01"))
    r = f.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("persistence") - F.col("actual"))).alias("base"),
        F.min("hour_start").alias("first"),
    ).first()
    assert r.mae <= 0.95 * r.base
    assert str(r.first) >= "2025-07-01"
