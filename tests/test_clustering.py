import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from censuskit.operators.clustering import (
    kmeans_assign,
    kmeans_fit,
    silhouette,
    silhouette_by_cluster,
)
from tests.helpers import approx


def test_silhouette_known_answer(spark):
    df = spark.createDataFrame([([0.0], 0), ([2.0], 0), ([10.0], 1), ([12.0], 1), ([30.0], 2)],
                               "x array<double>, cluster int")
    assert approx(silhouette(df, "x", "cluster", 1).first().silhouette, 0.767373)
    per = {r.cluster: r for r in silhouette_by_cluster(df, "x", "cluster", 1).collect()}
    assert per[2].silhouette == 0.0 and per[2].n == 1


def test_silhouette_equals_mllib(spark):
    rows = [(float(i % 7), float(i % 5), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, cluster int")
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="f").transform(df)
    ours = silhouette(vec, "f", "cluster", 2).first().silhouette
    ev = ClusteringEvaluator(featuresCol="f", predictionCol="cluster", distanceMeasure="squaredEuclidean")
    assert approx(ours, ev.evaluate(vec), 1e-9)


def test_one_cluster_fails(spark):
    df = spark.createDataFrame([([0.0], 0), ([1.0], 0)], "x array<double>, cluster int")
    with pytest.raises(ValueError):
        silhouette(df, "x", "cluster", 1).collect()


def test_kmeans_recovers_blobs_and_assigns_nearest(spark):
    rows = [(c * 100.0 + (i % 5), c * 50.0 - (i % 3)) for c in range(4) for i in range(50)]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(rows, "a double, b double"))
    model = kmeans_fit(df, k=4, seed=42)
    assigned = kmeans_assign(df, model).withColumn("blob", F.floor(F.col("a") / 100))
    # Each blob maps to exactly one cluster.
    assert assigned.groupBy("blob").agg(F.countDistinct("cluster").alias("k")).where("k > 1").count() == 0
    centres = model.clusterCenters()
    for r in assigned.select("a", "b", "cluster").collect():
        d = [(r.a - c[0]) ** 2 + (r.b - c[1]) ** 2 for c in centres]
        assert d[r.cluster] == min(d)
