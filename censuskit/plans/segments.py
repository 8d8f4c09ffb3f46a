"""Segmentation jobs: k-means over the feature table and cluster profiles."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators.clustering import (
    centre_rows,
    compare_clusterings,
    kmeans_assign,
    kmeans_fit,
    silhouette,
)
from censuskit.operators.stats import attach_single
from censuskit.plans.features import prepare_features
from censuskit.schema import FEATURE_SLOTS, ROW_ID, TARGET, Roles


def cluster_profile(df: DataFrame, by: str = "cluster", means: Sequence[tuple[str, str]] = Roles().means) -> DataFrame:
    """Per group, sorted by group: rows and means, by default of age, raw education code and income."""
    return df.groupBy(F.col(by).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(column).alias(name) for name, column in means]
    ).orderBy("cluster")


def fitted_kmeans(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> KMeansModel:
    """The k-means model of the feature table, fitted once and saved for later use."""
    prepared = prepare_features(spark, data_dir)
    folder = workspace.job_dir(spark, "kmeans", data_dir, k, seed) + "/model"
    path = workspace.save_model_once(spark, folder, lambda: kmeans_fit(prepared.table, k=k, seed=seed))
    return KMeansModel.load(path)


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, feature, value) of the four k-means centres; the model is saved."""
    model = fitted_kmeans(spark, data_dir)
    return spark.createDataFrame(
        centre_rows(model, FEATURE_SLOTS), "cluster int, feature string, value double"
    )


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare_features(spark, data_dir)
    return kmeans_assign(prepared.table, fitted_kmeans(spark, data_dir))


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its nearest saved k-means centre."""
    return assignments(spark, data_dir).select(*ROW_ID, F.col("cluster").cast("int"))


def segment_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means segments profiled by size, mean age, education and income,
    with the overall silhouette; assignments and centres are written."""
    base = workspace.job_dir(spark, "segments", data_dir)
    assigned = workspace.step(
        spark, f"{base}/assignments",
        lambda: assignments(spark, data_dir).select(*ROW_ID, "agep", "schl", TARGET, "features", "cluster"),
    )
    workspace.step(spark, f"{base}/centres", lambda: kmeans_centers(spark, data_dir))
    score = silhouette(assigned, "features", "cluster", len(FEATURE_SLOTS))
    return attach_single(cluster_profile(assigned), score).orderBy("cluster")


def choose_segment_count(spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 11), parallel: int = 3) -> DataFrame:
    """k-means segmentations with different numbers of groups, compared by silhouette and cost; ``best`` has the greatest silhouette.

    ``parallel`` models are fitted at a time; all are then scored together.
    """
    prepared = prepare_features(spark, data_dir)
    fit = inheritable_thread_target(spark)(lambda k: (k, fitted_kmeans(spark, data_dir, k)))
    with ThreadPool(parallel) as pool:
        models = dict(pool.map(fit, counts, chunksize=1))
    scores = compare_clusterings(prepared.table, models, "features", len(FEATURE_SLOTS))
    first = F.row_number().over(Window.orderBy(F.desc("silhouette"), "k")) == 1  # one row per number of groups
    return workspace.step(spark, workspace.job_dir(spark, "segment_count", data_dir, *counts) + "/scores", lambda: scores.withColumn("best", first))
