"""K-means segmentation and the silhouette of a grouping.

K-means is MLlib's distributed Lloyd iteration (k-means|| start).  The
silhouette uses squared Euclidean distance, for which the mean distance from
a point x to the members of cluster C is

    ||x||^2 - 2 x . mean(C) + mean(||c||^2),

so one aggregate per cluster (count, coordinate sums, sum of squared norms)
replaces every pairwise distance.  Those k rows are the only data that reach
the Spark driver; the per-row scores are then one projection over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from censuskit.operators.layout import held
from censuskit.operators.stats import attach_single


def kmeans_fit(df: DataFrame, features: str = "features", k: int = 4, seed: int = 42,
               max_iter: int = 20, tol: float = 1e-4) -> KMeansModel:
    """Squared-Euclidean k-means over all rows; repeats count as the weight of one row."""
    if df.limit(1).count() == 0:
        raise ValueError("cannot fit k-means: no rows")
    points = df.groupBy(features).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    with held(points) as few:
        return KMeans(featuresCol=features, predictionCol="cluster", weightCol="_weight", k=k, seed=seed,
                      maxIter=max_iter, tol=tol, distanceMeasure="euclidean").fit(few)


def kmeans_assign(df: DataFrame, model: KMeansModel, out: str = "cluster") -> DataFrame:
    """Each row's nearest centre (ties to the smaller id)."""
    m = model.copy()
    m.setPredictionCol(out)
    return m.transform(df)


def centre_rows(model: KMeansModel, slots: Sequence[str]) -> list[tuple[int, str, float]]:
    """(cluster, feature, value) for every centre coordinate."""
    return [
        (i, name, float(v))
        for i, centre in enumerate(model.clusterCenters())
        for name, v in zip(slots, centre)
    ]


def _as_array(df: DataFrame, features: str) -> Column:
    if isinstance(df.schema[features].dataType, ArrayType):
        return F.col(features).cast("array<double>")
    return vector_to_array(F.col(features))


def silhouette_scores(df: DataFrame, features: str, cluster: str, dim: int) -> DataFrame:
    """Every row with its squared-Euclidean silhouette ``s``.

    a = mean distance to the other members of its cluster, b = the least mean
    distance to another cluster, s = (b - a) / max(a, b); a row alone in its
    cluster scores 0.  Fewer than two clusters is an error.
    """
    x = df.select("*", _as_array(df, features).alias("_x"), F.col(cluster).alias("_c"))
    norm = sum((F.col("_x")[i] * F.col("_x")[i] for i in range(dim)), F.lit(0.0))
    x = x.withColumn("_nn", norm)
    stats = x.groupBy("_c").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_nn").alias("q"), F.array(*[F.sum(F.col("_x")[i]) for i in range(dim)]).alias("sums"),
    ).persist()
    if len(stats.take(2)) < 2:
        raise ValueError("the silhouette needs at least two clusters")
    x = attach_single(x, stats.agg(F.collect_list(F.struct("_c", "n", "q", "sums")).alias("_stats")))

    def total(other: Column) -> Column:
        """Sum of the row's squared distances to all members of a cluster."""
        dot = sum((F.col("_x")[i] * other["sums"][i] for i in range(dim)), F.lit(0.0))
        return other["n"] * F.col("_nn") - 2 * dot + other["q"]

    own = F.filter("_stats", lambda r: r["_c"] == F.col("_c"))[0]
    others = F.filter("_stats", lambda r: r["_c"] != F.col("_c"))
    x = x.withColumns({
        "_a": F.when(own["n"] > 1, total(own) / (own["n"] - 1)),
        "_b": F.array_min(F.transform(others, lambda r: total(r) / r["n"])),
    })
    widest = F.greatest("_a", "_b")
    s = F.when(F.col("_a").isNull() | (widest == 0), F.lit(0.0)).otherwise((F.col("_b") - F.col("_a")) / widest)
    return x.withColumn("s", s).drop("_x", "_c", "_nn", "_stats", "_a", "_b")


def silhouette_by_cluster(df: DataFrame, features: str, cluster: str, dim: int) -> DataFrame:
    """(cluster, n, silhouette): mean score per cluster."""
    scored = silhouette_scores(df, features, cluster, dim)
    return scored.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("s").alias("silhouette")
    )


def silhouette(df: DataFrame, features: str, cluster: str, dim: int) -> DataFrame:
    """One row: the mean silhouette over all rows."""
    return silhouette_scores(df, features, cluster, dim).agg(F.avg("s").alias("silhouette"))


def compare_clusterings(df: DataFrame, models: dict[int, KMeansModel], features: str, dim: int) -> DataFrame:
    """(k, silhouette, cost, smallest_n) of several k-means models over the same rows.

    All models assign the rows together, equal rows as one with a weight.  One aggregate
    describes the groups of every model; a second pass scores each row in each model.
    """
    x = df.groupBy(features).agg(F.count(F.lit(1)).alias("_w"))
    for k, model in models.items():
        x = kmeans_assign(x, model, f"_c{k}")
    x = x.select("_w", _as_array(df, features).alias("_x"), F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_c{k}").alias("c")) for k in models]).alias("_in"))
    x = x.withColumn("_nn", sum((F.col("_x")[i] * F.col("_x")[i] for i in range(dim)), F.lit(0.0)))
    groups = x.select(F.explode("_in").alias("g"), "_w", "_x", "_nn").groupBy("g.k", "g.c").agg(
        F.sum("_w").alias("n"), F.sum(F.col("_w") * F.col("_nn")).alias("q"), F.array(*[F.sum(F.col("_w") * F.col("_x")[i]) for i in range(dim)]).alias("sums")
    ).collect()  # one row per group of each model
    spark, described = df.sparkSession, []
    for k, model in models.items():
        own = [g for g in groups if g["k"] == k]
        centres = model.clusterCenters()
        cost = sum(g["q"] - 2 * sum(a * b for a, b in zip(centres[g["c"]], g["sums"])) + g["n"] * sum(a * a for a in centres[g["c"]]) for g in own)
        described.append((k, float(cost), min(g["n"] for g in own), [(g["c"], g["n"], g["q"], g["sums"]) for g in own]))
    table = spark.createDataFrame(described, "k int, cost double, smallest_n long, groups array<struct<c:int,n:long,q:double,sums:array<double>>>")
    rows = x.select(F.explode("_in").alias("g"), "_w", "_x", "_nn").select(F.col("g.k").alias("k"), F.col("g.c").alias("_c"), "_w", "_x", "_nn").join(F.broadcast(table), "k")

    def total(other: Column) -> Column:
        dot = sum((F.col("_x")[i] * other["sums"][i] for i in range(dim)), F.lit(0.0))
        return other["n"] * F.col("_nn") - 2 * dot + other["q"]

    own = F.filter("groups", lambda g: g["c"] == F.col("_c"))[0]
    apart = F.array_min(F.transform(F.filter("groups", lambda g: g["c"] != F.col("_c")), lambda g: total(g) / g["n"]))
    rows = rows.withColumns({"_a": F.when(own["n"] > 1, total(own) / (own["n"] - 1)), "_b": apart})
    widest = F.greatest("_a", "_b")
    s = F.when(F.col("_a").isNull() | F.col("_b").isNull() | (widest == 0), F.lit(0.0)).otherwise((F.col("_b") - F.col("_a")) / widest)
    return rows.groupBy("k", "cost", "smallest_n").agg((F.sum(F.col("_w") * s) / F.sum("_w")).alias("silhouette")).select("k", "silhouette", "cost", "smallest_n")
