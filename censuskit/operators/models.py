"""Income models on the feature vector, fitted with distributed MLlib estimators.

Settings default to the survey job's: least squares without penalty; a
depth-10 tree; 20 bootstrapped depth-10 trees; 50 rounds of depth-7 boosting
with step 0.1; a linear SVM with penalty 0.01 and 100 iterations.  Trees get
at least one bin per category so the nominal index slots split as sets.

Trees see rows with equal features only through their number and mean label, so
they are fitted on one weighted row per distinct feature vector.  Ages and codes have
few combinations, however many persons there are; other features just gain less.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators.layout import held
from censuskit.schema import FEATURE_SLOTS, TARGET

DEFAULT_BINS = 32


def tree_bins(max_categories: int) -> int:
    """Bins for tree fitting: the default, or more when a dictionary is larger."""
    return max(DEFAULT_BINS, int(max_categories))


def require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"cannot fit {what}: no training rows")


def by_features(df: DataFrame, label: str, features: str) -> DataFrame:
    """One row per distinct feature vector: its number of rows as ``_weight`` and their mean label."""
    return df.groupBy(features).agg(F.count(F.lit(1)).cast("double").alias("_weight"), F.avg(label).alias(label))


def times_drawn(uniform: Column) -> Column:
    """How often a bootstrap sample as large as the table draws a row: Poisson with mean 1, from a uniform number."""
    times, below = F.when(F.lit(False), 0), 0.0
    for n in range(16):
        below += math.exp(-1) / math.factorial(n)
        times = times.when(uniform < below, n)
    return times.otherwise(16)


def bootstrapped(df: DataFrame, label: str, features: str, samples: int, seed: int) -> DataFrame:
    """``samples`` bootstrap samples of the rows, each as in ``by_features`` and numbered by ``_sample``."""
    drawn = df.select(features, label, F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("_sample")).withColumn("_u", F.rand(seed))
    drawn = drawn.withColumn("_n", times_drawn(F.col("_u"))).where("_n > 0")
    sums = drawn.groupBy("_sample", features).agg(F.sum("_n").cast("double").alias("_weight"), F.sum(F.col("_n") * F.col(label)).alias("_sum"))
    return sums.select("_sample", features, "_weight", (F.col("_sum") / F.col("_weight")).alias(label))


def linear_regression(train: DataFrame, label: str = TARGET, features: str = "features",
                      max_iter: int = 100) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty.

    MLlib solves the normal equations from one distributed pass that sums the
    small Gram matrix, so the fit costs one scan whatever the row count.
    """
    require_rows(train, "linear regression")
    return LinearRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, solver="auto",
    ).fit(train)


def linear_coefficients(model: LinearRegressionModel, slots: Sequence[str] = tuple(FEATURE_SLOTS)):
    """(term, coefficient) rows: the intercept, then one per feature slot."""
    coefs = [float(c) for c in model.coefficients.toArray()]
    return [("intercept", float(model.intercept))] + list(zip(slots, coefs))


def decision_tree(train: DataFrame, label: str = TARGET, features: str = "features",
                  max_depth: int = 10, max_categories: int = 0, seed: int = 42):
    """Regression tree by variance reduction."""
    require_rows(train, "a regression tree")
    with held(by_features(train, label, features)) as groups:
        return DecisionTreeRegressor(
            featuresCol=features, labelCol=label, weightCol="_weight", maxDepth=max_depth,
            maxBins=tree_bins(max_categories), seed=seed,
        ).fit(groups)


def random_forest(train: DataFrame, label: str = TARGET, features: str = "features",
                  num_trees: int = 20, max_depth: int = 10, max_categories: int = 0, seed: int = 42,
                  parallel: int = 4) -> PipelineModel:
    """Mean of bootstrapped regression trees, a third of the features per split.

    Every tree has its own bootstrap sample of all rows; ``parallel`` trees grow at a time.
    """
    require_rows(train, "a random forest")
    trees = [f"_tree_{i}" for i in range(num_trees)]
    # Each sample has a folder of its own, so a tree never reads those of the others.
    drawn = bootstrapped(train, label, features, num_trees, seed).hint("rebalance", "_sample")
    folder = workspace.new_attempt(f"{workspace.work_root(train.sparkSession)}/bootstrap")
    drawn.write.partitionBy("_sample").parquet(folder)
    samples = train.sparkSession.read.schema(drawn.schema).parquet(folder)

    def grow(i: int):
        return RandomForestRegressor(
            featuresCol=features, labelCol=label, weightCol="_weight", predictionCol=trees[i], numTrees=1,
            maxDepth=max_depth, maxBins=tree_bins(max_categories), seed=seed + i, featureSubsetStrategy="onethird",
            subsamplingRate=1.0, bootstrap=False,
        ).fit(samples.where(F.col("_sample") == i))

    with ThreadPool(parallel) as pool:
        grown = pool.map(inheritable_thread_target(train.sparkSession)(grow), range(num_trees), chunksize=1)
    mean = f"SELECT * EXCEPT ({', '.join(trees)}), ({' + '.join(trees)}) / {num_trees} AS prediction FROM __THIS__"
    return PipelineModel([*grown, SQLTransformer(statement=mean)])


def gradient_boosting(train: DataFrame, label: str = TARGET, features: str = "features",
                      max_iter: int = 50, max_depth: int = 7, step_size: float = 0.1,
                      max_categories: int = 0, seed: int = 42):
    """Boosted regression trees with squared loss, all features, no early stop."""
    require_rows(train, "boosted trees")
    with held(by_features(train, label, features)) as groups:
        return GBTRegressor(
            featuresCol=features, labelCol=label, weightCol="_weight", maxIter=max_iter, maxDepth=max_depth,
            stepSize=step_size, maxBins=tree_bins(max_categories), seed=seed,
            featureSubsetStrategy="all", lossType="squared",
        ).fit(groups)


def linear_svc(train: DataFrame, label: str = "label_bin", features: str = "features",
               max_iter: int = 100, reg_param: float = 0.01) -> LinearSVCModel:
    """Binary linear SVM: hinge loss, L2 penalty, intercept, standardised features.

    Rows with equal features and label count as the weight of one row.
    """
    require_rows(train, "a linear SVM")
    with held(train.groupBy(features, label).agg(F.count(F.lit(1)).cast("double").alias("_weight"))) as groups:
        return LinearSVC(
            featuresCol=features, labelCol=label, weightCol="_weight", maxIter=max_iter, regParam=reg_param,
            fitIntercept=True, standardization=True,
        ).fit(groups)


def score(df: DataFrame, model, out: str = "prediction") -> DataFrame:
    """Add the model's prediction as ``out``."""
    if isinstance(model, PipelineModel):  # a forest
        return model.transform(df).withColumnRenamed("prediction", out)
    if out != "prediction":
        model = model.copy()
        model.setPredictionCol(out)
    return model.transform(df)


def svm_margin(scored: DataFrame, raw: str = "rawPrediction", out: str = "margin") -> DataFrame:
    """The signed distance the SVM thresholds at 0 (class 1 when positive)."""
    return scored.withColumn(out, vector_to_array(F.col(raw))[1])
