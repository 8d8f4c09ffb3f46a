"""The whole survey job as resumable steps over one shared feature table.

Steps and the tables they write (under ``<work folder>/analysis/<input>``):

1. ``features``: cleaned, encoded feature table (shared with every job);
2. ``segments``: k-means model, assignments, centres, profile, silhouette;
3. ``split``: the feature table with a random 80/20 ``split`` column (seed 42),
   written so that both sides are read from the same draw;
4. ``models/<name>``: the four regressors and the SVM, each saved once;
5. ``predictions/<name>``: the test rows scored by each regressor;
6. ``regression_comparison``: (model, rmse, r2) in the order LR, DT, RF, GBT;
7. ``classification_predictions`` and ``classification_report``;
8. ``predicted_vs_actual``: a 0.001 Bernoulli sample of the forest's test rows.

Each step reads its inputs from the tables written before it and is skipped
when its own table is already written, so a stopped run resumes where it
stopped without redoing finished work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators import models as M
from censuskit.operators.clustering import centre_rows, kmeans_assign, kmeans_fit, silhouette
from censuskit.operators.metrics import class_report, confusion_counts, grouped_regression_metrics
from censuskit.operators.prepare import threshold_label
from censuskit.operators.sampling import bernoulli_sample, random_split_column
from censuskit.operators.stats import approx_quantiles, attach_single
from censuskit.plans.features import prepare_features
from censuskit.plans.segments import cluster_profile
from censuskit.schema import Roles
from censuskit.sources.person_csv import read_inferred_csv
from censuskit.sources.tables import read_persons
from pyspark.ml.clustering import KMeansModel


@dataclass(frozen=True)
class Settings:
    """The survey job's settings."""

    k: int = 4
    seed: int = 42
    train_weight: float = 0.8
    tree_depth: int = 10
    forest_trees: int = 20
    boost_rounds: int = 50
    boost_depth: int = 7
    boost_step: float = 0.1
    svm_iterations: int = 100
    svm_penalty: float = 0.01
    median_error: float = 0.01
    sample_fraction: float = 0.001


REGRESSORS = ["LR", "DT", "RF", "GBT"]
_LOADERS = {
    "LR": LinearRegressionModel,
    "DT": DecisionTreeRegressionModel,
    "RF": PipelineModel,
    "GBT": GBTRegressionModel,
    "SVM": LinearSVCModel,
}


class IncomeAnalysis:
    """One run of the survey job over the person records at ``source``.

    ``source`` is a table, a folder with the survey's tables, or anything else that
    ``read`` turns into rows: ``read_person_csv`` takes CSV files, and a function of
    one's own may join tables.  ``roles`` names the feature, income and identity columns.

    Finished steps are reused by later runs with the same source, settings and
    reader.  A table, or a reader without a name of its own, is only recognised by ``key``.
    """

    def __init__(self, spark: SparkSession, source: str | DataFrame, settings: Settings = Settings(),
                 read: Callable[[SparkSession, str], DataFrame] = read_persons, roles: Roles = Roles(), key: str | None = None):
        self.spark = spark
        self.source = source
        self.read = read
        self.settings = settings
        self.roles = roles
        self.key = workspace.source_key(source, read, key)
        self.base = workspace.job_dir(spark, "analysis", source, settings, self.key, roles)
        self._prepared = None

    # -- shared inputs -------------------------------------------------------
    @property
    def prepared(self):
        if self._prepared is None:
            self._prepared = prepare_features(self.spark, self.source, self.read, self.roles, self.key)
        return self._prepared

    def _step(self, name: str, build) -> DataFrame:
        return workspace.step(self.spark, f"{self.base}/{name}", build)

    def split(self) -> DataFrame:
        s = self.settings
        return self._step(
            "split",
            lambda: random_split_column(self.prepared.table, (s.train_weight, 1 - s.train_weight), s.seed),
        )

    def train(self) -> DataFrame:
        return self.split().where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.split().where(F.col("split") == "test")

    # -- segmentation ---------------------------------------------------------
    def kmeans(self) -> KMeansModel:
        s = self.settings
        path = workspace.save_model_once(
            self.spark, f"{self.base}/models/kmeans",
            lambda: kmeans_fit(self.prepared.table, k=s.k, seed=s.seed),
        )
        return KMeansModel.load(path)

    def assignments(self) -> DataFrame:
        return self._step(
            "segments/assignments",
            lambda: kmeans_assign(self.prepared.table, self.kmeans()).select(
                *self.roles.kept, *self.roles.columns, "features", "cluster"
            ),
        )

    def centres(self) -> DataFrame:
        return self._step(
            "segments/centres",
            lambda: self.spark.createDataFrame(
                centre_rows(self.kmeans(), self.roles.slots), "cluster int, feature string, value double"
            ),
        )

    def profile(self) -> DataFrame:
        def build():
            assigned = self.assignments()
            score = silhouette(assigned, "features", "cluster", len(self.roles.slots))
            return attach_single(cluster_profile(assigned, means=self.roles.means), score).coalesce(1)

        return self._step("segments/profile", build).orderBy("cluster")

    # -- regression -----------------------------------------------------------
    def model(self, name: str):
        s, y = self.settings, self.roles.target
        k = self.prepared.max_categories
        fits = {
            "LR": lambda: M.linear_regression(self.train(), y),
            "DT": lambda: M.decision_tree(self.train(), y, max_depth=s.tree_depth, max_categories=k,
                                          seed=s.seed),
            "RF": lambda: M.random_forest(self.train(), y, num_trees=s.forest_trees, max_depth=s.tree_depth,
                                          max_categories=k, seed=s.seed),
            "GBT": lambda: M.gradient_boosting(self.train(), y, max_iter=s.boost_rounds,
                                               max_depth=s.boost_depth, step_size=s.boost_step,
                                               max_categories=k, seed=s.seed),
            "SVM": lambda: M.linear_svc(threshold_label(self.train(), y, self.threshold()),
                                        max_iter=s.svm_iterations, reg_param=s.svm_penalty),
        }
        path = workspace.save_model_once(self.spark, f"{self.base}/models/{name}", fits[name])
        return _LOADERS[name].load(path)

    def predictions(self, name: str) -> DataFrame:
        """Test rows scored by one regressor: (row id, pincp, prediction)."""
        return self._step(
            f"predictions/{name}",
            lambda: M.score(self.test(), self.model(name)).select(
                *self.roles.kept, self.roles.target, F.col("prediction").cast("double")
            ),
        )

    def regression_comparison(self) -> DataFrame:
        def build():
            stacked = None
            for name in REGRESSORS:
                part = self.predictions(name).select(F.lit(name).alias("model"), self.roles.target, "prediction")
                stacked = part if stacked is None else stacked.unionByName(part)
            return grouped_regression_metrics(stacked, self.roles.target, "prediction", ["model"]).select(
                "model", "rmse", "r2"
            ).coalesce(1)

        order = F.array_position(F.array(*[F.lit(n) for n in REGRESSORS]), F.col("model"))
        return self._step("regression_comparison", build).orderBy(order)

    # -- classification -------------------------------------------------------
    def threshold(self) -> float:
        def build():
            acc = max(100, int(10 / self.settings.median_error))
            return approx_quantiles(self.train(), self.roles.target, [0.5], ["threshold"], accuracy=acc)

        value = self._step("threshold", build).first()["threshold"]
        if value is None:
            raise ValueError("no training rows to take the median income from")
        return float(value)

    def classification_predictions(self) -> DataFrame:
        def build():
            t = self.threshold()
            scored = M.svm_margin(M.score(threshold_label(self.test(), self.roles.target, t), self.model("SVM")))
            return scored.select(*self.roles.kept, self.roles.target, "label_bin", "margin",
                                 F.col("prediction").cast("double"))

        return self._step("classification_predictions", build)

    def classification_report(self) -> DataFrame:
        def build():
            preds = self.classification_predictions()
            report = class_report(confusion_counts(preds, "label_bin", "prediction"), 0.0)
            return report.select(F.lit(self.threshold()).alias("threshold"), "*").coalesce(1)

        return self._step("classification_report", build)

    # -- predicted against actual ------------------------------------------------
    def predicted_vs_actual(self) -> DataFrame:
        def build():
            s = self.settings
            pairs = self.predictions("RF").select(F.col(self.roles.target).alias("actual"), "prediction")
            sample = bernoulli_sample(pairs, s.sample_fraction, s.seed)
            top = sample.agg(F.max("actual").alias("axis_max"))
            return attach_single(sample, top)

        return self._step("predicted_vs_actual", build)

    # -- the whole job ------------------------------------------------------------
    def summary(self) -> DataFrame:
        """Every reported figure, one per row (15 rows)."""
        def build():
            profile = self.profile().first()
            comparison = {r["model"]: r for r in self.regression_comparison().collect()}
            report = self.classification_report().first()
            sides = self.split().groupBy("split").count().collect()
            counts = {r["split"]: r["count"] for r in sides}
            self.centres()
            self.predicted_vs_actual()
            rows = [("segments", "kmeans", "silhouette", profile["silhouette"])]
            for name in REGRESSORS:
                rows.append(("regression", name, "rmse", comparison[name]["rmse"]))
                rows.append(("regression", name, "r2", comparison[name]["r2"]))
            for metric in ["accuracy", "f1", "precision", "recall"]:
                rows.append(("classification", "svm", metric, report[metric]))
            rows.append(("split", "all", "train_rows", float(counts.get("train", 0))))
            rows.append(("split", "all", "test_rows", float(counts.get("test", 0))))
            return self.spark.createDataFrame(
                [(a, m, k, None if v is None else float(v)) for a, m, k, v in rows],
                "analysis string, model string, metric string, value double",
            ).coalesce(1)

        return self._step("summary", build)


def compare_income_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R-squared of LR, DT, RF and GBT on the random 20% test rows."""
    return IncomeAnalysis(spark, data_dir).regression_comparison()


def classify_income_vs_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM for income at or above the approximate training median, with its report."""
    return IncomeAnalysis(spark, data_dir).classification_report().select(
        "threshold", "accuracy", "f1", "precision", "recall"
    )


def forest_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled (actual, forest prediction) pairs with the y = x line's extent."""
    return IncomeAnalysis(spark, data_dir).predicted_vs_actual()


def income_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole survey job; returns its 15 reported figures."""
    return IncomeAnalysis(spark, data_dir).summary()


def typed_csv_rows(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the CSV files under ``path`` with the types of their values, and the table of types; both written once."""
    base, found = workspace.job_dir(spark, "typed_csv", path), []

    def inferred(part: int) -> DataFrame:
        if not found:
            found.extend(read_inferred_csv(spark, path))
        return found[part]

    return workspace.step(spark, f"{base}/rows", lambda: inferred(0)), workspace.step(spark, f"{base}/types", lambda: inferred(1).coalesce(1))


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the CSV files under ``path`` with the types of their values."""
    return typed_csv_rows(spark, path)[0]


def analyse_income(spark: SparkSession, source: str | DataFrame, roles: Roles) -> DataFrame:
    """The whole survey job on CSV files without a declared schema, or on a table, with the columns named by ``roles``."""
    return IncomeAnalysis(spark, source, read=read_typed_csv, roles=roles).summary()
