"""Choosing and explaining income models: cross-validation and the weight of each factor."""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.functions.columns import key_bucket
from censuskit.operators import models as M
from censuskit.operators.features import assemble_features
from censuskit.operators.sampling import shuffled_columns
from censuskit.plans.models import keyed_model, keyed_sides
from censuskit.schema import FEATURE_SLOTS, PERSON_KEY, ROW_ID, TARGET

FOLDS = 3
SETTINGS = [("DT", 5), ("DT", 10), ("RF", 5), ("RF", 10), ("GBT", 4), ("GBT", 7)]
_FITS: dict[str, Callable] = {"DT": M.decision_tree, "RF": M.random_forest, "GBT": M.gradient_boosting}


def cross_validated(rows: DataFrame, fit: Callable[[DataFrame], object], folds: int = FOLDS) -> DataFrame:
    """One row: mean RMSE on the fold left out (``cv_rmse``) and on the rows fitted (``fit_rmse``); ``rows`` have a ``fold``.

    Rows with equal features get equal predictions, so each distinct vector is scored once per
    fold; the number, mean and variance of its incomes give the squared errors of all its rows.
    """
    vectors = rows.groupBy("fold", "features").agg(F.count(F.lit(1)).alias("_n"), F.avg(TARGET).alias("_mean"), F.var_pop(TARGET).alias("_var"))
    squared = F.sum(F.col("_n") * (F.col("_var") + (F.col("prediction") - F.col("_mean")) ** 2))
    errors = None
    for fold in range(folds):
        scored = M.score(vectors, fit(rows.where(F.col("fold") != fold))).withColumn("unseen", F.col("fold") == fold)
        part = scored.groupBy("unseen").agg(F.sqrt(squared / F.sum("_n")).alias("rmse"))
        errors = part if errors is None else errors.unionByName(part)
    return errors.agg(F.avg(F.when(F.col("unseen"), F.col("rmse"))).alias("cv_rmse"), F.avg(F.when(~F.col("unseen"), F.col("rmse"))).alias("fit_rmse"))


def tune_income_models(spark: SparkSession, data_dir: str, parallel: int = 3) -> DataFrame:
    """Trees, forests and boosted trees of several depths, cross-validated on the keyed training rows.

    All rows of a person are in the same fold.  Each setting's errors are written when they
    are known, so a stopped run goes on with the next setting; ``parallel`` settings are fitted
    at a time.  The best setting's model, fitted on all training rows, is saved under ``best_model``.
    """
    prepared, train, _ = keyed_sides(spark, data_dir)
    base = workspace.job_dir(spark, "tuning", data_dir)
    rows = train.select(*ROW_ID, TARGET, "features", key_bucket("fold:42:", PERSON_KEY, FOLDS).alias("fold"))

    def fit(model: str, depth: int) -> Callable[[DataFrame], object]:
        return lambda part: _FITS[model](part, max_depth=depth, max_categories=prepared.max_categories)

    def errors(setting: tuple[str, int]) -> DataFrame:
        model, depth = setting
        named = [F.lit(model).alias("model"), F.lit(depth).alias("max_depth"), "cv_rmse", "fit_rmse"]
        return workspace.step(spark, f"{base}/errors/{model}-{depth}", lambda: cross_validated(rows, fit(model, depth)).select(*named))

    with ThreadPool(parallel) as pool:  # the slowest first
        parts = pool.map(inheritable_thread_target(spark)(errors), SETTINGS[::-1], chunksize=1)
    found = sorted((r for part in parts for r in part.collect()), key=lambda r: (r["cv_rmse"], r["model"], r["max_depth"]))
    model, depth = found[0]["model"], found[0]["max_depth"]
    workspace.save_model_once(spark, f"{base}/best_model", lambda: fit(model, depth)(train))
    result = [(*r, i == 0) for i, r in enumerate(found)]
    return spark.createDataFrame(result, "model string, max_depth int, cv_rmse double, fit_rmse double, best boolean")


FACTORS = {"agep": "agep", "schl": "schl_idx", "sex": "sex_idx", "rac1p": "rac1p_idx"}


def income_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse each income model predicts the keyed test rows when one factor's values are shuffled among them."""
    _, _, test = keyed_sides(spark, data_dir)
    folder = workspace.job_dir(spark, "factor_importance", data_dir)
    mixed = workspace.step(spark, f"{folder}/shuffled", lambda: shuffled_columns(test.select(*ROW_ID, TARGET, *FEATURE_SLOTS), FEATURE_SLOTS))
    # One copy of each row as it is, and one per factor with that factor's shuffled value.
    versions = F.array(*[
        F.struct(F.lit(name).alias("factor"), *[F.col(f"shuffled_{slot}" if slot == mine else slot).alias(slot) for slot in FEATURE_SLOTS])
        for name, mine in {"": "", **FACTORS}.items()
    ])
    rows = assemble_features(mixed.select(TARGET, F.inline(versions)), FEATURE_SLOTS)
    errors = []
    for name in ("LR", "DT", "RF", "GBT"):
        rows = M.score(rows, keyed_model(spark, data_dir, name), name)
        errors.append(F.struct(F.lit(name).alias("model"), F.sqrt(F.avg((F.col(name) - F.col(TARGET)) ** 2)).alias("rmse")))
    scores = rows.groupBy("factor").agg(F.array(*errors).alias("e")).select("factor", F.inline("e"))
    plain = scores.where("factor = ''").select("model", "rmse")
    both = scores.where("factor <> ''").withColumnRenamed("rmse", "shuffled_rmse").join(plain, "model")
    order = Window.partitionBy("model").orderBy(F.desc("increase"), "factor")  # one row per factor
    ranked = both.withColumn("increase", F.col("shuffled_rmse") - F.col("rmse")).withColumn("rank", F.row_number().over(order))
    return workspace.step(spark, f"{folder}/ranks", lambda: ranked.select("model", "factor", "rmse", "shuffled_rmse", "increase", "rank"))
