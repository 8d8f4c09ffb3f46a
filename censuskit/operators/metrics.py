"""Evaluation metrics as aggregates.

Regression metrics for any number of prediction columns come from one pass;
classification metrics come from the confusion counts, a table with one row
per (label, prediction) pair, so everything after the single scan works on a
handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def regression_metrics(df: DataFrame, label: str, predictions: dict[str, str]) -> DataFrame:
    """(model, n, rmse, r2) for each named prediction column, from one scan.

    r2 = 1 - SSE / SST with SST about the mean label of the same rows; it is
    null when there are no rows or all labels are equal, and can be negative.
    """
    y = F.col(label).cast("double")
    aggs = [F.count(y).alias("_n"), F.var_pop(y).alias("_var")]
    for name, col in predictions.items():
        err = F.col(col).cast("double") - y
        aggs.append(F.avg(err * err).alias(f"_mse_{name}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("model"),
            F.sqrt(F.col(f"_mse_{name}")).alias("rmse"),
            F.when(F.col("_var") > 0, 1 - F.col(f"_mse_{name}") / F.col("_var")).alias("r2"),
        )
        for name in predictions
    ]
    return wide.select("_n", F.explode(F.array(*rows)).alias("m")).select(
        "m.model", F.col("_n").cast("bigint").alias("n"), "m.rmse", "m.r2"
    )


def grouped_regression_metrics(df: DataFrame, label: str, prediction: str,
                               by: Sequence[str]) -> DataFrame:
    """(by..., n, rmse, r2) per group, e.g. per model over stacked predictions."""
    y = F.col(label).cast("double")
    err = F.col(prediction).cast("double") - y
    return df.groupBy(*by).agg(
        F.count(y).alias("n"), F.avg(err * err).alias("_mse"), F.var_pop(y).alias("_var")
    ).select(
        *by, "n", F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: root mean squared error (null when there are no rows)."""
    return regression_metrics(df, label, {"m": prediction}).select("rmse")


def r2(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: coefficient of determination about the label's own mean."""
    return regression_metrics(df, label, {"m": prediction}).select("r2")


def grouped_error(df: DataFrame, label: str, prediction: str, by: Sequence[str]) -> DataFrame:
    """Per group: rows, RMSE and mean error (prediction - label)."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mean_error"),
    )


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """(label, prediction, n) for every pair that occurs."""
    return df.groupBy(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def _class_counts(confusion: DataFrame) -> DataFrame:
    """Per class: rows labelled so, rows predicted so, and hits, from one pass over the counts."""
    none = F.lit(0).cast("bigint")
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(none)
    sides = F.array(
        F.struct(F.col("label").alias("class"), F.col("n").alias("support"), none.alias("predicted"), hit.alias("tp")),
        F.struct(F.col("prediction").alias("class"), none.alias("support"), F.col("n").alias("predicted"), none.alias("tp")),
    )
    return confusion.select(F.inline(sides)).groupBy("class").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "tp")])


def _class_metrics(confusion: DataFrame) -> DataFrame:
    tp, precision, recall = F.col("tp").cast("double"), F.col("precision"), F.col("recall")
    rates = _class_counts(confusion).withColumns({
        "precision": F.when(F.col("predicted") > 0, tp / F.col("predicted")).otherwise(F.lit(0.0)),
        "recall": F.when(F.col("support") > 0, tp / F.col("support")),
    })
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return rates.withColumn("f1", F.when(recall.isNotNull(), f1))


def per_class(confusion: DataFrame) -> DataFrame:
    """Per class seen as a label or a prediction: support, predicted, precision, recall, f1.

    Precision is 0 for a class never predicted; recall is null for a class
    never labelled, and so is its F1; F1 is 0 when precision and recall are 0.
    """
    return _class_metrics(confusion).drop("tp")


def class_report(confusion: DataFrame, metric_label: float = 0.0) -> DataFrame:
    """One row: accuracy, support-weighted F1, and precision and recall of one class."""
    own = F.col("class") == F.lit(metric_label)
    sums = _class_metrics(confusion).agg(
        F.sum("support").alias("_total"), F.sum("tp").alias("_hits"), F.sum(F.col("support") * F.col("f1")).alias("_f1"),
        F.max(F.when(own, F.col("precision"))).alias("_p"), F.max(F.when(own, F.col("recall"))).alias("_r"),
    )
    has_rows = F.coalesce(F.col("_total"), F.lit(0)) > 0
    return sums.select(
        F.when(has_rows, F.col("_hits") / F.col("_total")).alias("accuracy"),
        F.when(has_rows, F.col("_f1") / F.col("_total")).alias("f1"),
        F.when(has_rows, F.coalesce(F.col("_p"), F.lit(0.0))).alias("precision"),
        F.when(has_rows, F.col("_r")).alias("recall"),
    )


def accuracy(confusion: DataFrame) -> DataFrame:
    return class_report(confusion).select("accuracy")


def weighted_f1(confusion: DataFrame) -> DataFrame:
    return class_report(confusion).select("f1")


def precision_for(confusion: DataFrame, metric_label: float = 0.0) -> DataFrame:
    """One row: the class and its precision (0 when the class is never predicted)."""
    p = per_class(confusion).where(F.col("class") == F.lit(float(metric_label))).agg(
        F.max("precision").alias("precision")
    )
    return p.select(F.lit(float(metric_label)).alias("metric_label"),
                    F.coalesce(F.col("precision"), F.lit(0.0)).alias("precision"))


def recall_for(confusion: DataFrame, metric_label: float = 0.0) -> DataFrame:
    """One row: the class and its recall (null when no row is labelled with it)."""
    r = per_class(confusion).where(F.col("class") == F.lit(float(metric_label))).agg(
        F.max("recall").alias("recall")
    )
    return r.select(F.lit(float(metric_label)).alias("metric_label"), "recall")
