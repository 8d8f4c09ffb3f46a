"""Income summaries over the clean person rows.

All groupings are partial + final hash aggregates; medians use the exact
distributed lower quantile of ``censuskit.operators.stats`` and labels come
from the small, fixed code dictionary joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censuskit.operators.stats import (
    approx_quantiles,
    column_max,
    describe_columns,
    lower_quantile,
)
from censuskit.plans.cleaning import clean_rows
from censuskit.schema import TARGET
from censuskit.sources.tables import read_code_labels


def code_labels_for(spark: SparkSession, data_dir: str, variable: str, code_col: str,
                    label_col: str) -> DataFrame:
    """(code_col, label_col) for one coded variable, one row per code."""
    labels = read_code_labels(spark, data_dir).where(F.col("variable") == variable)
    return labels.groupBy(F.col("code").alias(code_col)).agg(F.min("label").alias(label_col))


def describe_age_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of age and income over the clean rows."""
    return describe_columns(clean_rows(spark, data_dir), ["agep", "pincp"])


def max_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest clean income (the end of the y = x line in the predicted-vs-actual chart)."""
    return column_max(clean_rows(spark, data_dir), TARGET, "max_pincp")


def mean_income_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income per age: the age curve the income models try to capture."""
    return clean_rows(spark, data_dir).groupBy("agep").agg(
        F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("avg_income")
    )


def income_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows, mean, sample stddev, min and max income, with the state's label."""
    stats = clean_rows(spark, data_dir).groupBy("st").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(TARGET).alias("avg_income"),
        F.stddev_samp(TARGET).alias("_sd"),
        F.min(TARGET).alias("min_income"),
        F.max(TARGET).alias("max_income"),
    ).withColumn("stddev_income", F.when(F.col("n") >= 2, F.col("_sd")))
    labels = code_labels_for(spark, data_dir, "ST", "st", "state_label")
    return stats.join(labels, "st", "left").select(
        "st", "state_label", "n", "avg_income", "stddev_income",
        F.col("min_income").cast("double"), F.col("max_income").cast("double"),
    )


def _grouped_income_with_median(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    """Per group: rows, mean and lower median of income, from the median's two scans."""
    clean = clean_rows(spark, data_dir)
    return lower_quantile(clean, TARGET, 0.5, [col], out="median_income", mean_out="avg_income")


def income_summary_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per education level: rows, share of clean rows, mean and lower-median income."""
    grouped = _grouped_income_with_median(spark, data_dir, "schl")
    # The grouped result holds one row per education level, so the total is a
    # window over those few rows rather than a second pass over the data.
    with_share = grouped.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
    labels = code_labels_for(spark, data_dir, "SCHL", "schl", "schl_label")
    return with_share.join(labels, "schl", "left").select(
        "schl", "schl_label", "n", "share", "avg_income", "median_income"
    )


def income_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sex code: rows, mean and lower-median income, with the code's label."""
    grouped = _grouped_income_with_median(spark, data_dir, "sex")
    labels = code_labels_for(spark, data_dir, "SEX", "sex", "sex_label")
    return grouped.join(labels, "sex", "left").select(
        "sex", "sex_label", "n", "avg_income", "median_income"
    )


def approx_median_income(spark: SparkSession, data_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Approximate median income: a data value whose rank is within ``rel_error``.

    The sketch runs ten times finer than the stated error, so the bound holds
    even after partial sketches are merged.
    """
    accuracy = max(100, int(10 / rel_error))
    q = approx_quantiles(clean_rows(spark, data_dir), TARGET, [0.5], ["median"], accuracy=accuracy)
    return q.select("median")


def exact_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of clean income (value at rank ceil(N / 2))."""
    return lower_quantile(clean_rows(spark, data_dir), TARGET, 0.5, out="median").select("median")


def approx_income_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: approximate quartiles and median of income, each a data value."""
    return approx_quantiles(
        clean_rows(spark, data_dir), TARGET, [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
        group_cols=["st"], accuracy=1000,
    ).select("st", F.col("n").cast("bigint"), "q25", "q50", "q75")


def weighted_income_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: clean rows, the population they stand for (sum of person
    weights) and the weight-averaged income, the survey's population estimate."""
    clean = clean_rows(spark, data_dir)
    w = F.col("pwgtp").cast("double")
    stats = clean.groupBy("st").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("pwgtp").cast("bigint").alias("population"),
        F.try_divide(F.sum(w * F.col(TARGET)), F.sum(w)).alias("weighted_avg_income"),
    )
    labels = code_labels_for(spark, data_dir, "ST", "st", "state_label")
    return stats.join(labels, "st", "left").select(
        "st", "state_label", "n", "population", "weighted_avg_income"
    )
