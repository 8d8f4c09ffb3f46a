"""Train/test splits and samples of the clean person rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censuskit.operators.prepare import threshold_label
from censuskit.operators.sampling import (
    bernoulli_sample,
    keyed_sample,
    keyed_split_column,
    random_split_column,
)
from censuskit.operators.stats import attach_single, lower_quantile
from censuskit.plans.cleaning import clean_rows
from censuskit.schema import ROW_ID, TARGET


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every clean row once, sent to 'train' with chance 0.8 or 'test' with chance 0.2."""
    return random_split_column(clean_rows(spark, data_dir), (0.8, 0.2), seed).select(
        *ROW_ID, TARGET, "split"
    )


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its key-hash bucket and side: repeatable on any layout."""
    return keyed_split_column(clean_rows(spark, data_dir)).select(
        *ROW_ID, TARGET, "bucket", "split"
    )


def sample_persons(spark: SparkSession, data_dir: str, fraction: float = 0.001,
                   seed: int = 42) -> DataFrame:
    """Bernoulli sample of the clean rows without replacement."""
    return bernoulli_sample(clean_rows(spark, data_dir), fraction, seed).select(*ROW_ID, TARGET)


def keyed_sample_persons(spark: SparkSession, data_dir: str, fraction: float = 0.001) -> DataFrame:
    """Repeatable sample by a salted hash of the person key."""
    return keyed_sample(clean_rows(spark, data_dir), fraction).select(*ROW_ID, TARGET, "bucket")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the keyed split; an empty side shows 0."""
    sides = keyed_split_column(clean_rows(spark, data_dir))
    totals = sides.agg(
        F.sum((F.col("split") == "train").cast("long")).alias("train"),
        F.sum((F.col("split") == "test").cast("long")).alias("test"),
    )
    return totals.selectExpr("stack(2, 'train', train, 'test', test) as (split, n)").select(
        "split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-income class balance on each side of the keyed split.

    The threshold is the exact lower median of the training side and stays a
    one-row DataFrame, so it never passes through the Spark driver.
    """
    sides = keyed_split_column(clean_rows(spark, data_dir)).select("split", TARGET)
    median = lower_quantile(sides.where(F.col("split") == "train"), TARGET, 0.5, out="threshold")
    labelled = threshold_label(attach_single(sides, median.select("threshold")), TARGET,
                               F.col("threshold"))
    counts = labelled.groupBy("split", "label_bin", "threshold").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("split")
    return counts.select(
        "split", "label_bin", "n", (F.col("n") / F.sum("n").over(w)).alias("share"), "threshold"
    )
