"""Cleaning steps of the survey job, each over the landed person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.functions.columns import present
from censuskit.operators.prepare import (
    cast_double,
    clean_persons,
    drop_missing,
    head_rows,
    keep_positive,
    select_columns,
    threshold_label,
)
from censuskit.schema import ANALYSIS_COLUMNS, ROW_ID, TARGET
from censuskit.sources.tables import read_persons


def select_person_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the five analysis columns, in the survey's order; all rows kept."""
    return select_columns(read_persons(spark, data_dir), ANALYSIS_COLUMNS)


def drop_missing_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all five analysis values present (NaN counts as missing)."""
    persons = read_persons(spark, data_dir).select(*ROW_ID, *ANALYSIS_COLUMNS)
    return drop_missing(persons, ANALYSIS_COLUMNS)


def keep_positive_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose income is strictly positive."""
    return keep_positive(read_persons(spark, data_dir).select(*ROW_ID, TARGET), TARGET)


def cast_person_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five analysis columns as doubles under their own names; no row dropped."""
    persons = read_persons(spark, data_dir).select(*ROW_ID, *ANALYSIS_COLUMNS)
    return cast_double(persons, ANALYSIS_COLUMNS)


def label_income_vs_threshold(spark: SparkSession, data_dir: str,
                              threshold: float = 30000.0) -> DataFrame:
    """label_bin = 1 where income is at or above ``threshold``; rows without income dropped."""
    persons = read_persons(spark, data_dir).select(*ROW_ID, TARGET).where(present(TARGET))
    return threshold_label(persons, TARGET, threshold)


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` clean rows by (serialno, sporder, batch_id, loaded_at): a distributed top-n."""
    clean = clean_persons(read_persons(spark, data_dir))
    top = head_rows(clean, n, ["serialno", "sporder", "batch_id", "loaded_at"])
    return top.select(*ROW_ID, *ANALYSIS_COLUMNS)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean person rows with every persons column."""
    return clean_persons(read_persons(spark, data_dir))


def clean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).withColumn(TARGET, F.col(TARGET).cast("double"))
