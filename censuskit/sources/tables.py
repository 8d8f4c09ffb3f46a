"""Read the survey tables from a folder of Parquet files with their declared schemas.

Declaring the schema keeps the scan from inferring types and lets Catalyst prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from censuskit.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; tables with a declared schema use it."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def read_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_labels")
