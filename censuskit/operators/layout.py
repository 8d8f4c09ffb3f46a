"""Partition layout helpers."""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark.sql import DataFrame


# Rows per partition below which an iterative fit pays more in per-task
# overhead than it gains from parallelism.
ROWS_PER_PARTITION = 100_000


def spread(df: DataFrame, rows: int | None = None,
           rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Give a table enough partitions for heavy per-row work or iterative fits.

    The target is one partition per core, or fewer when ``rows`` (if known)
    is small: ceil(rows / rows_per_partition).  A big input already has many
    partitions and is left untouched (no shuffle); a single small file, read
    as one partition, would otherwise be processed by one core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = cores if rows is None else max(1, min(cores, math.ceil(rows / rows_per_partition)))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


@contextmanager
def held(df: DataFrame, parts: int = 1):
    """Keep ``df`` computed while it, or each of its ``parts``, is read many times, in no more partitions than its rows need."""
    df = df.persist()
    try:
        yield df.coalesce(max(1, math.ceil(df.count() / parts / ROWS_PER_PARTITION)))
    finally:
        df.unpersist()
