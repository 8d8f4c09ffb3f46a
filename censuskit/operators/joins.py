"""Small tables on the driver, collected only after checking their size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small table after proving it holds at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; refusing to collect it")
    return rows
