import numpy as np
import pytest
from pyspark.sql import functions as F

from censuskit.operators import models as M


def scanned_files(df):
    """Files that a scan of ``df`` really opens."""
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_bootstrap_samples_draw_rows_one_by_one(spark):
    rows = spark.range(20_000).selectExpr("id % 2 AS x", "CAST(id AS DOUBLE) AS y")
    found = M.bootstrapped(rows, "y", "x", 5, 42).collect()
    assert len(found) == 10 and len({r["_weight"] for r in found}) > 5
    assert all(abs(r["_weight"] - 10_000) < 600 and abs(r.y - 10_000) < 400 for r in found)
