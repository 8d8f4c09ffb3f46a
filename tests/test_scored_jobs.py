"""Jobs that score or sample whole tables, with small models in place of the slow ones."""

import functools

import pytest
from pyspark.sql import functions as F

from censuskit.operators import models as M
from censuskit.plans import splits, uploads
from censuskit.plans.cleaning import clean_rows


@pytest.fixture()
def small_models(monkeypatch, fresh_workdir):
    monkeypatch.setattr(M, "random_forest", functools.partial(M.random_forest, num_trees=2, max_depth=3))
    monkeypatch.setattr(M, "gradient_boosting", functools.partial(M.gradient_boosting, max_iter=2, max_depth=3))


def test_every_uploaded_line_is_accepted_or_rejected_once(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/upload_lines.parquet")
    accepted, rejected = uploads.parse_upload_lines(spark, small_dir), uploads.quarantine_upload_lines(spark, small_dir)
    keys = ["upload_id", "line_no"]
    assert accepted.select(*keys).intersect(rejected.select(*keys)).count() == 0
    left = lines.count() - accepted.count() - rejected.count()
    assert left == lines.filter("line_no = 1").join(rejected, keys, "left_anti").count() > 0  # the headers
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_sampled_persons_are_clean_rows(spark, small_dir):
    sample, clean = splits.sample_persons(spark, small_dir), clean_rows(spark, small_dir)
    keys = ["serialno", "sporder", "batch_id"]
    assert sample.join(clean, keys, "left_anti").count() == 0
    assert sample.count() < clean.count() / 2
