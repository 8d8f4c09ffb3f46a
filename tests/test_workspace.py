import os

import pytest

from censuskit import workspace
from censuskit.operators.joins import bounded_rows


def test_half_written_attempt_is_ignored_and_finished_step_is_reused(spark, fresh_workdir):
    folder = f"{fresh_workdir}/step"
    os.makedirs(f"{folder}/attempt=stale")  # a stopped write: no _SUCCESS marker
    built = []

    def build():
        built.append(1)
        return spark.range(5)

    first = workspace.step(spark, folder, build)
    again = workspace.step(spark, folder, build)
    assert first.count() == again.count() == 5 and built == [1]
    assert os.path.isdir(f"{folder}/attempt=stale")
    done = workspace.committed_attempt(spark, folder)
    assert done is not None and not done.endswith("attempt=stale")


def test_write_once_keeps_the_first_finished_attempt(spark, fresh_workdir):
    folder = f"{fresh_workdir}/once"
    a = workspace.write_once(spark.range(3), folder)
    b = workspace.write_once(spark.range(7), folder)
    assert a == b and spark.read.parquet(b).count() == 3


def test_bounded_collect_refuses_large_tables(spark):
    assert len(bounded_rows(spark.range(10), 10, "ten")) == 10
    with pytest.raises(ValueError):
        bounded_rows(spark.range(11), 10, "eleven")
