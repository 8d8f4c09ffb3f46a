"""The curated person table: one row per person, the latest delivered version.

Stored log-structured in a shared folder, with no table format needed:

* ``changes/run=N`` holds the latest row per person among the rows merged by
  run ``N`` (a batch job's run or a stream's micro-batch);
* ``snapshots/run=N`` holds the whole table as of run ``N``.

The current table is the newest snapshot merged with the later changes by
the same latest-version rule.  Every folder is written once into a fresh
attempt, so a run replayed after a stop finds its finished output and skips
it: no batch is lost or applied twice, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from censuskit import workspace
from censuskit.operators.quality import latest_per_person
from censuskit.schema import PERSON_COLUMNS, PERSONS


def _run_name(run: int) -> str:
    return f"run={run:012d}"


class CuratedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _runs(self, kind: str) -> dict[int, str]:
        folder = f"{self.root}/{kind}"
        out: dict[int, str] = {}
        for name in workspace.list_children(self.spark, folder):
            if not name.startswith("run="):
                continue
            done = workspace.committed_attempt(self.spark, f"{folder}/{name}")
            if done is not None:
                out[int(name[4:])] = done
        return out

    def change_runs(self) -> dict[int, str]:
        return self._runs("changes")

    def has_run(self, run: int) -> bool:
        folder = f"{self.root}/changes/{_run_name(run)}"
        return workspace.committed_attempt(self.spark, folder) is not None

    def merge(self, rows: DataFrame, run: int) -> str:
        """Merge ``rows`` as run ``run``; a finished run is not written again."""
        latest = latest_per_person(rows.select(*PERSON_COLUMNS))
        return workspace.write_once(latest, f"{self.root}/changes/{_run_name(run)}")

    def current(self) -> DataFrame:
        """The table now: newest snapshot plus the changes of later runs."""
        snapshots = self._runs("snapshots")
        base_run = max(snapshots) if snapshots else -1
        paths = [snapshots[base_run]] if snapshots else []
        paths += [p for r, p in sorted(self.change_runs().items()) if r > base_run]
        if not paths:
            return self.spark.createDataFrame([], PERSONS)
        rows = self.spark.read.schema(PERSONS).parquet(*paths)
        if len(paths) == 1:  # every folder holds each person once
            return rows
        return latest_per_person(rows)

    def compact(self) -> DataFrame:
        """Write the current table as the snapshot of the newest run and return it."""
        runs = self.change_runs()
        if len(runs) < 2:
            return self.current()
        last = max(runs)
        folder = f"{self.root}/snapshots/{_run_name(last)}"
        done = workspace.committed_attempt(self.spark, folder)
        if done is None:
            done = workspace.write_once(self.current(), folder)
        return self.spark.read.schema(PERSONS).parquet(done)
