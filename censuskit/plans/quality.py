"""Data-quality jobs over the landed person records and delivery manifests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators.curated import CuratedTable
from censuskit.operators.joins import bounded_rows
from censuskit.operators.quality import (
    code_sets,
    distinct_rows,
    landed_counts,
    late_arrivals,
    split_valid,
)
from censuskit.schema import PERSON_KEY, ROW_ID, TARGET
from censuskit.sources.tables import read_code_labels, read_persons, read_table


def validate_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a presence or code-list rule, each with every failing reason.

    The failing rows are written to the quarantine table of the work folder.
    """
    codes = code_sets(read_code_labels(spark, data_dir))
    _, failing = split_valid(read_persons(spark, data_dir), codes)
    folder = workspace.job_dir(spark, "quarantine", data_dir) + "/persons"
    quarantine = workspace.step(spark, folder, lambda: failing)
    return quarantine.select(*ROW_ID, "reasons")


def drop_repeated_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct landed row."""
    return distinct_rows(read_persons(spark, data_dir))


def upsert_latest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current person table: each person's latest delivered version.

    All landed rows are merged by (serialno, sporder) into a curated table in
    the work folder, which is then compacted and returned.
    """
    table = CuratedTable(spark, workspace.job_dir(spark, "curated_upsert", data_dir))
    if not table.has_run(0):
        table.merge(read_persons(spark, data_dir), 0)
    return table.compact()


# Every run reads the landed rows anew, so their number must not grow with that of the batches.
MOST_RUNS = 8


def batch_list(landed: DataFrame) -> DataFrame:
    """(batch_id, loaded_at): one row per landed batch."""
    return landed.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))


def pending_batches(batches: DataFrame, merged: DataFrame | None, limit: int) -> list[int]:
    """The next ``limit`` unmerged batch ids in order of loaded_at (then batch_id)."""
    if merged is not None:
        batches = batches.join(merged, on="batch_id", how="left_anti")
    rows = bounded_rows(batches.orderBy("loaded_at", "batch_id").limit(limit).select("batch_id"),
                        limit, "pending batches")
    return [int(r["batch_id"]) for r in rows]


def merge_next_batches(spark: SparkSession, landed: DataFrame, curated_dir: str,
                       batches_per_run: int, batches: DataFrame | None = None) -> int:
    """One run of the incremental merge; returns the number of batches merged.

    The run first records which batches it takes (its plan), then merges their
    rows.  After a stop, an unfinished run is redone from its recorded plan, and
    batches of finished runs are never taken again.
    """
    table = CuratedTable(spark, curated_dir)
    plans_dir = f"{curated_dir}/plans"
    finished = table.change_runs()
    run = (max(finished) + 1) if finished else 0
    plan_folder = f"{plans_dir}/run={run:012d}"
    plan_path = workspace.committed_attempt(spark, plan_folder)
    if plan_path is None:
        done_plans = [
            workspace.committed_attempt(spark, f"{plans_dir}/run={r:012d}") for r in sorted(finished)
        ]
        merged = spark.read.parquet(*done_plans) if done_plans else None
        ids = pending_batches(batches if batches is not None else batch_list(landed), merged,
                              batches_per_run)
        if not ids:
            return 0
        plan_df = spark.createDataFrame([(i,) for i in ids], "batch_id bigint").coalesce(1)
        plan_path = workspace.write_once(plan_df, plan_folder)
    # A plan holds only ids of batches; as literals they reach the scan, which skips other batches.
    taken = [r["batch_id"] for r in spark.read.parquet(plan_path).collect()]
    table.merge(landed.where(F.col("batch_id").isin(taken)), run)
    return len(taken)


def incremental_person_merge(spark: SparkSession, data_dir: str,
                             batches_per_run: int = 32) -> DataFrame:
    """Merge landed batches run by run into the curated table, then return it.

    The table lasts: when more batches have landed, a later call merges only those.
    A run takes ``batches_per_run`` batches, or an eighth of all when more have landed.
    """
    curated_dir = workspace.lasting_dir(spark, "curated_incremental", data_dir)
    landed = read_persons(spark, data_dir)
    # The batch list is small (one row per batch) and is computed once per call.
    batches = batch_list(landed).cache()
    per_run = max(batches_per_run, math.ceil(batches.count() / MOST_RUNS))
    while merge_next_batches(spark, landed, curated_dir, per_run, batches) > 0:
        pass
    batches.unpersist()
    return CuratedTable(spark, curated_dir).compact()


def reconcile_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against landed rows per delivery; flags missing, mismatched, unannounced."""
    return landed_counts(read_table(spark, data_dir, "deliveries"), read_persons(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and response month: rows, rows over 45 days late, longest delay."""
    return late_arrivals(read_persons(spark, data_dir))


def person_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each person's survey values with the period in which it held.

    A delivery opens a new version when any value differs from the delivery
    before it.  The history is written to the work folder.
    """
    values = [TARGET, "schl", "agep", "sex", "rac1p"]  # of rows in one delivery the greatest counts
    deliveries = read_persons(spark, data_dir).groupBy(*PERSON_KEY, "loaded_at", "batch_id").agg(F.max(F.struct(*values)).alias("v"))
    person = Window.partitionBy(*PERSON_KEY).orderBy("loaded_at", "batch_id")
    before = F.lag("v").over(person)
    opening = deliveries.withColumn("_new", before.isNull() | ~F.col("v").eqNullSafe(before)).filter("_new")
    history = opening.select(
        *PERSON_KEY, F.row_number().over(person).alias("version"), "batch_id", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(person).alias("valid_to"), "v.agep", "v.schl", "v.sex", "v.rac1p", f"v.{TARGET}",
    )
    return workspace.step(spark, workspace.job_dir(spark, "person_history", data_dir) + "/versions", lambda: history)
