"""Streaming person and upload jobs.

Each ``start_*`` function takes a streaming DataFrame and output folders and
returns the started ``StreamingQuery``; each ``read_*`` function reads the
job's result table as it stands.  With ``available_now=True`` (the default) a
run processes every file that has arrived and then stops, which is how a
scheduled job consumes a landing folder; pass ``False`` to run continuously.

Readers take ``compact=True`` to write the micro-batches so far into one folder,
which keeps later reads independent of the number of past micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from censuskit import workspace
from censuskit.functions.columns import utc_date
from censuskit.operators.curated import CuratedTable
from censuskit.operators.prepare import clean_persons
from censuskit.operators.quality import split_valid
from censuskit.schema import PERSON_KEY, PERSONS, ROW_ID, TARGET, UPLOAD_LINES
from censuskit.sources.uploads import accepted_rows, rejected_lines, tag_lines


def person_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Person batch files (Parquet) arriving under ``landing``, oldest first."""
    reader = spark.readStream.schema(PERSONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def upload_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Uploaded line files (Parquet, whole uploads per file) arriving under ``landing``."""
    reader = spark.readStream.schema(UPLOAD_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _epoch_folder(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:012d}"


def _run_number(batch: DataFrame, root: str, folder: str, epoch: int) -> tuple[int, int]:
    """(number, first number of this query) of a micro-batch among all runs that wrote to ``folder``.

    A query with a new checkpoint counts its batches from 0 again.  Its first
    batch therefore notes the next free number under ``root/queries``; a replayed
    batch finds the note and gets the same number.
    """
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "query"
    for name in workspace.list_children(spark, f"{root}/queries"):
        first, _, owner = name.partition("-")
        if owner == query:
            return int(first) + epoch, int(first)
    taken = [int(name.split("=")[1]) for name in workspace.list_children(spark, folder) if "=" in name]
    first = max(taken, default=-1) + 1 - epoch
    workspace.touch(spark, f"{root}/queries/{max(first, 0):012d}-{query}")
    return max(first, 0) + epoch, max(first, 0)


def _epoch_paths(spark: SparkSession, root: str) -> tuple[list[str], int]:
    """Folders that make up the table under ``root``, and its newest micro-batch (-1 without any).

    These are the newest compacted folder and the micro-batches after it.
    """
    paths, newest = [], -1
    for name in reversed(workspace.list_children(spark, f"{root}/compacted")):
        done = workspace.committed_attempt(spark, f"{root}/compacted/{name}")
        if done is not None:
            paths, newest = [done], int(name.split("=")[1])
            break
    covered = newest
    for name in workspace.list_children(spark, root):
        if name.startswith("epoch=") and int(name[6:]) > covered:
            done = workspace.committed_attempt(spark, f"{root}/{name}")
            if done is not None:
                paths.append(done)
                newest = int(name[6:])
    return paths, newest


def _read_epochs(spark: SparkSession, root: str, schema: str, compact: bool,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """All rows that the micro-batches wrote.

    With ``compact`` they are first written together, reduced by ``merge``, so
    that later reads open that folder and the micro-batches after it only.
    """
    paths, newest = _epoch_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    if compact and len(paths) > 1:
        rows = spark.read.parquet(workspace.write_once(merge(rows), f"{root}/compacted/upto={newest:012d}"))
    return rows


# -- curated person table ------------------------------------------------------------

def start_person_ingest(stream: DataFrame, curated_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge each arriving micro-batch into the curated person table by person key."""
    table = CuratedTable(stream.sparkSession, curated_dir)

    def merge(batch: DataFrame, epoch: int) -> None:
        run, _ = _run_number(batch, table.root, f"{table.root}/changes", epoch)
        if not table.has_run(run):
            table.merge(batch, run)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_curated(spark: SparkSession, curated_dir: str, compact: bool = True) -> DataFrame:
    table = CuratedTable(spark, curated_dir)
    return table.compact() if compact else table.current()


# -- validation ------------------------------------------------------------------------

def start_validation(stream: DataFrame, codes: dict[str, list[int]], out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Pass valid rows to ``valid/`` and failing rows with reasons to ``quarantine/``."""
    def route(batch: DataFrame, epoch: int) -> None:
        epoch, _ = _run_number(batch, out_dir, f"{out_dir}/valid", epoch)
        tagged = batch.persist()
        valid, failing = split_valid(tagged, codes)
        workspace.write_once(valid, _epoch_folder(f"{out_dir}/valid", epoch))
        workspace.write_once(failing, _epoch_folder(f"{out_dir}/quarantine", epoch))
        tagged.unpersist()

    return _start(stream.writeStream.foreachBatch(route), checkpoint, available_now)


def read_quarantine(spark: SparkSession, out_dir: str, compact: bool = False) -> DataFrame:
    schema = T.StructType(PERSONS.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    return _read_epochs(spark, f"{out_dir}/quarantine", schema.simpleString(), compact)


def read_valid(spark: SparkSession, out_dir: str, compact: bool = False) -> DataFrame:
    return _read_epochs(spark, f"{out_dir}/valid", PERSONS.simpleString(), compact)


# -- running income totals per state (stateful) -------------------------------------

def start_state_totals(stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running count, sum and max of clean income per state, kept in the state store.

    Each micro-batch emits the states it changed; they are written once per
    batch id and the newest row per state is the current total.
    """
    totals = clean_persons(stream).groupBy("st").agg(
        F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("sum_income"), F.max(TARGET).alias("max_income")
    )

    def emit(batch: DataFrame, epoch: int) -> None:
        run, first = _run_number(batch, out_dir, out_dir, epoch)
        marked = batch.withColumns({"epoch": F.lit(run), "first_epoch": F.lit(first)})
        workspace.write_once(marked, _epoch_folder(out_dir, run))

    return _start(totals.writeStream.outputMode("update").foreachBatch(emit), checkpoint, available_now)


def _last_totals(updates: DataFrame) -> DataFrame:
    """The newest totals of every state in every query."""
    newest = F.max(F.struct("epoch", "n", "sum_income", "max_income")).alias("t")
    last = updates.groupBy("st", "first_epoch").agg(newest)
    return last.select("st", "t.n", "t.sum_income", "t.max_income", "t.epoch", "first_epoch")


def read_state_totals(spark: SparkSession, out_dir: str, compact: bool = False) -> DataFrame:
    updates = _read_epochs(
        spark, out_dir, "st int, n bigint, sum_income double, max_income double, epoch bigint, first_epoch bigint",
        compact, _last_totals,
    )
    # Each query keeps totals of its own input; a state's total adds up the last ones of all queries.
    totals = _last_totals(updates).groupBy("st").agg(
        F.sum("n").alias("n"), F.sum("sum_income").alias("sum_income"), F.max("max_income").alias("max_income")
    )
    return totals.select("st", "n", "sum_income", (F.col("sum_income") / F.col("n")).alias("avg_income"), "max_income")


# -- responses per state and day (pre-aggregated per micro-batch) ------------------

def start_daily_responses(stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per micro-batch, row counts per (st, response day, person); nothing is dropped
    for lateness because no state has to be purged: the final counts merge the
    per-batch partial counts."""
    def emit(batch: DataFrame, epoch: int) -> None:
        epoch, _ = _run_number(batch, out_dir, out_dir, epoch)
        counts = batch.groupBy("st", utc_date("resp_at").alias("day"), *PERSON_KEY).agg(
            F.count(F.lit(1)).alias("rows")
        )
        workspace.write_once(counts, _epoch_folder(out_dir, epoch))

    return _start(stream.writeStream.foreachBatch(emit), checkpoint, available_now)


def _rows_per_person(counts: DataFrame) -> DataFrame:
    return counts.groupBy("st", "day", *PERSON_KEY).agg(F.sum("rows").alias("rows"))


def read_daily_responses(spark: SparkSession, out_dir: str, compact: bool = False) -> DataFrame:
    partials = _read_epochs(spark, out_dir, "st int, day date, serialno bigint, sporder int, rows bigint",
                            compact, _rows_per_person)
    return _rows_per_person(partials).groupBy("st", "day").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("rows").cast("bigint").alias("rows")
    )


# -- scoring with a fitted model -------------------------------------------------------

def start_scoring(stream: DataFrame, model_path: str, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score clean arriving rows with a saved pipeline; Spark's file sink is exactly-once."""
    model = PipelineModel.load(model_path)
    scored = model.transform(clean_persons(stream)).select(
        *ROW_ID, "loaded_at", F.col("prediction").cast("double")
    )
    return _start(scored.writeStream.format("parquet").option("path", out_dir), checkpoint, available_now)


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    if not workspace.exists(spark, f"{out_dir}/_spark_metadata"):
        return spark.createDataFrame(
            [], "serialno bigint, sporder int, batch_id bigint, loaded_at timestamp, prediction double"
        )
    return spark.read.parquet(out_dir)


# -- uploaded files ----------------------------------------------------------------------

def start_upload_parse(stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Parse arriving uploads: accepted rows to ``accepted/``, rejected lines to ``quarantine/``."""

    def route(batch: DataFrame, epoch: int) -> None:
        epoch, _ = _run_number(batch, out_dir, f"{out_dir}/accepted", epoch)
        tagged = tag_lines(batch).persist()
        workspace.write_once(accepted_rows(tagged), _epoch_folder(f"{out_dir}/accepted", epoch))
        workspace.write_once(rejected_lines(tagged), _epoch_folder(f"{out_dir}/quarantine", epoch))
        tagged.unpersist()

    return _start(stream.writeStream.foreachBatch(route), checkpoint, available_now)


def read_upload_accepted(spark: SparkSession, out_dir: str, compact: bool = False) -> DataFrame:
    return _read_epochs(
        spark, f"{out_dir}/accepted",
        "upload_id bigint, line_no int, received_at timestamp, serialno bigint, sporder int, st int, "
        "puma int, agep int, schl int, sex int, rac1p int, wkhp int, pincp double, wagp double",
        compact,
    )


def read_upload_rejected(spark: SparkSession, out_dir: str, compact: bool = False) -> DataFrame:
    return _read_epochs(spark, f"{out_dir}/quarantine",
                        "upload_id bigint, line_no int, line string, reason string", compact)
