"""Jobs over the hand-uploaded CSV lines."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators.features import assemble_features
from censuskit.operators.layout import spread
from censuskit.operators.models import gradient_boosting, score
from censuskit.plans.features import prepare_features
from censuskit.schema import CATEGORICAL_COLUMNS, FEATURE_SLOTS, PERSON_KEY, TARGET
from censuskit.sources.tables import read_persons, read_table
from censuskit.sources.uploads import accepted_rows, rejected_lines, tag_lines


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse once per input: every line is tagged in one pass and written; then
    rejected lines go to the quarantine and accepted rows are appended to the
    person landing table of the work folder."""
    base = workspace.job_dir(spark, "uploads", data_dir)
    tagged = workspace.step(
        spark, f"{base}/tagged", lambda: tag_lines(spread(read_table(spark, data_dir, "upload_lines")))
    )
    quarantine = workspace.step(spark, f"{base}/quarantine", lambda: rejected_lines(tagged))
    landing = workspace.step(spark, f"{base}/landing", lambda: accepted_rows(tagged))
    return landing, quarantine


def parse_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed person rows of every uploaded line that parses completely."""
    return _parsed(spark, data_dir)[0]


def quarantine_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines that cannot become person rows, with the first failing reason."""
    return _parsed(spark, data_dir)[1]


def all_uploaded_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed person rows of all hand-uploaded files, first uploads and rechecks, parsed once per input."""
    def lines() -> DataFrame:
        return spread(read_table(spark, data_dir, "upload_lines").unionByName(read_table(spark, data_dir, "recheck_lines")))

    folder = workspace.job_dir(spark, "all_uploads", data_dir) + "/tagged"
    return accepted_rows(workspace.step(spark, folder, lambda: tag_lines(lines())))


def upload_person_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded person rows whose person has also landed, with both incomes side by side."""
    latest = F.max(F.struct("loaded_at", "batch_id", TARGET)).alias("landed")
    landed = read_persons(spark, data_dir).groupBy(*PERSON_KEY).agg(latest)
    return all_uploaded_persons(spark, data_dir).join(landed, PERSON_KEY).select(
        "upload_id", "line_no", *PERSON_KEY, F.col(TARGET).alias("uploaded_pincp"),
        F.col(f"landed.{TARGET}").alias("landed_pincp"), F.col("landed.batch_id").alias("landed_batch_id"),
    )


# Survey values of a record; among deliveries that tie in time and batch they are compared in this order.
RECORD_VALUES = ["pincp", "wagp", "wkhp", "agep", "schl", "sex", "rac1p", "st", "puma"]


def latest_of_sources(delivered: DataFrame, uploaded: DataFrame) -> DataFrame:
    """One row per person of either source: the latest record as a whole, with its source and time.

    On equal times a delivery beats an upload; then the greater file and the
    greater line win.  One aggregate that Spark combines before the shuffle, so
    a person with many records costs no more than others.
    """
    def records(rows: DataFrame, source: str, time: str, file: str, line: Column) -> DataFrame:
        values = [F.col(c).cast("double" if c in ("pincp", "wagp") else "int").alias(c) for c in RECORD_VALUES]
        rank = [F.col(time).alias("updated_at"), F.lit(source == "delivery").alias("delivered"), F.col(file).alias("file"), line.cast("int").alias("line_no")]
        return rows.select(*PERSON_KEY, F.struct(*rank, *values).alias("r"))

    every = records(delivered, "delivery", "loaded_at", "batch_id", F.lit(None)).unionByName(records(uploaded, "upload", "received_at", "upload_id", F.col("line_no")))
    latest = every.groupBy(*PERSON_KEY).agg(F.max("r").alias("r"))
    source = F.when(F.col("r.delivered"), "delivery").otherwise("upload").alias("source")
    return latest.select(*PERSON_KEY, source, "r.updated_at", *[f"r.{c}" for c in ("st", "puma", "agep", "schl", "sex", "rac1p", "pincp", "wagp", "wkhp")])


def merge_uploads_into_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current person table of deliveries and hand-uploaded files together, written to the work folder."""
    folder = workspace.job_dir(spark, "current_persons", data_dir) + "/table"
    return workspace.step(spark, folder, lambda: latest_of_sources(read_persons(spark, data_dir), all_uploaded_persons(spark, data_dir)))


def fill_uploaded_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded persons with missing incomes filled in by boosted trees fitted on all clean delivered rows.

    Filled are persons from 15 years whose education, sex and race the fitted rows contain;
    ``imputed`` marks them.  All others keep what was uploaded, missing or not.
    """
    prepared = prepare_features(spark, data_dir)
    folder = workspace.job_dir(spark, "income_filling", data_dir) + "/model"
    model = GBTRegressionModel.load(workspace.save_model_once(spark, folder, lambda: gradient_boosting(prepared.table, max_categories=prepared.max_categories)))
    indexed = all_uploaded_persons(spark, data_dir)
    known = F.coalesce(F.col("agep") >= 15, F.lit(False))
    for column, indexer in zip(CATEGORICAL_COLUMNS, prepared.index.indexers):
        ranks = F.create_map(*[F.lit(x) for pair in zip(indexer.labels, map(float, range(len(indexer.labels)))) for x in pair])
        indexed = indexed.withColumn(f"{column}_idx", F.try_element_at(ranks, F.col(column).cast("double").cast("string")))
        known &= F.col(f"{column}_idx").isNotNull()
    gaps = indexed.withColumn("imputed", F.col(TARGET).isNull() & known).fillna(0.0, FEATURE_SLOTS)  # rows that are not filled need no real features
    scored = score(assemble_features(gaps.withColumn("agep", F.col("agep").cast("double")), FEATURE_SLOTS), model)
    income = F.when(F.col("imputed"), F.col("prediction")).otherwise(F.col(TARGET))
    return scored.select("upload_id", "line_no", *PERSON_KEY, TARGET, "imputed", income.alias("income"))
