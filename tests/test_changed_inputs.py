"""Inputs that change between runs: replaced tables, new checkpoints, mixed CSV headers."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators.curated import CuratedTable
from censuskit.operators.quality import latest_per_person
from censuskit.plans import features, quality, uploads
from censuskit.schema import PERSON_COLUMNS
from censuskit.sources.person_csv import read_person_csv
from censuskit.sources.uploads import parse_lines
from censuskit.streaming import jobs


def test_jobs_see_replaced_tables(spark, fresh_workdir, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("persons", "upload_lines", "code_labels"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    run = [features.prepare_person_features, quality.upsert_latest_persons, uploads.parse_upload_lines]
    before = [job(spark, folder).count() for job in run]
    for name in ("persons", "upload_lines"):
        half = f"{folder}/half-{name}"
        spark.read.parquet(f"{small_dir}/{name}.parquet").filter(F.col("serialno" if name == "persons" else "upload_id") % 2 == 0).coalesce(1).write.parquet(half)
        part = next(f for f in os.listdir(half) if f.endswith(".parquet"))
        shutil.copyfile(f"{half}/{part}", f"{folder}/{name}.parquet")
    after = [job(spark, folder).count() for job in run]
    assert all(0 < b < a for a, b in zip(before, after))


def test_new_batches_are_merged_into_the_lasting_table(spark, fresh_workdir, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    persons = spark.read.parquet(f"{small_dir}/persons.parquet")
    early = persons.filter("batch_id % 2 = 0")
    early.write.parquet(f"{folder}/persons.parquet")
    quality.incremental_person_merge(spark, folder).count()
    table = CuratedTable(spark, workspace.lasting_dir(spark, "curated_incremental", folder))
    first = table.change_runs()
    persons.filter("batch_id % 2 = 1").write.mode("append").parquet(f"{folder}/persons.parquet")
    merged = quality.incremental_person_merge(spark, folder)
    assert merged.exceptAll(latest_per_person(persons)).count() == 0 and merged.count() == persons.select("serialno", "sporder").distinct().count()
    runs = table.change_runs()
    assert first.items() <= runs.items()
    later = spark.read.parquet(*[p for r, p in runs.items() if r not in first])
    assert later.filter("batch_id % 2 = 0").count() == 0  # the early batches were not merged again


def test_streams_continue_with_a_new_checkpoint(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    persons = spark.read.parquet(f"{small_dir}/persons.parquet")
    for part in (0, 1):
        persons.filter(F.col("batch_id") % 2 == part).coalesce(1).write.parquet(f"{root}/landing-{part}")
        stream = jobs.person_stream(spark, f"{root}/landing-{part}")
        jobs.start_person_ingest(stream, f"{root}/curated", f"{root}/ingest-{part}").awaitTermination()
        jobs.start_state_totals(stream, f"{root}/totals", f"{root}/states-{part}").awaitTermination()
        jobs.start_daily_responses(stream, f"{root}/daily", f"{root}/days-{part}").awaitTermination()
    assert jobs.read_curated(spark, f"{root}/curated").count() == persons.select("serialno", "sporder").distinct().count()
    clean = persons.dropna(subset=["agep", "schl", "sex", "rac1p", "pincp"]).filter("pincp > 0")
    assert jobs.read_state_totals(spark, f"{root}/totals").agg(F.sum("n")).first()[0] == clean.count()
    assert jobs.read_daily_responses(spark, f"{root}/daily").agg(F.sum("rows")).first()[0] == persons.filter("resp_at is not null").count()


def test_csv_files_with_different_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    values = {c: "" for c in PERSON_COLUMNS} | {"serialno": "1", "sporder": "1", "agep": "40", "schl": "21"}  # made up
    for i, columns in enumerate((PERSON_COLUMNS, list(reversed(PERSON_COLUMNS)))):
        with open(f"{folder}/part {i}.csv", "w", encoding="utf-8") as f:
            f.write(",".join(columns) + "\n" + ",".join(values[c] for c in columns) + "\n")
    for multi_line in (True, False):
        assert [(r.agep, r.schl) for r in read_person_csv(spark, folder, multi_line=multi_line).collect()] == [(40, 21)] * 2


def test_odd_upload_lines(spark):
    header = "SERIALNO,SPORDER,ST,PUMA,AGEP,SCHL,SEX,RAC1P,PINCP,WAGP,WKHP"
    # Made-up lines: very many quoted fields, a stray quote, and a number beyond all bounds.
    lines = [header, ",".join(['"1"'] * 5000), '1,1,6,1,40,21,1,1,5,5,"4', "2,1,6,1,40,21,1,1,1e999,5,40", '3,1,6,1,40,21,1,1,"1,500",5,40']
    rows = spark.createDataFrame([(1, i + 1, x) for i, x in enumerate(lines)], "upload_id long, line_no int, line string").withColumn("received_at", F.current_timestamp())
    accepted, rejected = parse_lines(rows)
    assert {r.line_no: r.reason for r in rejected.collect()} == {2: "field_count", 3: "bad_number", 4: "bad_number"}
    assert [r.pincp for r in accepted.collect()] == [1500.0]
