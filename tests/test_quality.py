import datetime as dt

from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators.curated import CuratedTable
from censuskit.operators.quality import (
    distinct_rows,
    landed_counts,
    late_arrivals,
    latest_per_person,
    split_valid,
)
from censuskit.plans import quality
from censuskit.plans.quality import merge_next_batches
from censuskit.sources.tables import read_persons
from tests.helpers import T0, UTC, person, persons_df

CODES = {"SEX": [1, 2], "RAC1P": [1, 2, 3], "SCHL": list(range(1, 25)), "ST": [1, 6]}
NAN = float("nan")


def test_validation_reasons_in_rule_order(spark):
    df = persons_df(spark, [
        person(serialno=1),
        person(serialno=2, agep=None, schl=None, pincp=None),
        person(serialno=3, agep=120, sex=9, rac1p=0, schl=99, st=3),
        person(serialno=4, agep=20, schl=None, pincp=None),
        person(serialno=5, agep=2, schl=None, pincp=None),
        person(serialno=6, pincp=NAN, sex=None, rac1p=None),
        person(serialno=6, pincp=NAN, sex=None, rac1p=None),
    ])
    valid, failing = split_valid(df, CODES)
    got = {}
    for r in failing.collect():
        got.setdefault(r.serialno, []).append(r.reasons)
    assert valid.count() == 2
    assert got[2] == [["missing_age"]]
    assert got[3] == [["age_range", "bad_sex", "bad_race", "bad_schl", "bad_state"]]
    assert got[4] == [["missing_schl", "missing_income"]]
    assert got[6] == [["missing_sex", "missing_race", "nan_income"]] * 2
    assert 1 not in got and 5 not in got


def test_distinct_rows_treat_nan_and_null_as_equal(spark):
    df = persons_df(spark, [person(pincp=NAN, remark=None)] * 3 + [person(pincp=NAN, remark="x")])
    assert distinct_rows(df).count() == 2


def test_latest_per_person(spark):
    later = T0 + dt.timedelta(days=3)
    df = persons_df(spark, [
        person(serialno=1, batch_id=1, pincp=10.0),
        person(serialno=1, batch_id=2, loaded_at=later, pincp=20.0),
        person(serialno=1, batch_id=3, pincp=30.0),
        person(serialno=2, batch_id=5, pincp=1.0),
        person(serialno=2, batch_id=4, pincp=2.0),
    ])
    got = {r.serialno: r.pincp for r in latest_per_person(df).collect()}
    assert got == {1: 20.0, 2: 1.0}
    again = latest_per_person(latest_per_person(df))
    assert {r.serialno: r.pincp for r in again.collect()} == got


def test_incremental_merge_resumes_and_does_not_depend_on_grouping(spark, fresh_workdir, monkeypatch):
    rows = [person(serialno=s, batch_id=b, loaded_at=T0 + dt.timedelta(days=b), pincp=float(10 * b + s))
            for b in range(1, 8) for s in range(1, 4) if (s + b) % 3]
    landed = persons_df(spark, rows)
    expected = {(r.serialno, r.sporder): r.pincp for r in latest_per_person(landed).collect()}
    for per_run in (1, 3, 7):
        root = f"{fresh_workdir}/curated-{per_run}"
        merge_next_batches(spark, landed, root, per_run)
        # A stop right after the next run's plan is recorded: the rerun finishes that run.
        original = CuratedTable.merge

        def stop(self, rows, run):
            raise RuntimeError("stopped")

        monkeypatch.setattr(CuratedTable, "merge", stop)
        try:
            merge_next_batches(spark, landed, root, per_run)
        except RuntimeError:
            pass
        monkeypatch.setattr(CuratedTable, "merge", original)
        while merge_next_batches(spark, landed, root, per_run):
            pass
        table = CuratedTable(spark, root)
        got = {(r.serialno, r.sporder): r.pincp for r in table.compact().collect()}
        assert got == expected
        assert merge_next_batches(spark, landed, root, per_run) == 0


def test_reconcile_statuses(spark):
    deliveries = spark.createDataFrame(
        [(1, " a.csv ", "mail", T0, 2), (2, "b.csv", None, T0, 5), (3, "c.csv", "phone", T0, 1)],
        "batch_id bigint, file_name string, mode string, received_at timestamp, declared_rows bigint")
    persons = persons_df(spark, [person(serialno=1, batch_id=1), person(serialno=2, batch_id=1),
                                 person(serialno=2, batch_id=1), person(serialno=3, batch_id=2),
                                 person(serialno=4, batch_id=9)])
    got = {r.batch_id: r for r in landed_counts(deliveries, persons).collect()}
    assert got[1].status == "ok" and got[1].landed_rows == 3 and got[1].file_name == "a.csv"
    assert got[2].status == "mismatch" and got[3].status == "missing" and got[3].landed_rows == 0
    assert got[9].status == "unannounced" and got[9].declared_rows is None


def test_late_arrivals(spark):
    resp = dt.datetime(2013, 1, 31, 23, 30, tzinfo=UTC)
    df = persons_df(spark, [
        person(serialno=1, resp_at=resp, loaded_at=resp + dt.timedelta(days=45)),
        person(serialno=2, resp_at=resp, loaded_at=resp + dt.timedelta(days=45, seconds=1)),
        person(serialno=3, resp_at=resp, loaded_at=resp + dt.timedelta(days=2, hours=23)),
    ])
    r = late_arrivals(df).first()
    assert r.month == dt.date(2013, 1, 1) and r.rows == 3 and r.late_rows == 1
    assert r.max_delay_days == 45 and abs(r.late_share - 1 / 3) < 1e-12
    assert late_arrivals(df).where(F.col("st") != 6).count() == 0


def test_incremental_merge_scans_only_its_batches(spark, fresh_workdir, small_dir, monkeypatch):
    plans, merge = [], CuratedTable.merge

    def noted(self, rows, run):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return merge(self, rows, run)

    monkeypatch.setattr(CuratedTable, "merge", noted)
    curated = f"{fresh_workdir}/curated"
    assert merge_next_batches(spark, read_persons(spark, small_dir), curated, 3) == 3
    assert "In(batch_id, [" in plans[0].split("PushedFilters")[1]
    table = CuratedTable(spark, curated)
    rows = table.compact()
    assert rows.select("serialno", "sporder").distinct().count() == rows.count() > 0
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_many_batches_are_merged_in_few_runs(spark, fresh_workdir, tmp_path):
    rows = [person(serialno=b % 50, batch_id=b, loaded_at=T0 + dt.timedelta(hours=b), pincp=float(b)) for b in range(400)]
    persons_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/persons.parquet")
    merged = quality.incremental_person_merge(spark, str(tmp_path))
    assert sorted(r.pincp for r in merged.collect()) == [float(b) for b in range(350, 400)]
    table = CuratedTable(spark, workspace.lasting_dir(spark, "curated_incremental", str(tmp_path)))
    assert 1 < len(table.change_runs()) <= 8
