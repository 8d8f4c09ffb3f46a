"""Laws of the jobs whose exact values are left open (random splits and fits)."""

import math

import pytest
from pyspark.sql import functions as F

from censuskit.operators import models as M
from censuskit.plans import analysis, segments, splits, summaries
from censuskit.plans.cleaning import clean_rows
from censuskit.plans.features import prepare_features
from censuskit.sources.person_csv import read_person_csv
from censuskit.sources.tables import read_persons


def test_analysis_resumes_from_written_tables(spark, fresh_workdir, small_dir, monkeypatch):
    first = analysis.compare_income_regressors(spark, small_dir).collect()
    assert [r.model for r in first] == ["LR", "DT", "RF", "GBT"]

    def refit(*args, **kwargs):
        raise AssertionError("a finished step was redone")

    for name in ["linear_regression", "decision_tree", "random_forest", "gradient_boosting"]:
        monkeypatch.setattr(M, name, refit)
    again = analysis.compare_income_regressors(spark, small_dir).collect()
    assert [(r.model, r.rmse, r.r2) for r in again] == [(r.model, r.rmse, r.r2) for r in first]
    sample = analysis.forest_predicted_vs_actual(spark, small_dir).collect()
    if sample:
        assert all(r.actual > 0 for r in sample)
        assert all(r.axis_max == max(s.actual for s in sample) for r in sample)


def test_split_and_classification_laws(spark, fresh_workdir, small_dir):
    n = clean_rows(spark, small_dir).count()
    sides = splits.train_test_split(spark, small_dir)
    test_n = sides.where(F.col("split") == "test").count()
    assert sides.count() == n
    assert abs(test_n - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    report = analysis.classify_income_vs_median(spark, small_dir).first()
    assert 0 <= report.accuracy <= 1 and 0 <= report.f1 <= 1 and 0 <= report.precision <= 1


def test_kmeans_centres_and_segments(spark, fresh_workdir, small_dir):
    prepared = prepare_features(spark, small_dir)
    centres = segments.kmeans_centers(spark, small_dir).collect()
    assert len(centres) == 16
    ranges = prepared.table.agg(*[f(c) for c in ["agep", "sex_idx", "rac1p_idx", "schl_idx"]
                                  for f in (F.min, F.max)]).first()
    for r in centres:
        lo, hi = ranges[f"min({r.feature})"], ranges[f"max({r.feature})"]
        assert lo - 1e-9 <= r.value <= hi + 1e-9
    assigned = segments.kmeans_assignments(spark, small_dir)
    assert assigned.count() == prepared.table.count()
    profile = segments.segment_persons(spark, small_dir).collect()
    assert sum(r.n for r in profile) == prepared.table.count()
    assert [r.cluster for r in profile] == sorted(r.cluster for r in profile)
    assert all(-1 <= r.silhouette <= 1 for r in profile)


def test_approx_median_rank_bound_on_real_rows(spark, small_dir):
    median = summaries.approx_median_income(spark, small_dir).first()["median"]
    values = sorted(r.pincp for r in clean_rows(spark, small_dir).select("pincp").collect())
    n = len(values)
    first = values.index(median) + 1
    last = n - values[::-1].index(median)
    target = 0.5 * n
    closest = min(max(first, math.floor(target)), last)
    assert min(abs(r - target) for r in {first, last, closest}) <= 0.01 * n + 1


@pytest.mark.parametrize("col", ["st"])
def test_state_quartiles_are_ordered_data_values(spark, small_dir, col):
    q = summaries.approx_income_quantiles_by_state(spark, small_dir).collect()
    values = {r.pincp for r in clean_rows(spark, small_dir).select("pincp").collect()}
    for r in q:
        assert r.q25 <= r.q50 <= r.q75
        assert {r.q25, r.q50, r.q75} <= values


def test_whole_run_resumes_after_a_stop_without_refitting(spark, fresh_workdir, small_dir, monkeypatch):
    original = M.linear_svc

    def stop(*args, **kwargs):
        raise RuntimeError("stopped while fitting the classifier")

    monkeypatch.setattr(M, "linear_svc", stop)
    with pytest.raises(RuntimeError):
        analysis.income_analysis_run(spark, small_dir).collect()
    monkeypatch.setattr(M, "linear_svc", original)

    def refit(*args, **kwargs):
        raise AssertionError("a finished step was redone")

    for name in ["linear_regression", "decision_tree", "random_forest", "gradient_boosting"]:
        monkeypatch.setattr(M, name, refit)
    rows = analysis.income_analysis_run(spark, small_dir).collect()
    assert len(rows) == 15
    figures = {(r.analysis, r.model, r.metric) for r in rows}
    assert ("classification", "svm", "recall") in figures and ("regression", "GBT", "r2") in figures


def test_assignments_are_nearest_saved_centres(spark, fresh_workdir, small_dir):
    centres: dict[int, dict[str, float]] = {}
    for r in segments.kmeans_centers(spark, small_dir).collect():
        centres.setdefault(r.cluster, {})[r.feature] = r.value
    slots = ["agep", "sex_idx", "rac1p_idx", "schl_idx"]
    table = prepare_features(spark, small_dir).table.select(
        "serialno", "sporder", "batch_id", *slots).collect()
    assigned = segments.kmeans_assignments(spark, small_dir).collect()
    assert len(assigned) == len(table)
    features = {(r.serialno, r.sporder, r.batch_id): [r[s] for s in slots] for r in table}
    for r in assigned:
        x = features[(r.serialno, r.sporder, r.batch_id)]
        dist = {c: sum((x[i] - centres[c][s]) ** 2 for i, s in enumerate(slots)) for c in centres}
        best = min(dist.values())
        assert dist[r.cluster] <= best + 1e-6 * max(1.0, best)


def test_whole_job_runs_from_csv_files(spark, fresh_workdir, small_dir):
    path = f"{fresh_workdir}/persons-csv"
    read_persons(spark, small_dir).repartition(2).write.options(header=True, escape='"').csv(path)
    small = analysis.Settings(forest_trees=2, boost_rounds=2, boost_depth=3, sample_fraction=0.5)
    job = analysis.IncomeAnalysis(spark, path, small, read=read_person_csv)
    figures = {(r.analysis, r.model, r.metric): r.value for r in job.summary().collect()}
    assert len(figures) == 15
    assert figures["split", "all", "train_rows"] + figures["split", "all", "test_rows"] == clean_rows(spark, small_dir).count()
    sample = job.predicted_vs_actual().collect()
    assert len(sample) > 100
    assert {r.axis_max for r in sample} == {max(r.actual for r in sample)}
    pairs = {(r.pincp, r.prediction) for r in job.predictions("RF").collect()}
    assert {(r.actual, r.prediction) for r in sample} <= pairs
