import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from censuskit.operators.clustering import compare_clusterings, kmeans_assign, kmeans_fit, silhouette
from censuskit.operators.sampling import shuffled_columns
from censuskit.plans import segments, tuning
from censuskit.plans.analysis import IncomeAnalysis, Settings
from censuskit.schema import Roles
from censuskit.sources.tables import read_persons

QUICK = Settings(tree_depth=2, forest_trees=2, boost_rounds=2, boost_depth=2, svm_iterations=3)


def test_clusterings_compared_together_equal_single_scores(spark):
    rows = spark.range(300).select(array_to_vector(F.array((F.col("id") % 17).cast("double"), (F.col("id") % 5).cast("double") * 9)).alias("features"))
    models = {k: kmeans_fit(rows, k=k) for k in (2, 4)}
    found = {r.k: r for r in compare_clusterings(rows, models, "features", 2).collect()}
    for k, model in models.items():
        assigned = kmeans_assign(rows, model).collect()
        cost = sum(float(((r.features.toArray() - model.clusterCenters()[r.cluster]) ** 2).sum()) for r in assigned)
        sizes = [sum(r.cluster == c for r in assigned) for c in range(k)]
        assert found[k].cost == pytest.approx(cost) and found[k].smallest_n == min(sizes)
        assert found[k].silhouette == pytest.approx(silhouette(kmeans_assign(rows, model), "features", "cluster", 2).first()[0])


def test_segment_counts_have_one_best(spark, small_dir):
    rows = segments.choose_segment_count(spark, small_dir, counts=(2, 3, 4)).collect()
    assert sorted(r.k for r in rows) == [2, 3, 4]
    assert [r.silhouette for r in rows if r.best] == [max(r.silhouette for r in rows)]


def test_shuffled_columns_keep_their_values(spark):
    rows = spark.range(1000).repartition(7).select("id", (F.col("id") % 10).alias("a"), (F.col("id") * 3).alias("b"))
    found = shuffled_columns(rows, ["a", "b"]).collect()
    assert sorted(r.id for r in found) == list(range(1000))
    for c in ("a", "b"):
        assert sorted(r[c] for r in found) == sorted(r[f"shuffled_{c}"] for r in found)
    assert sum(r.b == r.shuffled_b for r in found) < 20
    assert sum(r.shuffled_a * 3 == r.shuffled_b % 30 for r in found) < 300  # each column is shuffled on its own
    assert shuffled_columns(rows.limit(0), ["a"]).count() == 0


def test_shuffled_columns_have_no_gaps_in_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        rows = spark.range(60_000).repartition(5).select("id", F.sha2(F.col("id").cast("string"), 512).alias("other"), (F.col("id") + 1).alias("a"))
        found = shuffled_columns(rows, ["a"]).agg(F.count("id"), F.countDistinct("id"), F.count("shuffled_a"), F.countDistinct("shuffled_a")).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert tuple(found) == (60_000,) * 4


def test_factors_are_ranked_per_model(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tuning, "keyed_model", lambda s, d, name: MODELS(s, d, "DT" if name == "GBT" else name))  # spares a slow fit
    rows = tuning.income_factor_importance(spark, small_dir).collect()
    for model in ("LR", "DT", "RF", "GBT"):
        mine = sorted((r for r in rows if r.model == model), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4] and {r.factor for r in mine} == {"agep", "schl", "sex", "rac1p"}
        assert len({r.rmse for r in mine}) == 1 and all(math.isclose(r.increase, r.shuffled_rmse - r.rmse) for r in mine)
        assert [r.increase for r in mine] == sorted((r.increase for r in mine), reverse=True)


MODELS = tuning.keyed_model


def test_tuning_keeps_the_best_setting(spark, small_dir, fresh_workdir, monkeypatch):
    monkeypatch.setattr(tuning, "SETTINGS", [("DT", 1), ("DT", 3), ("RF", 2)])
    rows = tuning.tune_income_models(spark, small_dir).collect()
    assert sorted((r.model, r.max_depth) for r in rows) == [("DT", 1), ("DT", 3), ("RF", 2)]
    assert [r.cv_rmse for r in rows if r.best] == [min(r.cv_rmse for r in rows)]
    assert all(0 < r.fit_rmse for r in rows)


def test_readers_do_not_share_saved_work(spark, small_dir):
    every = IncomeAnalysis(spark, small_dir, read=lambda s, d: read_persons(s, d))
    men = IncomeAnalysis(spark, small_dir, read=lambda s, d: read_persons(s, d).filter("sex = 1"))
    assert men.prepared.table.count() < every.prepared.table.count()
    assert men.prepared.table.filter("sex <> 1").count() == 0
    named = [IncomeAnalysis(spark, small_dir, read=lambda s, d: read_persons(s, d), key="everyone").base for _ in range(2)]
    assert named[0] == named[1]


def test_analysis_of_a_table_with_other_columns(spark):
    # Made-up persons with a category of text and two numbers.
    rows = spark.range(400).selectExpr("id AS ref", "20 + id % 50 AS Years", "id % 40 AS Hours", "element_at(array('a', 'b', null), cast(id % 3 AS int) + 1) AS Job", "id % 2 AS Sex", "1000.0 * (id % 50) + 100 AS Pay")
    roles = Roles(("Years", "Hours"), ("Job", "Sex"), "Pay", ("ref",), (("avg_pay", "Pay"),))
    analysis = IncomeAnalysis(spark, rows, QUICK, roles=roles)
    figures = {(r.analysis, r.model, r.metric): r.value for r in analysis.summary().collect()}
    assert len(figures) == 15
    assert figures[("split", "all", "train_rows")] + figures[("split", "all", "test_rows")] == rows.filter("Job IS NOT NULL").count()
    assert analysis.profile().columns == ["cluster", "n", "avg_pay", "silhouette"]
