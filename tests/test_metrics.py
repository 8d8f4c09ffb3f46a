from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from censuskit.operators.metrics import (
    class_report,
    confusion_counts,
    per_class,
    precision_for,
    recall_for,
    regression_metrics,
)
from tests.helpers import approx


def test_regression_known_answer(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    r = regression_metrics(df, "label", {"m": "prediction"}).first()
    assert approx(r.rmse, 1.224745) and approx(r.r2, 0.571429)
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    assert approx(r.rmse, ev.evaluate(df, {ev.metricName: "rmse"}))
    assert approx(r.r2, ev.evaluate(df, {ev.metricName: "r2"}))


def test_r2_null_for_constant_label_and_empty(spark):
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    assert regression_metrics(const, "label", {"m": "prediction"}).first().r2 is None
    empty = spark.createDataFrame([], "label double, prediction double")
    r = regression_metrics(empty, "label", {"m": "prediction"}).first()
    assert r.rmse is None and r.r2 is None


def scored(spark):
    rows = [(0.0, 0.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_classification_known_answer_and_mllib(spark):
    df = scored(spark)
    conf = confusion_counts(df, "label", "prediction")
    r = class_report(conf, 0.0).first()
    assert approx(r.accuracy, 0.571429) and approx(r.f1, 0.552381)
    assert approx(r.precision, 0.6) and approx(r.recall, 0.75)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert approx(r.f1, ev.evaluate(df, {ev.metricName: "f1"}))
    assert approx(r.accuracy, ev.evaluate(df, {ev.metricName: "accuracy"}))
    classes = {c["class"]: c for c in per_class(conf).collect()}
    assert approx(classes[1.0].precision, 0.5) and approx(classes[1.0].recall, 1 / 3)
    for label in (0.0, 1.0):
        assert approx(precision_for(conf, label).first().precision,
                      ev.evaluate(df, {ev.metricName: "precisionByLabel", ev.metricLabel: label}))
        assert approx(recall_for(conf, label).first().recall,
                      ev.evaluate(df, {ev.metricName: "recallByLabel", ev.metricLabel: label}))


def test_never_predicted_and_never_labelled_classes(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    conf = confusion_counts(df, "label", "prediction")
    assert precision_for(conf, 1.0).first().precision == 0.0
    assert recall_for(conf, 1.0).first().recall is None
    empty = confusion_counts(spark.createDataFrame([], "label double, prediction double"), "label", "prediction")
    r = class_report(empty).first()
    assert r.accuracy is None and r.f1 is None and r.precision is None and r.recall is None
