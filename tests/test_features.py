import pytest
from pyspark.sql import functions as F

from censuskit.operators.features import (
    assemble_features,
    category_dictionary,
    encode_categories,
    features_as_array,
    fit_category_index,
)


def test_dictionary_ranks_by_frequency_then_text(spark):
    df = spark.createDataFrame([(3.0,), (10.0,), (2.0,), (3.0,), (10.0,), (3.0,), (2.0,), (7.0,)], "v double")
    d = {r.label: (r.n, r.idx) for r in category_dictionary(df, ["v"]).collect()}
    # 3.0 is most frequent; 10.0 and 2.0 tie and '10.0' sorts before '2.0'.
    assert d == {"3.0": (3, 0.0), "10.0": (2, 1.0), "2.0": (2, 2.0), "7.0": (1, 3.0)}


def test_encode_is_error_on_unseen_value(spark):
    df = spark.createDataFrame([(2.0,), (10.0,), (3.0,), (3.0,)], "v double")
    index = fit_category_index(df, ["v"])
    assert sorted(r.v_idx for r in encode_categories(df, index, ["v"]).collect()) == [0.0, 0.0, 1.0, 2.0]
    unseen = spark.createDataFrame([(9.0,)], "v double")
    with pytest.raises(Exception):
        encode_categories(unseen, index, ["v"]).collect()


def test_vector_keeps_nominal_metadata_and_more_than_32_categories(spark):
    rows = [(float(i % 40), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "c double, x double")
    index = fit_category_index(df, ["c"])
    assert index.max_categories == 40
    vec = assemble_features(encode_categories(df, index, ["c"]), ["x", "c_idx"])
    attrs = vec.schema["features"].metadata["ml_attr"]["attrs"]
    assert attrs["nominal"][0]["name"] == "c_idx" and len(attrs["nominal"][0]["vals"]) == 40
    arr = features_as_array(vec).select(F.size("features").alias("n")).distinct().collect()
    assert [r.n for r in arr] == [2]


def test_empty_input_cannot_be_indexed(spark):
    with pytest.raises(ValueError):
        fit_category_index(spark.createDataFrame([], "v double"), ["v"])
