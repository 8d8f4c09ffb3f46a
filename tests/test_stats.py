import math
import random

import pytest
from censuskit.operators.stats import approx_quantiles, describe_columns, lower_quantile
from tests.helpers import approx


def test_describe_known_answer(spark):
    df = spark.createDataFrame([(2.0,), (10.0,), (3.0,), (3.0,)], "v double")
    r = describe_columns(df, ["v"]).first()
    assert r["column"] == "v" and r["count"] == 4
    assert approx(r["mean"], 4.5) and approx(r["stddev"], 3.696846, 1e-6)
    assert r["min"] == 2.0 and r["max"] == 10.0


def test_describe_single_row_and_empty(spark):
    one = describe_columns(spark.createDataFrame([(5.0,)], "v double"), ["v"]).first()
    assert one["count"] == 1 and one["stddev"] is None
    empty = describe_columns(spark.createDataFrame([], "v double"), ["v"]).first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["max"] is None


def test_lower_median_is_a_data_value(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v bigint")
    assert lower_quantile(df, "v", 0.5).first()["value"] == 2.0


def test_lower_median_empty_is_null(spark):
    r = lower_quantile(spark.createDataFrame([], "v double"), "v", 0.5).first()
    assert r["value"] is None and r["n"] == 0


@pytest.mark.parametrize("p", [0.1, 0.5, 0.9])
def test_grouped_lower_quantile_matches_brute_force(spark, p):
    rng = random.Random(7)
    # One hot group with most rows, small groups, heavy ties and a NaN that is ignored.
    data = [("hot", float(rng.randint(0, 300))) for _ in range(20000)]
    data += [("small", float(v)) for v in [5, 1, 1, 9]] + [("one", 3.0), ("one", float("nan"))]
    df = spark.createDataFrame(data, "g string, v double").repartition(7)
    got = {r.g: r.value for r in lower_quantile(df, "v", p, ["g"]).collect()}
    for g in ["hot", "small", "one"]:
        vals = sorted(v for k, v in data if k == g and v == v)
        rank = max(1, math.ceil(p * len(vals)))
        assert got[g] == vals[rank - 1], g


def test_approx_quantiles_rank_within_one_percent(spark):
    rng = random.Random(3)
    vals = [float(rng.randint(1, 100000)) for _ in range(30000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(6)
    row = approx_quantiles(df, "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], accuracy=1000).first()
    srt = sorted(vals)
    n = len(srt)
    for p, name in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
        v = row[name]
        lo = srt.index(v) + 1
        hi = n - srt[::-1].index(v)
        assert v in vals
        assert min(abs(r - p * n) for r in (lo, hi, max(lo, min(hi, round(p * n))))) <= 0.01 * n + 1
    assert row["q1"] <= row["q2"] <= row["q3"]


def test_empty_approx_quantile_is_null(spark):
    r = approx_quantiles(spark.createDataFrame([], "v double"), "v", [0.5], ["m"]).first()
    assert r["m"] is None


@pytest.mark.parametrize("p", [0.01, 0.5, 0.97])
def test_refined_bracket_gives_the_same_exact_quantile(spark, p):
    rng = random.Random(11)
    data = [("hot", float(rng.randint(0, 50000))) for _ in range(40000)]
    data += [("cold", float(rng.randint(0, 9))) for _ in range(50)] + [("tie", 4.0)] * 30
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r.g: r.value for r in lower_quantile(df, "v", p, ["g"], max_bracket_rows=1).collect()}
    for g in ["hot", "cold", "tie"]:
        vals = sorted(v for k, v in data if k == g)
        assert got[g] == vals[max(1, math.ceil(p * len(vals))) - 1], g
    one = lower_quantile(df, "v", p, max_bracket_rows=1).first()
    vals = sorted(v for _, v in data)
    assert one["value"] == vals[max(1, math.ceil(p * len(vals))) - 1]


def test_lower_quantile_keeps_the_group_without_a_key(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 9.0), (1, 5.0)], "g int, v double")
    assert {r.g: r.value for r in lower_quantile(rows, "v", group_cols=["g"]).collect()} == {None: 2.0, 1: 5.0}
