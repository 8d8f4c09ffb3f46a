"""Property test: the distributed lower quantile equals sorting and indexing."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from censuskit.operators.stats import lower_quantile

values = st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False), st.just(float("nan")))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), values), min_size=0, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, p=st.sampled_from([0.0001, 0.25, 0.5, 0.9, 1.0]), refine=st.booleans())
def test_lower_quantile_equals_brute_force(spark, data, p, refine):
    df = spark.createDataFrame(data, "g string, v double")
    limit = 1 if refine else None
    got = {r.g: (r.n, r.value) for r in lower_quantile(df, "v", p, ["g"], max_bracket_rows=limit).collect()}
    expect = {}
    for g in {k for k, _ in data}:
        vals = sorted(v for k, v in data if k == g and not math.isnan(v))
        if vals:
            expect[g] = (len(vals), vals[max(1, math.ceil(p * len(vals))) - 1])
    assert got == expect
