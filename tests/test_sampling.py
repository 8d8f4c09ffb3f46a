import math

from pyspark.sql import functions as F

from censuskit.operators.sampling import (
    bernoulli_sample,
    keyed_sample,
    keyed_split,
    keyed_split_column,
    random_split_column,
)


def people(spark, n=5000):
    # Made-up keys; every person appears twice to check repeats stay together.
    rows = [(2013000000000000 + i, 1 + i % 3, float(i)) for i in range(n)] * 2
    return spark.createDataFrame(rows, "serialno bigint, sporder int, pincp double")


def test_keyed_split_is_disjoint_complete_and_layout_free(spark):
    df = people(spark)
    a = {(r.serialno, r.sporder, r.split) for r in keyed_split_column(df).collect()}
    b = {(r.serialno, r.sporder, r.split) for r in keyed_split_column(df.repartition(13)).collect()}
    assert a == b
    train, test = keyed_split(df)
    assert train.count() + test.count() == df.count()
    assert train.join(test, ["serialno", "sporder"]).count() == 0
    share = test.count() / df.count()
    assert 0.17 < share < 0.23


def test_known_bucket_value(spark):
    df = spark.createDataFrame([(2013000000000001, 1)], "serialno bigint, sporder int")
    import hashlib

    h = int(hashlib.md5(b"42:2013000000000001:1").hexdigest()[:8], 16) % 10000
    assert keyed_split_column(df).first()["bucket"] == h


def test_keyed_sample_uses_its_own_salt(spark):
    df = people(spark, 20000)
    _, test = keyed_split(df)
    sample = keyed_sample(test, 0.05)
    assert sample.count() > 0
    assert sample.agg(F.max("bucket")).first()[0] < 500


def test_random_split_share_and_sample_size(spark):
    df = people(spark, 20000)
    split = random_split_column(df, (0.8, 0.2), 42).cache()
    n = split.count()
    test_n = split.where(F.col("split") == "test").count()
    assert abs(test_n - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    sample = bernoulli_sample(df, 0.01, 42).count()
    assert abs(sample - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
