import math

from pyspark.sql import functions as F

from censuskit.operators.prepare import (
    cast_double,
    clean_persons,
    drop_missing,
    keep_positive,
    select_columns,
    threshold_label,
)
from tests.helpers import person, persons_df

NAN = float("nan")


def rows(spark):
    # Made-up person rows covering each way a row can fail cleaning.
    return persons_df(spark, [
        person(serialno=1),                          # kept
        person(serialno=2, pincp=1.0),               # kept, smallest income
        person(serialno=3, agep=None),               # no age
        person(serialno=4, agep=2, schl=None, pincp=None),
        person(serialno=5, sex=None),
        person(serialno=6, rac1p=None),
        person(serialno=7, pincp=0.0),               # zero income
        person(serialno=8, pincp=-500.0),            # loss
        person(serialno=1),                          # same values as row 1
        person(serialno=10, pincp=NAN),              # not a number
    ])


def test_drop_missing_treats_nan_as_missing(spark):
    kept = [r.serialno for r in drop_missing(rows(spark)).collect()]
    assert sorted(kept) == [1, 1, 2, 7, 8]


def test_clean_keeps_positive_income_only(spark):
    kept = [r.serialno for r in clean_persons(rows(spark)).collect()]
    assert sorted(kept) == [1, 1, 2]


def test_keep_positive_drops_nan_which_spark_orders_above_zero(spark):
    df = rows(spark)
    assert df.where(F.col("pincp") > 0).where(F.isnan("pincp")).count() == 1
    assert keep_positive(df).where(F.isnan("pincp")).count() == 0


def test_select_and_cast(spark):
    df = select_columns(rows(spark), ["agep", "schl", "sex", "rac1p", "pincp"])
    assert df.columns == ["agep", "schl", "sex", "rac1p", "pincp"]
    cast = cast_double(df)
    assert all(t == "double" for _, t in cast.dtypes)
    values = cast.collect()
    assert len(values) == 10
    assert any(r.pincp is not None and math.isnan(r.pincp) for r in values)
    assert any(r.agep is None for r in values)


def test_threshold_label_ties_go_to_one(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v bigint")
    got = [r.label_bin for r in threshold_label(df, "v", 2).orderBy("v").collect()]
    assert got == [0, 1, 1, 1]
