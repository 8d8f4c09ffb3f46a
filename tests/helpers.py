"""Small table builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from censuskit.schema import PERSONS

UTC = dt.timezone.utc
T0 = dt.datetime(2013, 3, 1, 12, 0, tzinfo=UTC)


def person(serialno=1, sporder=1, batch_id=1, loaded_at=T0, resp_at=None, st=6, puma=100, pwgtp=10,
           agep=40, schl=16, sex=1, rac1p=1, pincp=30000.0, wagp=25000, wkhp=40, cow=1, mar=1,
           remark=None):
    """One made-up person row in the persons column order."""
    resp = resp_at if resp_at is not None else loaded_at - dt.timedelta(days=5)
    return (serialno, sporder, batch_id, loaded_at, resp, st, puma, pwgtp, agep, schl, sex, rac1p,
            pincp, wagp, wkhp, cow, mar, remark)


def persons_df(spark, rows):
    return spark.createDataFrame(rows, PERSONS)


def approx(a, b, tol=1e-6):
    return abs(a - b) <= tol * max(1.0, abs(b))
