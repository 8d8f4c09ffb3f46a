import datetime as dt

from pyspark.sql import functions as F

from censuskit.operators import models as M
from censuskit.plans import uploads
from tests.helpers import T0, person, persons_df

UPLOADED = "upload_id long, line_no int, received_at timestamp, serialno long, sporder int, st int, puma int, agep int, schl int, sex int, rac1p int, wkhp int, pincp double, wagp double"


def upload(serialno, upload_id=1, line_no=2, received_at=T0, pincp=5.0, agep=30):
    return (upload_id, line_no, received_at, serialno, 1, 6, 100, agep, 16, 1, 1, 40, pincp, None)


def test_latest_record_of_either_source_wins(spark):
    day = dt.timedelta(days=1)
    delivered = [person(1, loaded_at=T0, pincp=1.0), person(1, loaded_at=T0 - day, pincp=9.0),
                 person(2, loaded_at=T0, pincp=1.0), person(3, loaded_at=T0, batch_id=1, pincp=8.0), person(3, loaded_at=T0, batch_id=2, pincp=None),
                 person(4, pincp=2.0), person(4, pincp=float("nan")), person(4, pincp=None), person(6, wagp=None), person(6, wagp=3)]
    uploaded = [upload(1), upload(2, received_at=T0 + day, pincp=None), upload(2, received_at=T0),
                upload(5, 1, 9, pincp=1.0), upload(5, 2, 3, pincp=2.0), upload(5, 2, 4, pincp=3.0), upload(5, 2, 4, pincp=3.0)]
    found = uploads.latest_of_sources(persons_df(spark, delivered), spark.createDataFrame(uploaded, UPLOADED)).collect()
    got = {r.serialno: (r.source, r.pincp) for r in found}
    assert len(found) == 6 and got[1] == ("delivery", 1.0)  # equal times: the delivery
    assert got[2] == ("upload", None)  # the latest record wins as a whole
    assert got[3] == ("delivery", None) and got[5] == ("upload", 3.0)
    assert got[4][1] != got[4][1] and {r.wagp for r in found if r.serialno == 6} == {3.0}


def test_every_person_of_both_sources_appears_once(spark, small_dir):
    current = uploads.merge_uploads_into_persons(spark, small_dir)
    keys = ["serialno", "sporder"]
    both = spark.read.parquet(f"{small_dir}/persons.parquet").select(*keys).union(uploads.all_uploaded_persons(spark, small_dir).select(*keys)).distinct()
    assert current.count() == both.count() == current.select(*keys).distinct().count() == current.select(*keys).intersect(both).count()


def test_filled_incomes(spark, small_dir, monkeypatch):
    def quick(train, **settings):
        return M.gradient_boosting(train, max_iter=2, max_depth=3, **settings)

    lines = [(9, 1, 15, 16, 1, 1, None), (9, 2, 14, 16, 1, 1, None), (9, 3, 40, 77, 1, 1, None), (9, 4, 40, None, 1, 1, None), (9, 5, None, 16, 1, 1, None), (9, 6, 40, 16, 1, 1, -3.0), (9, 7, 15, 16, 1, 1, None)]
    made_up = spark.createDataFrame(lines, "upload_id long, line_no int, agep int, schl int, sex int, rac1p int, pincp double").withColumns({"serialno": F.col("line_no").cast("long"), "sporder": F.lit(1)})
    monkeypatch.setattr(uploads, "gradient_boosting", quick)
    monkeypatch.setattr(uploads, "all_uploaded_persons", lambda s, d: made_up)
    spark.conf.set("censuskit.workdir", spark.conf.get("spark.checkpoint.dir") + "/filling")
    try:
        found = {r.line_no: r for r in uploads.fill_uploaded_incomes(spark, small_dir).collect()}
    finally:
        spark.conf.unset("censuskit.workdir")
    assert [i for i, r in sorted(found.items()) if r.imputed] == [1, 7]
    assert found[1].income == found[7].income > 0 and found[6].income == -3.0
    assert all(found[i].income is None for i in (2, 3, 4, 5))
