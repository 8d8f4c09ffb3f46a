from censuskit.plans import estimates, uploads
from censuskit.sources.tables import read_persons


def test_overlap_lists_landed_persons_once(spark, fresh_workdir, small_dir):
    rows = uploads.upload_person_overlap(spark, small_dir)
    assert rows.count() == rows.select("upload_id", "line_no").distinct().count() > 0
    landed = read_persons(spark, small_dir).select("serialno", "sporder", "batch_id").distinct()
    assert rows.join(landed.withColumnRenamed("batch_id", "landed_batch_id"), ["serialno", "sporder", "landed_batch_id"]).count() == rows.count()


def test_inequality_stays_within_its_bounds(spark, small_dir):
    assert all(0 <= r.gini < 1 and 0 < r.top_tenth_share <= 1 for r in estimates.income_inequality_by_state(spark, small_dir).collect())
