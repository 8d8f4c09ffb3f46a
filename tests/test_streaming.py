import datetime as dt

from censuskit import workspace
from censuskit.operators.quality import latest_per_person
from censuskit.streaming import jobs as S
from tests.helpers import T0, person, persons_df

CODES = {"SEX": [1, 2], "RAC1P": [1, 2], "SCHL": list(range(1, 25)), "ST": [6]}


def batches(spark):
    # Made-up person batches: corrections, repeats, an invalid row and a late response.
    late = T0 - dt.timedelta(days=200)
    return [
        [person(serialno=1, batch_id=1, pincp=10.0), person(serialno=2, batch_id=1, sex=9)],
        [person(serialno=1, batch_id=2, loaded_at=T0 + dt.timedelta(days=1), pincp=11.0),
         person(serialno=3, batch_id=2, loaded_at=T0 + dt.timedelta(days=1), resp_at=late)],
        [person(serialno=3, batch_id=3, loaded_at=T0 + dt.timedelta(days=2)),
         person(serialno=3, batch_id=3, loaded_at=T0 + dt.timedelta(days=2))],
    ]


def run(spark, root, start):
    landing = f"{root}/landing"
    for i, rows in enumerate(batches(spark)):
        workspace.write_once(persons_df(spark, rows).coalesce(1), f"{landing}/arrival-{i}")
        # Each run processes what has landed and stops; the next run restarts from the checkpoint.
        start(S.person_stream(spark, f"{landing}/*/*"), f"{root}/ckpt").awaitTermination()


def test_ingest_equals_batch_latest(spark, fresh_workdir):
    root = f"{fresh_workdir}/ingest"
    run(spark, root, lambda s, c: S.start_person_ingest(s, f"{root}/curated", c))
    everything = persons_df(spark, [r for b in batches(spark) for r in b])
    want = {(r.serialno, r.sporder): r.pincp for r in latest_per_person(everything).collect()}
    got = {(r.serialno, r.sporder): r.pincp for r in S.read_curated(spark, f"{root}/curated").collect()}
    assert got == want
    # A further run with nothing new changes nothing.
    S.start_person_ingest(S.person_stream(spark, f"{root}/landing/*/*"), f"{root}/curated",
                          f"{root}/ckpt").awaitTermination()
    assert S.read_curated(spark, f"{root}/curated").count() == len(want)


def test_validation_totals_and_daily_counts(spark, fresh_workdir):
    root = f"{fresh_workdir}/v"
    run(spark, root, lambda s, c: S.start_validation(s, CODES, f"{root}/out", c))
    bad = S.read_quarantine(spark, f"{root}/out").collect()
    assert [(r.serialno, r.reasons) for r in bad] == [(2, ["bad_sex"])]
    assert S.read_valid(spark, f"{root}/out").count() == 5
    root2 = f"{fresh_workdir}/t"
    run(spark, root2, lambda s, c: S.start_state_totals(s, f"{root2}/out", c))
    t = S.read_state_totals(spark, f"{root2}/out").first()
    assert t.n == 6 and t.sum_income == 30000.0 * 4 + 10.0 + 11.0 and t.max_income == 30000.0
    root3 = f"{fresh_workdir}/d"
    run(spark, root3, lambda s, c: S.start_daily_responses(s, f"{root3}/out", c))
    days = {(r.day, r.persons, r.rows) for r in S.read_daily_responses(spark, f"{root3}/out").collect()}
    def day(offset):
        return (T0 + dt.timedelta(days=offset)).date()

    assert days == {(day(-5), 2, 2), (day(-4), 1, 1), (day(-200), 1, 1), (day(-3), 1, 2)}


def test_reads_after_compaction_open_the_compacted_folder_and_later_batches(spark, fresh_workdir):
    root, rows = f"{fresh_workdir}/compacted", batches(spark)
    reads = {
        "valid": (lambda s, c: S.start_validation(s, CODES, f"{root}/checked", c), S.read_valid, f"{root}/checked"),
        "totals": (lambda s, c: S.start_state_totals(s, f"{root}/totals", c), S.read_state_totals, f"{root}/totals"),
        "daily": (lambda s, c: S.start_daily_responses(s, f"{root}/daily", c), S.read_daily_responses, f"{root}/daily"),
    }

    def arrive(i):
        workspace.write_once(persons_df(spark, rows[i]).coalesce(1), f"{root}/landing/arrival-{i}")
        for name, (start, _, _) in reads.items():
            start(S.person_stream(spark, f"{root}/landing/*/*"), f"{root}/checkpoints/{name}").awaitTermination()

    def epochs(df):
        return {part for file in df.inputFiles() for part in file.split("/") if part.startswith(("epoch=", "upto="))}

    arrive(0)
    arrive(1)
    for _, read, out in reads.values():
        before = sorted(read(spark, out).collect())
        assert sorted(read(spark, out, compact=True).collect()) == before
        assert all(name.startswith("upto=") for name in epochs(read(spark, out)))
    arrive(2)
    for _, read, out in reads.values():
        opened = epochs(read(spark, out))
        covered = max(int(name[5:]) for name in opened if name.startswith("upto="))
        later = [int(name[6:]) for name in opened if name.startswith("epoch=")]
        assert later and min(later) > covered
    assert S.read_valid(spark, f"{root}/checked").count() == 5
    assert S.read_state_totals(spark, f"{root}/totals", compact=True).first().n == 6
    assert S.read_daily_responses(spark, f"{root}/daily", compact=True).agg({"rows": "sum"}).first()[0] == 6


def test_upload_stream_equals_batch_parse(spark, fresh_workdir):
    from censuskit.sources.uploads import parse_lines
    from tests.test_uploads import MADE_UP, T0 as UPLOAD_T0, as_rows

    rows = [(uid, "f.csv", no, text, UPLOAD_T0) for uid, no, text in as_rows(MADE_UP)]
    schema = "upload_id bigint, file_name string, line_no int, line string, received_at timestamp"
    root = f"{fresh_workdir}/uploads"
    for i, uid_group in enumerate([[1], [2, 3], [4]]):
        part = spark.createDataFrame([r for r in rows if r[0] in uid_group], schema).coalesce(1)
        workspace.write_once(part, f"{root}/landing/arrival-{i}")
        S.start_upload_parse(S.upload_stream(spark, f"{root}/landing/*/*"), f"{root}/out",
                             f"{root}/ckpt").awaitTermination()
    accepted, rejected = parse_lines(spark.createDataFrame(rows, schema))
    def keys(df):
        return sorted((r.upload_id, r.line_no) for r in df.collect())

    assert keys(S.read_upload_accepted(spark, f"{root}/out")) == keys(accepted)
    assert sorted((r.upload_id, r.line_no, r.reason) for r in S.read_upload_rejected(spark, f"{root}/out").collect()) == \
        sorted((r.upload_id, r.line_no, r.reason) for r in rejected.collect())


def test_stream_scores_match_batch_scores(spark, fresh_workdir, small_dir):
    from pyspark.ml import PipelineModel

    from censuskit.operators.prepare import clean_persons
    from censuskit.plans.scoring import forest_scoring_pipeline
    from censuskit.sources.tables import read_persons

    path = forest_scoring_pipeline(spark, small_dir)
    persons = read_persons(spark, small_dir)
    root = f"{fresh_workdir}/scoring"
    ids = sorted(r.batch_id for r in persons.select("batch_id").distinct().collect())
    for i, chunk in enumerate([ids[:1], ids[1:]]):
        workspace.write_once(persons.where(persons.batch_id.isin(chunk)), f"{root}/landing/arrival-{i}")
        S.start_scoring(S.person_stream(spark, f"{root}/landing/*/*"), path, f"{root}/out",
                        f"{root}/ckpt").awaitTermination()
    streamed = S.read_scored(spark, f"{root}/out")
    batch = PipelineModel.load(path).transform(clean_persons(persons))
    assert streamed.count() == batch.count()
    cols = ["serialno", "sporder", "batch_id", "prediction"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
