import os
import tempfile

import pytest

from censuskit.schema import PERSON_COLUMNS
from censuskit.sources.person_csv import read_person_csv

HEADER = ",".join(PERSON_COLUMNS)


def write(text):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_reads_by_header_name_with_quotes_newlines_empty_and_null(spark):
    # Made-up person lines; the header lists the columns in another order and case.
    cols = list(reversed(PERSON_COLUMNS))
    header = ",".join(c.upper() if i % 2 else c for i, c in enumerate(cols))
    base = {"serialno": "7", "sporder": "1", "batch_id": "3", "loaded_at": "2013-02-03T12:48:31.598553+00:00",
            "resp_at": "2013-01-28T23:05:31.955507Z", "st": "6", "puma": "100", "pwgtp": "10", "agep": "40",
            "schl": "", "sex": "1", "rac1p": "1", "pincp": "NaN", "wagp": "", "wkhp": "", "cow": "", "mar": "1"}
    lines = [header]
    for sp, remark in [(1, '"say ""hi"", then\nleave"'), (2, '""'), (3, ""), (4, '"  padded\t"')]:
        vals = dict(base, sporder=str(sp), remark=remark)
        lines.append(",".join(vals[c] for c in cols))
    rows = {r.sporder: r for r in read_person_csv(spark, write("\n".join(lines) + "\n")).collect()}
    assert rows[1].remark == 'say "hi", then\nleave'
    assert rows[2].remark == "" and rows[3].remark is None and rows[4].remark == "  padded\t"
    assert rows[1].schl is None and rows[1].pincp != rows[1].pincp
    assert rows[1].loaded_at.isoformat().startswith("2013-02-03T12:48:31.598553")


def test_missing_path_fails(spark):
    with pytest.raises(Exception):
        read_person_csv(spark, "/tmp/no-such-folder-for-person-csv").collect()


def test_missing_column_fails(spark):
    with pytest.raises(ValueError):
        read_person_csv(spark, write("serialno,sporder\n1,1\n"))


def test_exact_round_trip_of_the_person_table(spark, small_dir):
    from censuskit.sources.tables import read_persons

    persons = read_persons(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    persons.write.options(
        header="true", quote='"', escape='"', nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).csv(folder)
    back = read_person_csv(spark, folder)
    assert back.schema.simpleString() == persons.schema.simpleString()
    assert back.count() == persons.count()
    assert back.exceptAll(persons).count() == 0 and persons.exceptAll(back).count() == 0
