import os
import tempfile

import pytest

from censuskit.sources.person_csv import read_inferred_csv


def csv_files(*texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def types_of(spark, *texts):
    return {r.column: (r.type, r.filled) for r in read_inferred_csv(spark, csv_files(*texts))[1].collect()}


# Made-up values of one column, and the narrowest type that holds them all.
CASES = [
    (["1", "-5", "", "2147483647"], "int", 3),
    (["1", "2147483648"], "bigint", 2),
    (["9223372036854775808", "1"], "double", 2),
    (["1", "2.0", "NaN", "1.5E7"], "double", 4),
    (["2013-02-03T12:48:31.598553+00:00", "2013-01-28T23:05:31Z"], "timestamp", 2),
    (["2013-02-03T12:48:31Z", "7"], "string", 2),
    (["2013-13-45T12:48:31Z"], "string", 1),
    (["1", '""'], "string", 2),
    (["", ""], "string", 0),
    (["1", " 2"], "string", 2),
    (["1", "2d"], "string", 2),
]


def test_narrowest_type_that_fits_all_values(spark):
    height = max(len(values) for values, *_ in CASES)
    lines = [",".join(f"C{i}" for i in range(len(CASES)))]
    lines += [",".join(values[row] if row < len(values) else "" for values, *_ in CASES) for row in range(height)]
    assert types_of(spark, "\n".join(lines) + "\n") == {f"C{i}": (kind, filled) for i, (_, kind, filled) in enumerate(CASES)}


def test_one_unfitting_value_in_another_file_changes_the_type(spark):
    many = "id,x\n" + "".join(f"{i},{i}\n" for i in range(2000))
    assert types_of(spark, many, "x,id\n7,2000\n") == {"id": ("int", 2001), "x": ("int", 2001)}
    assert types_of(spark, many, "x,id\nseven,2000\n") == {"id": ("int", 2001), "x": ("string", 2001)}


def test_rows_have_the_types_found(spark):
    rows, _ = read_inferred_csv(spark, csv_files('Id,Text,N\n1,"a ""b"",\nc",2.50\n2,"",\n'))
    assert dict(rows.dtypes) == {"Id": "int", "Text": "string", "N": "double"}
    assert sorted(map(tuple, rows.collect())) == [(1, 'a "b",\nc', 2.5), (2, "", None)]


def test_files_are_told_apart_without_sorting_their_lines(spark, capsys):
    from censuskit.sources.person_csv import first_lines

    folder = csv_files("a,b\n1,2\n3,4\n", "b,a\n5,6\n")
    found = first_lines(spark, folder)
    assert sorted(r.header for r in found.collect()) == ["a,b", "b,a"]
    found.explain()
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" in plan and "Sort" not in plan


def test_missing_path_fails(spark):
    with pytest.raises(Exception, match="(?i)path"):
        read_inferred_csv(spark, "/tmp/no-such-folder-for-person-csv")
