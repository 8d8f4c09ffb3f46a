"""Upload parsing checked against a plain Python parser written from the rules."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from censuskit.sources.uploads import accepted_rows, rejected_lines, tag_lines
from tests.conftest import data_root

NAMES = ["SERIALNO", "SPORDER", "ST", "PUMA", "AGEP", "SCHL", "SEX", "RAC1P", "PINCP", "WAGP", "WKHP"]
DECIMAL = {"PINCP", "WAGP"}
LIMITS = {"SERIALNO": 2 ** 63 - 1}
T0 = dt.datetime(2013, 5, 1, tzinfo=dt.timezone.utc)


def clean_header(text):
    if text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    return text.strip(" ")


def split_fields(body):
    fields, cur, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def field_value(raw, name):
    """(ok, value) of one field."""
    raw = raw.strip(" ")
    quoted = len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"'
    text = raw[1:-1].replace('""', '"').strip(" ") if quoted else raw
    if text.lower() in ("", "na", "n/a", "null"):
        return True, None
    if name in DECIMAL:
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return True, float(text)
        if quoted and re.fullmatch(r"[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?", text):
            return True, float(text.replace(",", ""))
        return False, None
    if re.fullmatch(r"[+-]?[0-9]+", text):
        v = int(text)
        if -LIMITS.get(name, 2 ** 31 - 1) - 1 <= v <= LIMITS.get(name, 2 ** 31 - 1):
            return True, v
    return False, None


def brute_force(lines):
    """(accepted {(upload, line_no): values}, rejected {(upload, line_no): reason})."""
    accepted, rejected = {}, {}
    uploads = {}
    for uid, no, text in lines:
        uploads.setdefault(uid, []).append((no, text))
    for uid, rows in uploads.items():
        first = [t for n, t in rows if n == 1]
        header = clean_header(first[0]) if first else None
        names = [n.strip(" ").upper() for n in header.split(",")] if header is not None else None
        ok = names is not None and sorted(names) == sorted(NAMES)
        for no, text in rows:
            key = (uid, no)
            if not ok:
                rejected[key] = "bad_header"
                continue
            if no == 1:
                continue
            body = text[:-1] if text.endswith("\r") else text
            if body.strip(" ") == "":
                rejected[key] = "blank"
            elif clean_header(text).lower() == header.lower():
                rejected[key] = "header"
            else:
                fields = split_fields(body)
                if len(fields) != len(names):
                    rejected[key] = "field_count"
                    continue
                parsed = {n: field_value(f, n) for n, f in zip(names, fields)}
                if not all(p[0] for p in parsed.values()):
                    rejected[key] = "bad_number"
                elif parsed["SERIALNO"][1] is None or parsed["SPORDER"][1] is None:
                    rejected[key] = "missing_key"
                else:
                    accepted[key] = {n.lower(): parsed[n][1] for n in NAMES}
    return accepted, rejected


# Made-up uploads: header quirks, quoting, number formats, junk and short/long lines.
MADE_UP = {
    1: ["﻿SERIALNO,SPORDER,ST,PUMA,AGEP,SCHL,SEX,RAC1P,PINCP,WAGP,WKHP\r",
        "1,1,6,100,40,16,1,1,30000,25000,40\r",
        ' 2 , 1 ,6,100,40,16,1,1,"31,500.50","1,000",NA',
        "3,1,6,100,40,16,1,1,1.5e4,2E3,null",
        "4,1,6,100,40.0,16,1,1,100,100,40",
        "5,1,6,100,40,16,1,1,NaN,100,40",
        "6,1,6,100,40,16,1,1,inf,100,40",
        "7,1,6,100,1O,16,1,1,100,100,40",
        "8,1,6,100,40,16,1,1,100,100",
        "9,1,6,100,40,16,1,1,100,100,40,",
        "   ",
        "",
        "serialno,sporder,st,puma,agep,schl,sex,rac1p,pincp,wagp,wkhp",
        "N/A,1,6,100,40,16,1,1,100,100,40",
        "10,,6,100,40,16,1,1,100,100,40",
        "11,99999999999,6,100,40,16,1,1,100,100,40",
        '12,"2",6,100,40,16,1,1,"-7",+5,-3',
        '13,1,6,100,40,16,1,1,"1,2345",100,40',
        "14,1,6,100,40,16,1,1,1,234,40",
        "1,1,6,100,40,16,1,1,30000,25000,40\r"],
    2: ["wkhp, Pincp ,SEX,serialno,SPORDER,ST,PUMA,AGEP,SCHL,RAC1P,WAGP",
        "40,12.5,2,20,1,6,1,50,21,1,10",
        "40,12.5,2,21,1,6,1,50,21,1,"],
    3: ["SERIALNO,SPORDER,ST,PUMA,AGEP,SCHL,SEX,RAC1P,PINCP,WAGP",
        "1,1,6,100,40,16,1,1,30000,25000"],
    4: ["SERIALNO,SPORDER,ST,PUMA,AGEP,SCHL,SEX,RAC1P,PINCP,WAGP,WKHP,WKHP",
        "1,1,6,100,40,16,1,1,3,2,4,4"],
}


def as_rows(made_up):
    return [(uid, i + 1, text) for uid, lines in made_up.items() for i, text in enumerate(lines)]


def spark_parse(spark, rows):
    df = spark.createDataFrame(
        [(uid, "f.csv", no, text, T0) for uid, no, text in rows],
        "upload_id bigint, file_name string, line_no int, line string, received_at timestamp",
    )
    tagged = tag_lines(df).cache()
    acc = {(r.upload_id, r.line_no): r.asDict() for r in accepted_rows(tagged).collect()}
    rej = {(r.upload_id, r.line_no): r.reason for r in rejected_lines(tagged).collect()}
    return acc, rej


def check(spark, rows):
    want_acc, want_rej = brute_force(rows)
    got_acc, got_rej = spark_parse(spark, rows)
    assert got_rej == want_rej
    assert got_acc.keys() == want_acc.keys()
    for key, values in want_acc.items():
        for name, v in values.items():
            assert got_acc[key][name] == (pytest.approx(v) if isinstance(v, float) else v), (key, name)
    valid_headers = {(uid, 1) for uid, no, _ in rows if no == 1 and (uid, 1) not in want_rej}
    assert len(got_acc) + len(got_rej) + len(valid_headers) == len(rows)


def test_made_up_uploads(spark):
    check(spark, as_rows(MADE_UP))
    _, rej = brute_force(as_rows(MADE_UP))
    assert set(rej.values()) == {"bad_header", "blank", "header", "field_count", "bad_number", "missing_key"}


def test_smallest_sample_uploads(spark):
    path = os.path.join(data_root(), "sf0.001", "upload_lines.parquet")
    table = pq.read_table(path, columns=["upload_id", "line_no", "line"]).to_pylist()
    check(spark, [(r["upload_id"], r["line_no"], r["line"]) for r in table])
