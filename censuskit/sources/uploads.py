"""Parse hand-uploaded CSV files that arrive as one row per line.

Each file (``upload_id``) names its columns in line 1, in any order and case.
The header is parsed once per file and joined back to the file's lines; every
other step is a column expression, so a file of any size is parsed in
parallel across tasks and no line ever passes through Python.

A line is accepted when it is not blank, not a repeat of the header, has the
header's field count, every field is null text or a valid number, and the
person key (SERIALNO, SPORDER) is present.  Every other line gets the first
reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The columns a header must name, once each, in any order and case.
HEADER_NAMES = ["SERIALNO", "SPORDER", "ST", "PUMA", "AGEP", "SCHL", "SEX", "RAC1P", "PINCP", "WAGP", "WKHP"]
# Output type of each field; PINCP and WAGP take decimals, the rest whole numbers.
FIELD_TYPES = {
    "SERIALNO": "bigint", "SPORDER": "int", "ST": "int", "PUMA": "int", "AGEP": "int",
    "SCHL": "int", "SEX": "int", "RAC1P": "int", "WKHP": "int", "PINCP": "double", "WAGP": "double",
}
DECIMAL_FIELDS = {"PINCP", "WAGP"}
# Field texts that mean "no value", compared in lower case.
NULL_TOKENS = ["", "na", "n/a", "null"]
# Rejection reasons, in the order they are tested.
REASONS = ["blank", "header", "field_count", "bad_number", "missing_key"]

_FIELD_END = "\u001f"  # unit separator: stands for the commas between fields
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_GROUPED = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

ACCEPTED_COLUMNS = [
    "upload_id", "line_no", "received_at", "serialno", "sporder", "st", "puma", "agep",
    "schl", "sex", "rac1p", "wkhp", "pincp", "wagp",
]


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def clean_header_text(c: Column) -> Column:
    """A header line without byte-order mark, trailing carriage return or outer spaces."""
    return F.trim(_strip_cr(F.regexp_replace(c, "^\\uFEFF", "")))


def _fields(line: Column) -> Column:
    """Split at the commas outside double quotes: those in every other piece between quotes."""
    pieces = F.split(_strip_cr(line), '"', -1)
    marked = F.transform(pieces, lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit(","), F.lit(_FIELD_END))).otherwise(x))
    return F.split(F.array_join(marked, '"'), _FIELD_END, -1)


def parse_headers(lines: DataFrame) -> DataFrame:
    """(upload_id, _header_text, _names, _header_ok): line 1 of every file."""
    first = lines.where(F.col("line_no") == 1).select(
        "upload_id", clean_header_text(F.col("line")).alias("_header_text")
    )
    names = F.transform(F.split(F.col("_header_text"), ",", -1), lambda x: F.upper(F.trim(x)))
    expected = F.array(*[F.lit(n) for n in sorted(HEADER_NAMES)])
    return first.select(
        "upload_id", "_header_text", names.alias("_names"),
        (F.array_sort(names) == expected).alias("_header_ok"),
    )


def _unquote(raw: Column) -> Column:
    """Trimmed field text with one pair of outer double quotes removed."""
    quoted = (F.length(raw) >= 2) & F.startswith(raw, F.lit('"')) & F.endswith(raw, F.lit('"'))
    inner = F.regexp_replace(F.regexp_replace(raw, '^"|"$', ""), '""', '"')
    return F.when(quoted, F.trim(inner)).otherwise(raw)


def _is_quoted(raw: Column) -> Column:
    return (F.length(raw) >= 2) & F.startswith(raw, F.lit('"')) & F.endswith(raw, F.lit('"'))


def tag_lines(lines: DataFrame) -> DataFrame:
    """Every line with its header, typed fields and rejection ``reason`` (null if accepted).

    The work is staged in projections (split, per-field text, per-field value)
    so each stage's generated code stays small.
    """
    headers = parse_headers(lines)
    # One header row per file; adaptive execution broadcasts it when small and
    # splits the partition of a very large file otherwise.
    split = lines.join(headers, on="upload_id", how="left").withColumn(
        "_fields", F.transform(_fields(F.col("line")), lambda x: F.trim(x))
    )
    staged = split.select(
        "*",
        F.transform("_fields", _unquote).alias("_texts"),
        F.transform("_fields", _is_quoted).alias("_quoted"),
    )
    picks = []
    for name in HEADER_NAMES:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        picks.append(F.try_element_at(F.col("_texts"), F.greatest(pos, F.lit(1))).alias(f"_t_{name}"))
        picks.append(F.try_element_at(F.col("_quoted"), F.greatest(pos, F.lit(1))).alias(f"_q_{name}"))
    picked = staged.select("upload_id", "line_no", "line", "received_at", "_header_text", "_names",
                           "_header_ok", F.size("_fields").alias("_nfields"), *picks)
    typed_cols = []
    for name in HEADER_NAMES:
        text, quoted = F.col(f"_t_{name}"), F.coalesce(F.col(f"_q_{name}"), F.lit(False))
        is_null = F.lower(text).isin(NULL_TOKENS)
        if name in DECIMAL_FIELDS:
            number = F.when(text.rlike(_DECIMAL), text).when(
                quoted & text.rlike(_GROUPED), F.regexp_replace(text, ",", "")
            )
        else:
            number = F.when(text.rlike(_WHOLE), text)
        value = number.try_cast(FIELD_TYPES[name])
        if name in DECIMAL_FIELDS:
            value = F.when(F.abs(value) < float("inf"), value)  # 1e999 is no number
        typed_cols.append(F.when(~is_null, value).alias(name.lower()))
        typed_cols.append((~is_null & value.isNull()).alias(f"_bad_{name}"))
    typed = picked.select("upload_id", "line_no", "line", "received_at", "_header_text", "_names",
                          "_header_ok", "_nfields", *typed_cols)
    bad_any = F.lit(False)
    for name in HEADER_NAMES:
        bad_any = bad_any | F.coalesce(F.col(f"_bad_{name}"), F.lit(False))
    body = _strip_cr(F.col("line"))
    header_ok = F.coalesce(F.col("_header_ok"), F.lit(False))
    reason = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(F.trim(body) == "", F.lit("blank"))
        .when(F.lower(clean_header_text(F.col("line"))) == F.lower(F.col("_header_text")), F.lit("header"))
        .when(F.col("_nfields") != F.size(F.col("_names")), F.lit("field_count"))
        .when(bad_any, F.lit("bad_number"))
        .when(F.col("serialno").isNull() | F.col("sporder").isNull(), F.lit("missing_key"))
    )
    return typed.select(
        "upload_id", "line_no", "line", "received_at",
        *[F.col(n.lower()) for n in HEADER_NAMES],
        reason.alias("reason"), ((F.col("line_no") == 1) & header_ok).alias("_is_header"),
    )


def accepted_rows(tagged: DataFrame) -> DataFrame:
    """Typed person rows of the lines of ``tag_lines`` that have no reason."""
    return tagged.where(F.col("reason").isNull() & ~F.col("_is_header")).select(*ACCEPTED_COLUMNS)


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """Lines of ``tag_lines`` with their rejection reason."""
    return tagged.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "line", "reason")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted person rows, rejected lines with reason) of the uploaded lines.

    Both come from one tagging pass; materialise the tagged lines (write or
    persist them) before reading both sides, or filters on ``reason`` get
    pushed into the parse and repeat it.
    """
    tagged = tag_lines(lines)
    return accepted_rows(tagged), rejected_lines(tagged)
