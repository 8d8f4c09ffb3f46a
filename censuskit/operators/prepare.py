"""Row cleaning and projection operators for person records.

All of them are narrow transformations (no shuffle); Catalyst merges them into
one Filter and one Project and pushes the null and range tests into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.functions.columns import all_present, at_or_above, positive
from censuskit.schema import ANALYSIS_COLUMNS, ROW_ID, TARGET


def select_columns(df: DataFrame, cols: Sequence[str] = tuple(ANALYSIS_COLUMNS)) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_missing(df: DataFrame, cols: Sequence[str] = tuple(ANALYSIS_COLUMNS)) -> DataFrame:
    """Drop a row when any listed column is null or NaN; repeats are kept."""
    floating = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.where(all_present(cols, floating))


def keep_positive(df: DataFrame, col: str = TARGET) -> DataFrame:
    """Keep rows whose value is strictly positive (null and NaN are dropped)."""
    return df.where(positive(col))


def cast_double(df: DataFrame, cols: Sequence[str] = tuple(ANALYSIS_COLUMNS)) -> DataFrame:
    """Cast columns to double under the same names; malformed text becomes null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def threshold_label(df: DataFrame, col: str, threshold, out: str = "label_bin") -> DataFrame:
    """Add ``out`` = 1 where ``col`` >= threshold, else 0; one threshold for all rows.

    ``threshold`` is a number or a column (such as a median attached to every row).
    """
    return df.withColumn(out, at_or_above(col, threshold))


def clean_persons(persons: DataFrame, cols: Sequence[str] = tuple(ANALYSIS_COLUMNS),
                  target: str = TARGET) -> DataFrame:
    """The rows every analysis reads: all analysis values present and income > 0.

    Repeated rows and repeated persons are kept as delivered; values outside
    the code lists are kept too (the dictionaries index them like any code).
    """
    return keep_positive(drop_missing(persons, cols), target)


def head_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` a distributed top-n, else any ``n`` rows."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def person_rows(df: DataFrame, *extra: str) -> DataFrame:
    """Row identity columns followed by ``extra`` columns."""
    return df.select(*ROW_ID, *extra)
