"""Reusable column expressions.

Everything here compiles to Catalyst expressions, so it runs inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def present(name: str, floating: bool = True) -> Column:
    """Not null, and for floating columns not NaN (NaN counts as missing)."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if floating else c.isNotNull()


def all_present(names: Sequence[str], floating: Sequence[str] | None = None) -> Column:
    """Every listed column present; ``floating`` names the columns that can hold NaN
    (all of them when not given)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & present(n, floating is None or n in floating)
    return cond


def positive(name: str) -> Column:
    """Strictly above zero; NaN is excluded (``NaN > 0`` is true in Spark)."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def key_bucket(salt: str, key_cols: Sequence[str], buckets: int = 10_000) -> Column:
    """Repeatable hash bucket of a row key, independent of layout and row order.

    The bucket is the first 8 hex digits of md5(salt || k1 || ':' || k2 ...)
    read as an unsigned integer, modulo ``buckets``.
    """
    parts: list[Column] = [F.lit(salt)]
    for i, k in enumerate(key_cols):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def at_or_above(name: str, threshold: Column | float) -> Column:
    """1 when the value is at or above the threshold, else 0 (ties go to 1)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (F.col(name) >= t).cast("int")


def utc_date(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def micros_between(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
