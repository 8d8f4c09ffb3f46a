"""Aggregations: summaries, grouped income statistics and quantiles.

Every aggregate here is algebraic or a bounded sketch, so Spark combines it
map-side before the shuffle and a hot group (one state holding a third of the
rows) costs no more than its share of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Accuracy of the quantile sketch (rank error about 1 / accuracy of the rows).
SKETCH_ACCURACY = 10_000


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, count, mean, stddev, min, max) for each numeric column, in one pass.

    ``stddev`` is the sample one (divisor n - 1) and is null for fewer than two
    rows; NaN is not expected here (clean the rows first).
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in cols
    )
    return wide.selectExpr(
        f"stack({len(cols)}, {stacked}) as (column, count, mean, stddev, min, max)"
    ).select(
        "column",
        F.col("count").cast("bigint").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        # A single row has a null standard deviation, not NaN.
        F.when(F.col("count") >= 2, F.col("stddev")).cast("double").alias("stddev"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def column_max(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row with the largest value of ``col`` (null when empty)."""
    return df.agg(F.max(F.col(col).cast("double")).alias(out))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
                     group_cols: Sequence[str] = (), accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate quantiles as data values, from a mergeable sketch per group.

    The sketch's memory is bounded by ``accuracy``, not by the group size, so a
    hot group is fine.  Without groups the result is one row (nulls when empty).
    """
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    aggs = [F.count(F.lit(1)).alias("n"), q.alias("_q")]
    out = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    return out.select(
        *group_cols, "n", *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)]
    )


# Largest number of rows a bracket may hold before it is narrowed once more.
MAX_BRACKET_ROWS = 2_000_000
# Quantiles of the bracket rows used to narrow it.
REFINE_GRID = 200


def _group_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _join_groups(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    # One row per group: adaptive execution broadcasts it when small, or splits a
    # skewed group's partition otherwise.  A null key is a group like any other.
    if not keys:
        return attach_single(df, groups)
    named = groups.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return df.join(named, same, "inner").drop(*[f"_key_{k}" for k in keys])


def _refine(base: DataFrame, bounds: DataFrame, keys: list[str], accuracy: int) -> DataFrame:
    """Narrow each group's [lo, hi] with a grid of sketch quantiles of the rows inside it."""
    tagged = _join_groups(base, bounds, keys)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    grid = [i / REFINE_GRID for i in range(REFINE_GRID + 1)]
    stats = tagged.groupBy(*keys, "_n", "_mean", "_k", "_lo", "_hi").agg(
        F.sum((F.col("_v") < F.col("_lo")).cast("long")).alias("_below"),
        F.sum(inside.cast("long")).alias("_inside"),
        F.percentile_approx(F.when(inside, F.col("_v")), grid, accuracy).alias("_g"),
    )
    # Grid cell holding the wanted rank, widened by two cells each way for the sketch's error.
    pos = (F.col("_k") - F.col("_below")) / F.col("_inside") * F.lit(REFINE_GRID)
    cell = F.floor(pos).cast("int")
    lo_i = F.greatest(cell - 2, F.lit(0)) + 1
    hi_i = F.least(cell + 3, F.lit(REFINE_GRID)) + 1
    ok = (F.col("_below") < F.col("_k")) & (F.col("_below") + F.col("_inside") >= F.col("_k"))
    return stats.select(
        *keys, "_n", "_mean", "_k",
        F.when(ok & (lo_i > 1), F.element_at("_g", lo_i)).otherwise(F.col("_lo")).alias("_lo"),
        F.when(ok & (hi_i <= REFINE_GRID), F.element_at("_g", hi_i)).otherwise(F.col("_hi")).alias("_hi"),
    )


def lower_quantile(df: DataFrame, col: str, p: float = 0.5, group_cols: Sequence[str] = (),
                   out: str = "value", accuracy: int = SKETCH_ACCURACY,
                   max_bracket_rows: int = MAX_BRACKET_ROWS, mean_out: str | None = None) -> DataFrame:
    """Exact lower quantile per group: the value at rank ceil(p * n), repeats counted.

    For p = 0.5 this is the lower median: values 1, 2, 3, 4 give 2.

    The exact answer is found without gathering a group in one place:

    1. a mergeable sketch per group brackets the answer in [lo, hi], a value
       range that covers only a few thousandths of the group's rows;
    2. when the largest group's bracket could exceed ``max_bracket_rows``, one
       more scan sketches the rows inside each bracket on a grid of quantiles
       and narrows the bracket to a few grid cells (about 1/40 of it);
    3. one map-side combined aggregate counts the rows of each distinct value
       inside the bracket, with all rows below ``lo`` folded into one count;
       a running sum over those rows finds the first value whose rank reaches
       ceil(p * n).

    A bracket that misses the answer (which the sketches' error bounds rule
    out) fails the job rather than returning a wrong value.  Returns one row
    per group with ``n`` and ``out``; without groups, one row whose value is
    null when there are no rows.  With ``mean_out`` the group's mean comes
    along from the sketch pass, saving a separate aggregation.
    """
    margin = min(0.5, 10.0 / accuracy)
    keys = list(group_cols)
    v = F.col(col).cast("double")
    base = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    bounds_aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.avg("_v").alias("_mean"),
        F.percentile_approx("_v", [max(0.0, p - margin), min(1.0, p + margin)], accuracy).alias("_b"),
    ]
    bounds = (base.groupBy(*keys).agg(*bounds_aggs) if keys else base.agg(*bounds_aggs)).select(
        *keys, "_n", "_mean", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
        F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1)).cast("bigint").alias("_k"),
    ).where(F.col("_n") > 0)
    if max_bracket_rows is not None:
        bounds = bounds.cache()
        biggest = bounds.agg(F.max("_n")).first()[0] or 0
        if biggest * 2 * margin > max_bracket_rows:
            bounds = _refine(base, bounds, keys, accuracy).cache()
    tagged = _join_groups(base, bounds, keys)
    # Rows above the bracket are dropped; rows below it share the null value.
    counts = tagged.where(F.col("_v") <= F.col("_hi")).groupBy(
        *keys, "_n", "_mean", "_k", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_bv")
    ).agg(F.count(F.lit(1)).alias("_c"))
    group = _group_window(keys)
    running = group.orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        "*",
        F.sum("_c").over(running).alias("_cum"),
        F.coalesce(F.sum(F.when(F.col("_bv").isNull(), F.col("_c"))).over(group), F.lit(0)).alias("_below"),
        F.sum("_c").over(group).alias("_upto_hi"),
    )
    hit = ranked.groupBy(*keys, "_n", "_mean", "_k", "_below", "_upto_hi").agg(
        F.min(F.when(F.col("_cum") >= F.col("_k"), F.col("_bv"))).alias("_ans")
    )
    checked = hit.select(
        *keys,
        F.col("_n").alias("n"),
        *([F.col("_mean").alias(mean_out)] if mean_out else []),
        F.when(
            (F.col("_below") < F.col("_k")) & (F.col("_upto_hi") >= F.col("_k")), F.col("_ans")
        ).otherwise(F.raise_error(F.lit("quantile bracket missed the answer"))).cast("double").alias(out),
    )
    if keys:
        return checked
    return checked.agg(F.max("n").alias("n"), F.max(out).alias(out)).select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), out
    )


def attach_single(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), on="_one", how="inner"
    ).drop("_one")
