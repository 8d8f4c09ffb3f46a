"""Population estimates per state: person-weighted medians, inequality and household incomes.

Weights are added up per distinct income, or per group of households, first, so
what is sorted or compared is small however many persons a state has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censuskit.functions.columns import key_bucket
from censuskit.operators.stats import lower_quantile
from censuskit.plans.cleaning import clean_rows
from censuskit.schema import PERSON_KEY, TARGET
from censuskit.sources.tables import read_persons


GROUPS = 80  # of households; one at a time is left out to measure the sampling error
MARGIN = 1.645  # standard errors on either side of an estimate: 90% confidence


def _weight() -> Column:
    """Persons that a row stands for; a missing or negative weight counts as none."""
    return F.greatest(F.coalesce("pwgtp", F.lit(0)), F.lit(0)).cast("bigint")


def _weighted_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and distinct income: rows, weight, the state's weight and that of all incomes up to this one."""
    cells = clean_rows(spark, data_dir).groupBy("st", F.col(TARGET).alias("x")).agg(F.count(F.lit(1)).alias("rows"), F.sum(_weight()).alias("w"))
    state = Window.partitionBy("st")
    upto = state.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumns({"total": F.sum("w").over(state), "upto": F.sum("w").over(upto)})


def weighted_median_income_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state the smallest income up to which at least half of the population earns; null without weights."""
    reached = (F.col("total") > 0) & (2 * F.col("upto") >= F.col("total"))
    return _weighted_incomes(spark, data_dir).groupBy("st").agg(
        F.sum("rows").alias("n"), F.sum("w").alias("population"), F.min(F.when(reached, F.col("x"))).alias("median_income")
    )


def income_inequality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state the weighted Gini index and the share of income of the best-paid tenth."""
    w, x, upto, total = (F.col(c).cast("double") for c in ("w", "x", "upto", "total"))
    # Each income gains on all lower ones and loses to all higher ones.
    spread = w * x * (2 * (upto - w) + w - total)
    top = F.greatest(F.least(w, total / 10 - (total - upto)), F.lit(0.0)) * x
    sums = _weighted_incomes(spark, data_dir).groupBy("st").agg(
        F.sum("rows").alias("n"), F.max(total).alias("_w"), F.sum(w * x).alias("_t"), F.sum(spread).alias("_s"), F.sum(top).alias("_top")
    )
    gini = F.greatest(F.try_divide("_s", F.col("_w") * F.col("_t")), F.lit(0.0))  # rounding can fall just below 0
    return sums.select("st", "n", F.when(F.col("_w") > 0, gini).alias("gini"), F.try_divide("_top", "_t").alias("top_tenth_share"))


def median_household_income_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state the households of current persons: number, size, mean and median income.

    A household is everyone with the same serial number and state; those in which
    nobody reports an income are left out.
    """
    latest = F.max(F.struct("loaded_at", "batch_id", TARGET, "st")).alias("r")
    current = read_persons(spark, data_dir).groupBy(*PERSON_KEY).agg(latest)
    known = F.when(~F.isnan(f"r.{TARGET}"), F.col(f"r.{TARGET}"))
    households = current.groupBy("serialno", F.col("r.st").alias("st")).agg(F.count(F.lit(1)).alias("members"), F.sum(known).alias("income"))
    households = households.filter("income is not null")
    means = households.groupBy(F.col("st").alias("_st")).agg(F.count(F.lit(1)).alias("households"), F.avg("members").alias("avg_members"), F.avg("income").alias("avg_income"))
    medians = lower_quantile(households, "income", group_cols=["st"], out="median_income")
    return medians.join(means, F.col("st").eqNullSafe(F.col("_st"))).select("st", "households", "avg_members", "avg_income", "median_income")


def income_margin_of_error_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state the person-weighted mean income with its standard error and margin.

    The error comes from the means that result when one group of households at a
    time is left out; one scan adds up the groups.  It is null where a group holds all weight.
    """
    groups = clean_rows(spark, data_dir).groupBy("st", key_bucket("group:", ["serialno"], GROUPS).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_weight()).alias("w"), F.sum(_weight() * F.col(TARGET)).alias("t")
    )
    state = Window.partitionBy("st")  # at most GROUPS rows each
    mean = F.try_divide(F.sum("t").over(state), F.sum("w").over(state))
    rest = F.try_divide(F.sum("t").over(state) - F.col("t"), F.sum("w").over(state) - F.col("w"))
    sums = groups.withColumns({"mean": mean, "gap": rest - mean}).groupBy("st").agg(
        F.sum("n").alias("n"), F.first("mean").alias("avg_income"), F.sum(F.col("gap") ** 2).alias("_squares"), F.bool_and(F.col("gap").isNotNull()).alias("_known")
    )
    error = F.when(F.col("_known"), F.sqrt(F.col("_squares") * (GROUPS - 1) / GROUPS))
    return sums.select("st", "n", "avg_income", error.alias("std_error"), (error * MARGIN).alias("margin"))
