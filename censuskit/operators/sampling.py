"""Train/test splits and samples, random and keyed.

The keyed forms hash the person key, so a row's side does not depend on how
the data is partitioned or ordered and every repeat of a person lands on the
same side.  The random forms draw one uniform number per row in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censuskit.functions.columns import key_bucket
from censuskit.schema import PERSON_KEY

BUCKETS = 10_000


def split_bucket(seed: int = 42, key: Sequence[str] = tuple(PERSON_KEY)):
    return key_bucket(f"{seed}:", key, BUCKETS)


def sample_bucket(seed: int = 42, key: Sequence[str] = tuple(PERSON_KEY)):
    # A different salt from the split, so a sample of the test side is not empty.
    return key_bucket(f"sample:{seed}:", key, BUCKETS)


def keyed_split_column(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                       key: Sequence[str] = tuple(PERSON_KEY)) -> DataFrame:
    """Add ``bucket`` (0..9999) and ``split`` ('train' below the cut, else 'test')."""
    cut = int(round(train_fraction * BUCKETS))
    return df.withColumn("bucket", split_bucket(seed, key)).withColumn(
        "split", F.when(F.col("bucket") < cut, F.lit("train")).otherwise(F.lit("test"))
    )


def keyed_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                key: Sequence[str] = tuple(PERSON_KEY)) -> tuple[DataFrame, DataFrame]:
    """(train, test) by key hash; each side is a lazy filter of the same input."""
    cut = int(round(train_fraction * BUCKETS))
    b = split_bucket(seed, key)
    return df.where(b < cut), df.where(b >= cut)


def random_split_column(df: DataFrame, weights: Sequence[float] = (0.8, 0.2),
                        seed: int = 42) -> DataFrame:
    """Add ``split`` drawn at random: 'train' with chance w0 / sum(w), else 'test'.

    One uniform draw per row in one pass.  The draw depends on the input's
    partitioning, so materialise the result (write it) before reading both
    sides from it.
    """
    share = float(weights[0]) / float(sum(weights))
    return df.withColumn(
        "split", F.when(F.rand(seed) < F.lit(share), F.lit("train")).otherwise(F.lit("test"))
    )


def keyed_sample(df: DataFrame, fraction: float = 0.001, seed: int = 42,
                 key: Sequence[str] = tuple(PERSON_KEY)) -> DataFrame:
    """Rows whose sample bucket is below fraction * 10000, with the ``bucket`` column."""
    cut = fraction * BUCKETS
    return df.withColumn("bucket", sample_bucket(seed, key)).where(F.col("bucket") < F.lit(cut))


def bernoulli_sample(df: DataFrame, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Each row kept independently with chance ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def with_random_rank(df: DataFrame, seed: int = 42, out: str = "rank") -> DataFrame:
    """Number all rows from 0 in a random order, without sorting everything in one task.

    The order is that of a hash of the row's values.  Rows are numbered within 4096 equal
    ranges of the hash, and one small row per range says where it begins, so the numbers
    have no gaps however Spark lays the ranges out.
    """
    order = df.withColumn("_order", F.xxhash64(F.lit(seed), *df.columns)).withColumn("_range", F.shiftright("_order", 52))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = order.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("_order")) - 1
    numbered = order.withColumn("_at", within).join(F.broadcast(starts), "_range")
    return numbered.withColumn(out, F.col("_before") + F.col("_at")).drop("_order", "_range", "_at", "_before")


def shuffled_columns(df: DataFrame, cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Add ``shuffled_<col>``: the column's values dealt out anew among all rows.

    The rows get a random order, and each column takes its values from the row a
    different distance further on, so every value is used exactly once.
    """
    ranked = with_random_rank(df, seed, "_rank")
    n = df.count()
    places = F.array(*[
        F.struct(F.pmod(F.col("_rank") - (i * n) // (len(cols) + 1), F.lit(max(n, 1))).alias("_rank"), F.lit(i).alias("i"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(cols, 1)
    ])
    row = F.struct(F.col("_rank"), F.lit(0).alias("i"), F.lit(None).cast("double").alias("v"))
    dealt = ranked.select(F.struct(*df.columns).alias("_row"), F.explode(F.concat(F.array(row), places)).alias("d"))
    own = F.max(F.when(F.col("d.i") == 0, F.col("_row"))).alias("_row")
    values = [F.max(F.when(F.col("d.i") == i, F.col("d.v"))).alias(f"shuffled_{c}") for i, c in enumerate(cols, 1)]
    return dealt.groupBy("d._rank").agg(own, *values).select("_row.*", *[f"shuffled_{c}" for c in cols])
