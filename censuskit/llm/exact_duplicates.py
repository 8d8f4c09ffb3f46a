"""Exact duplicates by two-pass Bloom filtering.

Texts are equal when they are identical without white space.  A first pass over
the texts' hashes finds the ones that may occur more than once; only those rows
are shuffled and compared, all others pass straight through.

Of equal texts the longest original stays, then the one with the smallest id,
then the first written row, so exactly one row of each group stays even where
ids are repeated or null (null ids rank last).  Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censuskit.llm.repeat_filter import repeated_keys
from censuskit.llm.shared import written

WHITE_SPACE = " \t\n\x0b\x0c\r"


def bare_text(text: str) -> Column:
    """The text without its white space; null is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def find_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and the bare text's SHA-256."""
    hashes = df.select(
        F.col(id_column).alias("_id"),
        F.unhex(F.sha2(bare_text(text), 256)).alias("_sha"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"),
    ).withColumn("_row", F.monotonically_increasing_id())
    rows = written(hashes, "text-hashes").withColumn("_key", F.xxhash64("_sha"))
    rows = rows.withColumn("_maybe", repeated_keys(rows, "_key")("_key"))

    rank = F.struct((-F.col("_chars")).alias("chars"), F.col("_id").isNull().alias("unknown"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    maybe = rows.filter("_maybe")
    best = maybe.groupBy("_sha").agg(F.min(rank).alias("_best"), F.count("*").alias("group_size"))
    compared = maybe.join(best, "_sha").select(
        "_id", F.col("_best.id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_best.row")).alias("kept"), "_sha"
    )
    alone = rows.filter("not _maybe").select("_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "_sha")
    return alone.unionByName(compared).select(
        F.col("_id").alias(id_column), "keep_id", "group_size", "kept", F.lower(F.hex("_sha")).alias("text_sha256")
    )


def drop_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns and whole texts."""
    hashed = df.select(F.struct(*df.columns).alias("_row"), F.sha2(bare_text(text), 256).alias("_sha")).withColumn("_key", F.xxhash64("_sha"))
    keys = written(hashed.select("_key"), "text-keys")
    hashed = hashed.withColumn("_maybe", repeated_keys(keys, "_key")("_key"))
    original, row_id = F.col(f"_row.`{text}`"), F.col(f"_row.`{id_column}`")
    rank = F.struct(-F.length(F.coalesce(original, F.lit(""))), row_id.isNull(), row_id)
    best = hashed.filter("_maybe").groupBy("_sha").agg(F.min_by("_row", rank).alias("_row"))
    return hashed.filter("not _maybe").select("_row.*").unionByName(best.select("_row.*"))
