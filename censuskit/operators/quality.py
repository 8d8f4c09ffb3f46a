"""Data-quality operators for landed person records.

Validation is one projection with a reasons array (no join: the code lists are
a small fixed dictionary, checked for size and inlined as literal sets).
Deduplication and "latest version per person" are map-side combined
aggregates, so a person or batch holding many rows is reduced before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censuskit.functions.columns import MICROS_PER_DAY, micros_between, utc_date
from censuskit.schema import PERSON_COLUMNS, PERSON_KEY

# Validation reasons, in the order they are reported.
REASONS = [
    "missing_age", "age_range", "missing_sex", "missing_race", "bad_sex", "bad_race",
    "bad_schl", "bad_state", "missing_schl", "missing_income", "nan_income",
]
# Coded variables checked against the dictionary: (column, variable in code_labels).
CODED = [("sex", "SEX"), ("rac1p", "RAC1P"), ("schl", "SCHL"), ("st", "ST")]


def code_sets(code_labels: DataFrame) -> dict[str, list[int]]:
    """Codes listed per variable."""
    rows = code_labels.select("variable", "code").distinct().collect()
    sets: dict[str, list[int]] = {}
    for r in rows:
        sets.setdefault(r["variable"], []).append(int(r["code"]))
    return {k: sorted(v) for k, v in sets.items()}


def _listed(col: str, codes: Sequence[int]) -> Column:
    return F.col(col).isin(list(codes)) if codes else F.lit(False)


def validation_reasons(codes: dict[str, list[int]]) -> Column:
    """Array of every failing rule of a person row, in ``REASONS`` order."""
    agep, pincp = F.col("agep"), F.col("pincp")
    checks = [
        ("missing_age", agep.isNull()),
        ("age_range", (agep < 0) | (agep > 99)),
        ("missing_sex", F.col("sex").isNull()),
        ("missing_race", F.col("rac1p").isNull()),
    ]
    for (col, var), reason in zip(CODED, ["bad_sex", "bad_race", "bad_schl", "bad_state"]):
        checks.append((reason, F.col(col).isNotNull() & ~_listed(col, codes.get(var, []))))
    checks += [
        ("missing_schl", F.col("schl").isNull() & (agep >= 3)),
        ("missing_income", pincp.isNull() & (agep >= 15)),
        ("nan_income", F.isnan(pincp)),
    ]
    # A null condition (a rule on a null age) yields no reason.
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]))


def split_valid(persons: DataFrame, codes: dict[str, list[int]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with ``reasons``) of one pass over ``persons``."""
    tagged = persons.withColumn("reasons", validation_reasons(codes))
    failing = tagged.where(F.size("reasons") > 0)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    return valid, failing


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (nulls equal nulls, NaN equals NaN)."""
    return df.distinct()


def latest_per_person(df: DataFrame, key: Sequence[str] = tuple(PERSON_KEY),
                      columns: Sequence[str] = tuple(PERSON_COLUMNS)) -> DataFrame:
    """Per person, the row with the latest ``loaded_at``, then the greatest ``batch_id``.

    Computed as a max over (loaded_at, batch_id, row), an aggregate Spark
    combines map-side; rows tied on the whole order are identical.
    """
    order = F.struct(
        F.col("loaded_at").alias("_l"), F.col("batch_id").alias("_b"),
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )
    best = df.groupBy(*key).agg(F.max(order).alias("_m"))
    return best.select(*[F.col(f"_m._row.{c}").alias(c) for c in columns])


def landed_counts(deliveries: DataFrame, persons: DataFrame) -> DataFrame:
    """Per manifest (and per unannounced batch): landed rows, distinct rows and a status."""
    per_row = persons.groupBy(*persons.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_batch = per_row.groupBy("batch_id").agg(
        F.sum("_c").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    manifests = deliveries.select(
        "batch_id", F.trim(F.col("file_name")).alias("file_name"), "declared_rows",
        F.lit(True).alias("_announced"),
    )
    joined = manifests.join(per_batch, on="batch_id", how="full_outer")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_announced").isNull(), F.lit("unannounced"))
        .when(landed == 0, F.lit("missing"))
        .when(distinct == F.col("declared_rows"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "batch_id", "file_name", "declared_rows", landed.alias("landed_rows"),
        distinct.alias("distinct_rows"), status.alias("status"),
    )


def late_arrivals(persons: DataFrame, late_days: int = 45) -> DataFrame:
    """Per (st, response month): rows, rows landing over ``late_days`` late, longest delay."""
    delay = micros_between("loaded_at", "resp_at")
    month = F.trunc(utc_date("resp_at"), "month")
    late = (delay > F.lit(late_days * MICROS_PER_DAY)).cast("long")
    grouped = persons.select("st", month.alias("month"), delay.alias("_d"), late.alias("_late")) \
        .groupBy("st", "month").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("_late").alias("late_rows"),
            F.max("_d").alias("_max"),
        )
    return grouped.select(
        "st", "month", "rows", F.col("late_rows").cast("bigint"),
        F.floor(F.col("_max") / F.lit(MICROS_PER_DAY)).cast("int").alias("max_delay_days"),
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
    )
