"""Shared preparation: clean the person records and build the feature table.

Every model reads the same table: the clean rows with the five analysis values
as doubles, the three category indices and the four-slot vector
``[agep, sex_idx, rac1p_idx, schl_idx]``.  It is written once per input to the
shared work folder and read back by every later step, so the cleaning and the
dictionary pass are never repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit import workspace
from censuskit.operators.features import (
    CategoryIndex,
    assemble_features,
    category_dictionary,
    encode_categories,
    features_as_array,
    indexer_from_dictionary,
)
from censuskit.operators.layout import spread
from censuskit.operators.prepare import cast_double, clean_persons
from censuskit.schema import ANALYSIS_COLUMNS, ROW_ID, Roles
from censuskit.sources.tables import read_persons


@dataclass
class Prepared:
    """The written feature table and the dictionaries it was encoded with."""

    table: DataFrame
    index: CategoryIndex

    @property
    def dictionary(self) -> DataFrame:
        return self.index.dictionary

    @property
    def max_categories(self) -> int:
        return self.index.max_categories


def clean_typed_persons(persons: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Clean rows with their identity and the analysis values: categories of text as they are, all others as doubles."""
    texts = {f.name.lower() for f in persons.schema.fields if f.dataType.typeName() == "string"}
    numbers = [c for c in (*roles.numeric, roles.target) if c.lower() in texts]
    wanted = {c.lower(): c for c in roles.columns}
    in_table_order = [wanted[c.lower()] for c in persons.columns if c.lower() in wanted]
    clean = clean_persons(cast_double(persons, numbers) if numbers else persons, in_table_order, roles.target)
    return cast_double(clean, [c for c in roles.columns if c in numbers or c.lower() not in texts]).select(*roles.kept, *roles.columns)


def build_features(clean: DataFrame, index: CategoryIndex, roles: Roles = Roles()) -> DataFrame:
    return assemble_features(encode_categories(clean, index, roles.categories), roles.slots)


def prepare_features(spark: SparkSession, source: str | DataFrame, read: Callable[[SparkSession, str], DataFrame] = read_persons,
                     roles: Roles = Roles(), key: str | None = None) -> Prepared:
    """Build (or reuse) the feature table and dictionaries of a table, or of the persons that ``read`` finds at ``source``.

    Work is saved by the reader's name, or by ``key`` where a reader or table has none.
    """
    base = workspace.job_dir(spark, "features", source, workspace.source_key(source, read, key), roles)

    def clean() -> DataFrame:
        return clean_typed_persons(source if isinstance(source, DataFrame) else read(spark, source), roles)

    dictionary = workspace.step(
        spark, f"{base}/dictionary", lambda: category_dictionary(clean(), roles.categories).coalesce(1)
    )
    index = indexer_from_dictionary(dictionary, roles.categories)

    def build_table() -> DataFrame:
        # The dictionary already counts the clean rows (once per column).
        rows = dictionary.where(F.col("column") == roles.categories[0]).agg(F.sum("n")).first()[0]
        return spread(build_features(clean(), index, roles), rows=int(rows or 0))

    table = workspace.step(spark, f"{base}/table", build_table)
    return Prepared(table, index)


def category_index_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked dictionaries of sex, race and education over the clean rows."""
    persons = read_persons(spark, data_dir)
    return category_dictionary(clean_typed_persons(persons)).select(
        "column", "label", F.col("n").cast("bigint").alias("n"), "idx"
    )


def encode_person_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with sex, race and education replaced by their dictionary indices."""
    prepared = prepare_features(spark, data_dir)
    return prepared.table.select(*ROW_ID, "sex_idx", "rac1p_idx", "schl_idx")


def assemble_person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with their four-slot feature vector beside the income target."""
    prepared = prepare_features(spark, data_dir)
    return features_as_array(prepared.table).select(*ROW_ID, "features", "pincp")


def prepare_person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared feature table, with the vector shown as array<double>."""
    prepared = prepare_features(spark, data_dir)
    return features_as_array(prepared.table).select(
        *ROW_ID, *ANALYSIS_COLUMNS, "sex_idx", "rac1p_idx", "schl_idx", "features"
    )
