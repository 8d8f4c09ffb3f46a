"""Category dictionaries and the feature vector.

Categories are ranked by falling frequency (ties by the value's text as a
double, so '10.0' precedes '2.0') and are not one-hot encoded or scaled.  The
dictionary is computed in one aggregation pass over all categorical columns;
the fitted ``StringIndexerModel`` built from it marks the index columns as
nominal, which lets the tree models split them as sets of categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from censuskit.schema import CATEGORICAL_COLUMNS


def category_value(df: DataFrame, col: str) -> Column:
    """What a category is indexed by: text as it is, any other code as a double."""
    return F.col(col) if isinstance(df.schema[col].dataType, StringType) else F.col(col).cast("double")


def category_counts(df: DataFrame, cols: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """(column, label, n) for every value of every listed column, in one pass."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), category_value(df, c).cast("string").alias("label"))
        for c in cols
    ])
    return (
        df.select(F.explode(entries).alias("e"))
        .select("e.column", "e.label")
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_dictionary(df: DataFrame, cols: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """(column, label, n, idx): each value's frequency rank from 0, per column."""
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("label"))
    return category_counts(df, cols).withColumn(
        "idx", (F.row_number().over(w) - 1).cast("double")
    )


@dataclass
class CategoryIndex:
    """A fitted set of dictionaries: a table and the indexer that applies it."""

    dictionary: DataFrame
    indexers: list[StringIndexerModel]
    sizes: dict[str, int]

    @property
    def max_categories(self) -> int:
        return max(self.sizes.values()) if self.sizes else 0


def indexer_from_dictionary(dictionary: DataFrame,
                            cols: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
                            suffix: str = "_idx") -> CategoryIndex:
    """Build the indexer from a dictionary table; only the ranked labels reach the Spark driver.

    The indexer of MLlib holds all labels of a column; their number follows the code
    lists, not the rows.
    """
    rows = dictionary.select("column", "label", "idx").collect()
    labels: dict[str, list[tuple[float, str]]] = {c: [] for c in cols}
    for r in rows:
        if r["column"] in labels:
            labels[r["column"]].append((r["idx"], r["label"]))
    arrays = [[lab for _, lab in sorted(labels[c])] for c in cols]
    for c, arr in zip(cols, arrays):
        if not arr:
            raise ValueError(f"no values to index in column {c!r}: the input is empty")
    indexers = [
        StringIndexerModel.from_labels(
            arr, inputCol=f"{c}__dbl", outputCol=f"{c}{suffix}", handleInvalid="error"
        )
        for c, arr in zip(cols, arrays)
    ]
    return CategoryIndex(dictionary, indexers, {c: len(a) for c, a in zip(cols, arrays)})


def fit_category_index(df: DataFrame, cols: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
                       suffix: str = "_idx") -> CategoryIndex:
    """Fit the dictionaries of ``cols`` in one aggregation pass."""
    return indexer_from_dictionary(category_dictionary(df, cols).cache(), cols, suffix)


def encode_categories(df: DataFrame, index: CategoryIndex,
                      cols: Sequence[str] = tuple(CATEGORICAL_COLUMNS)) -> DataFrame:
    """Add ``<col>_idx`` for each column; an unseen value or a null fails the job."""
    staged = df.withColumns({f"{c}__dbl": category_value(df, c) for c in cols})
    for indexer in index.indexers:
        staged = indexer.transform(staged)
    return staged.drop(*[f"{c}__dbl" for c in cols])


def assemble_features(df: DataFrame, slots: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the slot columns into one vector, keeping their nominal metadata."""
    return VectorAssembler(inputCols=list(slots), outputCol=out, handleInvalid="error").transform(df)


def features_as_array(df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
    """Turn a vector column into array<double> (dense and sparse rows alike)."""
    return df.withColumn(out or col, vector_to_array(F.col(col)))
