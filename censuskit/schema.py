"""Declared schemas and column names of the survey tables."""

from dataclasses import dataclass

from pyspark.sql import types as T

# The five analysis columns, in the order the survey job uses them.
ANALYSIS_COLUMNS = ["agep", "schl", "sex", "rac1p", "pincp"]
# Categorical columns, in the order their indices enter the feature vector.
CATEGORICAL_COLUMNS = ["sex", "rac1p", "schl"]
# The feature vector slots: age, then the three category indices.
FEATURE_SLOTS = ["agep", "sex_idx", "rac1p_idx", "schl_idx"]
# Identifying columns carried through every person-level result.
PERSON_KEY = ["serialno", "sporder"]
ROW_ID = ["serialno", "sporder", "batch_id"]
TARGET = "pincp"


@dataclass(frozen=True)
class Roles:
    """Which columns of a table play which part in the income analysis."""

    numeric: tuple[str, ...] = ("agep",)
    categories: tuple[str, ...] = tuple(CATEGORICAL_COLUMNS)
    target: str = TARGET
    # Columns carried along to identify a row.
    kept: tuple[str, ...] = (*ROW_ID, "st")
    # Means reported per segment: (name, column).
    means: tuple[tuple[str, str], ...] = (("avg_age", "agep"), ("avg_schl", "schl"), ("avg_income", TARGET))

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categories, self.target]

    @property
    def slots(self) -> list[str]:
        """The feature vector: numbers first, then the category indices."""
        return [*self.numeric, *(f"{c}_idx" for c in self.categories)]


PERSONS = T.StructType(
    [
        T.StructField("serialno", T.LongType()),
        T.StructField("sporder", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("resp_at", T.TimestampType()),
        T.StructField("st", T.IntegerType()),
        T.StructField("puma", T.IntegerType()),
        T.StructField("pwgtp", T.IntegerType()),
        T.StructField("agep", T.IntegerType()),
        T.StructField("schl", T.IntegerType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("rac1p", T.IntegerType()),
        T.StructField("pincp", T.DoubleType()),
        T.StructField("wagp", T.LongType()),
        T.StructField("wkhp", T.IntegerType()),
        T.StructField("cow", T.IntegerType()),
        T.StructField("mar", T.IntegerType()),
        T.StructField("remark", T.StringType()),
    ]
)
PERSON_COLUMNS = [f.name for f in PERSONS.fields]

DELIVERIES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CODE_LABELS = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "persons": PERSONS,
    "deliveries": DELIVERIES,
    "upload_lines": UPLOAD_LINES,
    "code_labels": CODE_LABELS,
}
