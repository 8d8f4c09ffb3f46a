"""Read person CSV files with a header line into typed person rows.

Columns are matched by header name (in any order, any case), then cast to
the declared schema; a header missing a declared column, a value that does not
fit its type, or a path that does not exist fails the job.  Files are read as
multi-line CSV with doubled inner quotes, so text fields may hold commas,
quotes and line breaks; where no field holds a line break, ``multi_line=False``
lets Spark read parts of a large file in parallel.  Files may order their columns
differently: those with the same header line are read together.

Without a declared schema the types come from the values: ``infer_types`` finds
them in one pass over all files, and ``read_inferred_csv`` applies them.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censuskit.schema import PERSONS

# A quoted empty field ("") is an empty string and an unquoted empty field is
# null; the reader marks the first with this sentinel so the two stay apart.
EMPTY_MARK = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "inferSchema": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, header): the first line of every file under ``path``."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # With the set ``seen`` Spark aggregates by hashing; for first() alone it would sort all lines.
    found = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"), F.collect_set(F.lit(1)).alias("seen"))
    return found.where(F.size("seen") > 0).select("file_path", "header")


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Files under ``path``, grouped by their header line."""
    files = first_lines(spark, path).groupBy("header").agg(F.collect_list("file_path").alias("files"))
    return [[unquote(f) for f in r.files] for r in files.collect()]


def _text_by_header(spark: SparkSession, path: str, multi_line: bool) -> list[DataFrame]:
    """Rows of the files under ``path`` with every field as text, one table per header line."""
    options = CSV_OPTIONS | {"multiLine": str(multi_line).lower()}
    return [spark.read.options(**options).csv(files) for files in files_by_header(spark, path) or [[path]]]


def read_person_csv(spark: SparkSession, path: str, schema: T.StructType = PERSONS, multi_line: bool = True) -> DataFrame:
    """Typed rows of the CSV files under ``path``; every field is read as text first."""
    return reduce(DataFrame.unionByName, [_typed(raw, schema) for raw in _text_by_header(spark, path, multi_line)])


# Types a value can fit, narrowest first; each is a bit of the value's mask.
INFERRED_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampType()}
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?Infinity$|^NaN$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _fitting_types(text: Column) -> Column:
    """Bit mask of the types that hold the value of a field."""
    # A try_cast that fails is slow, so the range of an int is checked on the bigint.
    long = text.try_cast("bigint")
    whole = F.when(long.between(-(1 << 31), (1 << 31) - 1), 0b111).when(long.isNotNull(), 0b110).otherwise(0b100)
    time = text.rlike(_ISO_TIME) & text.try_cast("timestamp").isNotNull()
    return F.when(text.isNull(), None).when(text.rlike(_WHOLE), whole).when(text.rlike(_NUMBER), 0b100).when(time, 0b1000).otherwise(0)


def infer_types(text: DataFrame) -> DataFrame:
    """(column, type, filled) of a table of text fields, from one mergeable aggregate.

    ``type`` is the first of int, bigint, double, timestamp that fits every value,
    else string; ``filled`` counts the values.  A column without values is a string.
    """
    # One short expression over all fields: one per column makes a method too long for the JVM to compile.
    fields = text.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in text.columns])).alias("place", "value"))
    masks = fields.groupBy("place").agg(F.bit_and(_fitting_types(F.col("value"))).alias("mask"), F.count("value").alias("filled"))
    names = text.sparkSession.createDataFrame(list(enumerate(text.columns)), "place int, column string")
    found = F.lit("string")
    for bit, name in reversed(list(enumerate(INFERRED_TYPES))):
        found = F.when(F.col("mask").bitwiseAND(1 << bit) > 0, name).otherwise(found)
    rows = names.join(masks, "place", "left").orderBy("place")
    return rows.select("column", found.alias("type"), F.coalesce("filled", F.lit(0)).alias("filled"))


def read_inferred_csv(spark: SparkSession, path: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows of the CSV files under ``path`` with the types of their values, and the table of types.

    Files may lack columns that others have; a path that does not exist fails.
    """
    text = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), _text_by_header(spark, path, multi_line))
    types = infer_types(text).collect()  # one row per column of the header
    fields = T.StructType([T.StructField(r["column"], INFERRED_TYPES.get(r["type"], T.StringType())) for r in types])
    return _typed(text, fields), spark.createDataFrame(types, "column string, type string, filled bigint")


def _typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    by_name = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {missing}")

    def typed(field: T.StructField):
        text = F.col(f"`{by_name[field.name.lower()]}`")
        text = F.when(text == F.lit(EMPTY_MARK), F.lit("")).otherwise(text)
        return text.cast(field.dataType).alias(field.name)

    return raw.select(*[typed(f) for f in schema.fields])
