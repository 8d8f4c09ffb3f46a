"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns a table that is written as
Parquet and read again as the next stage's ``docs``, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm import curve_packing, exact_duplicates, language_codes, near_duplicates, repeated_passages
from censuskit.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, table, tokenizer_file
from censuskit.llm.shared import ship_package
from censuskit.workspace import work_root

PASSAGE_WORDS = 51


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without letters.

    Missing languages are filled in; they stay null when no document has one to learn from.
    ``text_lang`` is the language recognised in the text, whatever its label says; the
    documents are packed by it.
    """
    ship_package(spark)
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    language = language_codes.language_of(spark, language_codes.fit(lettered))
    learned = F.nullif(language("text"), F.lit(language_codes.UNKNOWN))
    return lettered.withColumn("text_lang", learned).withColumn("lang", F.coalesce("lang", "text_lang"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    ship_package(spark)
    return exact_duplicates.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    ship_package(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur elsewhere; documents that consist of nothing else keep an empty text."""
    ship_package(spark)
    return repeated_passages.without_repeats(docs, words=PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences of one language each."""
    ship_package(spark)
    return curve_packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS, apart="text_lang")


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs, folder = table(spark, data_dir, "documents"), f"{work_root(spark)}/corpus/pipeline-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
