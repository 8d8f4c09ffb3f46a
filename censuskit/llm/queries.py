"""The corpus operators applied to whole tables: one function of (spark, data_dir) each."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm import binary_search, curve_packing, exact_duplicates, forced_boundaries, language_codes, merkle_manifest, near_duplicates, quality_discriminant, repeated_passages, vector_codes, vector_graph
from censuskit.llm.shared import ship_package, written

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def id_remainder(column: str, parts: int) -> Column:
    """Fold of a document: its id's checksum modulo ``parts``; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of both."""
    spec = tokenizer_file("byte_bpe_50k.json")
    encoded = forced_boundaries.encode(table(spark, data_dir, "documents"), spec, keep=["doc_id"])
    return forced_boundaries.decode(encoded, spec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, similar documents side by side."""
    documents = table(spark, data_dir, "documents")
    pieces = curve_packing.pack(documents, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return curve_packing.crc32_of(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    documents = table(spark, data_dir, "documents")
    described = written(quality_discriminant.describe(documents, keep=["doc_id"]), "statistics")
    described = described.withColumn("held_out", id_remainder("doc_id", 5) == 0)
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_discriminant.fit(described.filter("not held_out").join(labels, "doc_id"), "quality")
    return quality_discriminant.score(described, model).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    model = language_codes.fit(documents.filter("not held_out"))
    return language_codes.predict(documents, model, keep=["doc_id", "held_out"])


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates.find_duplicates(table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.find_near_duplicates(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur elsewhere; in ``text``, a character cut in half shows as a replacement mark."""
    cut = repeated_passages.remove_repeats(table(spark, data_dir, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by cosine distance, of every embedding whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return binary_search.nearest_vectors(vectors, vectors.filter("id % 20 = 0"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in a manifest by language; some documents are tampered with to show that their proof fails."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = table(spark, data_dir, "documents")
    changed = merkle_manifest.leaf_hash("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    tampered = documents.withColumn("tampered", F.when(id_remainder("doc_id", 7) == 0, changed))
    proofs = merkle_manifest.prove(tampered, fields, "lang", "doc_id", keep=["doc_id", "tampered"])
    folded = proofs.withColumn("folded_root", merkle_manifest.fold(F.coalesce("tampered", "leaf")))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle_manifest.siblings_hash().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding with its error, its label's error and a digest of the codebooks."""
    coded, codebooks = vector_codes.fit_codes(table(spark, data_dir, "embeddings"), keep=["vec_id", "label"])
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def find_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return vector_graph.find_near_vectors(table(spark, data_dir, "embeddings"))
