import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from censuskit.llm import language_codes, quality_discriminant, queries


def test_languages_of_held_out_documents(spark, data_dir):
    found = queries.identify_language(spark, data_dir).filter("held_out").join(queries.table(spark, data_dir, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(documents):
    rows = documents([(1, "the cat and the dog"), (2, "le chat et le chien"), (3, None), (4, ""), (5, "12 !"), (6, "der Hund und die Katze"), (7, "x " * 50_000)])
    model = language_codes.fit(rows.withColumn("lang", F.element_at(F.create_map(*map(F.lit, (1, "en", 2, "fr", 6, "de"))), F.col("doc_id").cast("int"))))
    found = {r.doc_id: r.lang_pred for r in language_codes.predict(rows, model).collect()}
    assert [found[i] for i in (1, 2, 3, 4, 5, 6)] == ["en", "fr", "und", "und", "und", "de"]
    nothing = language_codes.fit(rows.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_codes.predict(rows, nothing).collect()} == {"und"}


def test_sums_of_long_texts_do_not_depend_on_the_slices(monkeypatch):
    weights, code = np.random.default_rng(1).random((50, 3)), np.random.default_rng(2).integers(0, 50, 1000)
    at = np.array([0, 0, 3, 900, 900, 1000, 1000])
    monkeypatch.setattr(language_codes, "SLICE", 7)
    want = [weights[code[a:b]].sum(axis=0) for a, b in zip(at[:-1], at[1:])]
    assert np.allclose(language_codes._summed(weights, code, at), want)


def test_documents_stay_when_no_language_is_known(spark, documents):
    rows = documents([(1, "the cat"), (2, None), (3, ""), (4, "12 !"), (5, "é"), (6, "der Hund")])
    unlabelled = rows.withColumn("lang", F.lit(None).cast("string"))
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()) == [(1, None), (5, None), (6, None)]
    labelled = rows.withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, labelled, "").collect()) == [(1, "en"), (5, "en"), (6, "en")]


def test_sequences_hold_one_language(spark, documents):
    languages = {1: "en", 2: "fr", 3: "en", 4: "fr"}
    rows = documents([(1, "the cat and the dog"), (2, "le chat et le chien"), (3, "the dog and the cat"), (4, "le chien et le chat")])
    rows = rows.withColumn("lang", F.when(F.col("doc_id") == 1, "en").when(F.col("doc_id") == 2, "fr"))
    known = corpus_pipeline.keep_known_languages(spark, rows, "").localCheckpoint()
    pieces = corpus_pipeline.pack_sequences(spark, known, "").collect()
    assert {(r.sequence_id, languages[r.doc_id]) for r in pieces} == {(0, "en"), (1, "fr")} and len(pieces) == 4


def test_codewords_differ_in_several_bits():
    for n in (3, 4, 6, 12):
        code = language_codes.codewords(n)
        far = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(far) >= 2


def test_quality_of_held_out_documents(spark, data_dir):
    found = queries.score_quality(spark, data_dir).filter("held_out").join(queries.table(spark, data_dir, "labels"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.8


def test_quality_of_odd_texts(documents):
    rows = documents([(1, None), (2, ""), (3, "word " * 50_000), (4, "\n"), (4, "A clean sentence.")])
    described = quality_discriminant.describe(rows)
    for labels in (F.lit(1), F.lit(None).cast("int"), F.col("doc_id") % 2):
        model = quality_discriminant.fit(described.withColumn("label", labels), "label")
        scores = [r.score for r in quality_discriminant.score(described, model).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
