import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from censuskit.llm import merkle_manifest, queries, vector_codes, vector_graph


def joined_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def counted(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined_hash(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        out.append((level[i ^ 1] if i ^ 1 < len(level) else "", i % 2 == 1))
        i //= 2
    return out


def proofs_by_brute_force(rows, group, values, changed=lambda r: None):
    """Per id: leaf, subroot, root, hash of the siblings and the root that follows from the changed leaf."""
    groups = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        groups.setdefault(r[group], []).append(r)
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = [tree([joined_hash(*[counted(r[v]) for v in values]) for r in groups[g]]) for g in names]
    top, out = tree([t[-1][0] for t in trees]), {}
    for k, g in enumerate(names):
        for i, r in enumerate(groups[g]):
            path = siblings(trees[k], i) + siblings(top, k)
            fold = changed(r) or trees[k][0][i]
            for other, left in path:
                fold = joined_hash(other, fold) if left else joined_hash(fold, other)
            out[r["id"]] = (trees[k][0][i], trees[k][-1][0], top[-1][0], joined_hash(*[s for s, _ in path]), fold)
    return out


@pytest.mark.parametrize("levels", [12, 2])
def test_proofs_equal_brute_force(spark, levels):
    sizes = {"en": 21, "de": 8, None: 1, "": 4, "ä": 2}  # made up, with groups around the pieces' edges
    names = [g for g, n in sizes.items() for _ in range(n)]
    rows = [{"id": (7 * i) % 36, "lang": g, "text": [None, "", "é" * i, "x" * 100_000][i % 4], "tree": "t", "path": 1} for i, g in enumerate(names)]
    df = spark.createDataFrame(rows, "id long, lang string, text string, tree string, path int")
    found = merkle_manifest.prove(df, ["id", "lang", "text"], "lang", "id", levels=levels).withColumns({"siblings": merkle_manifest.siblings_hash(), "folded": merkle_manifest.fold("leaf")})
    want = proofs_by_brute_force(rows, "lang", ["id", "lang", "text"])
    assert {r.id: (r.leaf, r.subroot, r.root, r.siblings, r.folded) for r in found.collect()} == want
    assert all(v[4] == v[2] for v in want.values())


def test_proofs_of_odd_tables(spark):
    schema = "id long, lang string"
    assert merkle_manifest.prove(spark.createDataFrame([], schema), ["id"], "lang", "id").count() == 0
    alone = merkle_manifest.prove(spark.createDataFrame([(None, None)], schema), ["id"], "lang", "id").first()
    assert alone.leaf == alone.subroot == alone.root == joined_hash("-") and alone.path == []
    repeated = merkle_manifest.prove(spark.createDataFrame([(1, "a")] * 3, schema), ["id"], "lang", "id").withColumn("folded", merkle_manifest.fold("leaf"))
    assert [r.folded == r.root for r in repeated.collect()] == [True] * 3


def test_tampered_documents_fail(spark, data_dir):
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = [r.asDict() | {"id": r.doc_id} for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]

    def changed(r):
        if zlib.crc32(str(r["id"]).encode()) % 7 == 0 and r["n_chars"] is not None:
            return joined_hash(*[counted(v) for v in (r["id"], r["source"], r["lang"], r["n_chars"] + 1, r["text"])])

    found = queries.prove_documents(spark, data_dir).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in found} == proofs_by_brute_force(rows, "lang", fields, changed)
    assert {r.doc_id for r in found if not r.verified} == {r["id"] for r in rows if changed(r)}


def codes_by_brute_force(vectors, entries=256, rounds=4):
    """Code and error of every vector, and the codebooks, comparing every part with every entry in every round."""
    x, codes, errors, books = np.array(vectors, object), [], 0, []
    for part in np.split(x, 4, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            found = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = found.argmin(axis=1)
            for e in np.unique(code) if turn < rounds else []:
                book[e] = part[code == e].sum(axis=0) // int((code == e).sum())
        codes.append([f"{c:02x}" for c in code])
        errors, books = errors + found.min(axis=1), [*books, book.tolist()]
    return ["".join(c) for c in zip(*codes)], errors.tolist(), books


@pytest.mark.parametrize("step", [2.0**-10, 1.0, 2.0**16])  # the last one needs more than doubles hold
def test_codes_equal_brute_force(spark, step):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-6, 6, (700, 8)) * step).tolist()  # few values: many ties and repeats
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] + [0.0] * 7), (-5, []), (9000, [1.0])]
    df = spark.createDataFrame([(i, v, "c", 1) for i, v in [*enumerate(vectors), *odd]], "vec_id long, embedding array<double>, code string, _id int")
    found, books = vector_codes.fit_codes(df.repartition(5))
    codes, errors, want = codes_by_brute_force([[int(x * 1024) for x in v] for v in vectors])
    assert {r.vec_id: (r.code, r.error, r._id) for r in found.collect()} == {i: (c, e, 1) for i, (c, e) in enumerate(zip(codes, errors))}
    assert [b.tolist() for b in books] == want


def test_codes_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.fit_codes(spark.createDataFrame([], schema))[0].count() == 0
    few = vector_codes.fit_codes(spark.createDataFrame([(1, [0.5] * 4, None), (1, [0.5] * 4, None), (None, [-0.5] * 4, 3)], schema))[0]
    assert sorted((r.code, r.error) for r in few.collect()) == [("00000000", 0), ("00000000", 0), ("02020202", 0)]


def test_label_errors_add_up(spark, data_dir):
    rows = queries.compress_embeddings(spark, data_dir).join(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id")
    sums = rows.groupBy("label").agg(F.sum("error").alias("sum"), F.min("label_error").alias("least"), F.max("label_error").alias("most")).collect()
    assert sums and all(r["sum"] == r["least"] == r["most"] for r in sums)


def families(rng, count, size, width=32):
    """Made-up groups of similar vectors around random ones."""
    base = rng.standard_normal((count, width))
    near = base[:, None] + 0.12 * rng.standard_normal((count, size, width))
    return near.reshape(-1, width)


def links_by_brute_force(rows, threshold=0.93):
    ids = np.array([r[0] for r in rows])
    x = np.stack([np.array(r[1], float) for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= threshold) & (label[:, None] == label)
    component = ids.copy()
    while True:
        least = np.where(near, component, ids.max()).min(axis=1)
        if (least == component).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids.tolist(), near.sum(axis=1), component)}
        component = least


@pytest.mark.parametrize("shard, region", [(500, 8192), (40, 150)])  # the small ones split the groups into regions and blocks
def test_vector_links_equal_brute_force(spark, monkeypatch, shard, region):
    monkeypatch.setattr(vector_graph, "SHARD", shard)
    monkeypatch.setattr(vector_graph, "REGION", region)
    rng = np.random.default_rng(4)
    x = np.concatenate([families(rng, 30, 6), families(rng, 1, 80), rng.standard_normal((400, 32))])
    x = np.concatenate([x, x[:50], x[:20] * 3])  # copies, and others of the same direction
    rows = [(i + 1, v.tolist(), i % 7 % 2) for i, v in enumerate(x)]
    odd = [(-1, None, 1), (-2, [None] * 32, 1), (-3, [float("nan")] * 32, 1), (-4, [0.0] * 32, 1), (-5, [], 1), (-6, rows[0][1], None), (-7, rows[0][1], None), (-8, [1.0], 0)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, node int")
    found = vector_graph.find_near_vectors(df).collect()
    assert len(found) == len(rows + odd) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id < 0} == {r[0]: (0, r[0]) for r in odd}
    want = links_by_brute_force(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id > 0}
    assert all(got[i][0] <= want[i][0] for i in want)  # nothing below the threshold is linked
    assert sum(n for n, _ in got.values()) >= (1 if region > 1000 else 0.95) * sum(n for n, _ in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) >= (1 if region > 1000 else 0.95) * len(want)


def test_vector_links_of_an_empty_table(spark):
    assert vector_graph.find_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
