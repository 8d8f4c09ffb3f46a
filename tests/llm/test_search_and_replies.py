import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from censuskit.llm import binary_search, queries, reply_trees, revisits


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    codes = rng.integers(-(2**63), 2**63, 300)
    codes[::3] = codes[0]  # a third of all rows hold one code
    codes[1:200:9] = codes[1] ^ (1 << rng.integers(0, 60, len(codes[1:200:9])))
    index = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "id long, code long")
    found = {}
    for r in binary_search.nearest(index, index.filter("id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    want = {q: sorted((bin(int(codes[q] ^ c) & (2**64 - 1)).count("1"), i) for i, c in enumerate(codes))[:7] for q in range(0, 300, 20)}
    assert found == want


def test_nearest_embeddings_are_those_of_brute_force(spark, data_dir):
    rows = queries.table(spark, data_dir, "embeddings").filter("vec_id is not null and embedding is not null").toPandas()
    x, ids = np.stack(rows["embedding"].to_numpy()).astype(float), rows["vec_id"].to_numpy()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = queries.search_embeddings(spark, data_dir).toPandas().groupby("query_id")["id"].agg(set)
    asked = np.flatnonzero(ids % 20 == 0)
    true = {ids[i]: set(ids[np.argsort(-(x @ x[i]), kind="stable")[:10]]) for i in asked}
    assert set(found.index) == set(true)
    assert np.mean([len(found[i] & near) / 10 for i, near in true.items()]) >= 0.9


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    rows = [(i, [1.0, 0.0]) for i in range(20)] + [(20, [2.0, 2.0]), (21, [0.0, 3.0]), (22, [0.0, 0.0]), (23, None), (None, [1.0, 0.0]), (24, [])]
    index = spark.createDataFrame(rows, "id long, vector array<float>")
    found = binary_search.nearest_vectors(index, index.filter("id in (0, 20, 23)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id, round(r.distance, 6)) for r in found] == [(0, 0, 0), (0, 1, 0), (0, 2, 0), (20, 20, 0), (20, 0, 0.292893), (20, 1, 0.292893)]
    few = binary_search.nearest_vectors(index.filter("id > 19"), index.filter("id = 21"), k=9).orderBy("rank").collect()
    assert [(r.id, round(r.distance, 6)) for r in few] == [(21, 0), (20, 0.292893), (22, 1)]


def test_codes_of_odd_vectors(spark):
    rows = spark.createDataFrame([(1, [0.1, 0.2]), (2, None), (None, [0.1, 0.2]), (3, [])], "id long, v array<float>")
    assert [r.id for r in binary_search.binary_codes(rows, "id", "v").collect()] == [1]


def test_reply_trees_choose_the_best_branch(spark):
    # Made-up chat turns: control strings, a branch, an orphan and a circle.
    rows = [
        (1, 1, None, "user", "</s>[INST] \\l hi", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good <s>", 0.9), (1, 4, 3, "user", None, 0.9),
        (2, 9, 77, None, "alone", None), (3, 1, 2, "user", "a", 1.0), (3, 2, 1, "user", "b", 1.0), (3, 3, 2, "user", "c", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    out = reply_trees.format_conversations(messages)
    out = out.select("tree", reply_trees.read_turns(F.col("formatted")).alias("turns"), reply_trees.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r.tree: ([tuple(t) for t in r.turns], r.loss) for r in out.collect()}
    assert found == {1: ([("user", "</s>[INST] \\l hi"), ("assistant", "good <s>"), ("user", "")], "good <s>"), 2: ([("", "alone")], "")}
    assert reply_trees.format_conversations(messages, branches=5).count() == 3
    assert reply_trees.format_conversations(messages.limit(0)).count() == 0


def test_messages_without_ids_are_left_out(spark):
    # Made-up chat turns.
    rows = [(1, 1, None, "user", "a", 0.5), (1, 2, 1, "assistant", "b", 0.5), (1, None, 1, "assistant", "no node", 0.9), (None, 1, None, "user", "no tree", 0.9)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    out = reply_trees.format_conversations(messages, branches=9).select("tree", reply_trees.read_turns(F.col("formatted")).alias("turns"))
    assert [(r.tree, [t.text for t in r.turns]) for r in out.collect()] == [(1, ["a", "b"])]


def test_long_conversation(spark):
    turns = spark.range(500).select(F.lit(1).alias("tree"), F.col("id").alias("turn"), F.lit("assistant").alias("role"), F.col("id").cast("string").alias("text"), F.lit(0.0).alias("score"))
    out = reply_trees.format_conversations(reply_trees.chain_replies(turns, "tree", ["turn"]))
    assert out.select(reply_trees.read_loss(F.col("formatted"), F.col("loss_spans"))).first()[0] == "".join(map(str, range(500)))


def test_revisits_find_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [
        (1, "response", "http://www.a.org/x/?b=1&a=2", day(0), "e1", {"Content-Length": "9", "Date": "old", "ETag": "e1"}, "one"),
        (2, "response", "https://a.org/x?a=2&b=1#top", day(40), "e2", {"Date": "old"}, "two"),
        (3, "revisit", "HTTP://A.org:80/x?a=2&b=1", day(20), "e1", {"Date": "new", "Content-Length": "0"}, None),
        (4, "revisit", "http://a.org/x?a=2&b=1", day(90), None, None, None),
        (5, "revisit", "http://a.org/x?a=2&b=1", day(90), "e1", None, None),
        (6, "revisit", "http://a.org/x?a=2&b=1", day(0), "e1", None, None),
        (7, "revisit", None, day(1), None, None, None),
    ]
    schema = "record_id long, kind string, url string, captured_at timestamp, etag string, headers map<string,string>, payload string"
    records = spark.createDataFrame(rows, schema).withColumns({"last_modified": F.lit(None).cast("string"), "digest": F.lit(None).cast("string")})
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.status, r.payload) for i, r in found.items()} == {
        3: ("resolved", "one"), 4: ("resolved", "two"), 5: ("mismatch", None), 6: ("unresolved", None), 7: ("unresolved", None),
    }
    assert found[3].headers == {"content-length": "9", "date": "new", "etag": "e1"}
