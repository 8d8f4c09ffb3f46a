import hashlib
import random
import re
from collections import Counter

import numpy as np

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from censuskit.llm import exact_duplicates, near_duplicates, queries, repeated_passages
from censuskit.llm.components import connected_components

WORDS = [f"w{i}" for i in range(3000)]


def made_up_text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_exact_duplicates_keep_one_row_each(documents):
    rows = [(3, "a b"), (1, "ab"), (2, "a  b"), (4, None), (5, ""), (6, " \n"), (7, "other"), (7, "other"), (None, "other"), (8, "ä b")]
    found = exact_duplicates.find_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found if r.doc_id in (1, 2, 3)) == [(1, 2, 3), (2, 2, 3), (3, 2, 3)]
    assert {r.doc_id: r.keep_id for r in found if r.doc_id in (4, 5, 6)} == {4: 6, 5: 6, 6: 6}
    assert sum(r.kept for r in found) == 4
    kept = exact_duplicates.drop_duplicates(documents(rows)).collect()
    assert sorted(r.doc_id for r in kept) == [2, 6, 7, 8]
    assert exact_duplicates.find_duplicates(documents([])).count() == 0


def edited(text, seed, edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def true_components(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [min(rows[j][0] for j in range(len(rows)) if group[j] == g) for g in group]


def test_near_duplicates_equal_brute_force(documents, monkeypatch):
    base = made_up_text(1, 120)
    rows = [(i + 10, edited(base, i, i % 12)) for i in range(60)] + [(200 + i, made_up_text(50 + i, 80)) for i in range(20)]
    rows += [(300, None), (301, " "), (302, "one two"), (303, "One  two"), (304, "one two three"), (5, base.upper()), (305, "long " * 20_000)]
    want = dict(zip([i for i, _ in rows], true_components(rows)))
    for block in (2000, 25):  # the small one deals the family out as pairs of blocks
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates.find_near_duplicates(documents(rows)).collect()
        assert {r.doc_id: r.component_id for r in found} == want
    kept = near_duplicates.drop_near_duplicates(documents(rows + [rows[0]])).collect()
    assert sorted(r.doc_id for r in kept) == sorted(i for i, c in want.items() if i == c)
    assert near_duplicates.find_near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {i: 0 for i in range(1, 101)} | {500: 400}


def cut_by_brute_force(texts, length=400):
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("frequent", [2, repeated_passages.FREQUENT])
def test_repeated_passages_equal_brute_force(documents, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    passage, edge = made_up_text(7, 130), made_up_text(8, 90)
    texts = [f"{made_up_text(i, 40)} {passage[i:]} {made_up_text(90 + i, 30)}" for i in range(8)]
    texts += [edge[:400] + "A", "B" + edge[:400], edge[:399] + "C", "é" * 500, "ab" * 600, None, "", "short", passage, passage, "tail " + texts[0][100:700]]
    want = cut_by_brute_force(texts)
    found = repeated_passages.remove_repeats(documents(enumerate(texts))).collect()
    assert {r.doc_id: bytes(r.kept_bytes) for r in found} == dict(enumerate(want))
    assert all(r.n_removed == r.n_bytes - len(r.kept_bytes) for r in found)
    same = repeated_passages.without_repeats(documents([(1, passage), (1, passage), (None, "é x")])).collect()
    assert sorted(r.text for r in same) == ["", "", "é x"]
    assert repeated_passages.remove_repeats(documents([])).count() == 0


def cut_words_by_brute_force(texts, words):
    data = [(t or "").encode() for t in texts]
    spans = [[m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", d)] for d in data]
    strings = [[(s[i][0], s[i + words - 1][1]) for i in range(len(s) - words + 1)] for s in spans]
    seen = Counter(d[a:b] for d, s in zip(data, strings) for a, b in s)
    out = []
    for d, s in zip(data, strings):
        gone = np.zeros(len(d), bool)
        for a, b in s:
            if seen[d[a:b]] > 1:
                gone[a:b] = True
        out.append(bytes(np.frombuffer(d, np.uint8)[~gone]).decode())
    return out


def test_short_passages_of_many_words_are_cut(spark, documents):
    letters = " ".join(random.Random(3).choices("abcdefghij", k=51))  # 101 bytes
    passage, fifty = made_up_text(11, 51), made_up_text(12, 50)
    left, middle, right = made_up_text(13, 30), made_up_text(14, 19), made_up_text(15, 30)
    texts = [f"{made_up_text(20 + i, 9)} {p} {made_up_text(40 + i, 9)}" for i, p in enumerate([letters, letters, passage, passage, fifty, fifty])]
    # Two repeats of 49 words overlap in a longer stretch that does not occur again.
    texts += [f"{left} {middle} {right}", f"x {left} {middle} y", f"z {middle} {right} v", None, "", "é " * 60, passage[1:] + "s"]
    want = cut_words_by_brute_force(texts, 51)
    assert len(passage) < 400 and passage not in want[2] and letters not in want[0] and want[4:9] == texts[4:9]
    docs = documents(enumerate(texts)).withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [found[i].text or "" for i in range(len(texts))] == want


@pytest.mark.parametrize("length", [64, 101, 150])
def test_repeated_passages_of_other_lengths(documents, length):
    passage = made_up_text(7, 130)
    texts = [f"{made_up_text(i, 20)} {passage[i * 9 : i * 9 + length + i - 2]} {made_up_text(90 + i, 20)}" for i in range(8)] + [passage, "ab" * 200]
    found = repeated_passages.remove_repeats(documents(enumerate(texts)), length=length).collect()
    assert {r.doc_id: bytes(r.kept_bytes) for r in found} == dict(enumerate(cut_by_brute_force(texts, length)))


def test_spans_of_documents_are_not_broadcast(documents, capsys):
    passage = made_up_text(9, 120)
    repeated_passages.remove_repeats(documents([(i, f"{i} {passage}") for i in range(4)])).explain()
    joined = [line for line in capsys.readouterr().out.splitlines() if "Join [_key" in line]
    assert len(joined) == 1 and "SortMergeJoin" in joined[0]


def test_exact_duplicates_with_text_ids(spark):
    rows = spark.createDataFrame([("b", "x y", 1), ("a", "xy ", 2), (None, "xy ", 3), ("c", "z", 4)], "doc_id string, text string, _key int")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates.find_duplicates(rows).collect()} == {("b", "a", False), ("a", "a", True), (None, "a", False), ("c", "c", True)}
    assert sorted(map(tuple, exact_duplicates.drop_duplicates(rows).collect())) == [("a", "xy ", 2), ("c", "z", 4)]


def test_exact_duplicates_equal_brute_force(spark, data_dir):
    groups = {}
    for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        bare = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
        groups.setdefault(bare, []).append((-len(r.text or ""), r.doc_id))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g}
    assert {r.doc_id: tuple(r)[1:] for r in queries.find_exact_duplicates(spark, data_dir).collect()} == want


def test_remaining_documents_equal_brute_force(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("doc_id").collect()
    want = dict(zip([r.doc_id for r in rows], cut_by_brute_force([r.text for r in rows])))
    for r in queries.remove_repeated_passages(spark, data_dir).collect():
        assert r.kept_sha256 == hashlib.sha256(want[r.doc_id]).hexdigest() and r.text == want[r.doc_id].decode(errors="replace")


def test_the_whole_pipeline(spark, documents, tmp_path):
    unique, copied, shared = (made_up_text(i, 300) for i in (61, 62, 63))
    texts = {1: unique, 2: copied, 3: copied.replace(" ", "  "), 4: edited(copied, 5, 2), 5: f"{made_up_text(64, 100)} {shared}", 6: f"{made_up_text(65, 100)} {shared}", 7: None, 8: "12 !"}
    rows = documents(texts.items()).withColumns({c: F.lit(7) for c in ("score", "n_bytes", "_row", "n_chars")}).withColumn("lang", F.lit("en"))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("tokens"), F.max("doc_tokens").alias("whole")).collect()
    assert {r.doc_id for r in pieces} in ({1, 3, 5, 6}, {1, 2, 5, 6})  # one of the copies 2 to 4 stays
    assert all(r.tokens == r.whole for r in pieces)
    tokens = {r.doc_id: r.tokens for r in pieces}
    assert tokens[5] < tokens[1] / 2 and tokens[6] < tokens[1] / 2  # their shared passage is cut
