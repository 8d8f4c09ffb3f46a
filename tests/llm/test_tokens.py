import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from censuskit.llm.curve_packing import WordEncoder, hilbert_place, pack
from censuskit.llm.forced_boundaries import ForcedBoundaryEncoder, decode, encode
from censuskit.llm.queries import tokenizer_file
from censuskit.llm.shared import utf8

BYTE, WORD = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
ENCODERS = {"byte": (ForcedBoundaryEncoder(BYTE), Tokenizer.from_str(BYTE)), "word": (WordEncoder(WORD), Tokenizer.from_str(WORD))}
# Made up: pieces on which splitting into words and merging could disagree.
PIECES = st.sampled_from(["'s", "'", "''", " ", "  ", "\n", "\t", "a", "Word", "é", "'re", "12", ".", ",", "-", "\xa0", " ", "　", "<|endoftext|>", "<|", "|>", "😀", "中", "́", "\x85", "İ", "$$$"])
TEXTS = st.lists(st.one_of(PIECES, st.text(max_size=4)), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_ids_equal_the_tokenizers_library(texts):
    data, offsets = utf8(pa.array(texts))
    for encoder, library in ENCODERS.values():
        assert [x.tolist() for x in encoder.rows(data, offsets)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_decoding_returns_the_text(documents, byte_bpe):
    texts = {1: "It's  a test.\n\n<|endoftext|> é", 2: None, 3: "", 4: "word " * 30_000}
    rows = decode(encode(documents(texts.items()), byte_bpe), byte_bpe).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in texts.items()}
    assert {r["_key"] for r in rows} == {"x"}


def test_packing_places_every_token_once(documents, word_bpe):
    texts = [(i, "some words " * (i * 7)) for i in range(40)] + [(40, None), (41, ""), (5, "again"), (None, "no id")]
    pieces = [r.asDict() for r in pack(documents(texts), word_bpe, 2, length=64).collect()]
    library = Tokenizer.from_str(word_bpe)
    want = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    flat = [s * 64 + o + i for s, o, n in places for i in range(n)]
    assert flat == list(range(want))
    ids = np.concatenate([np.frombuffer(p["token_ids"], "<u4") for p in sorted((p for p in pieces if p["doc_id"] == 39), key=lambda p: p["start"])])
    assert ids.tolist() == library.encode(texts[39][1], add_special_tokens=False).ids + [2]


def test_groups_are_packed_apart(documents, word_bpe):
    groups = {i: [None, "", "a"][i % 3] for i in range(60)}
    texts = documents([(i, "some words " * i) for i in groups])
    texts = texts.join(texts.sparkSession.createDataFrame(list(groups.items()), "doc_id long, kind string"), "doc_id")
    pieces = pack(texts, word_bpe, 2, length=64, apart="kind").collect()
    held = {}
    for p in pieces:
        held.setdefault(p.sequence_id, []).append((groups[p.doc_id], p.offset, p.length))
    assert sorted(held) == list(range(len(held))) and all(len({g for g, *_ in x}) == 1 for x in held.values())
    for x in held.values():  # no gaps
        assert sorted(o for _, o, _ in x) == [0, *sorted(o + n for _, o, n in x)[:-1]]
    assert sum(sum(n for *_, n in x) < 64 for x in held.values()) <= 3  # one unfilled sequence a group


def test_places_of_documents_are_not_broadcast(documents, word_bpe, capsys):
    pack(documents([(i, "some words") for i in range(9)]), word_bpe, 2, length=64).explain()
    plan = capsys.readouterr().out
    joined = [line for line in plan.splitlines() if "Join [_row" in line]
    assert len(joined) == 1 and "SortMergeJoin" in joined[0]


def test_packing_an_empty_table(documents, word_bpe):
    assert pack(documents([]), word_bpe, 2).count() == 0


def test_hilbert_places_are_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = cells[np.argsort(hilbert_place(cells, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()
