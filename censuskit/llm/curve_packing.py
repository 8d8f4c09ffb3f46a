"""Pack documents into fixed-length sequences along a space-filling curve.

Each document's token ids are hashed into a term vector, the vector is
projected onto a few fixed random directions, and the cell it falls in gets its
place on a Hilbert curve.  Documents sorted by that place lie beside documents
with similar words.  Laid end to end in this order and cut every ``length``
tokens, they fill every sequence but the last.  Documents of different groups, such
as languages, can be kept in sequences of their own.

Defined results: a null or empty text is packed as its end token alone; equal
places on the curve are ordered by the row's number, so ties and repeated rows
spread over partitions; an empty table gives no pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from censuskit.llm.forced_boundaries import byte_alphabet
from censuskit.llm.fragments import FragmentCache, borders, cut_around, encode_distinct
from censuskit.llm.shared import releasing, row_chunks, utf8, written

DIMENSIONS, BITS, TERMS = 3, 10, 2048
LETTERS = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
STOPS = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
SPACES = np.isin(np.arange(256), np.frombuffer(b" \n\t\r", np.uint8))


class WordEncoder:
    """Ids of a BPE vocabulary with word ends (``</w>``), as the tokenizers library gives them.

    White space separates words, and a stop after a letter begins a new one, so
    texts are cut there.  The distinct words of a text are encoded in one call; only
    fragments that are no plain words go through a cache.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.added = [x["content"].encode("utf-8") for x in spec["added_tokens"]]
        alphabet, end = byte_alphabet(), spec["model"]["end_of_word_suffix"]
        special = {x["content"] for x in spec["added_tokens"]}
        # A zero byte marks the word's end; ids follow the order of the merges and serve as ranks.
        ranks: dict[bytes, int] = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(end) if len(token) > len(end) else token
                ranks.setdefault(bytes(alphabet[c] for c in word) + b"\0" * (word != token), i)
        self.words = Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends_word[[i for token, i in ranks.items() if token.endswith(b"\0")]] = True
        self.cache = FragmentCache(lambda x: self.whole.encode(x, add_special_tokens=False).ids, len(self.ends_word))

    def encode_words(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, together: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain letters, end to end, and their number per word."""
        found = [np.zeros(0, self.cache.dtype)]
        for i in range(0, len(begin), together):
            size = (end - begin)[i : i + together] + 1  # with the zero byte that ends a word
            stop = np.cumsum(size)
            joined = data.take(np.arange(stop[-1]) + np.repeat(begin[i : i + together] - stop + size, size), mode="clip")
            joined[stop - 1] = 0
            found.append(np.array(self.words.encode_ordinary(joined.tobytes().decode("utf-8").lower()), self.cache.dtype))
        ids = np.concatenate(found)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def rows(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Token ids of every row."""
        space, letter, after = SPACES[data], LETTERS[data], np.zeros(0, np.int64)
        if len(data) > 1:
            latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))  # accented Latin letters
            letter[latin + 1] = True
            after = np.flatnonzero(letter[:-1] & STOPS[data[1:]]) + 1
            letter[latin] = True
        edge = np.flatnonzero(np.diff(space)) + 1  # each run of white space is a fragment without ids
        text = data.tobytes()
        at = cut_around(borders(len(data), after, edge, offsets), offsets, text, self.added)
        others = np.append(0, np.cumsum(~letter))

        def encode(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word = others[begin] == others[end]
            order = np.argsort(~word, kind="stable")
            ids, count = zip(self.encode_words(data, begin[word], end[word]), self.cache.look_up(text, begin[~word], end[~word]))
            first, total = np.zeros((2, len(word)), np.int64)
            total[order] = np.concatenate(count)
            first[order] = np.cumsum(total[order]) - total[order]
            return np.concatenate(ids), first, total

        return encode_distinct(data, at, offsets, self.cache.dtype, encode)


def hilbert_place(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of integer cells (rows x dimensions, below ``2**bits``) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):  # undo the rotations, from the coarsest level
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code over the dimensions
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> b & 1)
    return place


def curve_key(rows: list[np.ndarray], seed: int = 7) -> np.ndarray:
    """Hilbert key of each document from its token ids: hashed terms, projected and binned."""
    directions = np.random.default_rng(seed).standard_normal((TERMS, DIMENSIONS))
    terms = np.stack([np.bincount(ids % TERMS, minlength=TERMS) for ids in rows]).astype(np.float32)
    terms = np.log1p(terms)
    projected = terms @ directions / np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
    return hilbert_place(np.clip((1 + np.tanh(projected * 0.8)) * 2 ** (BITS - 1), 0, 2**BITS - 1).astype(np.int64))


def tokenize(df: DataFrame, tokenizer_json: str, end_id: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per row its kept columns, packed ids (with the end token), their number and the curve key."""
    kept = df.columns if keep is None else keep
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    plain = df.select(df[text].alias("_text"), *(df[c] for c in kept))
    schema = "_key long, _tokens int, _ids binary"

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec.value)  # one per partition: a worker that kept it would hold its cache through later jobs
        end = np.array([end_id], encoder.cache.dtype)
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in row_chunks(offsets):
                rows = [np.append(x, end) for x in encoder.rows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])]
                keys = np.concatenate([curve_key(rows[i : i + 512]) for i in range(0, len(rows), 512)])
                made = [pa.array(keys), pa.array([len(x) for x in rows], pa.int32()), pa.array([x.tobytes() for x in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[1:], *made], [*kept, "_key", "_tokens", "_ids"])

    fields = plain.drop("_text").schema.fields
    out = plain.sparkSession.createDataFrame([], schema).schema.fields
    return plain.mapInArrow(run, type(plain.schema)([*fields, *out]))


def token_positions(tokens: DataFrame, length: int) -> DataFrame:
    """Per ``_row`` its first token's place when the documents of each ``_group`` lie end to end along the curve.

    Every group begins at a multiple of ``length``.
    """
    sorted_rows = tokens.select("_group", "_key", "_row", "_tokens").repartitionByRange("_group", "_key", "_row").withColumn("_part", F.spark_partition_id())
    placed = written(sorted_rows, "curve")
    # One row per partition and group: a window over all of them is small whatever the input.
    parts = placed.groupBy("_group", "_part").agg(F.sum("_tokens").alias("_sum"))
    groups = parts.groupBy("_group").agg((F.ceil(F.sum("_sum") / length) * length).alias("_room"))
    begins = groups.select("_group", (F.sum("_room").over(Window.orderBy("_group")) - F.col("_room")).alias("_begin"))
    earlier = F.sum("_sum").over(Window.partitionBy("_group").orderBy("_part")) - F.col("_sum")
    before = parts.select("_group", "_part", earlier.alias("_earlier")).join(begins, "_group")
    along = Window.partitionBy("_part", "_group").orderBy("_key", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("_in_part", F.sum("_tokens").over(along) - F.col("_tokens"))
    return running.join(before, ["_group", "_part"]).select("_row", (F.col("_begin") + F.col("_earlier") + F.col("_in_part")).alias("_start"))


def pack(df: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096, text: str = "text", id_column: str = "doc_id",
         apart: str | None = None) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Documents that differ in the column ``apart`` never share a sequence; null is a value of its own.

    Returns per piece: the document's id, ``start`` and ``length`` in the
    document's tokens, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and its ids packed as little-endian unsigned 32-bit integers.
    """
    # A mark before the value keeps null apart from every text.
    group = F.lit("") if apart is None else F.coalesce(F.concat(F.lit("="), F.col(apart).cast("string")), F.lit(""))
    encoded = tokenize(df.withColumn("_group", group), tokenizer_json, end_id, text, [id_column, "_group"])
    tokens = written(encoded.withColumn("_row", F.monotonically_increasing_id()), "tokens")
    wide = 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4
    # There is one place per document, so the places are shuffled and never sent whole to every executor.
    places = token_positions(tokens, length).hint("merge")
    joined = tokens.select(id_column, "_row", "_ids").join(places, "_row").select(id_column, "_start", "_ids")
    names = [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    kind = joined.schema[id_column].dataType.simpleString()

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                source, rows = [], []
                for i, (begin, packed) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                    ids = np.frombuffer(packed, f"<u{wide}").astype("<u4")
                    start = 0
                    while start < len(ids):
                        sequence, offset = divmod(begin + start, length)
                        size = min(length - offset, len(ids) - start)
                        source.append(i)
                        rows.append((start, size, len(ids), sequence, offset, ids[start : start + size].tobytes()))
                        start += size
                columns = [pa.array(x) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], names)

    return joined.mapInArrow(run, f"`{id_column}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def crc32_of(df: DataFrame, column: str = "token_ids", name: str = "ids_crc32") -> DataFrame:
    """Checksum of packed ids beside the other columns."""
    return df.withColumn(name, F.crc32(column)).drop(column)
