"""Byte-level BPE encoding by forced boundaries, and decoding.

Two neighbouring bytes that stand together inside no token of the vocabulary
can never be merged, so a token boundary lies between them whatever surrounds
them.  Texts are cut at such pairs, the fragments are encoded independently
and their ids are concatenated.  A cut is left out where the fragments would be
split into words differently than the whole text: inside a character, after
white space, and before an apostrophe that follows a symbol.

Defined results: a null or empty text has no ids and decodes to the empty
string; added tokens (``<|endoftext|>``) in a text become their ids, as the
tokenizers library does by default; other columns pass through unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from censuskit.llm.fragments import FragmentCache, borders, cut_around
from censuskit.llm.shared import releasing, row_chunks, utf8

#: Splits text into words before merging: the pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = b" \t\n\x0b\x0c\r"
#: Code points of white space outside ASCII.
WIDE_WHITE = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def byte_alphabet() -> dict[str, int]:
    """Character that stands for each byte in a byte-level vocabulary: printable bytes
    stand for themselves, the others follow from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token id."""
    spec = json.loads(tokenizer_json)
    alphabet = byte_alphabet()
    table = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    table |= {x["id"]: x["content"].encode("utf-8") for x in spec["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def forced_pairs(tokenizer_json: str) -> np.ndarray:
    """For each byte pair (first * 256 + second): does it certainly mark a cut?"""
    spec = json.loads(tokenizer_json)
    alphabet = byte_alphabet()
    inside = np.zeros(1 << 16, bool)
    for token in spec["model"]["vocab"]:
        if all(c in alphabet for c in token):
            b = [alphabet[c] for c in token]
            for x, y in zip(b, b[1:]):
                inside[x << 8 | y] = True
    first, second = np.divmod(np.arange(1 << 16), 256)
    word = np.isin(first, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8))
    certain = ~inside & ~np.isin(first, np.frombuffer(WHITE + b"\x1c\x1d\x1e\x1f", np.uint8))
    certain &= (second & 0xC0) != 0x80
    return certain & (word | (second != ord("'")))


class ForcedBoundaryEncoder:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        table = token_bytes(tokenizer_json)
        # Ids follow the order of the merges, so they serve as merge ranks.
        ranks = {b: i for i, b in enumerate(table) if b and i not in added.values()}
        bpe = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.cache = FragmentCache(lambda text: [added[text]] if text in added else bpe.encode_ordinary(text), len(table), entries=150_000)
        self.forced = forced_pairs(tokenizer_json)
        self.added = [x.encode("utf-8") for x in added]
        codes = [int.from_bytes(chr(c).encode("utf-8"), "big") for c in WIDE_WHITE]
        self.white2, self.white3 = [c for c in codes if c < 1 << 16], [c for c in codes if c >= 1 << 16]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Fragment borders over all rows, each row's ends included."""
        if len(data) < 2:
            return borders(len(data), offsets)
        wide = data.astype(np.uint16)
        at = np.flatnonzero(self.forced[wide[:-1] << 8 | wide[1:]]) + 1
        high = data[at - 1] >= 0x80  # the character before the cut is not ASCII: it could be white space
        far = at[high]
        code = data[np.maximum(far - 3, 0)].astype(np.int32) << 16 | data[np.maximum(far - 2, 0)].astype(np.int32) << 8 | data[far - 1]
        white = np.isin(code & 0xFFFF, self.white2) | np.isin(code, self.white3)
        at = borders(len(data), at[~high], far[~white], offsets)
        return cut_around(at, offsets, data.tobytes(), self.added)

    def rows(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Token ids of every row."""
        return self.cache.rows(data, self.cuts(data, offsets), offsets)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ForcedBoundaryEncoder:
    return ForcedBoundaryEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def _tokens(tokenizer_json: str) -> list[bytes]:
    return token_bytes(tokenizer_json)


def encode(df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with the token ids of ``text`` as array column ``ids``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c != ids]
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in row_chunks(offsets):
                rows = encoder.rows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                values = np.concatenate([np.zeros(0, encoder.cache.dtype), *rows]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], column], [*kept, ids])

    return df.select(df[text].alias("_text"), *(df[c] for c in kept)).mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """All columns with the text of the token ids, special tokens included, as column ``text``."""
    kept = [c for c in df.columns if c != text]
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(text, T.StringType())])
    place = kept.index(ids)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(spec.value)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist() if row.is_valid else ())).decode("utf-8", "replace") for row in part.column(place)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, text])

    return df.select(*(df[c] for c in kept)).mapInArrow(run, schema)
