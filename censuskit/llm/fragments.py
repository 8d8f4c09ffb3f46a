"""Encode many short text fragments once and look the repeats up."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np

from censuskit.llm.hashing import SubstringHash

LONGEST_CACHED = 48


def encode_distinct(data: np.ndarray, at: np.ndarray, offsets: np.ndarray, dtype: np.dtype,
                    encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Ids of each row of ``data``, cut at ``at``; ``encode`` gives the ids of distinct fragments, and where each one's begin and how many it has."""
    if len(at) < 2:
        return [np.zeros(0, dtype)] * (len(offsets) - 1)
    _, first, place = np.unique(SubstringHash(data)(at[:-1], at[1:]), return_index=True, return_inverse=True)
    ids, begin, count = encode(at[first], at[first + 1])
    begin, count = begin[place], count[place]
    end = np.cumsum(count)
    out = ids[np.arange(end[-1]) + np.repeat(begin - end + count, count)]
    row = np.append(0, end)[np.searchsorted(at, offsets)].tolist()
    return [out[i:j] for i, j in zip(row, row[1:])]


class FragmentCache:
    """Token ids of fragments as packed arrays, in bounded memory.

    Fragments of natural text repeat so often that most lookups replace a call
    of the tokenizer.  Beyond ``entries`` a new generation of the cache begins and
    takes over what is still in use.
    """

    def __init__(self, encode: Callable[[str], list[int]], vocabulary: int, entries: int = 350_000):
        self.encode, self.entries = encode, entries
        self.code = "H" if vocabulary <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def rows(self, data: np.ndarray, at: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of each row of ``data``, cut into fragments at the borders ``at``; rows begin at ``offsets``."""
        text = data.tobytes()

        def encode(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, count = self.look_up(text, begin, end)
            return ids, np.cumsum(count) - count, count

        return encode_distinct(data, at, offsets, self.dtype, encode)

    def look_up(self, text: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given fragments of ``text``, end to end, and their number per fragment."""
        packed = self.pack([text[i:j] for i, j in zip(begin.tolist(), end.tolist())])
        return np.frombuffer(b"".join(packed), self.dtype), np.fromiter(map(len, packed), np.int64, len(packed)) // self.dtype.itemsize

    def pack(self, fragments: list[bytes]) -> list[bytes]:
        """The packed ids of each fragment."""
        if len(self.known) > self.entries:
            self.older, self.known = self.known, {}
        known, older, encode, code = self.known, self.older, self.encode, self.code
        packed = list(map(known.get, fragments))
        for i, ids in enumerate(packed):
            if ids is None:
                fragment = fragments[i]
                packed[i] = ids = older.get(fragment) or array(code, encode(fragment.decode("utf-8"))).tobytes()
                if len(fragment) <= LONGEST_CACHED:
                    known[fragment] = ids
        return packed


def borders(length: int, *places: np.ndarray) -> np.ndarray:
    """All places from 0 to ``length``, each once, in order."""
    at = np.zeros(length + 1, bool)
    for x in places:
        at[x] = True
    return np.flatnonzero(at)


def cut_around(at: np.ndarray, offsets: np.ndarray, text: bytes, tokens: list[bytes]) -> np.ndarray:
    """Fragment borders ``at`` changed so that added tokens such as ``<|endoftext|>`` stand alone."""
    spans = []
    for token in tokens:
        i = text.find(token)
        while i >= 0:
            spans.append((i, i + len(token)))
            i = text.find(token, i + len(token))
    if not spans:
        return at
    start, end = np.array(sorted(spans)).T
    whole = np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end, "left")  # within one row
    start, end = start[whole], end[whole]
    if not len(start):
        return at
    before = np.searchsorted(start, at, "left") - 1
    inside = (before >= 0) & (at > start[before]) & (at < end[before])
    return borders(len(text), at[~inside], start, end)
