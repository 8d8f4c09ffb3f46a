"""Bloom filters over 64-bit keys, built in parallel and of fixed size.

Every task notes which slots its keys hit once and which more than once; the
notes are merged block by block.  The merged filter has ``SLOTS`` bits whatever
the input, so it may be broadcast.  More keys than slots only make it pass more
keys that need not pass: no key that should pass is ever held back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censuskit.llm.shared import releasing

SLOTS = 1 << 26  # 8 MB as bits
BLOCK = 1 << 19


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _merged(pdf: pd.DataFrame) -> pd.DataFrame:
    once = np.zeros(BLOCK // 8, np.uint8)
    again = once.copy()
    for a, b in zip(pdf["once"], pdf["again"]):
        a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        again |= b | (once & a)
        once |= a
    return pd.DataFrame({"block": pdf["block"].iloc[:1], "once": [once.tobytes()], "again": [again.tobytes()]})


def _filter(df: DataFrame, key: str, which: str) -> Callable[[np.ndarray], np.ndarray]:
    """Test of 64-bit keys against the merged filter, to be called inside tasks."""

    @releasing
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, SLOTS // 8), np.uint8)
        for batch in batches:
            slot, count = np.unique(_slots(batch.column(0).drop_null().to_numpy()), return_counts=True)
            place, bit = slot >> 3, (128 >> (slot & 7)).astype(np.uint8)
            repeated = (count > 1) | (once[place] & bit > 0)
            np.bitwise_or.at(again, place[repeated], bit[repeated])
            np.bitwise_or.at(once, place, bit)
        for block in np.flatnonzero(once.reshape(-1, BLOCK // 8).any(axis=1)).tolist():
            part = slice(block * BLOCK // 8, (block + 1) * BLOCK // 8)
            row = [[block], [once[part].tobytes()], [again[part].tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *map(pa.array, row[1:])], ["block", "once", "again"])

    schema = "block int, once binary, again binary"
    blocks = df.select(key).mapInArrow(note, schema).groupBy("block").applyInPandas(_merged, schema)
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in blocks.select("block", which).toLocalIterator():  # at most SLOTS bits in all
        bits[row[0] * BLOCK // 8 : (row[0] + 1) * BLOCK // 8] = np.frombuffer(row[1], np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bits.tobytes())

    def test(keys: np.ndarray) -> np.ndarray:
        slot = _slots(keys)
        held = np.frombuffer(shared.value, np.uint8)
        return (held[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)

    return test


def _column(test: Callable[[np.ndarray], np.ndarray]) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(test(keys.fillna(0).to_numpy(np.int64)))

    return passes


def repeated_key_test(df: DataFrame, key: str) -> Callable[[np.ndarray], np.ndarray]:
    """As ``repeated_keys``, for arrays of keys inside a task."""
    return _filter(df, key, "again")


def repeated_keys(df: DataFrame, key: str) -> Callable[[str], Column]:
    """Column function, true for every non-null key that ``df`` holds more than once, and for a few others."""
    return _column(_filter(df, key, "again"))


def held_keys(df: DataFrame, key: str) -> Callable[[str], Column]:
    """Column function, true for every non-null key that ``df`` holds, and for a few others."""
    return _column(_filter(df, key, "once"))
