"""Nearest binary codes and nearest vectors by incremental multi-index hashing.

Codes are cut into segments.  If two codes differ in at most ``m * (r + 1) - 1`` bits,
one of their ``m`` segments differs in at most ``r``.  A query therefore looks up
all segment values within a growing radius ``r`` until its k-th best verified distance
lies within that bound: nothing nearer can be missing.  Once looking up the
values of a radius takes longer than comparing all codes, these are compared instead.

Vectors are searched by codes of ``VECTOR_BITS`` random planes.  The share of planes
between two vectors estimates their angle, so the candidates are all codes that a vector
as near as the k-th best found may have, with ``MARGIN`` standard deviations to spare.
They are ranked by the cosine distance of the vectors themselves.  The number of
candidates follows the data, and the share of true neighbours found does not fall as the table grows.

Codes and queries meet block by block, each pair of blocks in one task, and the
blocks' best are merged; for codes the answer is exact.  Equal codes or vectors are
indexed once with their ``k`` smallest ids, so one that fills a third of
the table costs no more than another.

Defined results: ties are broken by the smaller id; rows with a null id or vector
are left out; a query finds itself at distance 0; with fewer than ``k`` rows all are returned;
a vector of zeros has distance 1 to every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censuskit.llm.shared import written

BITS, SEGMENT = 64, 16
VECTOR_BITS, MARGIN = 512, 2.0
LOOKUP_COST = 8  # codes compared in the time of one lookup
BLOCK_ROWS = 50_000


def sign_codes(x: np.ndarray, bits: int, seed: int = 3) -> np.ndarray:
    """On which side of ``bits`` fixed random planes each vector lies (vectors x words of 64 bits)."""
    planes = np.random.default_rng(seed).standard_normal((x.shape[1], bits))
    return np.packbits(np.nan_to_num(x) @ planes > 0, axis=1).view(np.int64)


def usable(id_column: str, vector: str) -> Column:
    return F.col(id_column).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)


def binary_codes(df: DataFrame, id_column: str, vector: str, seed: int = 3) -> DataFrame:
    """``id`` and a 64-bit ``code``: on which side of ``BITS`` fixed random planes each vector lies."""

    @F.pandas_udf("long")
    def code(vectors: pd.Series) -> pd.Series:
        return pd.Series(sign_codes(np.stack(vectors.to_numpy()).astype(float), BITS, seed).ravel())

    return df.filter(usable(id_column, vector)).select(F.col(id_column).alias("id"), code(vector).alias("code"))


def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), radius)], np.int64)


class SegmentIndex:
    """Distinct codes (codes x words of 64 bits), to be looked up by each of their segments."""

    def __init__(self, codes: np.ndarray, copies: np.ndarray):
        self.words, self.copies = np.ascontiguousarray(codes.T).view(np.uint64), copies
        segments = np.ascontiguousarray(codes).view(np.uint16).T
        self.order = np.array([np.argsort(s, kind="stable") for s in segments])
        self.index = np.array([np.searchsorted(s[o], np.arange((1 << SEGMENT) + 1)) for s, o in zip(segments, self.order)])
        self.flips: list[np.ndarray] = []

    def around(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Places and distances of more and more codes, and the distance up to which none is missing."""
        own, near, lookups = query.view(np.uint16).astype(np.int64), np.zeros(0, np.int64), 0
        for radius in range(SEGMENT + 1):
            if len(self.flips) == radius:
                self.flips.append(_flips(radius))
            lookups += len(own) * len(self.flips[radius])
            if lookups > self.words.shape[1] // LOOKUP_COST:
                break
            near = np.union1d(near, self._held(own, self.flips[radius]))
            yield near, self._distance(self.words[:, near], query), len(own) * (radius + 1) - 1
        yield np.arange(self.words.shape[1]), self._distance(self.words, query), SEGMENT * len(own)

    def _held(self, own: np.ndarray, flips: np.ndarray) -> np.ndarray:
        segment, at = np.arange(len(own))[:, None], own[:, None] ^ flips
        first, last = self.index[segment, at], self.index[segment, at + 1]
        full = last > first
        count, segment = (last - first)[full], np.nonzero(full)[0]
        place = np.repeat(first[full] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.order[np.repeat(segment, count), place]

    @staticmethod
    def _distance(words: np.ndarray, query: np.ndarray) -> np.ndarray:
        return sum(np.bitwise_count(w ^ q).astype(np.int16) for w, q in zip(words, query.view(np.uint64)))

    def kth_distance(self, near: np.ndarray, distance: np.ndarray, k: int) -> float:
        """Distance of the ``k``-th nearest row among the codes at ``near``; infinite with fewer rows."""
        rows = np.cumsum(np.bincount(distance, self.copies[near]))
        return np.searchsorted(rows, k) if len(rows) and rows[-1] >= k else np.inf


def search(codes: np.ndarray, copies: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the places of distinct ``codes`` that hold its ``k`` nearest rows (``copies`` each), and their distances."""
    index, out = SegmentIndex(codes.reshape(len(codes), -1), copies), []
    for query in queries.reshape(len(queries), -1):
        for near, distance, covered in index.around(query):
            worst = index.kth_distance(near, distance, k)
            if worst <= covered:
                break
        keep = distance <= worst
        out.append((near[keep], distance[keep]))
    return out


def search_vectors(vectors: np.ndarray, copies: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """As ``search``, for distinct vectors and their cosine distances; a few of the nearest may be missing."""
    unit = lambda x: np.nan_to_num(x) / np.maximum(np.linalg.norm(np.nan_to_num(x), axis=1, keepdims=True), 1e-300)
    vectors, queries = unit(vectors), unit(queries)
    index, out = SegmentIndex(sign_codes(vectors, VECTOR_BITS), copies), []

    def ranked(near: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        distance = np.round(1 - vectors[near] @ query, 12) + 0.0
        best = np.argsort(distance, kind="stable")
        enough = np.searchsorted(np.cumsum(copies[near[best]]), k)
        return near, distance, distance[best[enough]] if enough < len(best) else np.inf

    for query, code in zip(queries, sign_codes(queries, VECTOR_BITS)):
        for near, apart, covered in index.around(code):
            first = index.kth_distance(near, apart, k)
            if first > covered and covered < VECTOR_BITS:
                continue
            worst = ranked(near[apart <= first], query)[2]
            share = np.arccos(np.clip(1 - worst, -1, 1)) / np.pi  # of the planes between the query and its k-th best
            reach = VECTOR_BITS * share + MARGIN * np.sqrt(VECTOR_BITS * share * (1 - share))
            if reach <= covered:
                break
        near, distance, worst = ranked(near[apart <= reach], query)
        out.append((near[distance <= worst], distance[distance <= worst]))
    return out


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of the ``k`` nearest rows of ``index`` for every row of ``queries``."""
    return _nearest(index, queries, k, "code", lambda x: x.to_numpy(np.int64), search, "int")


def nearest_vectors(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """As ``nearest``, for the columns ``id`` and ``vector``, by cosine distance."""
    index, queries = (df.filter(usable("id", "vector")) for df in (index, queries))
    return _nearest(index, queries, k, "vector", lambda x: np.stack(x.to_numpy()).astype(float), search_vectors, "double")


def _nearest(index: DataFrame, queries: DataFrame, k: int, value: str, array: Callable, find: Callable, kind: str) -> DataFrame:
    least = Window.partitionBy(value).orderBy("id")
    ranked = index.withColumn("n", F.row_number().over(least)).filter(F.col("n") <= k)
    distinct = written(ranked.groupBy(value).agg(F.sort_array(F.collect_list("id")).alias("ids")), "indexed")
    asked = written(queries.select(F.col("id").alias("query_id"), value), "queries")
    parts, groups = max(1, distinct.count() // BLOCK_ROWS + 1), max(1, asked.count() // 2_000 + 1)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = distinct.withColumn("block", F.pmod(F.xxhash64(value), F.lit(parts))).withColumn("group", each(groups))
    right = asked.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups))).withColumn("block", each(parts))

    def compare(codes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(codes) or not len(asked):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "id", "distance")})
        ids = codes["ids"].to_numpy()
        found = find(array(codes[value]), np.array([len(x) for x in ids]), array(asked[value]), k)
        rows = []
        for query, (near, distance) in zip(asked["query_id"], found):
            near_ids = np.concatenate([ids[j] for j in near])
            far = np.repeat(distance, [len(ids[j]) for j in near])
            best = np.lexsort((near_ids, far))[:k]
            rows.append(pd.DataFrame({"query_id": query, "id": near_ids[best], "distance": far[best]}))
        return pd.concat(rows)

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInPandas(compare, f"query_id long, id long, distance {kind}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
