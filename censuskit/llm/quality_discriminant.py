"""Document quality by regularised quadratic discriminant analysis.

Texts become a few transformed statistics (lengths, word variety, repeats,
signs).  Each class gets a mean and a covariance shrunk towards a multiple of the
identity; a document's score compares the two Mahalanobis log densities, computed
with Cholesky factors that are made once.

Defined results: a null or empty text has the statistics of an empty text and is
scored like any other; rows without a label are not learned from; with only one
class among the labels its share is every document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.llm.hashing import SubstringHash
from censuskit.llm.shared import releasing, row_chunks, utf8, word_spans

STATISTICS = [
    "bytes", "words", "word_length", "word_spread", "variety", "commonest", "repeated", "upper", "digits", "stops", "signs", "lines", "short_words", "accents",
]
KIND = np.zeros(256, np.uint8)  # 1 upper case, 2 digit, 3 sentence sign, 4 other sign, 5 line end, 6 not ASCII
KIND[33:127] = 4
KIND[np.arange(65, 91)], KIND[np.arange(97, 123)], KIND[np.arange(48, 58)] = 1, 0, 2
KIND[np.frombuffer(b".,;:!?'\"-()", np.uint8)], KIND[10], KIND[128:] = 3, 5, 6


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text."""
    n, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    kinds = np.bincount(row * 8 + KIND[data], minlength=n * 8).reshape(n, 8)
    begin, end, owner = word_spans(data, offsets)
    length = end - begin
    hashes = SubstringHash(data)(begin, end) if len(begin) else np.zeros(0, np.uint64)
    words = np.bincount(owner, minlength=n)
    same = np.zeros(len(begin), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    keys = np.sort(owner.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    edge = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    of, times = (keys[edge] >> np.uint64(40)).astype(np.int64), np.diff(np.append(edge, len(keys)))
    most = np.zeros(n)
    np.maximum.at(most, of, times)
    some, chars = np.maximum(words, 1), np.maximum(size, 1)
    total = lambda x: np.bincount(owner, x, minlength=n)
    mean = total(length) / some
    spread = np.sqrt(np.maximum(total(length.astype(float) ** 2) / some - mean**2, 0))
    share = lambda x, of: np.sqrt(x / of)
    return np.column_stack([
        np.log1p(size), np.log1p(words), np.log1p(mean), np.log1p(spread),
        np.log(np.maximum(np.bincount(of, minlength=n), 1) / some) / np.log(some + 2), share(most, some), share(total(same), some),
        share(kinds[:, 1], chars), share(kinds[:, 2], chars), share(kinds[:, 3], some), share(kinds[:, 4], some), share(kinds[:, 5], some),
        share(total(length <= 3), some), share(kinds[:, 6], chars),
    ])


def describe(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with the text's statistics as array column ``statistics``."""
    kept = [c for c in (df.columns if keep is None else keep) if c != "statistics"]
    plain = df.select(df[text].alias("_text"), *(df[c] for c in kept))

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in row_chunks(offsets):
                found = statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[1:], lists], [*kept, "statistics"])

    fields = [*plain.drop("_text").schema.fields, *df.sparkSession.createDataFrame([], "statistics array<double>").schema.fields]
    return plain.mapInArrow(run, type(plain.schema)(fields))


@dataclass(frozen=True)
class Discriminant:
    share: np.ndarray  # of class 0 and class 1
    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factor of each class
    log_dets: np.ndarray
    temper: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if not self.share.all():
            return np.full(len(x), self.share[1])
        density = [np.log(s) - 0.5 * (d + (((x - m) @ f.T) ** 2).sum(axis=1)) for s, m, f, d in zip(self.share, self.means, self.factors, self.log_dets)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / self.temper, -500, 500)))


def fit(df: DataFrame, label: str, shrinkage: float = 0.02, temper: float = 3.0) -> Discriminant:
    """Learn from all rows of ``df`` (column ``statistics``) whose ``label`` is 0 or 1.

    Classes are described by sums of the statistics and their products, added up
    by the tasks.  ``temper`` divides the log-density difference: the statistics
    are not quite normal, and plain densities would be too sure of themselves.
    """
    width = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width + 1, width + 1))
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), batch.column(1).flatten().to_numpy().reshape(-1, width)])
            y = batch.column(0).to_numpy()
            for c in (0, 1):
                total[c] += x[y == c].T @ x[y == c]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = df.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("int"), "statistics").mapInArrow(moments, "place long, value double")
    sums = np.zeros((2, width + 1, width + 1))
    for place, value in rows.groupBy("place").agg(F.sum("value")).collect():  # one row per pair of statistics
        sums.flat[place] = value
    return from_moments(sums, shrinkage, temper)


def from_moments(sums: np.ndarray, shrinkage: float, temper: float) -> Discriminant:
    count, width = sums[:, 0, 0], sums.shape[1] - 1
    means, factors, dets = np.zeros((2, width)), np.zeros((2, width, width)), np.zeros(2)
    pooled = np.maximum((sums.sum(0)[1:, 1:] / max(count.sum(), 1)).diagonal() - (sums.sum(0)[0, 1:] / max(count.sum(), 1)) ** 2, 1e-6)
    for c in (0, 1):
        if count[c]:
            means[c] = sums[c, 0, 1:] / count[c]
            scatter = sums[c, 1:, 1:] / count[c] - np.outer(means[c], means[c])
            part = min(1.0, shrinkage + width / (width + count[c]))
            shrunk = (1 - part) * scatter + part * np.diag(pooled)
            lower = np.linalg.cholesky(shrunk + 1e-9 * np.eye(width))
            factors[c], dets[c] = np.linalg.inv(lower), 2 * np.log(lower.diagonal()).sum()
    share = count / count.sum() if count.sum() else np.array([0.0, 0.5])
    return Discriminant(share, means, factors, dets, temper)


def score(df: DataFrame, model: Discriminant, name: str = "score") -> DataFrame:
    """All columns but ``statistics``, with the probability of class 1."""
    kept = [c for c in df.columns if c not in ("statistics", name)]
    shared = df.sparkSession.sparkContext.broadcast(model)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(shared.value.score(x))], [*kept, name])

    fields = [*df.select(*kept).schema.fields, *df.sparkSession.createDataFrame([], f"`{name}` double").schema.fields]
    return df.select("statistics", *kept).mapInArrow(run, type(df.schema)(fields))
