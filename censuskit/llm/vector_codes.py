"""Compress vectors into short codes, with codebooks found by Lloyd's rounds over active entries.

Every component becomes an integer and every vector is cut into consecutive parts.
Each part position has a codebook, and a vector's code is the nearest entry of each
part.  A round assigns all parts and then moves every entry to the rounded-down mean
of its parts.  Each row keeps its assigned entries and their exact distances, so a
part whose entry stayed where it was is compared only with the entries that moved;
the others are compared with all entries.  Both ways find the same entry: the nearest,
and of equally near ones the first.

Codebooks have a fixed size, whatever the table, and are the only data on the Spark
driver.  Every round is written, so a lost executor costs a part of one round.

Defined results: vectors that are null, empty, of another length than the one with the
smallest id, or that hold null or non-finite components are left out; with fewer
vectors than entries every vector starts an entry; entries of equal ids are ordered by
their components; without any vector the result is empty.  All arithmetic is exact;
errors must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.llm.shared import written

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
EXACT = 1 << 53  # doubles hold all integers up to here


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of an integer list column as doubles, or as Python integers where doubles would round."""
    x = vectors.flatten().to_numpy().reshape(-1, width)
    return x.astype(float) if not x.size or 4 * width * float(np.abs(x.astype(float)).max()) ** 2 < EXACT else x.astype(object)


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every entry."""
    entries = entries.astype(x.dtype if x.dtype == object or np.abs(entries).max(initial=0) < 1 << 20 else object)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)[None, :]


def assign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> None:
    """Update each row's nearest entry ``code`` and its distance ``error`` after some entries moved."""
    rescan = moved[code]
    active, still = np.flatnonzero(moved), np.flatnonzero(~rescan)
    if len(active) and len(still):
        found = distances(x[still], entries[active])
        at = found.argmin(axis=1)
        least, entry = found[np.arange(len(still)), at], active[at]
        nearer = (least < error[still]) | ((least == error[still]) & (entry < code[still]))
        code[still[nearer]], error[still[nearer]] = entry[nearer], least[nearer]
    again = np.flatnonzero(rescan)
    if len(again):
        found = distances(x[again], entries)
        code[again] = found.argmin(axis=1)
        error[again] = found[np.arange(len(again)), code[again]].astype(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _assigned(state: DataFrame, books: list[np.ndarray], moved: list[np.ndarray], cuts: np.ndarray) -> DataFrame:
    shared = state.sparkSession.sparkContext.broadcast((books, moved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            if batch.num_rows:
                x = whole_numbers(batch.column(1), cuts[-1])
                codes, errors = (batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1).copy() for i in (2, 3))
                for p, (book, active) in enumerate(zip(books, moved)):
                    assign(x[:, cuts[p] : cuts[p + 1]], book, active, codes[:, p], errors[:, p])
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(codes), _lists(errors)], batch.schema.names)

    return state.mapInArrow(run, state.schema)


def _moved(state: DataFrame, books: list[np.ndarray], cuts: np.ndarray) -> list[np.ndarray]:
    """Codebooks with every used entry at the rounded-down mean of its parts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books), ENTRIES), np.int64)
        sums = np.zeros((ENTRIES, cuts[-1]), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(-1, cuts[-1])
                codes = batch.column(1).flatten().to_numpy().reshape(len(x), -1)
                for p in range(len(books)):
                    order = np.argsort(codes[:, p], kind="stable")
                    used, first = np.unique(codes[order, p], return_index=True)
                    sums[used, cuts[p] : cuts[p + 1]] += np.add.reduceat(x[order, cuts[p] : cuts[p + 1]], first, axis=0)
                    counts[p] += np.bincount(codes[:, p], minlength=ENTRIES)
        part = np.repeat(np.arange(len(books)), np.diff(cuts))
        entry, place = np.nonzero(counts[part].T)
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(place), pa.array(counts[part[place], entry]), pa.array(sums[entry, place])], ["entry", "place", "n", "total"])

    found = state.select("_vector", "_codes").mapInArrow(tally, "entry long, place long, n long, total long")
    new = [book.copy() for book in books]
    for entry, place, n, total in found.groupBy("entry", "place").agg(F.sum("n"), F.sum("total")).collect():  # at most ENTRIES x components
        p = int(np.searchsorted(cuts, place, "right")) - 1
        new[p][entry, place - cuts[p]] = total // n
    return new


def fit_codes(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", keep: list[str] | None = None) -> tuple[DataFrame, list[np.ndarray]]:
    """Coded vectors and the codebook of each part.

    The table has the columns ``keep`` (default: all), ``code`` (the entries of all parts,
    two hexadecimal digits each) and ``error`` (the squared distance to them).
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("code", "error")]
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = df.filter(sound & (F.size(vector) > 0)).select(F.struct(*kept).alias("_row"), F.col(id_column).alias("_id"), numbers.alias("_vector"))
    first = [r._vector for r in rows.orderBy(F.col("_id").asc_nulls_last(), "_vector").select("_vector").limit(ENTRIES).collect()]
    width = len(first[0]) if first else PARTS
    start = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, width)
    cuts = np.linspace(0, width, PARTS + 1).astype(int)
    books = [start[:, a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    none = [F.array(*[F.lit(0).cast("long")] * PARTS).alias(name) for name in ("_codes", "_errors")]
    state = rows.filter(F.size("_vector") == width).select("_row", "_vector", *none)
    moved = [np.ones(len(start), bool)] * PARTS
    for _ in range(ROUNDS if len(start) else 0):
        state = written(_assigned(state, books, moved, cuts), "codes")
        new = _moved(state, books, cuts)
        moved, books = [(a != b).any(axis=1) for a, b in zip(books, new)], new
    state = written(_assigned(state, books, moved, cuts), "codes")
    code = F.array_join(F.transform("_codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return state.select("_row.*", code.alias("code"), F.aggregate("_errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")), books
