"""Small helpers of the corpus operators: written tables and text as byte arrays."""

from __future__ import annotations

import ctypes
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.workspace import work_root

CHUNK_BYTES = 1 << 18
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20
PACKAGE = Path(__file__).resolve().parent.parent
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, as ``--py-files`` would.

    Whole texts travel in Arrow batches, so a session without a limit of its own
    for their size gets ``BATCH_BYTES``.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        target = Path(tempfile.mkdtemp(prefix="ship-")) / PACKAGE.name
        context.addPyFile(shutil.make_archive(str(target), "zip", PACKAGE.parent, PACKAGE.name))
        _shipped.add(context.applicationId)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared work folder and read it back.

    Later stages start from the files, so a lost executor never costs more than
    the stage it was working on.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give freed memory back to the system after a partition: Spark keeps its Python workers, and each would hold its peak."""

    @functools.wraps(run)
    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return partition


def row_key(*columns: str) -> Column:
    """64-bit key of a row's id and text; rows with equal keys are exact repeats."""
    return F.xxhash64(*columns)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and its row offsets, without a Python string per row; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and row of every word; words are separated by ASCII white space and never span rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~WHITE_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[offsets] = inside[offsets]
    last = offsets[offsets > 0] - 1
    ends[last] = inside[last]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(offsets, begin, "right") - 1
