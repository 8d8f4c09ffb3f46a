"""Remove passages that occur again anywhere in the corpus, by blockwise suffix sorting.

A byte goes when a string of ``length`` bytes that covers it also starts at
another place, in the same document or another one.  Only the first ``length``
bytes of a suffix matter, so suffixes are compared up to there.  Passages can be
measured in words instead: then a byte goes when a string of so many whole words
covers it and occurs again.  The search by bytes, with the length of the shortest such string,
finds where these can be, and only there strings of words are counted.

Suffixes are put into buckets by their anchor: the gram with the smallest hash in
their first ``length`` bytes.  Equal strings have equal anchors at equal distance.
Neighbouring suffixes share their anchor and travel as one run.  Buckets of a
single run are dropped before any shuffle, and runs that are equal as a whole
need no sorting.  For the other buckets, places are counted from the anchor and
every ``COVER``-th of them belongs to the cover sample: the long string that
starts there is ranked once, by its hash.  A suffix is then sorted by the rank of
its next sample place and its few bytes around the sample string.  Each task sorts
some buckets at a time, so memory does not grow with the corpus.  Tables with a row per
document or passage are joined by sorting, never sent whole to every executor.  A sample string
that very many texts share would fill a task: its suffixes are counted by their
hashes instead, which Spark spreads over all tasks.

Defined results: null and short texts lose nothing; repeated rows are separate
documents, so all their copies of a repeated passage go; a table without
repeats, or an empty one, comes back as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.llm.hashing import BYTES, SubstringHash, mixed
from censuskit.llm.repeat_filter import held_keys, repeated_key_test, repeated_keys
from censuskit.llm.shared import releasing, row_chunks, row_key, utf8, word_spans, written

LENGTH = 400
GRAM = 64  # at most; a third of a shorter length
COVER = 32
POSITION = np.uint64((1 << 28) - 1)  # low bits of a sort key hold the place: the first of equal grams wins
SORTED_ROWS = 40_000  # per task
FREQUENT = 4_000  # rows of one sample string; the suffixes of more are counted, not sorted
SIDE = COVER - 1
WEIGHTS = np.cumprod(np.full(COVER, 0xD1342543DE82EF95, np.uint64), dtype=np.uint64)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values."""
    n = len(x) - width + 1
    blocks = np.append(x, np.full(-len(x) % width, x.max(), x.dtype)).reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onwards[:n], upto[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one anchor: row, start in the row, suffixes, distance of the anchor, hashes of anchor and text."""
    rows = np.flatnonzero(np.diff(offsets) >= length)
    if not len(rows):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    strings, gram = SubstringHash(data), min(GRAM, length // 3)
    grams = strings.windows(gram)
    keys = sliding_min(grams & ~POSITION | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    first, stop = offsets[rows], offsets[rows + 1] - length + 1
    change = np.append(True, keys[1:] != keys[:-1])
    change[first] = True
    depth = np.zeros(len(keys) + 1, np.int8)
    depth[first] += 1
    depth[stop] -= 1
    start = np.flatnonzero(change & (np.cumsum(depth[:-1]) > 0))
    of = np.searchsorted(first, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(keys)), stop[of])
    anchor = (keys[start] & POSITION).astype(np.int64)
    return rows[of], start - first[of], end - start, anchor - start, grams[anchor].view(np.int64), strings(start, end - 1 + length).view(np.int64)


def find_runs(df: DataFrame, text: str, length: int = LENGTH, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """All runs of all rows (column ``_key`` and ``text``), or those whose anchors are ``wanted``."""
    names = ["_key", "start", "suffixes", "distance", "anchor", "content"]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in row_chunks(offsets):
                found = anchored_runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                if wanted is not None:
                    held = wanted(found[4])
                    found = [x[held] for x in found]
                row, *rest = found
                kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(row + a)), *(pa.array(x.astype(k.to_pandas_dtype())) for x, k in zip(rest, kinds))], names)

    return df.select(text, "_key").mapInArrow(run, "_key long, start int, suffixes int, distance int, anchor long, content long")


def cover_rows(data: np.ndarray, start: np.ndarray, suffixes: np.ndarray, distance: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cut runs at the cover places: run, first start, valid starts, hash of the sample string, bytes before and after it."""
    anchor = start + distance
    low, high = (distance - suffixes + 1) // COVER, distance // COVER
    count = high - low + 1
    run = np.repeat(np.arange(len(start)), count)
    step = np.repeat(low, count) + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    sample = anchor[run] - step * COVER
    begin = sample - SIDE
    since, until = np.maximum(start[run] - begin, 0), np.minimum(start[run] + suffixes[run] - 1 - begin, SIDE)
    # A sample string may leave the text only where no valid suffix needs it whole.
    padded = np.concatenate([np.zeros(COVER, np.uint8), data, np.zeros(COVER, np.uint8)])
    rank = SubstringHash(padded)(sample + COVER, begin + length + COVER)
    near = np.arange(SIDE)
    return run, begin, since, until, rank, padded[(begin + COVER)[:, None] + near], padded[(begin + length + COVER)[:, None] + near]


def suffix_keys(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``COVER`` suffixes of each cover row, and which of them the row stands for (both rows x COVER)."""
    rank = pdf["rank"].to_numpy(np.int64).view(np.uint64)
    before, after = (np.frombuffer(b"".join(pdf[c]), np.uint8).reshape(-1, SIDE) for c in ("before", "after"))
    keys = np.zeros((len(rank), COVER), np.uint64)
    keys[:, :SIDE] = np.cumsum((BYTES[before] * WEIGHTS[:SIDE])[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    keys = mixed(keys)
    keys[:, 1:] += np.cumsum(BYTES[after] * WEIGHTS[:SIDE], axis=1, dtype=np.uint64)
    keys = mixed(keys + rank[:, None] * np.uint64(BYTES[0]) + WEIGHTS)
    place = np.arange(COVER)
    return keys, (place >= pdf["since"].to_numpy()[:, None]) & (place <= pdf["until"].to_numpy()[:, None])


def repeated_suffixes(keys: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which of the valid suffixes occur again among the rows (rows x COVER)."""
    valid = np.flatnonzero(valid)
    order = valid[np.argsort(keys.ravel()[valid], kind="stable")]
    same = keys.ravel()[order[1:]] == keys.ravel()[order[:-1]]
    out = np.zeros(keys.size, bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out.reshape(keys.shape)


def _sort_bucket(pdf: pd.DataFrame, length: int) -> pd.DataFrame:
    pdf = pdf[pdf["rank"].duplicated(keep=False)]
    again = repeated_suffixes(*suffix_keys(pdf))
    again &= ~pdf["whole"].to_numpy(bool)[:, None]
    edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    last = np.nonzero(edge == -1)[1] - 1
    begin = pdf["begin"].to_numpy()[row]
    return pd.DataFrame({"_key": pdf["_key"].to_numpy()[row], "a": begin + first, "b": begin + last + length})


def _single_suffixes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in parts:
        keys, valid = suffix_keys(pdf)
        row, place = np.nonzero(valid)
        yield pd.DataFrame({"suffix": keys[valid].view(np.int64), "_key": pdf["_key"].to_numpy()[row], "a": pdf["begin"].to_numpy()[row] + place, "whole": pdf["whole"].to_numpy(bool)[row]})


def count_suffixes(covered: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of the repeated suffixes of cover rows, found by counting; no sample string meets in one task."""
    suffixes = written(covered.mapInPandas(_single_suffixes, "suffix long, _key long, a int, whole boolean"), "frequent-suffixes")
    again = suffixes.groupBy("suffix").agg(F.count("*").alias("n")).filter("n > 1").select("suffix")
    return suffixes.filter("not whole").join(again, "suffix").select("_key", "a", (F.col("a") + length).alias("b"))


def _cover(df: DataFrame, length: int) -> DataFrame:
    """Cover rows of the runs listed beside each text (columns ``_text``, ``_key``, ``runs``)."""
    names = ["_key", "begin", "since", "until", "whole", "rank", "before", "after"]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, (key, runs) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                start, suffixes, distance, whole = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                of, begin, since, until, rank, before, after = cover_rows(data[offsets[i] : offsets[i + 1]], *(x.astype(np.int64) for x in (start, suffixes, distance)), length)
                sides = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(SIDE), len(of), [None, pa.py_buffer(x.tobytes())]).cast(pa.binary()) for x in (before, after)]
                made = [pa.array(np.full(len(of), key)), *(pa.array(x.astype(np.int32)) for x in (begin, since, until)), pa.array(whole[of]), pa.array(rank.view(np.int64)), *sides]
                yield pa.RecordBatch.from_arrays(made, names)

    return df.select("_text", "_key", "runs").mapInArrow(run, "_key long, begin int, since int, until int, whole boolean, rank long, before binary, after binary")


def find_spans(df: DataFrame, text: str, length: int = LENGTH) -> DataFrame:
    """Per row key the spans ``a`` to ``b`` covered by repeated strings of ``length`` bytes, at least 2 * ``COVER``; they may overlap."""
    if length < 2 * COVER:
        raise ValueError(f"length must be at least {2 * COVER}")
    runs = written(find_runs(df, text, length, repeated_key_test(find_runs(df, text, length), "anchor")), "runs")
    alike = ["anchor", "distance", "suffixes", "content"]
    kinds = runs.groupBy(*alike).agg(F.count("*").alias("n"), F.min(F.struct("_key", "start")).alias("at"))
    kinds = written(kinds, "run-kinds")
    whole = runs.join(kinds.filter("n > 1").select(*alike).hint("merge"), alike).select("_key", F.col("start").alias("a"), (F.col("start") + F.col("suffixes") - 1 + length).alias("b"))

    mixed_buckets = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1").select("anchor")
    listed = kinds.join(mixed_buckets, "anchor").groupBy("at._key").agg(F.collect_list(F.struct("at.start", "suffixes", "distance", (F.col("n") > 1).alias("whole"))).alias("runs"))
    listed = written(listed, "mixed-buckets")
    texts = df.select("_key", F.col(text).alias("_text"))
    texts = texts.filter(held_keys(listed, "_key")("_key")).dropDuplicates(["_key"]).join(listed, "_key")
    covered = written(_cover(texts, length), "cover")
    covered = covered.filter(repeated_keys(covered, "rank")("rank"))
    frequent = held_keys(covered.groupBy("rank").agg(F.count("*").alias("n")).filter(F.col("n") > FREQUENT), "rank")("rank")
    buckets = max(1, covered.count() // SORTED_ROWS)
    part = covered.filter(~frequent).groupBy(F.pmod("rank", F.lit(buckets))).applyInPandas(lambda pdf: _sort_bucket(pdf, length), "_key long, a int, b int")
    return whole.unionByName(part).unionByName(count_suffixes(covered.filter(frequent), length))


def merged(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the separate stretches that a row's spans (structs of ``a`` and ``b``) cover."""
    a, b = (spans.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
    order = np.argsort(a, kind="stable")
    a, reach = a[order], np.maximum.accumulate(b[order])
    new = np.flatnonzero(np.append(True, a[1:] > reach[:-1]))
    return a[new], reach[np.append(new[1:], len(a)) - 1]


def by_row(spans: DataFrame) -> DataFrame:
    """All spans of a row key in one list."""
    return written(spans.groupBy("_key").agg(F.collect_set(F.struct("a", "b")).alias("spans")), "document-spans")


def find_word_spans(df: DataFrame, text: str, words: int) -> DataFrame:
    """Per row key the spans of all strings of ``words`` whole words that occur again; they may overlap."""
    near = by_row(find_spans(df, text, 2 * words - 1))  # so many bytes have one-letter words and the spaces between them

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, spans in enumerate(batch.column(2)):
                part = data[offsets[i] : offsets[i + 1]]
                begin, end, _ = word_spans(part, np.array([0, len(part)]))
                first, last = begin[: max(0, len(begin) - words + 1)], end[words - 1 :]
                low, high = merged(spans)
                of = np.searchsorted(low, first, "right") - 1
                inside = (of >= 0) & (last <= high[of])
                first, last = first[inside], last[inside]
                made = [pa.array(SubstringHash(part)(first, last).view(np.int64)), pa.array(np.full(len(first), batch.column(1)[i].as_py())), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(made, ["passage", "_key", "a", "b"])

    texts = df.select(F.col(text).alias("_text"), "_key").filter(held_keys(near, "_key")("_key")).join(near.hint("merge"), "_key").select("_text", "_key", "spans")
    passages = written(texts.mapInArrow(run, "passage long, _key long, a int, b int"), "passages")
    again = passages.groupBy("passage").agg(F.count("*").alias("n")).filter("n > 1").select("passage")
    return passages.join(again.hint("merge"), "passage").select("_key", "a", "b")


def cut(text: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the stretches from ``begin`` to ``end``, the bytes removed and the number of gaps."""
    kept = b"".join(text[i:j] for i, j in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))
    return kept, int((end - begin).sum()), len(begin)


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text: str = "text", keep: list[str] | None = None, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with ``kept_bytes`` (what is left of the text, binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Passages have at least ``length`` bytes or, if ``words`` is given, at least so many words (33 or more) of any length.
    Rows without a repeated passage are not shuffled.
    """
    kept = df.columns if keep is None else keep
    keyed = df.select(F.struct(*kept).alias("_row"), F.coalesce(text, F.lit("")).alias("_text"), row_key(id_column, text).alias("_key"))
    spans = by_row(find_word_spans(keyed, "_text", words) if words else find_spans(keyed, "_text", length))
    hit = keyed.withColumn("_hit", held_keys(spans, "_key")("_key"))

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data, offsets = utf8(part.column(0))
                found = []
                for i, row in enumerate(part.column(1)):
                    whole = data[offsets[i] : offsets[i + 1]].tobytes()
                    found.append(cut(whole, *merged(row)) if row.is_valid else (whole, 0, 0))
                left, removed, gaps = zip(*found)
                yield pa.RecordBatch.from_arrays([part.column(2), pa.array(left, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(gaps, pa.int64())], names)

    names = ["_row", "kept_bytes", "n_bytes", "n_removed", "n_spans"]
    joined = hit.filter("_hit").join(spans.hint("merge"), "_key", "left").select("_text", "spans", "_row")
    made = df.sparkSession.createDataFrame([], "kept_bytes binary, n_bytes long, n_removed long, n_spans long").schema.fields
    changed = joined.mapInArrow(run, type(df.schema)([joined.schema["_row"], *made]))
    none = F.lit(0).cast("long")
    same = hit.filter("not _hit").select("_row", F.col("_text").cast("binary").alias("kept_bytes"), F.octet_length("_text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"))
    return same.unionByName(changed).select("_row.*", *names[1:])


def without_repeats(df: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH, words: int | None = None) -> DataFrame:
    """The rows of ``df`` with repeated passages cut from their texts; a character cut in half goes too."""
    packed = df.select(id_column, text, F.struct(*df.columns).alias("_columns"))
    cut_rows = remove_repeats(packed, id_column, text, ["_columns"], length, words)
    whole = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = F.when(F.col("n_removed") > 0, whole).otherwise(F.col(f"_columns.`{text}`"))
    return cut_rows.select(*[changed.alias(c) if c == text else F.col(f"_columns.`{c}`") for c in df.columns])
