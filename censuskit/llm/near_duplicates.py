"""Near-duplicate documents by an inverted join of signature coordinates.

A document is the set of its distinct five-word shingles.  Its signature has
``COORDINATES`` values, each made of ``ROWS`` minimum hashes, so two sets agree at
a coordinate with their similarity to the power of ``ROWS``.  Documents are posted
under each (coordinate, value) pair.  Pairs that occur once are dropped before any
shuffle; the others bring together families of possibly similar documents.  Inside
a family the posting lists are merged: a document's prefix lists yield candidates,
documents it is already linked with are skipped, and candidates that agree at
``MATCHES`` coordinates or more are compared on their full sets.

At similarity 0.75 a pair misses the threshold with probability 3e-7.  Families too
large for one task are dealt out as pairs of blocks, so every pair still meets.

Defined results: texts with fewer than five words have their whole word sequence as
the only shingle; texts without words have no shingle and are linked with nothing;
equal sets are linked at once; rows with a repeated or null id are compared like
others, and a component's id is its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.llm.components import connected_components
from censuskit.llm.hashing import BYTES, SubstringHash, mixed
from censuskit.llm.repeat_filter import held_keys, repeated_keys
from censuskit.llm.shared import releasing, row_chunks, row_key, utf8, word_spans, written

WORDS = 5
COORDINATES, ROWS, MATCHES = 48, 4, 2
SIMILARITY = 75  # in hundredths
BLOCK = 2000  # documents of a family compared in one task: at most two blocks
FOLDED = BYTES.copy()
FOLDED[65:91] = BYTES[97:123]
_random = np.random.default_rng(11)
PLACES = _random.integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = (_random.integers(0, 1 << 31, COORDINATES * ROWS) * 2 + 1).astype(np.uint32)[:, None]
SHIFTS = _random.integers(0, 1 << 32, COORDINATES * ROWS).astype(np.uint32)[:, None]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every row."""
    begin, end, row = word_spans(data, offsets)
    if not len(begin):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    words = SubstringHash(data, FOLDED)(begin, end)
    first = np.searchsorted(row, np.arange(len(offsets)))
    count, total = np.diff(first), max(len(words) - WORDS + 1, 0)
    sums = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        sums[:total] += words[k : total + k] * PLACES[k]
    for i in np.flatnonzero((count > 0) & (count < WORDS)).tolist():
        sums[first[i]] = (words[first[i] : first[i + 1]] * PLACES[: count[i]]).sum() + np.uint64(count[i])
    sums = mixed(sums)
    return [np.unique(sums[a : a + (max(n - WORDS + 1, 1) if n else 0)]) for a, n in zip(first.tolist(), count.tolist())]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinate values of one set, as 32-bit integers."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 2048):
        values = FACTORS * x[i : i + 2048]
        values += SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    joined = np.zeros(COORDINATES, np.uint64)
    for part in least.reshape(COORDINATES, ROWS).T:
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + part)
    return (joined >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per row: id, row key, number of shingles, key of the set (null without words) and signature."""
    names = ["_id", "_key", "n_shingles", "_set", "_signature"]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in row_chunks(offsets):
                sets = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                keys = [int(mixed(np.array([x.sum() ^ np.bitwise_xor.reduce(mixed(x))]))[0].view(np.int64)) if len(x) else None for x in sets]
                made = [pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array([signature(x) if len(x) else None for x in sets], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[1:], *made], names)

    plain = df.select(df[text].alias("_text"), df[id_column].alias("_id"), row_key(id_column, text).alias("_key"))
    return plain.mapInArrow(run, f"_id {plain.schema['_id'].dataType.simpleString()}, _key long, n_shingles long, _set long, _signature array<int>")


def merge_postings(signatures: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar documents of a block; a link within a component is left out."""
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([0, *map(len, sets)])
    held = [shingles[a:b] for a, b in zip(ends[:-1], ends[1:])]
    size, mine = np.diff(ends), np.zeros(shingles.max() + 1, bool)
    component, links = np.arange(len(sets)), []
    lists: dict[tuple[int, int], list[int]] = {}
    prefix = COORDINATES - MATCHES + 1
    for i, row in enumerate(signatures[:, :prefix].tolist()):
        posted = [lists.setdefault(pair, []) for pair in enumerate(row)]
        found = [x for x in posted if x]
        if found:
            near = np.unique(np.concatenate(found))
            near = near[component[near] != component[i]]
            agree = (signatures[near] == signatures[i]).sum(axis=1)
            near, agree = near[agree >= MATCHES], agree[agree >= MATCHES]
            near = near[np.argsort(-agree, kind="stable")]
            mine[held[i]] = True
            while len(near):
                part, near = near[:64], near[64:]
                flat = np.concatenate([held[j] for j in part])
                shared = np.add.reduceat(mine[flat].astype(np.int64), np.cumsum(size[part]) - size[part])
                similar = part[100 * shared >= SIMILARITY * (size[i] + size[part] - shared)]
                for j in similar.tolist():
                    if component[j] != component[i]:
                        links.append((i, j))
                        component[component == component[j]] = component[i]
                near = near[component[near] != component[i]]
            mine[held[i]] = False
        for x in posted:
            x.append(i)
    return links


def _linked(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.drop_duplicates("_set")
    sets = [np.frombuffer(x, np.uint64) for x in pdf["_shingles"]]
    links = merge_postings(np.stack(pdf["_signature"].to_numpy()), sets) if len(sets) > 1 else []
    node = pdf["_set"].to_numpy()
    return pd.DataFrame({"a": [node[i] for i, _ in links], "b": [node[j] for _, j in links]}, dtype="int64")


def _shingled(df: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by the binary column ``_shingles``."""
    kept = [c for c in df.columns if c != text]
    plain = df.select(text, *kept)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in row_chunks(offsets):
                sets = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[1:], pa.array([x.tobytes() for x in sets], pa.binary())], [*kept, "_shingles"])

    fields = [*plain.schema.fields[1:], *df.sparkSession.createDataFrame([], "_shingles binary").schema.fields]
    return plain.mapInArrow(run, type(plain.schema)(fields))


def find_links(df: DataFrame, sets: DataFrame, text: str, id_column: str) -> DataFrame:
    """Links ``a``, ``b`` between set keys that connect all similar sets."""
    postings = sets.select("_set", F.posexplode(F.slice("_signature", 1, COORDINATES - MATCHES + 1))).select("_set", F.xxhash64("pos", "col").alias("_posting"))
    shared = postings.filter(repeated_keys(postings, "_posting")("_posting"))
    shared = written(shared, "postings")
    hubs = shared.groupBy("_posting").agg(F.min("_set").alias("b"), F.count("*").alias("n")).filter("n > 1")
    families = connected_components(shared.join(hubs, "_posting").select(F.col("_set").alias("a"), "b"))
    families = written(families.unionByName(families.select(F.col("component").alias("node"), "component").distinct()), "families")

    sizes = families.groupBy("component").agg(F.count("*").alias("_size"))
    bundles = max(1, families.count() // (BLOCK // 4))  # small families share a task
    blocks = F.ceil(F.col("_size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("_set"), blocks).cast("int")
    pairs = F.when(blocks == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), blocks - 1), lambda x: x != block), lambda x: F.struct(F.least(x, block).alias("i"), F.greatest(x, block).alias("j"))))
    group = F.when(F.col("_size") < BLOCK // 4, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component"))
    wanted = written(
        families.join(sizes, "component").withColumnRenamed("node", "_set").join(sets, "_set").select("_key", "_set", "_signature", group.alias("_group"), pairs.alias("_pairs")),
        "wanted",
    )
    texts = df.select(row_key(id_column, text).alias("_key"), F.col(text).alias("_text"))
    texts = texts.filter(held_keys(wanted, "_key")("_key")).join(wanted, "_key").drop("_key")
    dealt = _shingled(texts, "_text").withColumn("_pair", F.explode("_pairs")).drop("_pairs")
    return dealt.groupBy("_group", "_pair").applyInPandas(_linked, "a long, b long")


def grouped_rows(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per row ``_id``, ``_key``, ``n_shingles``, its ``_component`` (null without words), the component's smallest id and rows."""
    rows = written(sketch(df, id_column, text), "sketches")
    first = F.max(F.struct("_key", "_signature")).alias("x")
    sets = rows.filter("_set is not null").groupBy("_set").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"), first).select("_set", "_first", "_rows", "x.*")
    sets = written(sets, "sets")
    links = connected_components(find_links(df, sets, text, id_column))
    member = sets.join(links.withColumnRenamed("node", "_set"), "_set", "left").select("_set", "_first", "_rows", F.coalesce("component", "_set").alias("_component"))
    least = member.groupBy("_component").agg(F.min("_first").alias("component_id"), F.sum("_rows").alias("component_rows"))
    named = member.join(least, "_component").select("_set", "_component", "component_id", "component_rows")
    return rows.join(named, "_set", "left").select("_id", "_key", "n_shingles", "_component", "component_id", "component_rows")


def find_near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept`` (its id is the component's)."""
    component = F.when(F.col("_component").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    out = grouped_rows(df, id_column, text).select(F.col("_id").alias(id_column), "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without all but one of each component: the one with the smallest id.

    Only rows that have a near duplicate are shuffled.
    """
    several = grouped_rows(df, id_column, text).filter("component_rows > 1").select("_key", "_component").distinct()
    several = written(several, "near-duplicates")
    keyed = df.select(F.struct(*df.columns).alias("_row"), row_key(id_column, text).alias("_key"))
    keyed = keyed.withColumn("_hit", held_keys(several, "_key")("_key"))
    group = F.coalesce("_component", "_key")
    order = F.struct(F.col(f"_row.{id_column}").isNull(), F.col(f"_row.{id_column}"))
    best = keyed.filter("_hit").join(several, "_key", "left").groupBy(group).agg(F.min_by("_row", order).alias("_row"))
    return keyed.filter("not _hit").select("_row.*").unionByName(best.select("_row.*"))
