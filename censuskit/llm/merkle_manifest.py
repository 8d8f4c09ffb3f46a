"""Merkle manifest of a dataset: hash trees whose nodes are labelled with leaf intervals.

Rows are the leaves of one tree per group, in order of their id; the trees' roots are
the leaves of a last tree.  A node hashes up to ``FANOUT`` consecutive nodes below it and
carries the interval of leaf ranks that it covers, so a node's ancestors are the nodes
whose intervals contain its own, and its siblings cover the rest of its parent's interval.

Levels are bucketed: ``levels`` of them (``LEVELS`` by default) at a time are hashed, and later joined, in
pieces of at most ``FANOUT ** levels`` nodes.  Each bucket of levels has that many times
fewer nodes than the one below it, so the work grows with the rows and no piece with a group.

Defined results: null values hash as ``-``, others as their length in bytes, a colon and
their text; a null group is a group of its own and comes first; rows of equal ids are
ordered by their leaf; a group of one row has its leaf as root; an empty table has no
trees and no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censuskit.llm.shared import written

FANOUT, LEVELS = 2, 12
PATH = "array<struct<before:string,after:string>>"
STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])
NODE = "tree string, level int, lo long, hi long, node string"


def leaf_hash(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each with its length."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(df: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``lo``: each row's rank in its tree, from 0.  A range sort and one row per partition and tree."""
    placed = written(df.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("_at", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("_at", 33)
    parts = placed.groupBy(tree, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(tree, "_part", (before - F.col("_first")).alias("_shift"))
    return placed.withColumn("_part", part).join(starts, [tree, "_part"]).withColumn("lo", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _grown(rise: int) -> Callable[[pa.Table], pa.Table]:
    """Nodes on the next ``rise`` levels above one piece of a level; ``whole`` tells that the piece is its whole tree's level."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("lo")
        lo, hi, node = table["lo"].to_numpy(), table["hi"].to_numpy(), table["node"].to_pylist()
        tree, level, whole = (table[c][0].as_py() for c in ("tree", "level", "whole"))
        made: list[tuple[int, np.ndarray, np.ndarray, list[str]]] = []
        for up in range(1, rise + 1):
            if whole and len(node) == 1:
                break
            first = np.arange(0, len(node), FANOUT)
            node = [sha256("".join(node[i : i + FANOUT]).encode()).hexdigest() for i in first.tolist()]
            lo, hi = lo[first], hi[np.minimum(first + FANOUT, len(hi)) - 1]
            made.append((level + up, lo, hi, node))
        rows = sum(len(n) for *_, n in made)
        levels, los, his = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([np.full(len(n), v) for v, *_, n in made], [m[1] for m in made], [m[2] for m in made]))
        return pa.table({"tree": pa.array([tree] * rows, pa.string()), "level": pa.array(levels, pa.int32()), "lo": los, "hi": his, "node": pa.array([x for *_, n in made for x in n], pa.string())})

    return run


def _piece(top: int) -> Column:
    """Piece that a leaf rank belongs to: the leaves below one node of level ``top``."""
    return F.expr(f"lo div {FANOUT**top}L")


def grow(leaves: DataFrame, levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """From leaves (``tree``, ``lo``, ``node``): the inner nodes of each bucket of levels, and per tree its root and size ``n``."""
    sizes = written(leaves.groupBy("tree").agg(F.count("*").alias("n")), "tree-sizes")
    largest, level = sizes.agg(F.max("n")).first()[0] or 0, 0
    base = leaves.select("tree", F.lit(0).alias("level"), "lo", (F.col("lo") + 1).alias("hi"), "node")
    roots, buckets = base.join(sizes.filter("n = 1"), "tree").select("tree", "node", "n"), []
    while largest > FANOUT**level:
        whole = (F.col("n") <= FANOUT**(level + levels)).alias("whole")
        rows = base.join(sizes.filter(F.col("n") > FANOUT**level), "tree").select(*base.columns, whole)
        buckets.append(written(rows.groupBy("tree", _piece(level + levels).alias("piece")).applyInArrow(_grown(levels), NODE), "tree-nodes"))
        roots = roots.unionByName(buckets[-1].join(sizes, "tree").filter("lo = 0 and hi = n").select("tree", "node", "n"))
        level += levels
        base = buckets[-1].filter(F.col("level") == level)
    return buckets, written(roots, "tree-roots")


def _traced(below: pa.Table, above: pa.Table) -> pa.Table:
    """Path to the root of every node of a piece, by containment in the intervals above it."""
    below = below.sort_by("lo")
    lo, child = below["lo"].to_numpy(), below["node"].to_pylist()
    outer = above.filter(pc.is_valid(above["path"]))["path"].to_pylist()[0]
    inner = above.filter(pc.is_valid(above["node"])).sort_by([("level", "ascending"), ("lo", "ascending")])
    levels, los, his = (inner[c].to_numpy() for c in ("level", "lo", "hi"))
    names, children, steps = np.array(inner["node"].to_pylist(), object), lo, []
    for up in np.unique(levels):
        start, end = los[levels == up], his[levels == up]
        own = np.searchsorted(children, lo, "right") - 1
        parent = np.searchsorted(start, lo, "right") - 1
        first, last = np.searchsorted(children, start)[parent], np.searchsorted(children, end)[parent]
        # What the parent covers beside the own interval: the siblings on both sides.
        steps.append([["".join(child[a:b]) for a, b in zip(x.tolist(), y.tolist())] for x, y in ((first, own), (own + 1, last))])
        children, child = start, names[levels == up].tolist()
    steps += [[[step[side]] * len(lo) for side in ("before", "after")] for step in outer]
    sides = [pa.array([x for row in zip(*(s[i] for s in steps)) for x in row], pa.string()) for i in (0, 1)]
    pairs = pa.StructArray.from_arrays(sides, ["before", "after"])
    path = pa.ListArray.from_arrays(pa.array(np.arange(len(lo) + 1) * len(steps), pa.int32()), pairs)
    return below.drop_columns(["piece"]).append_column("path", path)


def trace(leaves: DataFrame, buckets: list[DataFrame], roots: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add to every leaf its ``path``: per level the hashes before and after it under the same parent.

    ``roots`` holds each tree's size ``n`` and the ``path`` from its root upwards.
    """
    known = None
    for number in range(len(buckets) - 1, -1, -1):
        level = number * levels
        tops = roots.filter((F.col("n") > FANOUT**level) & (F.col("n") <= FANOUT**(level + levels))).select("tree", F.lit(0).cast("long").alias("lo"), "path")
        tops = tops if known is None else tops.unionByName(known)
        above = buckets[number].withColumn("path", F.lit(None).cast(PATH)).unionByName(tops, allowMissingColumns=True).withColumn("piece", _piece(level + levels))
        base = buckets[number - 1].filter(F.col("level") == level).select("tree", "lo", "node") if number else leaves
        below = base.join(roots.filter(F.col("n") > FANOUT**level).select("tree"), "tree").select(*base.columns, _piece(level + levels).alias("piece"))
        schema = T.StructType([*below.drop("piece").schema.fields, T.StructField("path", T.ArrayType(STEP))])
        known = below.groupBy("tree", "piece").cogroup(above.groupBy("tree", "piece")).applyInArrow(_traced, schema)
        known = known if number == 0 else written(known.select("tree", "lo", "path"), "tree-paths")
    alone = leaves.join(roots.filter("n = 1").select("tree", "path"), "tree").select(*leaves.columns, "path")
    return alone if known is None else alone.unionByName(known)


def prove(df: DataFrame, values: list[str], group: str, id_column: str, keep: list[str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Columns ``keep`` (default: all) of every row with its proof of membership.

    Adds ``leaf``, ``subroot`` (the root of its group), ``root`` and ``path``, with which
    ``fold`` recomputes the root from a leaf.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("leaf", "subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # a null group sorts first
    hashed = written(df.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf_hash(*values).alias("node"), F.struct(*kept).alias("row")), "leaves")
    leaves = written(ranked(hashed, "tree", ["id", "node"]).drop("id"), "leaves")
    buckets, subroots = grow(leaves, levels)
    tops = ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", F.col("n").alias("size")), "tree", ["name"])
    top_buckets, top = grow(tops, levels)
    top = top.withColumn("path", F.array().cast(PATH))
    traced = written(trace(tops, top_buckets, top, levels).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), F.col("size").alias("n"), "path"), "subroots")
    found = trace(leaves, buckets, traced, levels).join(traced.select("tree", "subroot"), "tree")
    return found.crossJoin(F.broadcast(top.select(F.col("node").alias("root")))).select("row.*", F.col("node").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf and the path beside it."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings_hash(path: Column | str = "path") -> Column:
    """Hash of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
