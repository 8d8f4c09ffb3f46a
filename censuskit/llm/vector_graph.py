"""Near-duplicate vectors by searching a flat, robustly pruned neighbour graph.

Vectors are linked when their cosine reaches a threshold and they belong to the same
group.  Equal vectors of a group are one node.  The graph is built on shards: every
vector joins the shards of its nearest pivots, a shard finds each member's neighbours,
and pruning keeps a neighbour only if no closer one lies much nearer to it.  The lists
that a vector got in different shards are united.

The search takes every vector as a query.  It walks greedily from the nearest medoid of
a shard, and from the vector's own list, and then expands over everything within a
range slightly wider than the threshold.  What it finds is verified in double precision.
Neighbouring shards form regions that fit one task.  A region with more vectors than
that is dealt out in blocks, and each block of queries searches each block of the graph,
so a hot group never meets in one task.  An audit compares the links of some vectors with all
vectors of their group; below the wanted recall the search is repeated with more shards per vector.

Pivots are a bounded sample: about one vector in ``SHARD``, at most some ``PIVOTS``.

Defined results: vectors that are null, empty or zero, that hold null or non-finite
components, or whose group is null have no links; vectors of different lengths have none
with each other; rows with equal ids are separate vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censuskit.llm.components import connected_components
from censuskit.llm.shared import written

SHARD, PIVOTS, REGION = 500, 1 << 14, 8192
DEGREE, FAR, SPREAD, BEAM = 24, 8, 1.2, 12
REACH = 0.05  # how far below the threshold the range search still expands
AUDITED, RECALL = 200, 0.98
OVERLAPS = (3, 9, 27)  # shards per vector, tried in turn


def matrix(column: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    x = np.stack(column.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def prune(x: np.ndarray, seed: int = 3) -> np.ndarray:
    """Neighbours (row numbers, -1 for none) of every unit vector: diverse near ones and some far ones."""
    n = len(x)
    cosine = (x @ x.T).astype(np.float32)
    np.fill_diagonal(cosine, -2)
    wide = min(n - 1, 3 * DEGREE)
    near = np.argpartition(-cosine, wide - 1, axis=1)[:, :wide] if wide else np.zeros((n, 0), np.int64)
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, 1), axis=1, kind="stable"), 1)
    away = np.maximum(2 - 2 * np.take_along_axis(cosine, near, 1), 0)  # squared distances
    rows, alive, kept = np.arange(n), np.ones(near.shape, bool), []
    for _ in range(min(DEGREE, wide)):
        first = alive.argmax(axis=1)
        pick = np.where(alive[rows, first], near[rows, first], -1)
        kept.append(pick)
        between = np.maximum(2 - 2 * cosine[pick[:, None], near], 0)
        alive &= (SPREAD**2 * between > away) | (pick < 0)[:, None]
        alive[rows, first] = False
    far = np.random.default_rng(seed).integers(0, n, (n, FAR))
    return np.column_stack([*kept, far])


def _built(pdf: pd.DataFrame) -> pd.DataFrame:
    """Both directions of every edge of a shard, as lists per node; ``medoid`` marks its central vector."""
    x, node = matrix(pdf["vector"]), pdf["node"].to_numpy()
    links = prune(x)
    a, b = np.repeat(np.arange(len(x)), links.shape[1]), links.ravel()
    a, b = a[(b >= 0) & (a != b)], b[(b >= 0) & (a != b)]
    back = np.random.default_rng(5).permutation(len(a))  # of a hub's many incoming edges some are kept
    back = back[np.argsort(b[back], kind="stable")]
    turn = np.arange(len(back)) - np.searchsorted(b[back], b[back])
    back = back[turn < DEGREE]
    source, target = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    order = np.argsort(source, kind="stable")
    lists = np.split(node[target[order]], np.searchsorted(source[order], np.arange(1, len(x))))
    medoid = np.zeros(len(x), bool)
    medoid[(x @ x.mean(axis=0)).argmax()] = True
    return pd.DataFrame({"node": node, "near": lists, "medoid": medoid})


class Graph:
    """Nodes of one block with their united lists, as one padded matrix of row numbers."""

    def __init__(self, pdf: pd.DataFrame):
        pdf = pdf.sort_values("node").reset_index(drop=True)
        self.node, self.x, self.rows = pdf["node"].to_numpy(), matrix(pdf["vector"]), pdf["n"].to_numpy()
        self.medoids = np.flatnonzero(pdf["medoid"]) if pdf["medoid"].any() else np.zeros(1, np.int64)
        size = pdf["near"].map(len).to_numpy()
        flat = np.concatenate([np.asarray(v, np.int64) for v in pdf["near"]]) if size.sum() else np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.node, flat), len(pdf) - 1)
        at[self.node[at] != flat] = -1  # neighbours outside this block
        self.near = np.full((len(pdf), max(int(size.max()), 1)), -1)
        self.near[np.repeat(np.arange(len(pdf)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = at

    def _look(self, query: np.ndarray, x: np.ndarray, found: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, unseen neighbours of the rows ``found`` and their cosines."""
        query, near = np.repeat(query, self.near.shape[1]), self.near[found].ravel()
        new = (near >= 0) & ~seen[query, near]
        query, near = np.divmod(np.unique(query[new] * len(self.x) + near[new]), len(self.x))
        seen[query, near] = True
        cosine = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", x[query[i : i + 65536]], self.x[near[i : i + 65536]]) for i in range(0, len(near), 65536))])
        return query, near, cosine

    def search(self, x: np.ndarray, node: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) within the threshold, from the nearest medoid and the query's own row."""
        q, n = len(x), len(self.x)
        seen = np.zeros((q, n), bool)
        start = self.medoids[(x @ self.x[self.medoids].T).argmax(axis=1)]
        own = np.minimum(np.searchsorted(self.node, node), n - 1)
        own = np.where(self.node[own] == node, own, start)
        beam = np.column_stack([start, own, np.full((q, BEAM - 2), -1)])
        seen[np.arange(q)[:, None], beam[:, :2]] = True
        score = np.column_stack([np.einsum("ij,ij->i", x, self.x[beam[:, i]]) for i in (0, 1)] + [np.full((q, BEAM - 2), -2.0)])
        reached = [(np.repeat(np.arange(q), 2), beam[:, :2].ravel(), score[:, :2].ravel())]
        closed = beam < 0
        while not closed.all():  # greedy walk: open the best entry of each beam
            rows = np.flatnonzero(~closed.all(axis=1))
            best = np.where(closed[rows], -3, score[rows]).argmax(axis=1)
            closed[rows, best] = True
            query, near, cosine = self._look(rows, x, beam[rows, best], seen)
            reached.append((query, near, cosine))
            order = np.lexsort((-cosine, query))
            query, near, cosine = query[order], near[order], cosine[order]
            turn = np.arange(len(query)) - np.searchsorted(query, query)
            query, near, cosine, turn = (v[turn < BEAM] for v in (query, near, cosine, turn))
            more, at = np.full((q, BEAM), -2.0), np.full((q, BEAM), -1)
            more[query, turn], at[query, turn] = cosine, near
            both = np.column_stack([score, more])
            top = np.argsort(-both, axis=1, kind="stable")[:, :BEAM]
            beam, closed = (np.take_along_axis(np.column_stack(v), top, 1) for v in ((beam, at), (closed, at < 0)))
            score = np.take_along_axis(both, top, 1)
        hits = []
        while reached:  # range search: open everything in reach
            query, near, cosine = reached.pop()
            hits.append((query * n + near)[cosine >= threshold])
            wide = np.flatnonzero(cosine >= threshold - REACH)
            reached += [self._look(query[part], x, near[part], seen) for part in np.split(wide, range(1 << 15, len(wide), 1 << 15)) if len(part)]
        return np.divmod(np.unique(np.concatenate(hits)), n)


def _hang(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of linked elements; every element points to its component's first."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _searched(threshold: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        """Per query: rows linked in this block, and one element of its component."""
        if queries.empty or nodes.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []}, dtype="int64")
        graph, x, node = Graph(nodes), matrix(queries["vector"]), queries["node"].to_numpy()
        elements = np.unique(np.concatenate([graph.node, node]))
        mine, theirs = np.searchsorted(elements, node), np.searchsorted(elements, graph.node)
        links, root = np.zeros(len(x), np.int64), np.arange(len(elements))
        for i in range(0, len(x), 512):
            query, found = graph.search(x[i : i + 512], node[i : i + 512], threshold)
            query += i
            np.add.at(links, query, graph.rows[found])
            root = _hang(root, mine[query], theirs[found])
        return pd.DataFrame({"node": node, "links": links, "other": elements[root[mine]]})

    return run


def _pivots(nodes: DataFrame, count: int) -> dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]:
    """Per group that fills more than one shard: its pivots and each pivot's region."""
    shard = max(SHARD, -(-count // PIVOTS))
    sizes = nodes.groupBy("group").agg(F.count("*").alias("size")).filter(F.col("size") > shard)
    share = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    rows = nodes.join(sizes, "group").filter(share < shard**-1.0).select("group", "size", "node", "vector").toPandas()  # about PIVOTS at most
    out = {}
    for group, part in rows.sort_values("node").groupby("group"):
        x = matrix(part["vector"])
        regions = max(1, min(len(x), round(2 * part["size"].iloc[0] / REGION)))
        out[group] = (x.astype(np.float32), (x @ x[:regions].T).argmax(axis=1))
    return out


def _placed(nodes: DataFrame, overlap: int, count: int) -> DataFrame:
    """Add the numbers of each vector's nearest shards, nearest first, and of their regions."""
    shared = nodes.sparkSession.sparkContext.broadcast(_pivots(nodes, count))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots = shared.value
        for pdf in batches:
            shards, regions = np.empty(len(pdf), object), np.empty(len(pdf), object)
            for group, at in pdf.groupby("group").indices.items():
                if group in pivots:
                    x, region = pivots[group]
                    near = np.argsort(-(matrix(pdf["vector"].iloc[at]).astype(np.float32) @ x.T), axis=1, kind="stable")[:, :overlap]
                    for i, row in zip(at, near):
                        shards[i], regions[i] = row, list(dict.fromkeys(region[row].tolist()))
                else:
                    for i in at:
                        shards[i] = regions[i] = [0]
            yield pdf.assign(shards=shards, regions=regions)

    fields = [*nodes.schema.fields, *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("shards", "regions"))]
    return nodes.mapInPandas(run, T.StructType(fields))


def _sizes(df: DataFrame, place: str, limit: int) -> DataFrame:
    """``blocks``: how many blocks of about ``limit`` nodes each place of a group needs."""
    return df.groupBy("group", place).agg(F.ceil(F.count("*") / limit).cast("int").alias("blocks"))


def _block(salt: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.col("blocks")).cast("int")


def search_graph(nodes: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """Per node its linked rows (``links``, itself included) and components' elements (``others``)."""
    placed = written(_placed(nodes, overlap, nodes.count()), "placed-vectors")
    members = placed.select("group", "node", "vector", F.explode("shards").alias("shard"))
    lists = members.join(_sizes(members, "shard", 4 * SHARD), ["group", "shard"]).withColumn("block", _block(2)).groupBy("group", "shard", "block").applyInPandas(_built, "node long, near array<long>, medoid boolean")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.max("medoid").alias("medoid"))
    graph = written(placed.join(united, "node"), "vector-graph")
    inside = graph.withColumn("region", F.explode("regions"))
    sizes = written(_sizes(inside, "region", 2 * REGION), "region-sizes")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    homes = placed.withColumn("region", F.col("regions")[0]).join(sizes, ["group", "region"])
    queries = homes.select("group", "region", _block(3).alias("asking"), every.alias("asked"), "node", "vector")
    targets = inside.join(sizes, ["group", "region"]).select("group", "region", every.alias("asking"), _block(3).alias("asked"), "node", "vector", "n", "near", "medoid")
    keys = ["group", "region", "asking", "asked"]
    found = queries.groupBy(*keys).cogroup(targets.groupBy(*keys)).applyInPandas(_searched(threshold), "node long, links long, other long")
    return written(found.groupBy("node").agg(F.sum("links").alias("links"), F.collect_set("other").alias("others")), "vector-links")


def audit(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of the true links of ``AUDITED`` vectors that was found; most of them are vectors with links."""
    order = F.xxhash64("node", F.lit(4))
    joined = nodes.join(links, "node").select("group", "node", "vector", "links", (F.col("links") > F.col("n")).alias("linked"))
    some = joined.filter("linked").orderBy(order).limit(AUDITED // 2).unionByName(joined.orderBy(order).limit(AUDITED // 2)).toPandas().drop_duplicates("node")
    if some.empty:
        return 1.0
    shared = nodes.sparkSession.sparkContext.broadcast({g: matrix(p["vector"]) for g, p in some.groupby("group")})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for pdf in batches:
            for group, part in pdf.groupby("group"):
                if group in shared.value:
                    total += int(((matrix(part["vector"]) @ shared.value[group].T >= threshold) * part["n"].to_numpy()[:, None]).sum())
        yield pd.DataFrame({"total": [total]})

    true = nodes.select("group", "vector", "n").mapInPandas(count, "total long").agg(F.sum("total")).first()[0]
    return float(some["links"].sum() / true)


def find_near_vectors(df: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector: str = "embedding", group: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links`` (other rows linked with it), ``component_id``, ``kept`` and the audited ``recall``."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & F.exists(vector, lambda x: x != 0) & F.col(group).isNotNull()
    place = F.concat_ws(":", F.size(vector), F.col(group).cast("string"))
    rows = df.select(F.col(id_column).alias("id"), F.when(sound, F.xxhash64(place, vector)).alias("node"), place.alias("group"), F.col(vector).alias("vector"))
    alike = rows.filter("node is not null").groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.first("group").alias("group"), F.first("vector").alias("vector"))
    alike = written(alike, "distinct-vectors")
    nodes = alike.select("group", "node", "vector", "n")
    for overlap in OVERLAPS:
        links = search_graph(nodes, threshold, overlap)
        recall = audit(nodes, links, threshold)
        if recall >= RECALL:
            break
    edges = links.select(F.col("node").alias("a"), F.explode("others").alias("b"))
    member = alike.select("node", "first").join(links.select("node", "links"), "node").join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = member.join(least, "component").filter("links > 1").select("node", "links", "component_id")
    alone = F.col("component_id").isNull() & (F.col("links").isNull() | (F.col("links") <= 1))
    out = rows.select("id", "node").join(linked, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"), F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
    return out.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))).withColumn("recall", F.lit(recall))
