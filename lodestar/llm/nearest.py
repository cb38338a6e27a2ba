"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits a bounded sample by random directions at the median until its
leaves are small. Every vector of the table is then filed under its leaf of
each tree. A query walks all trees through one priority queue, the node
with the widest margin first, and is compared exactly with the vectors of the
leaves it reaches. How many leaves that takes depends on the vectors and on the
size of the table, so it is measured: some queries are compared with every
vector, and the places of their true neighbours in the queue are looked up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.common import Steps

#: A tree as arrays: direction, split value and the two children of each inner
#: node; a child below zero is leaf -child - 1.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]

#: Leaves hold more rows in a larger table once a tree has so many of them, as
#: each query is sent to every leaf it visits; but never more rows than a task holds.
LEAVES, MOST_ROWS = 400, 8192
#: Queries that one task compares with a leaf, on average.
GROUP = 20_000


def grow(sample: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """One tree over unit vectors, with at most ``leaf`` of the sample in a leaf."""
    directions, values, children = [], [], []
    leaves = 0
    work = [(np.arange(len(sample)), -1, 0)]
    while work:
        rows, parent, side = work.pop()
        direction = rng.standard_normal(sample.shape[1])
        at = sample[rows] @ direction
        split = float(np.median(at)) if len(rows) else 0.0
        left = at < split
        if len(rows) <= leaf or not left.any():
            leaves += 1
            name = -leaves
        else:
            name = len(values)
            directions.append(direction / np.linalg.norm(direction))
            values.append(split / np.linalg.norm(direction))
            children.append([0, 0])
            work += [(rows[left], name, 0), (rows[~left], name, 1)]
        if parent >= 0:
            children[parent][side] = name
    return np.array(directions).reshape(-1, sample.shape[1]), np.array(values), np.array(children, dtype=int).reshape(-1, 2)


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector."""
    directions, values, children = tree
    node = np.full(len(vectors), 0 if len(values) else -1)
    while len(open_ := np.flatnonzero(node >= 0)):
        at = node[open_]
        right = np.einsum("ij,ij->i", vectors[open_], directions[at]) >= values[at]
        node[open_] = children[at, right.astype(int)]
    return -node - 1


def search(forest: list[Tree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The first ``count`` (tree, leaf) that a queue shared by all trees comes to."""
    sides = [directions @ query - values for directions, values, _ in forest]
    queue = [(-np.inf, t, 0 if len(forest[t][1]) else -1) for t in range(len(forest))]
    found = []
    while queue and len(found) < count:
        margin, t, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[t][node]
            near, far = forest[t][2][node][:: 1 if side < 0 else -1]
            heapq.heappush(queue, (max(margin, abs(side)), t, far))
            node = near
        found.append((t, -node - 1))
    return found


def margins(tree: Tree, queries: np.ndarray) -> np.ndarray:
    """The margin at which ``search`` comes to every leaf, a row for each query."""
    directions, values, children = tree
    sides = queries @ directions.T - values
    at, out = np.zeros((len(values), len(queries))), np.zeros((len(values) + 1, len(queries)))
    for node, pair in enumerate(children):  # children come after their parents
        side = sides[:, node]
        for child, far in zip(pair, (side >= 0, side < 0)):
            (at if child >= 0 else out)[child if child >= 0 else -child - 1] = np.maximum(at[node], np.where(far, abs(side), 0))
    return out.T


def unit(vectors: pd.Series | list) -> np.ndarray:
    x = np.array([np.asarray(v, dtype=float) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sure_scores(queries: np.ndarray, seen: np.ndarray, k: int) -> np.ndarray:
    """What the ``k`` nearest of every query reach at least, as ``k`` vectors of
    the sample besides the query itself do."""
    if len(seen) <= k:
        return np.full(len(queries), -2.0)
    return np.partition(queries @ seen.T, -k - 1, axis=1)[:, -k - 1] - 1e-9


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    a, b = np.asarray(a, float), np.asarray(b, float)
    return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def leaves_needed(
    filed: DataFrame, forest: list[Tree], query_ids: list[int], queries: np.ndarray, seen: np.ndarray, k: int, recall: float
) -> int:
    """How many leaves a search must visit to find the share ``recall`` of the
    ``k`` true neighbours of ``queries`` among all vectors of ``filed``."""
    least = sure_scores(queries, seen, k)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = unit(b.column(0).to_numpy(zero_copy_only=False))
                close = queries @ x.T
                best = np.argpartition(-close, min(k, len(x) - 1), axis=1)[:, : k + 1]
                i, j = np.nonzero(np.take_along_axis(close, best, axis=1) >= least[:, None])
                rows = best[i, j]
                leaves = np.array([leaves_of(tree, x[rows]) for tree in forest]).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(i, pa.int32()), pa.array(close[i, rows]), b.column(1).take(pa.array(rows)), pa.array(list(leaves), pa.list_(pa.int32()))],
                    ["query", "score", "ids", "leaves"],
                )

    found = filed.select("v", "ids").mapInArrow(closest, "query int, score double, ids array<bigint>, leaves array<int>")
    own = F.element_at(F.array(*[F.lit(i).cast("bigint") for i in query_ids]), F.col("query") + 1)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    found = found.select("query", "score", F.explode("ids").alias("vec_id"), "leaves").where(F.col("vec_id") != own)
    true = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "leaves").collect()
    reached = [margins(tree, queries) for tree in forest]
    order = np.sort(np.concatenate(reached, axis=1), axis=1)
    needed = sorted(
        int(np.searchsorted(order[r.query], min(m[r.query, leaf] for m, leaf in zip(reached, r.leaves)), "right")) for r in true
    )
    return max(len(forest), needed[int(np.ceil(recall * len(needed))) - 1] if needed else 0)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 6, leaf_rows: int = 128, recall: float = 0.95,
    checked: int = 256, sample: int = 20_000, seed: int = 11,
) -> DataFrame:
    """The ``k`` vectors of greatest cosine found for every query.

    ``vectors`` and ``queries`` have vec_id and embedding. Returns query_id, rank
    (from 1), vec_id and score, ties to the smaller vec_id; a query is never its
    own neighbour. Vectors that are NULL, zero, hold NULL or non-finite
    components or have another length than most take no part. Equal vectors
    are filed once, with the ``k`` + 1 smallest vec_ids, as no others can rank.

    The trees are fitted on at most ``sample`` vectors; all are filed. The sample
    also tells how near the neighbours of a query are at least, so leaves return
    only vectors that can rank. Each query
    searches as many leaves as find the share ``recall`` of the true neighbours
    of ``checked`` queries, which are compared with all vectors."""
    spark = vectors.sparkSession
    steps = Steps(spark, "nearest")
    exact = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select("vec_id", exact.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & whole)
    asked = queries.select(F.col("vec_id").alias("query_id"), exact.alias("v")).where(F.col("query_id").isNotNull() & F.col("v").isNotNull() & whole)
    shape = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    out = "query_id bigint, rank int, vec_id bigint, score double"
    if shape is None:
        return spark.createDataFrame([], out)
    width, n = shape
    first = Window.partitionBy("v").orderBy("vec_id")
    same = rows.where(F.size("v") == width).distinct().withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k + 1)
    filed = steps.cut(same.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    drawn = filed.orderBy(F.xxhash64("v", F.lit(seed))).limit(sample).collect()
    seen = unit([r.v for r in drawn])
    rng = np.random.default_rng(seed)
    leaf_rows = max(leaf_rows, min(n // LEAVES, MOST_ROWS))
    forest = [grow(seen, max(4, round(leaf_rows * len(seen) / n)), rng) for _ in range(trees)]
    asked = asked.where(F.size("v") == width).distinct()
    tried = asked.orderBy(F.xxhash64("query_id", F.lit(seed)), "query_id").limit(checked).collect()
    if not tried:
        return spark.createDataFrame([], out)
    visited = leaves_needed(filed, forest, [q.query_id for q in tried], unit([q.v for q in tried]), seen, k, recall)
    slices = 1 + asked.count() * visited // (GROUP * sum(len(values) + 1 for _, values, _ in forest))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = unit(b.column(0).to_numpy(zero_copy_only=False))
                for t, tree in enumerate(forest):
                    leaf = pa.array(leaves_of(tree, x), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), t), pa.int32()), leaf, b.column(0), b.column(1)], ["tree", "leaf", "v", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 64):
                part = b.slice(at, 64)
                if part.num_rows:
                    x = unit(part.column(1).to_numpy(zero_copy_only=False))
                    found = [search(forest, q, visited) for q in x]
                    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                    trees_, leaves = np.array([x for f in found for x in f]).T
                    take = pa.array(row)
                    yield pa.RecordBatch.from_arrays([pa.array(trees_, pa.int32()), pa.array(leaves, pa.int32()), part.column(0).take(take), part.column(1).take(take), pa.array(sure_scores(x, seen, k)[row])], ["tree", "leaf", "query_id", "v", "least"])

    def best_drawn(queries: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest vectors of the sample, so that every query has its ``k`` whatever its leaves hold."""
        for part in queries:
            found = []
            for query, v, close in zip(part.query_id, part.v, unit(part.v) @ seen.T if len(part) else []):
                near = np.flatnonzero(close >= (np.partition(close, -k - 1)[-k - 1] if len(close) > k else -2) - 1e-12)
                best = heapq.nsmallest(k, ((-round(close[j], 12), i, j) for j in near for i in drawn[j].ids if i != query))
                found += [(query, i, cosine(drawn[j].v, v)) for _, i, j in best]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def compare(key: tuple, held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """At most ``k`` vectors of a leaf for every query, and only those that the sample doesn't rule out."""
        found = []
        if len(held) and len(asked):
            x, ids = unit(held.v), held.ids.to_list()
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                close = unit(part.v) @ x.T
                edge = part.least.to_numpy()
                if len(x) > k:
                    edge = np.maximum(edge, np.partition(close, -k - 1, axis=1)[:, -k - 1])
                near = close >= edge[:, None] - 1e-12
                for i in np.flatnonzero(near.any(axis=1)):
                    query = part.query_id.iat[i]
                    # of equally near ones, those with the smallest vec_ids can rank
                    best = heapq.nsmallest(k, ((-round(close[i, j], 12), v, j) for j in np.flatnonzero(near[i]) for v in ids[j] if v != query))
                    found += [(query, v, cosine(held.v.iat[j], part.v.iat[i])) for _, v, j in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    held = filed.select("v", "ids").mapInArrow(file, "tree int, leaf int, v array<double>, ids array<bigint>")
    asked = asked.repartition("query_id")
    known = asked.mapInPandas(best_drawn, "query_id bigint, vec_id bigint, score double")
    asked = asked.mapInArrow(ask, "tree int, leaf int, query_id bigint, v array<double>, least double")
    if slices > 1:
        held = held.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        asked = asked.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int"))
    keys = ["tree", "leaf", "slice"][: 3 if slices > 1 else 2]
    scored = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "query_id bigint, vec_id bigint, score double").union(known)
    scored = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
