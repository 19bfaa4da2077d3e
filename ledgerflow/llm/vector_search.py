"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards, and a KD-tree is built over each: median splits,
with a tight bounding box at every node.  A query walks a tree best-first, by
the highest inner product that a box can hold.  It first searches its own
shard; the k-th best score found there goes along to the other shards, which
skip every box that cannot reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import stored
from ledgerflow.llm.vectors import packed, unpacked, usable

#: Vectors in a shard and queries in a block, on average, and vectors in a leaf.
SHARD, QUERIES, LEAF = 8192, 4096, 256
SCALE = 256
FOUND = "query_id long, vec_id long, score long"


def whole_steps(values: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of each component, in double precision."""
    return np.floor(SCALE * values.astype(np.float64))


class BoxTree:
    """A KD-tree whose nodes know their bounding box and smallest id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        self.first: list[int] = []
        low, high = [], []
        todo = [(np.arange(len(ids)), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            inside = self.points[rows]
            low.append(inside.min(0))
            high.append(inside.max(0))
            node = len(self.rows)
            self.first.append(int(self.ids[rows[0]]))
            self.children.append(None)
            self.rows.append(rows)
            if parent >= 0:
                self.children[parent] = (*self.children[parent][:side], node, *self.children[parent][side + 1:])
            width = high[-1] - low[-1]
            if len(rows) > LEAF and width.max() > 0:
                half = np.argpartition(inside[:, width.argmax()], len(rows) // 2)
                self.rows[node], self.children[node] = None, (-1, -1)
                todo += [(np.sort(rows[half[:len(rows) // 2]]), node, 0), (np.sort(rows[half[len(rows) // 2:]]), node, 1)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float) -> list[tuple]:
        """Up to ``k`` best (score, id) of at least ``least``, the query's own row aside; ties go to smaller ids."""
        best: list[tuple[float, int]] = []
        queue = [(-bounds[0], self.first[0], 0)]
        while queue:
            bound, first, node = heappop(queue)
            if -bound < least or len(best) == k and (bound, first) >= (-best[-1][0], best[-1][1]):
                if -bound < least or -bound < best[-1][0]:
                    break
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heappush(queue, (-bounds[child], self.first[child], child))
                continue
            rows = self.rows[node]
            scores = self.points[rows] @ query
            good = np.flatnonzero((scores >= least) & (self.ids[rows] != query_id))
            if len(good) > k:
                cut = np.partition(scores[good], len(good) - k)[len(good) - k]
                ahead = good[scores[good] > cut]
                good = np.concatenate([ahead, good[scores[good] == cut][:k - len(ahead)]])
            best = sorted(best + list(zip(scores[good].tolist(), self.ids[rows[good]].tolist())),
                          key=lambda x: (-x[0], x[1]))[:k]
            if len(best) == k:
                least = max(least, best[-1][0])
        return best


def _search_shard(k: int):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(queries):
            tree = BoxTree(points["vec_id"].to_numpy(np.int64), unpacked(points["steps"], "f8"))
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                vectors = unpacked(part["steps"], "f8")
                for i, q, b, least in zip(part["vec_id"].tolist(), vectors, tree.bounds(vectors), part["least"].tolist()):
                    found += [(i, v, s) for s, v in tree.search(i, q, b, k, least)]
        out = pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
        return out.assign(score=np.clip(out["score"].astype(float), -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64))
    return search


def highest_products(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row, its own aside.

    Components become ``floor(256 * x)`` first.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores are ranked by smaller
    ``vec_id``, and a query with fewer candidates has fewer rows.  Vectors that
    are null or empty, or hold null or non-finite components, take no part;
    vectors of different lengths are not compared.  Rows that repeat a
    ``vec_id`` count once, with the smallest vector.  Products are exact up to
    2**53 and stop at the limits of a long.
    """
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("asked"), packed(batch.column("vector"), whole_steps),
                 batch.column("vector").value_lengths()], names=["vec_id", "asked", "steps", "width"])

    chosen = rows.select(F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("asked"),
                         F.col("embedding").alias("vector")).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    chosen = chosen.groupBy("vec_id").agg(F.max("asked").alias("asked"), F.min("vector").alias("vector"))
    points = stored(chosen.mapInArrow(steps, "vec_id long, asked boolean, steps binary, width int"), "steps")
    total, asked = points.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, round(total / SHARD)), max(1, -(-asked // QUERIES))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = points.where("asked").withColumn("block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)))
    keys = ("width", "shard", "block")
    tree_side = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(asking: DataFrame) -> DataFrame:
        # Aliases keep the columns of the two sides apart, which come from one table.
        return (tree_side.select(*[F.col(c).alias(c) for c in (*keys, "vec_id", "steps")]).groupBy(*keys)
                .cogroup(asking.select(*keys, "vec_id", "steps", "least").groupBy(*keys))
                .applyInPandas(_search_shard(k), FOUND))

    home = stored(search(queries.withColumn("least", F.lit(float("-inf")))), "home")
    least = home.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"), lambda s: s != F.col("shard"))
    away = queries.join(least, F.col("vec_id") == F.col("query_id"), "left").withColumn("shard", F.explode(others))
    away = away.withColumn("least", F.coalesce(F.col("kth").cast("double"), F.lit(float("-inf"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.union(search(away)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
