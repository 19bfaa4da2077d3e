"""Intermediate tables in the shared folder, and connected components of links."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet into a new folder of the shared working folder, and read them back.

    Later steps read the files, so a lost executor costs no recomputation.  The
    folder stays until the working folder is cleared, since results may still
    read it.
    """
    path = f"{work_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Forest:
    """Union-find over whole numbers; the smallest member stands for its set."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def union(self, a: int, b: int) -> bool:
        """Join two sets; False if they were one already."""
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
            self.parent.setdefault(min(a, b), min(a, b))
        return a != b

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every member but the smallest of each set, and that smallest."""
        found = [(x, self.find(x)) for x in list(self.parent)]
        found = [p for p in found if p[0] != p[1]]
        return (np.array([p[0] for p in found], np.int64), np.array([p[1] for p in found], np.int64))


def _contracted(links: DataFrame) -> DataFrame:
    """The same components with one link per node and task."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                forest.union(a, b)
            if len(forest.parent) > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest.links()], schema=schema)
                forest = Forest()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest.links()], schema=schema)

    return links.mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node`` and ``component``, itself included.

    ``links`` has columns ``a`` and ``b``; repeated links, both directions and
    loops are fine, and nodes without a link are not returned.  Alternating
    star steps move every node's links to ever smaller neighbours until each
    component is one star: no node then has two smaller ones, or a smaller and
    a larger one.  A node with very many links is pre-aggregated, and
    its joins may be split.
    """
    edges = stored(_contracted(links.where("a <> b").select("a", "b")), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        # Every link of `large` points to a smaller node.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = stored(_contracted(small.union(least.select("a", F.col("least").alias("b")))), "links")
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs")).union(
            edges.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs"))
        if ends.where("ups + downs > 1").isEmpty():
            break
    centres = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
