"""Hard negatives for contrastive training: near rows of other labels that are clearly less near than the positives.

Anchors are compared with all rows, one bounded block of anchors at a time.
Each vector is stored with a summary: the mean and the deviation of every
segment of its components.  The inner product of two segments lies within the
product of their deviations around the product of their means.  Coarse segments
are tried first; only rows and anchors that some pair still needs are refined,
and what the finest segments leave open is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import stored
from ledgerflow.llm.vector_search import whole_steps
from ledgerflow.llm.vectors import packed, unpacked, usable

#: Anchors in a block on average, anchors and rows that are compared at once, and segments by level of refinement.
BLOCK, ANCHORS, ROWS = 4096, 512, 4096
LEVELS = (1, 4, 16)
#: Share of a product that rounding may add to a bound.
SLACK = 1e-12


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both scaled so that their products need no segment lengths."""
    width = vectors.shape[1]
    starts = np.unique(np.arange(segments) * width // segments)
    sizes = np.diff(np.append(starts, width))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    beside = vectors - np.repeat(means, sizes, axis=1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(beside * beside, starts, axis=1))


def open_products(anchors: np.ndarray, rows: np.ndarray, levels: list[tuple], wanted: Callable) -> Iterator[tuple]:
    """Exact products of the anchors and rows that summaries leave open: their places and the matrix of scores.

    ``levels`` has the summaries of anchors and rows by level.  ``wanted`` takes
    places of anchors, places of rows, and the lowest and highest possible
    products, and tells which pairs are of interest.
    """
    a, r = np.arange(len(anchors)), np.arange(len(rows))
    for (anchor_means, anchor_spread), (row_means, row_spread) in levels:
        middle, reach = anchor_means[a] @ row_means[r].T, anchor_spread[a] @ row_spread[r].T
        reach += SLACK * (np.abs(middle) + reach) + SLACK
        still = wanted(a, r, middle - reach, middle + reach)
        a, r = a[still.any(1)], r[still.any(0)]
        if not len(a) or not len(r):
            return
    yield a, r, anchors[a] @ rows[r].T


def first_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cut = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > cut)
    return np.concatenate([above, np.flatnonzero(scores == cut)[:k - len(above)]])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to :data:`ROWS` equally long rows, ids ascending."""
    for batch in batches:
        frame = batch.to_pandas()
        for _, rows in frame.groupby(frame["steps"].map(len)):
            for at in range(0, len(rows), ROWS):
                part = rows.iloc[at:at + ROWS].sort_values("vec_id")
                yield part["vec_id"].to_numpy(np.int64), part["label"].to_numpy(), unpacked(part["steps"], "f8")


def _compared(points: DataFrame, asking: DataFrame, search: Callable, schema: str, name: str) -> DataFrame:
    """What ``search`` finds between all points and every block of anchors."""
    spark = points.sparkSession
    count = max(1, -(-asking.count() // BLOCK))
    asking = asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    found = None
    for block in range(count):
        anchors = spark.sparkContext.broadcast(asking.where(F.col("block") == block).drop("block").toPandas())

        def run(batches: Iterator[pa.RecordBatch], anchors=anchors) -> Iterator[pa.RecordBatch]:
            asked = anchors.value
            groups = {size: rows for size, rows in asked.groupby(asked["steps"].map(len))} if len(asked) else {}
            parts = {size: [search(rows.iloc[at:at + ANCHORS]) for at in range(0, len(rows), ANCHORS)]
                     for size, rows in groups.items()}
            for ids, labels, vectors in _chunks(batches):
                levels = [summaries(vectors, n) for n in LEVELS]
                for part in parts.get(vectors.shape[1] * 8, []):
                    part.add(ids, labels, vectors, levels)
            for part in (p for group in parts.values() for p in group):
                yield from part.best()

        part = stored(points.mapInArrow(run, schema), name)
        found = part if found is None else found.union(part)
        anchors.unpersist()
    return found


class _Search:
    """Anchors of one size, with the best rows found for each so far."""

    def __init__(self, asked: pd.DataFrame, k: int, bands: int):
        self.ids, self.labels = asked["vec_id"].to_numpy(np.int64), asked["label"].to_numpy()
        self.vectors = unpacked(asked["steps"], "f8")
        self.levels = [summaries(self.vectors, n) for n in LEVELS]
        self.k = k
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        #: The k-th best score so far; rows below it are not needed.
        self.least = np.full((len(asked), bands), -np.inf)

    def keep(self, anchor: int, band: int, ids: np.ndarray, scores: np.ndarray) -> None:
        old = self.found.get((anchor, band), (ids[:0], scores[:0]))
        ids, scores = np.concatenate([old[0], ids]), np.concatenate([old[1], scores])
        order = np.argsort(ids)
        best = order[first_places(scores[order], self.k)]
        self.found[anchor, band] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[anchor, band] = max(self.least[anchor, band], scores[best].min())


class Positives(_Search):
    """The ``k`` rows of an anchor's own label with the highest products."""

    def __init__(self, asked: pd.DataFrame, k: int):
        super().__init__(asked, k, 1)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, levels: list) -> None:
        for label in np.intersect1d(self.labels, labels):
            a, r = np.flatnonzero(self.labels == label), np.flatnonzero(labels == label)
            pairs = [((m[a], d[a]), (rm[r], rd[r])) for (m, d), (rm, rd) in zip(self.levels, levels)]
            wanted = lambda i, j, low, high: high >= self.least[a[i]]
            for i, j, scores in open_products(self.vectors[a], vectors[r], pairs, wanted):
                for anchor, row in zip(a[i], scores):
                    good = np.flatnonzero((row >= self.least[anchor, 0]) & (ids[r[j]] != self.ids[anchor]))
                    if len(good):
                        self.keep(anchor, 0, ids[r[j[good]]], row[good])

    def best(self) -> Iterator[pa.RecordBatch]:
        for (anchor, _), (ids, scores) in self.found.items():
            yield pa.RecordBatch.from_pydict({"anchor_id": np.full(len(ids), self.ids[anchor]), "positive_id": ids,
                                              "positive_score": scores})


class Negatives(_Search):
    """The ``k`` highest rows of other labels within the band of scores that each positive allows."""

    def __init__(self, asked: pd.DataFrame, k: int, low: int, high: int):
        self.positives = asked["positives"].tolist()
        super().__init__(asked, k, max(map(len, self.positives)))
        shape = self.least.shape
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for i, scores in enumerate(self.positives):
            self.low[i, :len(scores)] = low * np.array([s for _, s in scores])
            self.high[i, :len(scores)] = high * np.array([s for _, s in scores])

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, levels: list) -> None:
        def wanted(i, j, low, high):
            out = np.zeros(low.shape, bool)
            for band in range(self.low.shape[1]):
                lowest = np.maximum(self.low[i, band], 100 * self.least[i, band])[:, None]
                out |= (100 * high >= lowest) & (100 * low <= self.high[i, band][:, None])
            return out & (self.labels[i][:, None] != labels[j])

        for i, j, scores in open_products(self.vectors, vectors, list(zip(self.levels, levels)), wanted):
            for band in range(self.low.shape[1]):
                lowest = np.maximum(self.low[i, band], 100 * self.least[i, band])[:, None]
                good = (100 * scores >= lowest) & (100 * scores <= self.high[i, band][:, None])
                good &= self.labels[i][:, None] != labels[j]
                for at in np.flatnonzero(good.any(1)):
                    row = np.flatnonzero(good[at])
                    self.keep(i[at], band, ids[j[row]], scores[at, row])

    def best(self) -> Iterator[pa.RecordBatch]:
        for (anchor, band), (ids, scores) in self.found.items():
            positive, score = self.positives[anchor][band]
            full = lambda value: np.full(len(ids), value)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": full(self.ids[anchor]), "positive_id": full(positive), "positive_score": full(score),
                "negative_id": ids, "negative_score": scores})


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, k: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """Up to ``k`` hard negatives for each of an anchor's ``positives`` best rows of its own label.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``.  A row's score is its
    inner product with the anchor, of components turned into ``floor(256 * x)``;
    equal scores are ranked by smaller ``vec_id``.  A negative has another label
    and a score of ``low`` to ``high`` percent of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; positives without a negative have
    no rows.  Rows with a null id or label take no part, nor do vectors that are
    null or empty or hold null or non-finite components; vectors of different
    lengths are not compared.  Rows that repeat a ``vec_id`` count once, with
    the smallest label and vector.  Products are exact up to 2**46.
    """
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("anchor"),
                 packed(batch.column("vector"), whole_steps)], names=["vec_id", "label", "anchor", "steps"])

    chosen = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").alias("vector"),
                         F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    chosen = chosen.where(usable(F.col("vector")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    chosen = chosen.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
    chosen = chosen.select("vec_id", "row.label", "anchor", "row.vector")
    points = stored(chosen.mapInArrow(steps, "vec_id long, label string, anchor boolean, steps binary"), "points")
    anchors, points = points.where("anchor").drop("anchor"), points.drop("anchor")

    near = _compared(points, anchors, lambda asked: Positives(asked, positives),
                     "anchor_id long, positive_id long, positive_score double", "positives")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    found = _compared(points, stored(anchors.join(near, "vec_id"), "anchors"), lambda asked: Negatives(asked, k, low, high),
                      "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double",
                      "negatives")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
        F.col("negative_score").cast("long").alias("negative_score"))
