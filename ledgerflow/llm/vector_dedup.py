"""Near-duplicate vectors by random projection trees.

A tree halves the vectors again and again at the median of a random projection,
until its leaves are small enough to compare all their pairs.  A halving may part
two similar vectors, the more often the closer together all vectors of a node
lie.  This risk is estimated from a sample of the vectors.  Nodes in which it is too
high are left whole and compared block by block, and trees are added until the
sampled vectors have been with their neighbours often enough.  Links are then counted inside the united
groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import Forest, components, stored
from ledgerflow.llm.texts import mixed
from ledgerflow.llm.vectors import packed, unpacked, usable

ALIKE = 0.9
#: The share of pairs at the threshold that the trees should find by estimate. Where crowded and sparse regions meet the
#: estimate is too high, by up to 0.01 in trials.
RECALL = 0.999
#: Trees after which leaves grow instead.
MOST_TREES = 48
#: Vectors in a leaf where nothing is crowded, and how many of them a tree is built from.
LEAF, SAMPLED = 1024, 16
#: Vectors of a crowded leaf or a united group that are compared with others at once.
BLOCK = 2048
#: Rows that a task hands on at once.
BATCH = 16384


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def grown(points: np.ndarray, seed: int, alike: float, least: float) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """A tree over unit vectors: the projections and cuts of its levels, and for each point its leaf and the
    probability that a neighbour at the threshold is in it too.  In no split node is the mean of these below ``least``.
    """
    width = points.shape[1]
    depth = max(0, int(log2(max(len(points), 1) / SAMPLED)))
    axes = np.random.default_rng([seed, width]).standard_normal((width, depth))
    axes *= np.sqrt(width / (axes * axes).sum(0))
    node, together, cuts = np.zeros(len(points), np.int64), np.ones(len(points)), []
    for level, places in enumerate((points @ axes).T):
        nodes = 1 << level
        counts = np.bincount(node, minlength=nodes)
        some = np.maximum(counts, 1)
        middle = np.minimum(np.cumsum(counts) - counts + counts // 2, len(points) - 1)
        cut = places[np.lexsort((places, node))][middle]
        mean = np.bincount(node, places, nodes) / some
        spread = np.maximum(np.bincount(node, (places - mean[node]) ** 2, nodes) / some, 1e-12)
        # The cosine of two neighbours as seen from the middle of the node, and how far apart it puts their projections.
        cosine = np.clip(1 - (1 - alike) / spread, 1e-3, 1 - 1e-9)
        apart = np.sqrt(spread * (1 / cosine ** 2 - 1))
        steps = np.abs(places - cut[node]) / apart[node]
        after = together * (1 - 0.5 * np.exp(-0.717 * steps - 0.416 * steps * steps))  # The tail of a normal distribution.
        split = (counts > 1) & (np.bincount(node, after, nodes) / some >= least)
        cuts.append(np.where(split, cut, np.inf))
        together = np.where(split[node], after, together)
        node = 2 * node + (places >= cuts[-1][node])
    return axes, cuts, node, together


def forest_of(points: np.ndarray, rows_each: int, alike: float = ALIKE) -> list[tuple]:
    """Trees that together find the wanted share of pairs: projections, cuts and the number of blocks per leaf.

    Each point stands for ``rows_each`` vectors.  The typical point decides how
    small leaves may be, and the worst tenth of them when there are enough trees.
    """
    usual = float(np.median(grown(points, 0, alike, 0.0)[3]))
    trees = 1 if usual == 1 else min(MOST_TREES, 1 + ceil(log(1 - RECALL) / log(1 - max(usual, 0.01))))
    least = 1 - (1 - RECALL) ** (1 / trees)
    missed, worst, out = np.ones(len(points)), max(1, len(points) // 10), []
    while np.sort(missed)[-worst:].mean() > 1 - RECALL:
        axes, cuts, leaf, together = grown(points, len(out), alike, least)
        missed *= 1 - together
        blocks = -(-np.bincount(leaf, minlength=1 << len(cuts)) * rows_each // BLOCK)
        out.append((axes, cuts, np.maximum(blocks, 1)))
        if len(out) >= trees:
            least **= 0.9
    # A tree of one leaf compares all pairs, and needs no other.
    return [out[-1]] if missed.max() == 0 else out


def _unite(forest: Forest, near: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Unite ``left[i]`` with ``right[j]`` wherever ``near[i, j]``."""
    while True:
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            return
        near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
        for a, b in ((left, right[near.argmax(1)]), (left[near.argmax(0)], right)):
            for x, y in zip(a.tolist(), b.tolist()):
                forest.union(x, y)
        roots = [np.array([forest.find(x) for x in side.tolist()]) for side in (left, right)]
        near &= roots[0][:, None] != roots[1]


def linked_vectors(rows: DataFrame, alike: float = ALIKE) -> DataFrame:
    """Links between vectors whose cosine is ``alike`` or more, per row of ``rows``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` reachable, itself included) and ``kept``
    (``vec_id = component_id``).  Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing, and neither do vectors of
    different lengths.  Equal vectors are compared once for all their rows.
    """
    kind = "f8" if rows.schema["embedding"].dataType.elementType.simpleString() == "double" else "f4"
    source = rows.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    filled = usable(F.col("vector")) & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = source.where(filled & F.col("vec_id").isNotNull()).groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct, "vectors")
    rows_each = max(1, LEAF // SAMPLED)
    sample = distinct.where(F.pmod(F.xxhash64("first"), F.lit(rows_each)) == 0).orderBy("first").select("vector").toArrow()
    sample = sample.column("vector").combine_chunks()
    sample = sample if isinstance(sample, pa.Array) else pa.concat_arrays(sample.chunks)
    widths = sample.value_lengths().to_numpy()
    forests = {w: forest_of(_units(unpacked(packed(sample.filter(pa.array(widths == w))).to_pylist(), kind)), rows_each, alike)
               for w in np.unique(widths).tolist()}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.array(packed(batch.column("vector")).to_pylist(), object)
            first = batch.column("first").to_numpy()
            width = batch.column("vector").value_lengths().to_numpy()
            for w in np.unique(width).tolist():
                rows = np.flatnonzero(width == w)
                units = _units(unpacked(data[rows], kind))
                for n, (axes, cuts, blocks) in enumerate(forests.get(w) or [(np.zeros((w, 0)), [], np.ones(1, np.int64))]):
                    leaf = np.zeros(len(rows), np.int64)
                    for places, cut in zip((units @ axes).T, cuts):
                        leaf = 2 * leaf + (places >= cut[leaf])
                    # A vector meets its own block and all others of its leaf.
                    count = blocks[leaf]
                    at = np.repeat(np.arange(len(rows)), count)
                    other = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
                    own = (mixed(first[rows].astype(np.uint64)) % count.astype(np.uint64)).astype(np.int64)[at]
                    for a in range(0, len(at), BATCH):
                        b = slice(a, a + BATCH)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at[b]), w)), pa.array(np.full(len(at[b]), n)), pa.array(leaf[at[b]]),
                             pa.array(np.minimum(own, other)[b]), pa.array(np.maximum(own, other)[b]), pa.array(own[b]),
                             pa.array(first[rows][at[b]]), pa.array(data[rows][at[b]].tolist(), pa.binary())],
                            names=["width", "tree", "leaf", "row", "column", "own", "first", "data"])

    def compare(cell: pa.Table) -> pa.Table:
        units = _units(unpacked(cell["data"].to_pylist(), kind))
        ids, own = cell["first"].to_numpy(), cell["own"].to_numpy()
        row, column = cell["row"][0].as_py(), cell["column"][0].as_py()
        right = np.flatnonzero(own == column)
        forest = Forest()
        for a in range(0, len(ids), BLOCK):
            left = np.flatnonzero(own[a:a + BLOCK] == row) + a
            near = units[left] @ units[right].T >= alike
            near &= ids[left][:, None] != ids[right]
            _unite(forest, near, ids[left], ids[right])
        return pa.table([pa.array(x) for x in forest.links()], names=["a", "b"])

    cells = distinct.mapInArrow(dealt, "width long, tree long, leaf long, row long, column long, own long, first long, data binary")
    groups = components(cells.groupBy("width", "tree", "leaf", "row", "column").applyInArrow(compare, "a long, b long"))

    # Count the links inside each group, block by block.
    members = distinct.join(groups, F.col("first") == F.col("node"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def count(cell: pd.DataFrame) -> pd.DataFrame:
        units = _units(np.array(cell["vector"].tolist(), np.float64))
        left, right = (cell["own"] == cell["row"]).to_numpy(), (cell["own"] == cell["column"]).to_numpy()
        copies = cell["copies"].to_numpy()
        near = units[left] @ units[right].T >= alike
        ids = cell["first"].to_numpy()
        near &= ids[left][:, None] != ids[right]
        out = pd.DataFrame({"first": ids[left], "links": near @ copies[right]})
        if cell["row"].iloc[0] != cell["column"].iloc[0]:
            out = pd.concat([out, pd.DataFrame({"first": ids[right], "links": copies[left] @ near})])
        return out

    cells = members.withColumns({"row": F.least("own", "other"), "column": F.greatest("own", "other")})
    links = cells.groupBy("component", "row", "column").applyInPandas(count, "first long, links long")
    links = links.groupBy("first").agg(F.sum("links").alias("links"))
    known = distinct.join(groups, F.col("first") == F.col("node"), "left").join(links, "first", "left").select(
        F.col("vector").alias("_vector"), F.coalesce("component", "first").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    found = source.join(known, F.col("vector") == F.col("_vector"), "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
