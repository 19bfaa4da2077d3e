"""Mixing of sources to target weights.

The sources of a corpus are weighted, and each gets a target number of words.
Documents are dealt into shards by a hash.  Within a shard the words of a
source lie in blocks of equal size.  The Sainte-Laguë method hands the shard's
blocks to the sources by highest quotients, which gives whole quotas.  What a
source gets too much or too little by that is settled in the next shards of the
same run.  A seeded permutation then picks the blocks of each quota.
"""

from __future__ import annotations

from heapq import heapify, heapreplace
from math import gcd

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.texts import map_texts

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order, repeating; the mix's share of all words; the most often that a word may be taken.
WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2
#: Documents in a shard, on average, most words in a block, and shards in a run.
SHARD_DOCS, BLOCK, RUN = 1024, 64, 64
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Each source's ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Targets follow the weights and add up to ``share`` of all words.  None is
    above ``most`` times its source's size; what is cut off there goes to the
    other sources by weight.  Sources are ordered by code point, null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(ordered) - 1) % len(weights) + 1)
    # One row per source: windows over them are small. Sources reach their limit in the order of limit / weight.
    rows = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    every = Window.partitionBy()
    level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("left", share * F.sum("source_size").over(every)
                            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("weights", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("rate", F.col("left") / F.col("weights")))
    # Among the sources that could stay below their limit, the first has the highest rate; it holds for all of them.
    free = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(every)
    return rows.select("source", "source_size",
                       F.least("limit", F.coalesce(free * F.col("weight"), F.col("limit"))).alias("target"))


def quotas(votes: np.ndarray, limits: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë apportionment: ``seats`` go one by one to the highest vote / (2 * seats so far + 1).

    No party gets more than its limit.  Equal quotients go to the earlier one.
    """
    seats = min(seats, int(limits[votes > 0].sum()))
    got = np.zeros(len(votes), np.int64)
    if seats <= 0:
        return got
    # All seats up to a safe quotient at once, the last ones in order.
    step = votes.sum() / seats
    while True:
        got = np.minimum(np.maximum(np.floor(votes / (2 * step) + 0.5), 0).astype(np.int64), limits)
        if got.sum() <= seats:
            break
        step *= 1.05
    heap = [(-v / (2 * g + 1), i) for i, (v, g, m) in enumerate(zip(votes.tolist(), got.tolist(), limits.tolist()))
            if v > 0 and g < m]
    heapify(heap)
    for _ in range(seats - int(got.sum())):
        _, i = heap[0]
        got[i] += 1
        heapreplace(heap, (-votes[i] / (2 * got[i] + 1) if got[i] < limits[i] else 1.0, i))
    return got


def _run_quotas(seed: int, block: int, most: int):
    def assign(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["shard", "source"], na_position="last", ignore_index=True)
        party, names = pd.factorize(cells["source"], use_na_sentinel=False)
        words = cells["words"].to_numpy()
        blocks = np.maximum(-(-words // block), 1)
        worth = np.maximum(words, 1) / blocks
        # Words owed to each source. A random part of a block to begin with, so that runs do not all round alike.
        first = np.unique(party, return_index=True)[1]
        owed = (np.random.default_rng([seed, int(cells["run"].iloc[0])]).random(len(names)) - 0.5) * worth[first]
        seats, factor, shift = np.zeros(len(cells), np.int64), [], []
        shard = cells["shard"].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(cells)]
        for a, b in zip(bounds, bounds[1:]):
            due = owed[party[a:b]] + cells["votes"].to_numpy(float)[a:b]
            votes = np.where(words[a:b] > 0, due / worth[a:b], 0.0)
            seats[a:b] = quotas(np.maximum(votes, 0), most * blocks[a:b] * (words[a:b] > 0), int(round(votes.sum())))
            owed[party[a:b]] = due - seats[a:b] * worth[a:b]
            rng = np.random.default_rng([seed, int(shard[a])])
            for n in blocks[a:b].tolist():
                k = int(rng.integers(1, n + 1))
                while gcd(k, n) != 1:
                    k = k % n + 1
                factor.append(k)
                shift.append(int(rng.integers(0, n)))
        whole, chosen = np.divmod(seats, blocks)
        return cells[["shard", "source", "words"]].assign(blocks=blocks, whole=whole, chosen=chosen, factor=factor, shift=shift)
    return assign


def plan_mix(docs: DataFrame, carried: tuple[str, ...] = (), seed: int = SEED) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``size`` (words; null texts have 0), ``source_size``,
    ``target`` (both of the source), ``taken``, ``copies`` (how often the whole
    text is taken) and ``parts`` (word ranges taken once more), and the columns
    named in ``carried``.  The same rows and seed give the same mix.  Repeated
    rows take part each.
    """
    shards = max(1, -(-docs.count() // SHARD_DOCS))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).alias("shard"),
                       F.struct(*carried).alias("carried") if carried else F.lit(None).alias("carried"))
    cells = rows.groupBy("shard", "source").agg(F.sum("size").alias("words"))
    targets = source_targets(cells.select("source", F.col("words").alias("size"))).withColumnRenamed("source", "_of")
    cells = cells.join(targets, F.col("source").eqNullSafe(F.col("_of"))).select(
        "shard", "source", "words", F.coalesce(F.col("target") * F.col("words") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("votes"))
    chosen = cells.withColumn("run", F.floor(F.col("shard") / RUN)).groupBy("run").applyInPandas(
        _run_quotas(seed, BLOCK, MOST),
        "shard long, source string, words long, blocks long, whole long, chosen long, factor long, shift long")
    chosen = chosen.join(targets, F.col("source").eqNullSafe(F.col("_of")))
    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = rows.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("start", F.col("end") - F.col("size"))
    picked = chosen.withColumnsRenamed({"shard": "_shard", "source": "_source"})
    found = placed.join(picked, (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source")))
    # Block i begins at the word i * words / blocks, rounded down.
    found = found.withColumn("words", F.greatest("words", F.lit(1)))
    found = found.withColumn("low", F.expr("((start + 1) * blocks - 1) div words")).withColumn(
        "high", F.greatest("low", F.expr("(end * blocks - 1) div words")))

    def begin(i: Column) -> Column:
        return F.floor(i * F.col("words") / F.col("blocks")).cast("long")

    blocks = F.filter(F.sequence("low", "high"),
                      lambda i: (i * F.col("factor") + F.col("shift")) % F.col("blocks") < F.col("chosen"))
    parts = F.transform(blocks, lambda i: F.struct(
        (F.greatest(begin(i), F.col("start")) - F.col("start")).alias("first"),
        (F.least(begin(i + 1), F.col("end")) - F.col("start")).alias("stop")))
    found = found.withColumn("parts", F.when(F.col("size") > 0, parts).otherwise(F.slice(parts, 1, 0)))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["stop"] - p["first"])
    return found.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("whole") + taken).alias("taken"), F.col("whole").alias("copies"), "parts",
                        *[F.col("carried")[c].alias(f"_{c}") for c in carried])


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: every document with the words that the mix takes of it, in the columns of ``docs``.

    A text that is taken more than once is followed by its repeated part after
    an empty line.  Documents of which nothing is taken are left out.  Where
    there is a column ``n_chars``, it follows the new text.
    """
    import re
    fields = docs.schema.fields
    plan = plan_mix(docs, tuple(docs.columns), seed).where("taken > 0")
    rows = plan.select("copies", "parts", *[F.col(f"_{c}").alias(f"_{c}") for c in docs.columns])

    def make():
        word = re.compile(WORD)

        def taken(text: str, copies: int, parts: list[dict]) -> str:
            out = [text] * copies
            if parts:
                spans = [m.span() for m in word.finditer(text)]
                at, joined = None, []
                for p in parts:
                    if p["first"] == at:
                        joined[-1][1] = spans[p["stop"] - 1][1]
                    else:
                        joined.append([spans[p["first"]][0], spans[p["stop"] - 1][1]])
                    at = p["stop"]
                out.append(text if len(joined) == 1 and sum(p["stop"] - p["first"] for p in parts) == len(spans)
                           else "\n".join(text[a:b] for a, b in joined))
            return "\n\n".join(out)

        def apply(batch: pa.RecordBatch) -> dict:
            columns = {f.name: batch.column(f"_{f.name}") for f in fields}
            texts = [taken(*x) for x in zip(columns["text"].to_pylist(), batch.column("copies").to_pylist(),
                                            batch.column("parts").to_pylist())]
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t) for t in texts], columns["n_chars"].type)
            return columns
        return apply

    return map_texts(rows, make, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "_text")
