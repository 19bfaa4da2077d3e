"""Near-duplicate documents: an exact Jaccard join on word shingles with adaptive prefixes.

A document is the set of its five-word shingles.  Two documents that are similar
enough must share shingles in their prefixes, the shingles that are rarest in
the corpus.  Where a prefix would meet many candidates it is lengthened, and a
pair must then share as many more shingles before it is compared in full.

The steps, each of which hands the next a smaller table:

1. every document's number of shingles and a digest of its set; documents with
   equal sets are represented by one of them;
2. the document frequency of every shingle. Shingles travel as packed arrays of
   a few thousand documents each. Only those in two documents or more come back;
3. prefixes, from these shingles alone;
4. links. Documents are first compared with one partner per shingle, so that a
   large group of near copies becomes one component without comparing all its
   pairs. After that every candidate pair between components is compared, unless
   what the two share with an earlier partner (their pivot) rules a link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, stored
from ledgerflow.llm.texts import arrow_schema, joined_bytes, map_texts, mixed, sliced, span_hashes, word_spans

WORDS = 5
#: Jaccard similarity of linked documents, in hundredths.
ALIKE = 75
#: Shingles in a bucket whose frequencies are counted together, on average, and the least number of buckets.
BUCKET, LEAST_BUCKETS = 1 << 21, 256
#: Longest extension of a prefix.
MOST_LEVELS = 8
#: Turns in which documents meet the partners of their shingles, and the most partners of a document in a turn.
PARTNER_ROUNDS, PARTNERS = 2, 4

#: 64-bit words that summarise the shingles which a document has beside its partner, and those which it lacks.
SUMMARY = 4

_FOLD = np.arange(256)
_FOLD[ord("A"):ord("Z") + 1] += 32
_STEP = 0xD6E8FEB86659FD93


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts, ascending in each text, and the number of each text's shingles.

    A text of fewer than five words has all of them as its one shingle; a text without words has none.
    """
    data, offsets = joined_bytes(texts)
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, _FOLD)
    doc = np.searchsorted(offsets[1:], starts, side="right")
    counts = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(counts) - counts
    full = max(len(words) - WORDS + 1, 0)
    joined = np.zeros(full, np.uint64)
    for i in range(WORDS):
        joined = joined * np.uint64(_STEP) + words[i:full + i]
    inside = doc[:full] == doc[WORDS - 1:] if full else np.zeros(0, bool)
    owner, value = [doc[:full][inside]], [mixed(joined[inside])]
    for n in range(1, WORDS):
        short = np.flatnonzero(counts == n)
        joined = np.full(len(short), n, np.uint64)
        for i in range(n):
            joined = joined * np.uint64(_STEP) + words[first[short] + i]
        owner.append(short)
        value.append(mixed(joined))
    owner, value = np.concatenate(owner), np.concatenate(value)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a 128-bit digest of the shingle set, per document."""
    def make():
        def apply(batch: pa.RecordBatch) -> dict:
            values, sizes = shingles(batch.column("text"))
            ends = np.concatenate([[0], np.cumsum(sizes)])

            def digest(salt: int) -> np.ndarray:
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(salt)))])
                return (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)
            return {"doc_id": batch.column("doc_id"), "n_shingles": sizes, "digest": digest(1), "digest2": digest(_STEP)}
        return apply

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_texts(rows, make, "doc_id long, n_shingles long, digest long, digest2 long")


def _needed(sizes: np.ndarray) -> np.ndarray:
    """Shingles that a document shares with any other that is similar enough."""
    return -(-ALIKE * sizes // 100)


def _bucketed(bits: int):
    """Tasks that pack the shingles of some documents by bucket, and one row that lists these documents."""
    schema = arrow_schema("part long, bucket long, shingles binary, docs binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in sliced(batches, "text"):
            values, sizes = shingles(batch.column("text"))
            doc = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            bucket = (values >> np.uint64(64 - bits)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            short = (values[order] >> np.uint64(32 - bits)).astype(np.uint32)
            doc, bucket = doc[order], bucket[order]
            at = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, int)
            bounds = [*at.tolist(), len(bucket)]
            ids = batch.column("doc_id").fill_null(-1).to_numpy().astype("<i8")
            rows = [(part, -1 - part % (1 << bits), sizes.astype("<i8").tobytes(), ids.tobytes())]
            rows += [(part, int(bucket[a]), short[a:b].tobytes(), doc[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            part += 1
    return run


def _frequencies(rows: pd.DataFrame) -> pd.DataFrame:
    """Keep the shingles of a bucket that two documents or more have, with their frequency up to 255."""
    bucket = int(rows["bucket"].iloc[0])
    if bucket < 0:
        return rows.assign(counts=b"")[["part", "bucket", "shingles", "docs", "counts"]]
    values = np.frombuffer(b"".join(rows["shingles"]), np.uint32)
    docs = np.frombuffer(b"".join(rows["docs"]), np.uint32)
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    counts = np.minimum(counts, 255).astype(np.uint8)[inverse]
    out = []
    at = 0
    for part, size in zip(rows["part"].tolist(), (rows["shingles"].map(len) // 4).tolist()):
        common = np.flatnonzero(counts[at:at + size] > 1) + at
        if len(common):
            out.append((part, bucket, values[common].tobytes(), docs[common].tobytes(), counts[common].tobytes()))
        at += size
    return pd.DataFrame(out, columns=["part", "bucket", "shingles", "docs", "counts"])


def _prefixes(rows: pd.DataFrame) -> pd.DataFrame:
    """The prefixes of one part's documents, rarest shingles first, and all their shingles that others have too."""
    columns = ["doc_id", "size", "known", "levels", "prefix", "shared"]
    head = rows[rows["bucket"] < 0]
    rows = rows[rows["bucket"] >= 0].sort_values("bucket")
    if not len(rows):
        return pd.DataFrame([], columns=columns)
    sizes = np.frombuffer(head["shingles"].iloc[0], "<i8")
    ids = np.frombuffer(head["docs"].iloc[0], "<i8")
    low = np.frombuffer(b"".join(rows["shingles"]), np.uint32).astype(np.int64)
    value = (np.repeat(rows["bucket"].to_numpy(np.int64), rows["shingles"].map(len) // 4) << 32) | low
    doc = np.frombuffer(b"".join(rows["docs"]), np.uint32)
    count = np.frombuffer(b"".join(rows["counts"]), np.uint8)
    order = np.lexsort((value, count, doc))
    value, doc, count = value[order], doc[order], count[order].astype(np.int64)
    bounds = np.searchsorted(doc, np.arange(len(ids) + 1))
    # Shingles of no other document come first in every prefix and meet nobody.
    room = sizes - _needed(sizes) + 1 - (sizes - np.diff(bounds))
    out = []
    for k in np.flatnonzero(room > 0).tolist():
        a, b = bounds[k], bounds[k + 1]
        cost = int((count[a:a + room[k]] - 1).sum())
        # One level more each time the candidates double, beyond one for each shingle that is sought.
        levels = min(1 + int(np.log2(max(cost / room[k], 1))), MOST_LEVELS, int(_needed(sizes[k])))
        out.append((int(ids[k]), int(sizes[k]), int(b - a), levels, value[a:min(a + room[k] + levels - 1, b)].tolist(),
                    np.sort(value[a:b]).tobytes()))
    return pd.DataFrame(out, columns=columns)


def _summary(shingles: np.ndarray) -> list[int]:
    """Whole numbers whose bits tell which of ``64 * SUMMARY`` groups of shingles have a member."""
    words = np.zeros(SUMMARY, np.int64)
    np.bitwise_or.at(words, shingles >> 6 & SUMMARY - 1, np.left_shift(np.int64(1), shingles & 63))
    return words.tolist()


def _bits(name: str) -> Column:
    """Number of groups with a member in the summary ``name``."""
    return reduce(Column.__add__, [F.bit_count(F.col(name)[i]) for i in range(SUMMARY)])


def _bits_of_one(name: str, other: str) -> Column:
    """Number of groups with a member in the summary ``name`` and none in ``other``."""
    return reduce(Column.__add__, [F.bit_count(F.col(name)[i].bitwiseAND(F.bitwise_not(F.col(other)[i])))
                                   for i in range(SUMMARY)])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with their number of ``common`` shingles and whether they are ``alike`` enough.

    ``more`` summarises the shingles that ``a`` has beside these, ``less`` those
    of the ``pool`` shingles of ``b`` that it lacks.
    """
    columns = "a long, b long, common long, alike boolean, pool long, more array<bigint>, less array<bigint>"
    schema = arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, x, y, m, n in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "x", "y", "m", "n")]):
                x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = both[1:][both[1:] == both[:-1]]
                more, less = np.ones(len(x), bool), np.ones(len(y), bool)
                more[np.searchsorted(x, shared)] = less[np.searchsorted(y, shared)] = False
                common = len(shared)
                rows.append((a, b, common, 100 * common >= ALIKE * (m + n - common), len(y), _summary(x[more]),
                             _summary(y[less])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    left = sets.select(F.col("doc_id").alias("a"), F.col("shared").alias("x"), F.col("size").alias("m"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shared").alias("y"), F.col("size").alias("n"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y", "m", "n").mapInArrow(
        run, columns)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of 0.75 or more; A to Z are lower-cased, and words end at
    ASCII white space.  ``component_id`` is the smallest ``doc_id`` reachable by
    links, itself included.  Null texts and texts without words have no shingle
    and no link.  Repeated rows are linked like equal documents; other columns
    are ignored.
    """
    sets = stored(shingle_sets(docs), "sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    bits = (max(LEAST_BUCKETS, total // BUCKET) - 1).bit_length()
    first = sets.where("n_shingles > 0").groupBy("digest", "digest2", "n_shingles").agg(F.min("doc_id").alias("first"))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = rows.mapInArrow(_bucketed(bits), "part long, bucket long, shingles binary, docs binary").groupBy(
        "bucket").applyInPandas(_frequencies, "part long, bucket long, shingles binary, docs binary, counts binary")
    found = frequent.groupBy("part").applyInPandas(
        _prefixes, "doc_id long, size long, known long, levels int, prefix array<bigint>, shared binary")
    found = found.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    found = stored(found, "prefixes")

    # The place of a shingle in the prefix says from which level on it counts.
    start = F.size("prefix") - F.col("levels") + 1
    meeting = found.select("doc_id", "size", "known", "levels", F.posexplode("prefix").alias("place", "shingle"),
                           start.alias("start")).select(
        "doc_id", "size", "levels", "shingle", "place", (F.col("known") - F.col("place")).alias("rest"),
        F.greatest(F.lit(1), F.col("place") - F.col("start") + 2).alias("level"))
    links = None
    groups = None
    pivots = None
    for turn in range(PARTNER_ROUNDS + 1):
        grouped = meeting.withColumn("component", F.col("doc_id"))
        if groups is not None:
            grouped = meeting.join(groups, F.col("doc_id") == F.col("node"), "left").drop("node").withColumn(
                "component", F.coalesce("component", "doc_id"))
        # Shingles that only one component has are settled. The first partners are documents with the fewest shingles
        # of their own, such as the original of many copies; the next turn deals out others.
        own = F.lit(0) if turn else F.col("size") - F.col("place") - F.col("rest")
        partner = grouped.groupBy("shingle").agg(
            F.min(F.struct(own.alias("own"),
                           F.xxhash64(F.lit(turn), F.col("shingle") % (PARTNERS if turn else 1), "doc_id").alias("order"),
                           "component", "doc_id")).alias("partner"),
            F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        if turn == PARTNER_ROUNDS:
            mine = grouped.join(partner.select("shingle"), "shingle").join(pivots, "doc_id", "left").withColumn(
                "beside", F.col("place") + F.col("rest") - F.col("common"))
            theirs = mine.select("shingle", *[F.col(c).alias(f"_{c}") for c in (
                "doc_id", "size", "levels", "level", "place", "rest", "component", "pivot", "common", "beside", "more",
                "less")])
            level = F.least("levels", "_levels")
            # All sets have one order, so those before a common shingle share at most the shorter start, and the
            # others at most the shorter rest. Shingles that no other document has are in neither.
            most = F.least("place", "_place") + F.least("rest", "_rest")
            # Two documents that were compared with the same pivot share at most those of its shingles that neither
            # lacks, and what both have beside it. A bit that only one has stands for a shingle or more that the
            # other lacks.
            mine_only, theirs_only = _bits_of_one("more", "_more"), _bits_of_one("_more", "more")
            lacked = _bits_of_one("less", "_less") + _bits("_less")
            within = F.least("common", "_common", F.col("pool") - lacked)
            beside = F.least(F.col("beside") - mine_only, F.col("_beside") - theirs_only)
            most = F.when(F.col("pivot") == F.col("_pivot"), F.least(most, within + beside)).otherwise(most)
            pairs = mine.join(theirs, "shingle").where(
                (F.col("component") < F.col("_component"))
                & ((100 + ALIKE) * most >= ALIKE * (F.col("size") + F.col("_size")))
                & (F.greatest("level", "_level") <= level))
            pairs = pairs.groupBy(F.col("doc_id").alias("a"), F.col("_doc_id").alias("b")).agg(
                F.count("*").alias("n"), F.min(level).alias("level")).where("n >= level")
        else:
            pairs = grouped.join(partner, "shingle").where(F.col("component") != F.col("partner.component")).groupBy(
                F.col("doc_id").alias("a"), F.col("partner.doc_id").alias("b")).agg(F.count("*").alias("n"))
            order = Window.partitionBy("a").orderBy(F.desc("n"), "b")
            pairs = pairs.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= PARTNERS).select("a", "b")
        compared = stored(_compared(pairs, found), "compared")
        if pivots is None:
            pivots = compared.groupBy(F.col("a").alias("doc_id")).agg(
                F.max(F.struct("common", (-F.col("b")).alias("b"), "pool", "more", "less")).alias("best")).select(
                "doc_id", (-F.col("best.b")).alias("pivot"), "best.common", "best.pool", "best.more", "best.less")
        new = compared.where("alike").select("a", "b")
        links = new if links is None else links.union(new)
        if not new.isEmpty():
            groups = stored(components(links), "groups")

    linked = sets.join(first, ["digest", "digest2", "n_shingles"], "left")
    component = F.coalesce("first", "doc_id")
    if groups is not None:
        linked = linked.join(groups, F.col("first") == F.col("node"), "left")
        component = F.coalesce("component", "first", "doc_id")
    return linked.select("doc_id", "n_shingles", component.alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group of linked documents only the one with the smallest id.

    Rows are told apart by a key of their own, so rows without an id take part
    too; they stay where no linked row has an id.  Of rows that repeat an id and
    its text one stays.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")
    groups = similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    ids = keyed.select("_row", F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    # Texts without words are linked with nothing, so only repeated rows are one group.
    words = F.col("n_shingles") > 0
    group = F.struct(words.alias("words"), F.when(words, F.col("component_id")).otherwise(F.coalesce("id", "_row")).alias("of"),
                     (~words & F.col("id").isNull()).alias("unnamed"), F.when(~words, F.col("hash")).alias("hash"))
    kept = groups.join(ids, "_row").groupBy(group.alias("group")).agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row")).alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").select(*[keyed[c] for c in docs.columns])
