"""Bounded samples of labelled documents to fit classifiers on, and the fold that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes are counted in 2**RANGE_BITS ranges.
RANGE_BITS = 12


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_sample(labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` learnable documents of each label: ``doc_id`` and ``label``.

    They are those with the smallest hash, so each run takes the same ones.
    Counts per range of hashes tell which ranges hold them, so that only a
    few more rows than are taken meet in one task, however many are labelled.
    """
    rows = labels.select(F.col("doc_id").cast("long"), F.col(label).alias("label")).where(
        F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = rows.withColumn("_hash", F.xxhash64("doc_id")).withColumn("_range", F.shiftright("_hash", 64 - RANGE_BITS))
    before = Window.partitionBy("label").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("label", "_range").agg(F.count("*").alias("_held")).withColumn(
        "_before", F.coalesce(F.sum("_held").over(before), F.lit(0))).where(F.col("_before") < per_label)
    order = Window.partitionBy("label").orderBy("_hash", "doc_id")
    return (rows.join(ranges.select("label", "_range"), ["label", "_range"], "left_semi")
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).select("doc_id", "label"))
