"""Numbering, totals and page counts for list reports.

A list report returns every matching row, numbered in its sort order, with
the total and page count on every row; a page is then a ``row_no`` range.

Numbering does not use a global window (that would pull every row into one
task).  The rows are range-partitioned, sorted and checkpointed once, so that
counts and rows see the same partitions.  A table with one row per partition
gives each partition its offset and the grand total.  That table is tiny, so
it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no",
                total: str | None = None, page_size: int | None = None,
                pages: str = "pages") -> DataFrame:
    """Add a 1-based ``name`` in ``order``, which must end in a unique key.

    With ``total`` set, every row also carries the row count, and with
    ``page_size`` the page count.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # A second sort could cut the partitions elsewhere, and numbers would repeat.
    work_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy()))
               .select("_pid", "_offset", "_total"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = (tagged.join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.col("_offset") + local + 1).cast("bigint")))
    if total:
        out = out.withColumn(total, F.col("_total").cast("bigint"))
        if page_size:
            out = out.withColumn(pages, F.ceil(F.col(total) / F.lit(page_size)).cast("bigint"))
    return out.drop("_pid", "_mid", "_offset", "_total")


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank",
          dtype: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order`` (a unique order), ranked from 1."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))
