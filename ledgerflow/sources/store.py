"""Versioned Parquet tables with an atomic publish, and append-only batch journals.

Parquet has no transactions, so a table that several jobs update is kept
as versions: each version is written to its own folder, and a small marker
file naming the latest version is written last (to a temporary name, then
renamed).  Readers follow the marker, so they see either the old or the new
version, never a half-written one.  A rerun of the same version id rewrites
that version's folder and marker and so changes nothing.

Append-only journals are written one folder per batch id, so replaying a
batch after a failure overwrites its own folder instead of appending twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.session import work_dir

MARKER = "_LATEST"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a temporary name, then a rename."""
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # A plain rename fails if the file exists; this one replaces it, so that a reader always finds one of the two.
    kinds = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kinds, 1)
    options[0] = kinds.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(hpath).toUri(),
                                                               spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    fs, hpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def latest_version(spark: SparkSession, root: str) -> str | None:
    return read_text(spark, f"{root.rstrip('/')}/{MARKER}")


def latest_id(spark: SparkSession, root: str) -> str | None:
    """The version id that the latest version was published with."""
    folder = latest_version(spark, root)
    return folder and folder.rpartition("-")[0]


def publish(df: DataFrame, root: str, version: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of the table at ``root`` and make it the latest.

    Every write goes to a folder of its own (the version id plus a unique
    suffix), so a rerun never overwrites the version it reads from.
    """
    folder = f"{version}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/v={folder}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text(df.sparkSession, f"{root.rstrip('/')}/{MARKER}", folder)
    return path


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The latest published version, or an empty frame with ``schema``."""
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={version}").select(*schema.fieldNames())


def publish_together(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables as one version, make it the latest, and return the tables as written."""
    root = root.rstrip("/")
    folder = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        df.write.parquet(f"{root}/v={folder}/{name}")
    write_text(spark, f"{root}/{MARKER}", folder)
    return {name: read_together(spark, root, name, df.schema) for name, df in tables.items()}


def read_together(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """One table of the latest version that :func:`publish_together` wrote."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={latest_version(spark, root)}/{name}")


def append_batch(df: DataFrame, root: str, batch_id: int | str, partition_by: list[str] | None = None) -> None:
    """Write one batch of an append-only journal into its own folder (idempotent per batch)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_journal(spark: SparkSession, root: str, schema: StructType, before_batch=None) -> DataFrame:
    """All batches of a journal, or all but ``before_batch``, which a retry writes again.

    Batch ids are read as the text they were written as, and batches may be empty.
    """
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath) or not [st for st in fs.listStatus(hpath) if st.getPath().getName().startswith("batch=")]:
        return spark.createDataFrame([], schema)
    from pyspark.sql import functions as F
    df = spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())])).option(
        "basePath", root).parquet(root)
    if before_batch is not None:
        df = df.filter(F.col("batch") != str(before_batch))
    return df.select(*schema.fieldNames())


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` from a fresh folder of the shared work area, for jobs that need them more than once."""
    folder = new_run_folder(work_dir(df.sparkSession), name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_run_folder(base: str, name: str) -> str:
    """A fresh, uniquely named folder path under ``base`` for one run's outputs."""
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
