"""Typed scans of raw inputs and of tables an existing switch database stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    schema = schemas.INPUTS.get(name) or schemas.STORED.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    df = spark.read.schema(schema).parquet(table_path(location, name))
    return df.select(*schema.fieldNames())


def load_switch_tables(spark: SparkSession, location: str,
                       names: list[str] | None = None) -> dict[str, DataFrame]:
    """Typed scans of every named table under ``location``.

    ``location`` is a folder of Parquet tables; a JDBC URL reads the same
    tables from the switch's own database, partitioned on a numeric column
    so that the read is spread over the executors.
    """
    names = names or sorted(schemas.INPUTS)
    if location.startswith("jdbc:"):
        return {name: read_jdbc(spark, location, name) for name in names}
    return {name: read_table(spark, location, name) for name in names}


def read_jdbc(spark: SparkSession, url: str, name: str, partition_column: str | None = None,
              lower: int = 0, upper: int = 0, partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read a table over JDBC with the declared column list and types."""
    schema = schemas.INPUTS.get(name) or schemas.STORED[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
