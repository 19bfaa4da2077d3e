"""Stored tables in parts, of which an update writes only those that it changes.

Every table is partitioned by the column ``part``: a hash bucket of its key for
tables that are updated by key, a day or a settlement period for journals.  An
update writes new folders for the parts it changes and leaves all other files
alone.  One small file lists the folders of every part of every table.  It is
replaced last, so readers see all tables of an update or none, and an update
that was interrupted leaves only folders that no reader opens.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.sources import store

PARTS_FILE = "_PARTS"


def bucket(key: str, buckets: int) -> Column:
    """The part of a row in a table that is updated by ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


class PartedTables:
    """The tables under ``root`` as last published, with the changes made since through this object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        text = store.read_text(spark, f"{self.root}/{PARTS_FILE}")
        state = json.loads(text) if text else {"version": None, "tables": {}}
        #: Number of the last published update.
        self.version: int | None = state["version"]
        #: For each table its schema, and the folders of each part.
        self.tables: dict[str, dict] = state["tables"]

    def folders(self, name: str, parts=None) -> list[str]:
        """Folders that hold the given parts of a table, or all of it."""
        held = self.tables.get(name, {"parts": {}})["parts"]
        return [f"{self.root}/{name}/{folder}/part={part}" for part in (held if parts is None else map(str, parts))
                for folder in held.get(part, [])]

    def read(self, name: str, parts=None, schema: StructType | None = None) -> DataFrame:
        """Some parts of a table, or all of it; a table not written yet is empty and has ``schema``."""
        if name in self.tables:
            schema = StructType.fromJson(self.tables[name]["schema"])
        elif schema is None:
            raise KeyError(f"no table {name!r} under {self.root}")
        folders = self.folders(name, parts)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write rows with their ``part`` into a new folder; returns the parts that have rows."""
        folder = uuid.uuid4().hex[:12]
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.root}/{name}/{folder}")
        schema = StructType([f for f in rows.schema.fields if f.name != "part"])
        self.tables.setdefault(name, {"parts": {}})["schema"] = schema.jsonValue()
        return {child.removeprefix("part="): folder for child in store.children(self.spark, f"{self.root}/{name}/{folder}")
                if child.startswith("part=")}

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to the parts that their column ``part`` names; returns them as they were written."""
        written = self._write(name, rows)
        held = self.tables[name]["parts"]
        for part, folder in written.items():
            held[part] = held.get(part, []) + [folder]
        folders = [f"{self.root}/{name}/{folder}/part={part}" for part, folder in written.items()]
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def add_new(self, name: str, rows: DataFrame, key: list[str], part: Column) -> DataFrame:
        """Add the rows whose ``key`` the table does not hold yet in their ``part``; returns them."""
        parts = self._parts(rows, part)
        return self.add(name, rows.join(self.read(name, parts, rows.schema).select(*key), key, "left_anti")
                        .withColumn("part", part))

    def upsert(self, name: str, rows: DataFrame, key: list[str], part: Column) -> None:
        """Put ``rows`` in the place of those with equal ``key``; ``part`` must follow from the key."""
        parts = self._parts(rows, part)
        kept = self.read(name, parts, rows.schema).join(rows.select(*key), key, "left_anti")
        self.rewrite(name, rows.unionByName(kept).withColumn("part", part), parts)

    def rewrite(self, name: str, rows: DataFrame, parts) -> None:
        """Make ``rows`` the whole content of ``parts``, which must be all parts that their column ``part`` names."""
        written = self._write(name, rows)
        held = self.tables[name]["parts"]
        for part in map(str, parts):
            held.pop(part, None)
        held.update({part: [folder] for part, folder in written.items()})

    def compact(self, name: str, parts) -> None:
        """Put each of the given parts, to which many updates added rows, into one folder."""
        for part in parts:
            self.rewrite(name, self.read(name, [part]).withColumn("part", F.lit(part)), [part])

    @staticmethod
    def _parts(rows: DataFrame, part: Column) -> list:
        return [r[0] for r in rows.select(part).distinct().collect()]

    def publish(self, version: int) -> None:
        """Let readers see all changes at once."""
        self.version = version
        store.write_text(self.spark, f"{self.root}/{PARTS_FILE}", json.dumps({"version": version, "tables": self.tables}))
