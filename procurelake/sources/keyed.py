"""Stored tables whose rows are replaced key by key.

A keyed table is cut into parts by a hash of its key. A change rewrites only the
parts that hold changed keys, into a new version folder, and then stores a new
manifest that lists the current folder of every part. Readers follow the newest
manifest, so they see all of a change or nothing of it, and a run that stops midway
leaves the table as it was. The manifest also carries the job's own progress, which
is therefore never ahead of the rows or behind them.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.sources.tables import latest_version, list_dirs, new_version_name

PART = "_part"


class KeyedTable:
    """The keyed table in folder ``path``; ``parts`` is fixed when it is first written."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType | str, parts: int = 32):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.parts = self.manifest().get("count", parts)

    def manifest(self) -> dict:
        newest = latest_version(self.spark, f"{self.path}/manifest")
        return json.loads(self.spark.read.text(newest).first()[0]) if newest else {"parts": {}, "state": {}}

    def state(self) -> dict:
        """What the last change recorded about its progress."""
        return self.manifest()["state"]

    def part(self) -> Column:
        types = {f.name: f.dataType for f in self.schema.fields}
        return F.pmod(F.xxhash64(*(F.col(c).cast(types[c]) for c in self.key)), F.lit(self.parts)).cast("int")

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The current rows, of all parts or of some."""
        folders = [folder for part, folder in self.manifest()["parts"].items()
                   if folder and (only is None or int(part) in only)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/data/{f}" for f in folders))

    def change(self, keys: DataFrame, rows: Callable[[DataFrame], DataFrame], state: dict) -> None:
        """Replace the parts that hold ``keys`` by what ``rows`` makes of their stored rows,
        and record ``state``."""
        touched = sorted(r[0] for r in keys.select(self.part()).distinct().collect())
        manifest = self.manifest()
        if touched:
            version = new_version_name(self.spark, f"{self.path}/data")
            folder = f"{self.path}/data/{version}"
            new = rows(self.read(touched)).select(
                *(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields))
            new.withColumn(PART, self.part()).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
            written = list_dirs(self.spark, folder)
            for part in touched:
                name = f"{PART}={part}"
                manifest["parts"][str(part)] = f"{version}/{name}" if name in written else None
        manifest |= {"count": self.parts, "state": state}
        folder = f"{self.path}/manifest"
        (self.spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1)
         .write.text(f"{folder}/{new_version_name(self.spark, folder)}"))
