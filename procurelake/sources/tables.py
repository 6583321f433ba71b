"""Raw feeds and warehouse tables.

Raw feeds are Parquet datasets named after the source system's tables.
Warehouse tables are Parquet folders under the lake root, registered in the
session catalog as external tables of the database ``<env>_<layer>``, so a
rebuild replaces rows and schema and other sessions can read them by name.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from procurelake.session import lake_root

# The feeds of tenders, bids and awards, with the field separator of their CSV form.
FEEDS: dict[str, str] = {
    "procedimientos": ",",
    "funcionariorol": ",",
    "sector_institucional": ";",
    "identificacionbs": ",",
    "productobs": ";",
    "lineasproc": ",",
    "ofertas": ",",
    "lineasofertadas": ",",
    "representantes": ",",
    "consorcios": ",",
    "adjudicaciones": ",",
    "lineasadjudicadas": ",",
}
# Master data that reports look suppliers and catalogue classes up in.
MASTER_FEEDS: dict[str, str] = {
    "jerarquiaclasificacionbs": ",",
    "proveedores": ";",
}
ALL_FEEDS = FEEDS | MASTER_FEEDS


#: Table property that names the folder a table was built from.
SOURCE = "procurelake.source"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw feed stored as Parquet at ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawFeeds:
    """Lazy accessor for the raw feeds of one source folder.

    ``feeds.ofertas`` reads ``ofertas``; nothing is scanned until an action
    runs, and each plan only reads the columns it uses.
    """

    spark: SparkSession
    source_dir: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.source_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def database_name(env: str, layer: str) -> str:
    return f"{env}_{layer}"


def table_path(spark: SparkSession, env: str, layer: str, name: str) -> str:
    return f"{lake_root(spark)}/{database_name(env, layer)}/{name}"


def _folder(spark: SparkSession, path: str):
    """File system and Hadoop path of a folder."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _folder(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def new_version_name(spark: SparkSession, path: str) -> str:
    """A folder name that sorts after every earlier version in ``path``, also
    when those were written by a machine whose clock is ahead."""
    newest = max((int(d[1:21]) for d in list_dirs(spark, path) if d.startswith("v")), default=0)
    return f"v{max(time.time_ns(), newest + 1):020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version whose write was completed."""
    for name in reversed([d for d in list_dirs(spark, path) if d.startswith("v")]):
        fs, done = _folder(spark, f"{path}/{name}/_SUCCESS")
        if fs.exists(done):
            return f"{path}/{name}"
    return None


def overwrite_table(df: DataFrame, name: str, env: str = "dev", layer: str = "gold",
                    sort_by: list[str] | None = None, source: str = "") -> DataFrame:
    """Replace table ``<env>_<layer>.<name>`` with ``df`` (rows and schema).

    Each rebuild is written once, as Parquet, into a new version folder, and
    the catalog entry is re-pointed to it; readers never see a half-written
    table and earlier versions stay in place for the lake's retention policy.
    The saved table is returned so callers count or read stored rows instead
    of re-running the plan. ``sort_by`` gives each file a range of these columns
    and sorts it, so that point lookups open one file and skip row groups.
    ``source`` records what the table was built from.
    """
    spark = df.sparkSession
    db = database_name(env, layer)
    folder = table_path(spark, env, layer, name)
    path = f"{folder}/{new_version_name(spark, folder)}"
    out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by) if sort_by else df
    out.write.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    table = f"`{db}`.`{name}`"
    stored = spark.read.parquet(path).schema
    if spark.catalog.tableExists(f"{db}.{name}") and spark.table(table).schema == stored:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SOURCE}' = '{source}')")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}' "
                  f"TBLPROPERTIES ('{SOURCE}' = '{source}')")
    return spark.table(table)


def releases_path(spark: SparkSession, env: str) -> str:
    return f"{lake_root(spark)}/{env}_releases"


def released_paths(spark: SparkSession, env: str) -> dict[str, str]:
    """Folder of each table in an environment's current release; empty if it has none."""
    newest = latest_version(spark, releases_path(spark, env))
    return json.loads(spark.read.text(newest).first()[0]) if newest else {}


def read_release(spark: SparkSession, env: str) -> dict[str, DataFrame]:
    """All tables of one release, to be read together while a next one may come."""
    return {name: spark.read.parquet(path) for name, path in released_paths(spark, env).items()}


def read_table(spark: SparkSession, name: str, env: str = "dev", layer: str = "gold") -> DataFrame:
    """A saved warehouse table as found in the lake: of the current release if the
    environment gets releases, else the newest version. Nothing is registered or
    written, so any session can read any environment."""
    path = released_paths(spark, env).get(name) or latest_version(spark, table_path(spark, env, layer, name))
    if path is None:
        raise FileNotFoundError(f"table {database_name(env, layer)}.{name} has never been written")
    return spark.read.parquet(path)
