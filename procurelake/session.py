"""Session settings and shared storage locations.

Jobs never invent machine-local folders: tables go under the lake root and
lineage cuts go under ``spark.checkpoint.dir``, both read from the session.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "procurelake.lake.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "procurelake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    Timestamps are interpreted in UTC, adaptive execution re-plans joins and
    coalesces shuffle partitions at run time, and skewed sort-merge joins are
    split by AQE. The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def lake_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables.

    ``procurelake.lake.root`` if set, else the session's
    ``spark.sql.warehouse.dir`` (shared storage on a cluster).
    """
    root = _conf(spark, LAKE_ROOT_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for lineage cuts: the cluster's ``spark.checkpoint.dir``.

    When a local session names none (as in tests) a folder under the lake root is
    registered with the context instead. On a cluster that folder might be a disk of
    one machine, so the setting is required there.
    """
    sc = spark.sparkContext
    root = _conf(spark, CHECKPOINT_CONF) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = os.path.join(lake_root(spark), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "step") -> DataFrame:
    """``df`` computed once, written under the checkpoint root and read back.

    Cuts the lineage like ``checkpoint()``, but runs the plan only once and
    keeps the rows compressed; a lost executor costs nothing computed before.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int = 4) -> list:
    """``work(item)`` of every item, in their order, with a few of them running at any time.

    For steps that do not depend on each other and are too small to keep all executors
    busy. After a failure no other item is begun, and it is raised when those running end.
    """
    with ThreadPoolExecutor(at_once) as pool:
        begun = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        ended, others = wait(begun, return_when=FIRST_EXCEPTION)
        for other in others:
            other.cancel()
        for one in ended:
            one.result()
        return [one.result() for one in begun]
