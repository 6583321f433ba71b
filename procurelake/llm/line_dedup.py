"""Reversible removal of lines that many documents share.

``LineIndex`` keeps, for every distinct line, the exact number of documents that
contain it. Documents can be added and taken out again at any time; the counts
then are what they would be had those documents never been there. Beside the
counts lie sharded cuckoo filters with the lines that currently reach the
threshold. They are small, are updated by the lines whose status changed, and
let tasks recognise nearly all harmless lines where the text is read. Only the
remaining lines are compared with the exact counts. If the filters outgrow what a
task may hold, the documents are read once for each group of shards.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import cuckoo
from procurelake.llm.batches import map_slices

BLANKS = b" \t\n\x0b\x0c\r"
SHARD_BUCKETS = 1 << 12
SHARD_KEYS = SHARD_BUCKETS * cuckoo.SLOTS // 2
FILTER_BYTES = 64 << 20
COUNTS = "hi long, lo long, n_docs long, before long"
FILTERS = "shard long, slots binary"


def line_keys(text: bytes) -> list[bytes]:
    """The 128-bit key of each line: stripped of blanks, A-Z lower-cased; b'' if nothing is left."""
    return [xxhash.xxh3_128_digest(line) if (line := raw.strip(BLANKS)) else b""
            for raw in text.lower().split(b"\n")]


def key_columns(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def count_lines(docs: DataFrame, text: str) -> DataFrame:
    """(hi, lo, n): in how many rows of ``docs`` each distinct non-empty line occurs."""
    def make():
        def count(piece: pa.RecordBatch):
            seen: dict[bytes, int] = {}
            for content in piece.column(0).cast(pa.binary()).to_pylist():
                for key in set(line_keys(content or b"")):
                    seen[key] = seen.get(key, 0) + 1
            seen.pop(b"", None)
            hi, lo = key_columns(list(seen))
            return {"hi": hi, "lo": lo, "n": list(seen.values())}
        return count
    return (map_slices(docs.select(text), make, "hi long, lo long, n long")
            .groupBy("hi", "lo").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class LineIndex:
    """One version of the index: Parquet tables in ``folder``, never changed once written."""

    spark: SparkSession
    folder: str
    threshold: int
    shards: int = 0
    version: str = ""

    def counts(self) -> DataFrame:
        if not self.version:
            return self.spark.createDataFrame([], COUNTS)
        return self.spark.read.schema(COUNTS).parquet(f"{self.folder}/{self.version}/counts")

    def filters(self) -> DataFrame:
        return self.spark.read.schema(FILTERS).parquet(f"{self.folder}/{self.version}/filters")

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        return self._changed(docs, text, 1)

    def remove(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """Take out documents that were added before."""
        return self._changed(docs, text, -1)

    def _changed(self, docs: DataFrame, text: str, sign: int) -> LineIndex:
        version = f"v-{uuid.uuid4().hex[:12]}"
        at = f"{self.folder}/{version}"
        delta = count_lines(docs, text).select("hi", "lo", (F.col("n") * sign).alias("n_docs"),
                                               F.lit(0).cast("long").alias("before"))
        if self.version:
            old = self.counts().select("hi", "lo", "n_docs", F.col("n_docs").alias("before"))
            delta = old.unionAll(delta).groupBy("hi", "lo").agg(
                F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before"))
        delta.where("n_docs > 0 or before > 0").write.parquet(f"{at}/counts")
        counts = self.spark.read.schema(COUNTS).parquet(f"{at}/counts")

        reach = counts.where(F.col("n_docs") >= self.threshold)
        shards = self.shards
        rebuild = not shards or reach.count() > shards * SHARD_KEYS
        if rebuild:
            shards = max(1, -(-2 * reach.count() // SHARD_KEYS))
        now, was = (F.col(c) >= self.threshold for c in ("n_docs", "before"))
        changes = (reach.withColumn("stored", F.lit(True)) if rebuild
                   else counts.where(now != was).withColumn("stored", now))
        changes = changes.select(F.pmod("hi", F.lit(shards)).alias("shard"), "lo", "stored")
        filters = (self.spark.createDataFrame([], FILTERS) if rebuild else self.filters())
        (filters.groupBy("shard").cogroup(changes.groupBy("shard"))
         .applyInPandas(update_filter, FILTERS).write.parquet(f"{at}/filters"))
        return replace(self, shards=shards, version=version)

    def frequent(self) -> DataFrame:
        """(hi, lo) of the lines that reach the threshold."""
        return self.counts().where(F.col("n_docs") >= self.threshold).select("hi", "lo")

    def clean(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Per row: ``key``, the ``kept`` text, ``n_lines`` and ``n_dropped``.

        Frequent lines go from every document, their first one included; the
        others stay as they are, joined by a line break. NULL and empty texts
        are one empty line, and empty lines always stay.
        """
        found = self._frequent_lines(docs, key, text)
        held = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        joined = held.join(found, held["key"].eqNullSafe(found["owner"]), "left")

        def make():
            def rewrite(piece: pa.RecordBatch):
                out: dict[str, list] = {"kept": [], "n_lines": [], "n_dropped": []}
                for content, drop in zip(piece.column(1).cast(pa.binary()).to_pylist(),
                                         piece.column(2).to_pylist(), strict=True):
                    lines = (content or b"").split(b"\n")
                    gone = set(drop or ())
                    kept = lines if not gone else [
                        line for line, own in zip(lines, line_keys(content), strict=True)
                        if own not in gone]
                    out["kept"].append(b"\n".join(kept).decode())
                    out["n_lines"].append(len(lines))
                    out["n_dropped"].append(len(lines) - len(kept))
                return {"key": piece.column(0)} | out
            return rewrite

        kind = docs.schema[key].dataType.simpleString()
        return map_slices(joined.select("key", "text", "lines"), make,
                          f"key {kind}, kept string, n_lines long, n_dropped long"
                          ).withColumnRenamed("key", key)

    def _frequent_lines(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """(owner, lines): for each document that has any, its frequent lines' keys."""
        kind = docs.schema[key].dataType.simpleString()
        group = max(1, FILTER_BYTES // (SHARD_BUCKETS * cuckoo.SLOTS * 2))
        lines = reduce(DataFrame.unionAll, (
            map_slices(docs.select(key, text), self._line_search(first, min(first + group, self.shards)),
                       f"owner {kind}, hi long, lo long") for first in range(0, self.shards, group)))
        digest = F.unhex(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("hi", "lo"))))
        return (lines.join(self.frequent(), ["hi", "lo"]).groupBy("owner")
                .agg(F.collect_set(digest).alias("lines")))

    def _line_search(self, first: int, end: int):
        """Finds the lines that the filters of shards ``first`` to ``end`` let through."""
        tables = np.zeros((end - first, SHARD_BUCKETS, cuckoo.SLOTS), np.uint16)
        for row in self.filters().where(F.col("shard").between(first, end - 1)).toLocalIterator():
            tables[row.shard - first] = np.frombuffer(row.slots, np.uint16).reshape(tables.shape[1:])
        shared, shards = self.spark.sparkContext.broadcast(tables), self.shards

        def make():
            filters = shared.value

            def look(piece: pa.RecordBatch):
                own = [sorted(set(line_keys(x or b"")) - {b""})
                       for x in piece.column(1).cast(pa.binary()).to_pylist()]
                hi, lo = key_columns([k for keys in own for k in keys])
                row = np.repeat(np.arange(len(own)), [len(keys) for keys in own])
                shard = hi % shards - first
                here = (shard >= 0) & (shard < len(filters))
                hi, lo, row, shard = hi[here], lo[here], row[here], shard[here]
                may = cuckoo.contains(filters, shard, lo.view(np.uint64))
                return {"owner": piece.column(0).take(pa.array(row[may])), "hi": hi[may], "lo": lo[may]}
            return look
        return make


def update_filter(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter after its lines that crossed the threshold were put in or taken out."""
    shard = (old if len(old) else changes)["shard"].iloc[0]
    table = (np.frombuffer(old["slots"].iloc[0], np.uint16).copy() if len(old)
             else np.zeros(SHARD_BUCKETS * cuckoo.SLOTS, np.uint16)).reshape(-1, cuckoo.SLOTS)
    for key, stored in zip(changes["lo"], changes["stored"], strict=True):
        if not stored:
            cuckoo.delete(table, int(key) & cuckoo.MASK)
    for key, stored in zip(changes["lo"], changes["stored"], strict=True):
        if stored and not cuckoo.insert(table, int(key) & cuckoo.MASK):
            raise ValueError(f"the line filter of shard {shard} is full")
    return pd.DataFrame({"shard": [shard], "slots": [table.tobytes()]})


def drop_frequent_lines(docs: DataFrame, folder: str, threshold: int = 10, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Index all of ``docs`` under ``folder`` and clean them of lines in ``threshold`` or more."""
    return LineIndex(docs.sparkSession, folder, threshold).add(docs, text).clean(docs, key, text)
