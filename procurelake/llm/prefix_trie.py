"""The trie of conversation prefixes, and what storing shared prefixes once would save.

A node stands for all conversations that begin with the same turns. Its digest is
chained from its parent's and the turn, so equal prefixes have equal digests
wherever they are computed, and Spark enumerates the distinct ones.

Subtree sums need a node and all below it in one place, and the first turns may be
shared by most conversations. So conversations are dealt to shards, not subtrees.
A shard numbers the distinct digests of its conversations without gaps, in order
of depth: a minimal perfect hash whose slots index flat arrays. Each node's own
counts are scattered into the slot it has in the shard of its smallest member, and
added up through the parents' slots from the deepest level upwards. The shards'
sums of one node then add up to those of its whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.batches import slices, utf8
from procurelake.llm.uneven import join_groups
from procurelake.session import materialize

SHARD_ROWS = 500_000
DIGEST = 16
ROOT = bytes(DIGEST)
PATHS = "member long, depth long, digest binary, parent binary, bytes long, ends boolean"


def prefix_paths(turns: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, from ``member``, ``place``, ``role``, ``text``.

    Turns are taken in the order of ``place``; a row without ``place`` only says
    that there is such a conversation. The last node of a conversation has ``ends``.
    Rows stream through, so a conversation may be longer than memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member, last = None, None
        for piece in slices(batches, 4 << 20):
            out = []
            for own, place, role, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(),
                                              utf8(piece.column(2)), utf8(piece.column(3)), strict=True):
                if own != member:
                    if last:
                        out.append((*last, True))
                    member, last = own, (own, 0, ROOT, None, 0)
                if place is not None:
                    out.append((*last, False))
                    digest = hashlib.blake2b(b"%s%d:%s%s" % (last[2], len(role), role, text), digest_size=DIGEST)
                    last = (own, last[1] + 1, digest.digest(), last[2], len(text))
            if out:
                yield as_paths(out)
        if last:
            yield as_paths([(*last, True)])

    return (turns.select("member", "place", "role", "text").repartition("member")
            .sortWithinPartitions("member", "place", "role", "text").mapInArrow(run, PATHS))


def as_paths(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
        ["member", "depth", "digest", "parent", "bytes", "ends"])


def node_slots(digest: pa.Array, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slot of every row, first row of every slot): distinct digests numbered in order of depth.

    Slots are told apart by the whole digest, so no two nodes share one.
    """
    halves = np.frombuffer(b"".join(digest.to_pylist()), "<u8").reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0], depth))
    new = np.ones(len(order), bool)
    new[1:] = (halves[order[1:]] != halves[order[:-1]]).any(axis=1)
    slots = np.empty(len(order), np.int64)
    slots[order] = np.cumsum(new) - 1
    return slots, order[new]


def subtree_sums(shard: pa.Table) -> pa.Table:
    """Sums over the subtrees of one shard, from paths and the nodes' own counts.

    Path rows have a ``digest``, ``depth`` and ``parent``; the rows of nodes whose
    smallest member is in this shard also have ``leaf`` and ``saved``.
    """
    shard = shard.combine_chunks()
    digest, depth = shard["digest"].chunk(0), shard["depth"].to_numpy()
    slots, first = node_slots(digest, depth)
    level = depth[first]
    names = digest.take(pa.array(first))
    slot_of = {name: i for i, name in enumerate(names.to_pylist())}
    parents = shard["parent"].chunk(0).take(pa.array(first)).to_pylist()
    parent = np.array([slot_of[x] if x is not None else -1 for x in parents], np.int64)
    sums = {}
    for name in ("leaf", "saved"):
        sums[name] = np.zeros(len(first), np.int64)
        np.add.at(sums[name], slots, shard[name].fill_null(0).to_numpy())
    edges = np.searchsorted(level, np.arange(level[-1] + 2))
    for low, high in zip(edges[-2:0:-1].tolist(), edges[:1:-1].tolist(), strict=True):
        for values in sums.values():
            np.add.at(values, parent[low:high], values[low:high])
    return pa.table({"digest": names, "n_leaves": sums["leaf"], "saved_tokens": sums["saved"]})


def ends_digests(ends: DataFrame) -> DataFrame:
    """(digest, ends_sha256): a hash of the comma-joined members, in ascending order,
    of (``digest``, ``member``). Members stream through, however many end at one node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for piece in batches:
            names, hashes = [], []
            for digest, member in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                if digest == node:
                    running.update(b",%d" % member)
                    continue
                if running:
                    names.append(node)
                    hashes.append(running.hexdigest())
                node, running = digest, hashlib.sha256(b"%d" % member)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(hashes, pa.string())],
                                             ["digest", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])],
                                             ["digest", "ends_sha256"])

    return (ends.select("digest", "member").repartition("digest").sortWithinPartitions("digest", "member")
            .mapInArrow(run, "digest binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, key: str = "conv_id", place: str = "turn", role: str = "role",
                text: str = "text", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns``.

    A turn is its role and text, NULL meaning empty; turns are taken in the order
    of ``place``, equal places by role and text, and rows that repeat a turn are
    turns of their own. A row without ``place`` adds no turn, only the conversation.
    Rows without ``key`` belong to no conversation. The root is the empty sequence,
    shared by all; an empty table has no root.

    Per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included), ``saved_tokens`` (bytes of repeated last texts in
    its subtree) and ``ends_sha256`` (hash of the members that end here).
    """
    named = turns.select(F.col(key).alias("member"), F.col(place).alias("place"),
                         F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    paths = materialize(prefix_paths(named.where("member is not null")), "prefix-paths")
    counted = paths.groupBy("digest").agg(
        F.min("member").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("bytes").alias("bytes"), F.count("*").alias("n_convs"))
    counted = materialize(counted, "prefix-nodes")
    children = counted.where("parent is not null").groupBy(F.col("parent").alias("digest")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(counted.join(children, "digest", "left").fillna({"n_children": 0}), "prefix-nodes")

    own = nodes.select(F.col("conv_id").alias("member"), "depth", "digest", "parent",
                       (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    nothing = F.lit(None).cast("long")
    rows = own.unionAll(paths.select("member", "depth", "digest", "parent", nothing, nothing))
    shards = 1 + (paths.count() + nodes.count()) // shard_rows
    sums = (rows.withColumn("shard", F.pmod(F.xxhash64("member"), F.lit(shards)))
            .groupBy("shard").applyInArrow(subtree_sums, "digest binary, n_leaves long, saved_tokens long")
            .groupBy("digest").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    parents = nodes.where("n_children > 0").select(
        F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    above = join_groups(nodes.select("digest", "parent"), parents, "parent", "n_children", nodes.count(), "left")
    ends = ends_digests(paths.where("ends"))
    return (nodes.join(sums, "digest").join(above.select("digest", "parent_conv_id"), "digest")
            .join(ends, "digest", "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
