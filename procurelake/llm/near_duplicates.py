"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits must be found without comparing all pairs.
Each fingerprint is cut into two-bit segments and mapped to its vector of bit
counts. The Manhattan distance of two such vectors never exceeds the number of
differing bits, so a range join over the vectors loses no link: if two
fingerprints differ in at most ``d`` bits, one half of their vectors is within
``d // 2``. For each half a fingerprint is placed in its own grid cell and in
those around it; two vectors at distance two or less then share a cell.
Fingerprints of one cell are compared exactly.

A cell yields a spanning forest of its links rather than all of them, which is
all that connected groups need. Cells of very many fingerprints are cut into
blocks, and every pair of blocks becomes a cell of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.batches import map_slices, slices, utf8
from procurelake.operators.graph import linked_components
from procurelake.session import materialize

SEED = 42
MAX_BITS = 5
CELL = 20_000
EVEN = np.uint64(0x5555555555555555)


def bit_majority(hashes: bytes) -> int:
    """The 64-bit number whose bits are set in over half of the big-endian hashes."""
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(rows), 255 * 256):
        bits = np.unpackbits(rows[start:start + 255 * 256], axis=1)
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(rows)).tobytes(), "big")


def simhash(text: bytes, size: int) -> int:
    """Fingerprint of the text's shingles of ``size`` words; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= size:
        return bit_majority(digest(joined, SEED))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-size])).tolist()
    return bit_majority(b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)]))


def fingerprint_documents(docs: DataFrame, size: int = 4, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(key, bits): the signed 64-bit fingerprint of every row's whole text.

    A-Z are lower-cased and words are what stands between blanks. NULL counts as
    a text without words.
    """
    def make():
        def compute(piece: pa.RecordBatch):
            found = np.array([simhash(x, size) for x in utf8(piece.column(1))], np.uint64)
            return {"key": piece.column(0), "bits": found.view(np.int64)}
        return compute

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, text), make, f"key {kind}, bits long")


def grid_cells(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cell, row) for every grid cell that each fingerprint belongs to."""
    counts = bits - ((bits >> np.uint64(1)) & EVEN)
    cells, rows = [], []
    every = np.arange(len(bits))
    for half in (0, 1):
        own = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        named = np.uint64(half) << np.uint64(32)
        cells.append(own | named)
        rows.append(every)
        for shift in range(0, 32, 2):
            value, unit = (own >> np.uint64(shift)) & np.uint64(3), np.uint64(1 << shift)
            for may, near in ((value < 2, own + unit), (value > 0, own - unit)):
                cells.append(near[may] | named)
                rows.append(every[may])
    return np.concatenate(cells).view(np.int64), np.concatenate(rows)


def cell_links(bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a cell which ``most``-bit steps connect."""
    left, a, b = np.unique(bits), [], []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(reached[0] ^ left) <= most
            if near.any():
                new = left[near]
                a.append(np.full(len(new), reached[0]))
                b.append(new)
                reached, left = np.concatenate((reached, new)), left[~near]
            reached = reached[1:]
    none = np.array([], bits.dtype)
    return np.concatenate((none, *a)), np.concatenate((none, *b))


def compare_cells(members: DataFrame, most: int, limit: int | None) -> DataFrame:
    """Links within each cell of (cell, bits): rows (a, b) and a NULL cell.

    Cells of more than ``limit`` members are handed back instead, as rows of
    their ``cell`` and a member ``a``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(a, b):
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(len(a), pa.int64())],
                ["a", "b", "cell"])

        def postponed(cell, bits):
            return pa.RecordBatch.from_arrays(
                [pa.array(bits.view(np.int64)), pa.nulls(len(bits), pa.int64()), pa.array(cell)],
                ["a", "b", "cell"])

        def finished(cell, bits):
            """Cells that are complete."""
            edge = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            size = np.diff(edge)
            two = edge[:-1][size == 2]
            near = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= most]
            near = near[bits[near] != bits[near + 1]]
            found = [(bits[near], bits[near + 1])]
            for start, n in zip(edge[:-1][size > 2].tolist(), size[size > 2].tolist(), strict=True):
                found.append(cell_links(bits[start:start + n], most))
            yield links(*map(np.concatenate, zip(*found, strict=True)))

        cell, bits, large = np.array([], np.int64), np.array([], np.uint64), None
        for piece in slices(batches):
            cell = np.concatenate((cell, piece.column(0).to_numpy()))
            bits = np.concatenate((bits, piece.column(1).to_numpy().view(np.uint64)))
            if large is not None:
                same = int(np.searchsorted(cell != large, True))
                yield postponed(cell[:same], bits[:same])
                cell, bits = cell[same:], bits[same:]
                large = None if len(cell) else large
            if not len(cell):
                continue
            last = int(np.searchsorted(cell == cell[-1], True)) if (cell[0] != cell[-1]) else 0
            if last:
                yield from finished(cell[:last], bits[:last])
                cell, bits = cell[last:], bits[last:]
            if limit is not None and len(cell) > limit:
                yield postponed(cell, bits)
                large, cell, bits = cell[0], cell[:0], bits[:0]
        if len(cell):
            yield from finished(cell, bits)

    return (members.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "a long, b long, cell long"))


def near_links(fingerprints: DataFrame, most: int = 4, limit: int = CELL) -> DataFrame:
    """(a, b): links between distinct fingerprints (column ``bits``) that differ in
    at most ``most`` bits, enough to connect all that such steps connect."""
    if not 0 <= most <= MAX_BITS:
        raise ValueError(f"the grid covers distances up to {MAX_BITS} bits, not {most}")

    def make():
        def place(piece: pa.RecordBatch):
            bits = piece.column(0).to_numpy()
            cells, rows = grid_cells(bits.view(np.uint64))
            return {"cell": cells, "bits": bits[rows]}
        return place

    members = map_slices(fingerprints.select("bits"), make, "cell long, bits long")
    found = materialize(compare_cells(members, most, limit), "links")
    links = found.where("cell is null").select("a", "b")
    large = found.where("cell is not null").select("cell", F.col("a").alias("bits"))
    blocks = (large.groupBy("cell").agg(F.ceil(F.count("*") * 2 / limit).cast("int").alias("blocks")))
    cut = large.join(blocks, "cell").withColumn("own", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = cut.select("cell", "bits", "own", other).select(
        F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bits")
    return links.unionAll(compare_cells(pairs, most, None).select("a", "b")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 4, most: int = 4, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Per row: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``most`` bits;
    ``component_id`` is the smallest key reachable over links. Texts without
    words have fingerprint 0 and are linked like any others. Rows that repeat a
    key have that key's component; NULL keys are never the smallest.
    """
    prints = materialize(fingerprint_documents(docs, size, key, text), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("key").alias("first"))
    parts = linked_components(near_links(distinct, most))
    named = distinct.join(parts.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")
