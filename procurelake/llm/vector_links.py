"""Near-duplicate vectors by collision counting over one-dimensional projections.

All vectors are projected on many random directions. In each direction a vector
collides with those that lie in a window centred on it. Where most vectors lie,
such a window holds half the table, so a vector only takes part in the few
directions in which it lies farthest out, and there its windows are nearly empty.
Vectors that point the same way stand out in the same directions: two of them
collide at least ``count`` times, unrelated ones hardly ever do.

Two vectors collide ``count`` times exactly if they share a set of ``count``
directions. Each set is one cell of the shuffle, sorted by projection, and the
pairs whose windows meet are verified by their cosine. How many directions a
vector needs is calibrated on simulated pairs right at the threshold, so recall
does not depend on the data. A pair that meets in several cells counts in the
first one. Cells of very many vectors are cut into blocks that meet pairwise, and
exact copies are merged beforehand.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.batches import map_slices
from procurelake.llm.uneven import join_groups
from procurelake.operators.graph import linked_components
from procurelake.session import materialize

DIRECTIONS = 1024  # at most; vectors of few numbers need four for each number
RECALL = 0.995
CELL = 16_000
ROWS = 256
REACH = 4.0  # half a window's width, in standard deviations of a pair at the threshold
BORDER = 1e-4  # single-precision cosines this close to the threshold are computed again


@lru_cache(maxsize=8)
def directions(size: int) -> np.ndarray:
    """Random directions for vectors of ``size`` numbers, the same on every machine."""
    return np.random.default_rng(size).normal(size=(size, min(4 * size, DIRECTIONS))).astype(np.float32)


def outermost(units: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` directions in which each vector lies farthest out, and its places there.

    A direction's two ends are two directions, ``2 * i`` and ``2 * i + 1``.
    """
    places = units.astype(np.float32) @ directions(units.shape[1])
    chosen = np.sort(np.argpartition(-np.abs(places), most - 1, axis=1)[:, :most], axis=1)
    places = np.take_along_axis(places, chosen, 1)
    return 2 * chosen + (places > 0), np.abs(places)


@lru_cache(maxsize=32)
def directions_needed(size: int, threshold: float, count: int) -> int:
    """How many directions a vector needs so that pairs at the threshold share ``count``."""
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 4000, size))
    a /= np.linalg.norm(a, axis=1)[:, None]
    if size > 1:
        b -= (a * b).sum(1)[:, None] * a
        b /= np.linalg.norm(b, axis=1)[:, None]
    b = threshold * a + math.sqrt(1 - threshold ** 2) * b
    for most in range(count, directions(size).shape[1] + 1):
        one, two = outermost(a, most)[0], outermost(b, most)[0]
        if ((one[:, :, None] == two[:, None, :]).sum((1, 2)) >= count).mean() >= RECALL:
            break
    return most


def unit_rows(column: pa.Array):
    """(rows, unit vectors) for each vector size in ``column``, without unusable vectors."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        values = values.astype(np.float64).reshape(-1, size)
        largest = np.abs(values).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        values = values[good] / largest[good, None]
        yield rows[good], values / np.linalg.norm(values, axis=1)[:, None]


def units(column: pa.Array) -> np.ndarray:
    (_, found), = unit_rows(column)
    return found


def is_usable(vector: str):
    """Whether a vector has numbers, all finite and not all zero."""
    return F.coalesce(F.expr(
        f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x)"
        f" and abs(x) < double('Infinity')) and exists({vector}, x -> x != 0)"), F.lit(False))


def window_cells(vectors: DataFrame, threshold: float, count: int) -> DataFrame:
    """A row for each cell of every vector (``node``, ``copies``, ``vector``).

    ``cell`` numbers the vector size and ``count`` directions, ``place`` is the
    projection on the first of them, and ``shared`` lists the vector's directions
    as two-byte numbers.
    """
    def make():
        def place(piece: pa.RecordBatch):
            cells, places, rows, listed = [], [], [], []
            for own, vectors in unit_rows(piece.column("vector")):
                size = vectors.shape[1]
                ends, at = outermost(vectors, directions_needed(size, threshold, count))
                for chosen in combinations(range(ends.shape[1]), count):
                    cell = np.full(len(own), size, np.int64)
                    for i in chosen:
                        cell = cell * 2 * DIRECTIONS + ends[:, i]
                    cells.append(cell)
                    places.append(at[:, chosen[0]])
                    rows.append(own)
                    listed += [x.tobytes() for x in ends.astype("<i2")]
            rows = np.concatenate(rows) if rows else np.array([], np.int64)
            return {"cell": np.concatenate(cells or [rows]), "place": np.concatenate(places or [rows]),
                    "shared": listed} | {c: piece.column(c).take(pa.array(rows)) for c in vectors_kept}
        return place

    vectors_kept = ["node", "copies", "vector"]
    kind = vectors.schema["vector"].dataType.simpleString()
    return map_slices(vectors.select(vectors_kept), make,
                      f"cell long, place float, shared binary, node long, copies long, vector {kind}", 2 << 20)


def earlier_directions(shared: pa.Array, cell: int, count: int) -> np.ndarray:
    """Each vector's directions that make an earlier cell than this one if shared, else -1."""
    listed = np.frombuffer(b"".join(shared.to_pylist()), "<i2").reshape(len(shared), -1)
    own = []
    for _ in range(count):
        cell, end = divmod(cell, 2 * DIRECTIONS)
        own.append(end)
    return np.where((listed < own[0]) & ~np.isin(listed, own), listed, -1)


def cell_links(table: pa.Table, threshold: float, count: int) -> pa.Table:
    """Verified links of one block of a cell: how many each vector has (``links``), and
    enough of them (``node``, ``other``) to connect all that are connected."""
    table = table.combine_chunks().sort_by("place")
    side = table["side"].to_numpy()
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    place = table["place"].to_numpy()
    exact = units(table["vector"].chunk(0))
    quick = exact.astype(np.float32)
    earlier = earlier_directions(table["shared"], table["cell"][0].as_py(), count)
    within = table["within"][0].as_py()
    reach = REACH * math.sqrt(2 - 2 * threshold)
    links = np.zeros(len(node), np.int64)
    root = np.arange(len(node))
    for start in range(0, len(node), ROWS):
        stop = min(start + ROWS, len(node))
        end = int(np.searchsorted(place, place[stop - 1] + reach, "right"))
        cosines = quick[start:stop] @ quick[start:end].T
        near = cosines >= threshold - BORDER
        near &= np.arange(start, end) > np.arange(start, stop)[:, None]
        if not near.any():
            continue
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near, cosines = near[np.ix_(rows, columns)], cosines[np.ix_(rows, columns)]
        rows, columns = rows + start, columns + start
        near &= place[columns] <= place[rows][:, None] + reach
        if not within:
            near &= side[rows][:, None] != side[columns]
        for one in earlier[rows].T:
            for two in earlier[columns].T:
                near &= (one[:, None] != two) | (one[:, None] < 0)
        i, j = np.nonzero(near & (cosines < threshold + BORDER))
        near[i, j] = np.einsum("ij,ij->i", exact[rows[i]], exact[columns[j]]) >= threshold
        links[rows] += near @ copies[columns]
        links[columns] += copies[rows] @ near
        for row, linked in zip(rows.tolist(), near, strict=True):
            met = root[columns[linked]]
            if (met != root[row]).any():
                group = np.append(met, root[row])
                root[np.isin(root, group)] = group.min()
    some, apart = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(root)))
    return pa.table({
        "node": np.concatenate((node[some], node[apart])),
        "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(node[root[apart]])]),
        "links": np.concatenate((links[some], np.zeros(len(apart), np.int64)))})


def near_links(vectors: DataFrame, threshold: float, count: int | None = None, limit: int = CELL) -> DataFrame:
    """Links between distinct vectors, as rows of :func:`cell_links`.

    ``count`` is how often two vectors must collide. By default it is one, or two
    where cells would grow beyond ``limit`` vectors otherwise.
    """
    if count is None:
        size, n = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
        held = n * directions_needed(size, threshold, 1) / (2 * directions(size).shape[1]) if n else 0
        count = 1 if held <= limit else 2
    cells = window_cells(vectors, threshold, count)
    large = cells.groupBy("cell").agg(F.ceil(F.count("*") * 2 / limit).cast("int").alias("blocks"))
    # There are no more cells than sets of directions, whatever the number of vectors.
    cut = (cells.join(F.broadcast(materialize(large.where("blocks > 2"), "cells")), "cell", "left")
           .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
           .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    met = cut.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "low": F.least("side", "met"), "high": F.greatest("side", "met")})
    met = met.withColumn("within", F.col("low") == F.col("high"))
    return met.groupBy("cell", "low", "high").applyInArrow(
        lambda table: cell_links(table, threshold, count), "node long, other long, links long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id",
                           vector: str = "embedding", count: int | None = None, limit: int = CELL) -> DataFrame:
    """Per row: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine, in double precision, is ``threshold`` or
    more. ``n_links`` counts the other rows that a row is linked with directly,
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    the rows with that key. NULL and zero vectors and those with NULL or
    non-finite numbers have no links, and vectors of different sizes none with
    each other. Rows that repeat a key are rows of their own with a common key;
    a NULL key is never the smallest while another one can be reached.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold is a cosine between 0 and 1")
    rows = materialize(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
                       .withColumn("usable", is_usable("vector"))
                       .withColumn("same", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("vector")), 256))), "vectors")
    distinct = materialize(
        rows.where("usable").groupBy("same").agg(F.min("key").alias("first"), F.count("*").alias("copies"),
                                                 F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    found = materialize(near_links(distinct, threshold, count, limit), "vector-links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = linked_components(found.where("other is not null"), "node", "other")
    named = (distinct.drop("vector").join(linked, "node", "left").join(parts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    named = materialize(named, "vector-groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("held"))
    named = join_groups(named, smallest, "component", "held", named.count())
    total = rows.count()
    groups = named.select("same", "copies", "component_id",
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return join_groups(rows.select("key", "same"), groups, "same", "copies", total, "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.col("key").eqNullSafe(F.coalesce("component_id", "key")).alias("kept"))
