"""Order-dependent operators that stay parallel inside a hot key.

A plain ``Window.partitionBy(key).orderBy(x)`` sends every row of a key to
one task; when one supplier or one tender holds a large share of all rows,
that task holds the share. These operators instead range-partition on
``(key, order)``, so a hot key is spread over many chunks, compute the
answer inside each chunk with a window bounded by the chunk, and repair the
chunk boundaries with a second window over one summary row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.session import checkpoint_root

_CHUNK = "_chunk"


def _chunked(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """Rows tagged with their range chunk, materialised once.

    Range bounds come from sampling, which is not reproducible across
    re-executions, and the chunk id is read by two branches of the plan; a
    reliable checkpoint (under ``spark.checkpoint.dir``) fixes the assignment
    so both branches, and any retried task, see the same chunks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *[F.col(c) for c in keys + order])
              .withColumn(_CHUNK, F.spark_partition_id())
              .checkpoint(eager=True))


def _join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Equi-join on ``on`` where NULL keys match NULL keys; keeps left's keys."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def rank_within(df: DataFrame, keys: list[str], value: str, rank_col: str = "rank",
                partitions: int | None = None, size_col: str | None = None) -> DataFrame:
    """``rank()`` of ``value`` (ascending) within each key: 1 + the number of
    rows of the key with a strictly smaller value; ties share a rank.

    Equal (key, value) pairs always fall in the same range chunk, so the rank
    is the rank inside the chunk plus the row count of the key's earlier
    chunks. ``size_col``, if given, receives the row count of all the key's chunks.
    """
    chunked = _chunked(df, keys, [value], partitions)
    local = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(value))
    ranked = chunked.withColumn("_local_rank", F.rank().over(local))
    sizes = chunked.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_n").over(Window.partitionBy(*keys)))
    return (_join_null_safe(ranked, offsets.drop("_n"), keys + [_CHUNK], "inner")
                  .withColumn(rank_col, (F.col("_local_rank") + F.col("_offset")).cast("int"))
                  .drop("_local_rank", "_offset", _CHUNK))


def median_within(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per key, as (keys, ``name``, ``n``), for keys of any size.

    ``value`` has no NULLs. The value at a place of the order is the largest one whose
    rank is not beyond that place, which needs no second sort and allows for ties.
    """
    def at(place: Column) -> Column:
        return F.max(F.when(F.col("_rank") <= F.floor(place), F.col(value)))

    ranked = rank_within(df.select(*keys, value), keys, value, "_rank", size_col="_size")
    return ranked.groupBy(*keys).agg(
        ((at((F.col("_size") + 1) / 2) + at(F.col("_size") / 2 + 1)) / 2).alias(name), F.max("_size").alias("n"))


def previous_within(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                    prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Attach, to every row, the ``carry`` columns of the row before it in
    ``order`` within the same key (NULL for a key's first row).

    ``order`` must identify rows within a key (ties broken by the caller).
    """
    chunked = _chunked(df, keys, order, partitions)
    packed = F.struct(*[F.col(c) for c in carry])
    local = Window.partitionBy(*keys, _CHUNK).orderBy(*[F.col(c) for c in order])
    with_lag = chunked.withColumn("_prev", F.lag(packed).over(local))
    # Last row of each chunk, and for each chunk the last row of the key's
    # previous non-empty chunk.
    order_struct = F.struct(*[F.col(c) for c in order])
    tails = chunked.groupBy(*keys, _CHUNK).agg(
        F.max_by(packed, order_struct).alias("_tail"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK)
    boundary = tails.withColumn("_boundary", F.lag("_tail").over(before)).drop("_tail")
    joined = _join_null_safe(with_lag, boundary, keys + [_CHUNK], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_boundary"))
    return joined.select(
        *[c for c in df.columns],
        *[prev.getField(c).alias(f"{prefix}{c}") for c in carry])


def struct_min(*cols: str | Column) -> Column:
    """Smallest struct of the given columns (lexicographic), for arg-min picks."""
    return F.min(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def nearest_known(df: DataFrame, order: str, value: str) -> DataFrame:
    """``df`` with NULLs in ``value`` replaced by the value of the nearest earlier row
    that has one, or else of the nearest later row.

    For calendars and the like: ``df`` has one row for each value of ``order`` and is
    small enough to be put in order by one task.
    """
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    return df.withColumn(value, F.coalesce(F.last(value, ignorenulls=True).over(earlier),
                                           F.first(value, ignorenulls=True).over(later)))
