"""Joins of rows with their groups where a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def by_frequency(rows: DataFrame, groups: DataFrame, on: str, size: str,
                 total: int) -> list[tuple[DataFrame, DataFrame]]:
    """``rows`` and ``groups`` as two pairs of frames that can be joined on ``on``
    without sending a large group's rows to one task.

    ``groups`` has one row for each value of ``on``, and ``size`` counts its rows
    out of ``total``. Groups of at least a thousandth of all rows are broadcast:
    there are a thousand of them at most, however large the tables. Rows with a
    NULL in ``on`` belong to the second pair.
    """
    often = F.col(size) * SHARE >= total
    hot = F.broadcast(groups.where(often))
    keys = F.broadcast(groups.where(often).select(on))
    return [(rows.join(keys, on, "left_semi"), hot),
            (rows.join(keys, on, "left_anti"), groups.where(~often))]


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size: str, total: int,
                how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their group, joined by :func:`by_frequency`."""
    (many, hot), (few, rest) = by_frequency(rows, groups, on, size, total)
    return many.join(hot, on).unionByName(few.join(rest, on, how))
