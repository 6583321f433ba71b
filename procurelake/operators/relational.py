"""Reusable relational building blocks.

Where an operation is a single Spark call (a left join, ``distinct``, a
``unionByName``) the plans call Spark directly; only the compositions with a
semantic twist live here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_children(parent: DataFrame, child: DataFrame, on: str | list[str],
                  fields: list[str], name: str, parent_cols: list[str]) -> DataFrame:
    """Left-join children to parents, then group by every parent column and
    collect one struct of ``fields`` per joined row.

    The struct is built *after* the left join, so a parent without children
    gets an array holding exactly one struct whose fields are all NULL (never
    an empty or NULL array). Identical parent rows merge into one row whose
    children are repeated once per copy. Element order carries no meaning;
    arrays are sorted so that rebuilds are byte-identical.

    The aggregate groups by the join key among the parent columns, so Spark
    reuses the join's hash partitioning and adds no shuffle of its own.
    """
    joined = parent.join(child, on, "left")
    element = F.struct(*[F.col(f) for f in fields])
    return joined.groupBy(*parent_cols).agg(F.array_sort(F.collect_list(element)).alias(name))


def drop_matching(df: DataFrame, substring: str) -> DataFrame:
    """Drop every column whose name contains ``substring`` (case-sensitive)."""
    return df.drop(*[c for c in df.columns if substring in c])


def repeat_elements(arr: Column, times: Column) -> Column:
    """The array concatenated ``times`` times (a multiset scaled by a count)."""
    return F.flatten(F.array_repeat(arr, times))


def sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def select_typed(df: DataFrame, columns: Iterable[tuple[str, Column]]) -> DataFrame:
    """Project to an ordered list of ``(name, expression)`` pairs."""
    return df.select(*[expr.alias(name) for name, expr in columns])
