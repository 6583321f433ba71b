"""Graph algorithms on DataFrames that run until they are done.

Every round is a few joins and aggregates whose result is written once under
``spark.checkpoint.dir``; the driver reads one row per round to see whether
anything changed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import materialize


def linked_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected edge list: (node, component), where component
    is the smallest node of the component.

    Alternates two steps: every node hands the smallest node it knows to its
    larger neighbours, then to its smaller ones. Edges turn into stars around
    the smallest nodes within about log(longest path) rounds, and the loop ends
    when a round changes nothing. Edges with a NULL end are ignored; a node
    that is only linked to itself is a component of its own.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    alone = ends.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = ends.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    links = materialize(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = (links.select(F.col("lo").alias("u"), F.col("hi").alias("v")).join(least, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        links = materialize(links, "links")
        least = links.groupBy("hi").agg(F.min("lo").alias("m"))
        links = (links.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionAll(least.select("hi", F.col("m").alias("lo"))).distinct())
        links = materialize(links, "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionAll(roots).unionAll(alone).groupBy("node").agg(F.min("component").alias("component")))


def _state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links: equal only if nothing changed."""
    mixed = F.xxhash64("hi", "lo")
    return tuple(links.agg(F.count("*"), F.coalesce(F.bit_xor(mixed), F.lit(0)),
                           F.sum(F.shiftright(mixed, 24))).first())


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Components of nodes that share a group: (node, component), where component
    is the smallest node of the component.

    Each group links its members to its smallest one, which joins them as well
    as all their pairs would. Rows with a NULL node or group are ignored.
    """
    members = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).where(
        "n is not null and g is not null")
    hubs = members.groupBy("g").agg(F.min("n").alias("hub"))
    return linked_components(members.join(hubs, "g"), "n", "hub").withColumnRenamed("node", node)


def comembership_pagerank(memberships: DataFrame, node: str, group: str, damping: float = 0.85,
                          tol: float = 1e-10) -> DataFrame:
    """PageRank of nodes in the graph whose edge weights count shared groups: (node, rank).

    With W(u) the total weight of u's edges, a group t passes every member v the
    share S_t - r(v)/W(v), where S_t sums r(u)/W(u) over its members. That is
    what all member pairs would pass on together, at the cost of one row for each
    membership. Nodes without edges spread their rank over all nodes. A round
    shrinks the change by the damping factor at least, which bounds the number
    of rounds; ranks that still move by more than ``tol`` then raise an error.
    """
    members = materialize(memberships.select(F.col(node).alias("node"), F.col(group).alias("g"))
                          .where("node is not null and g is not null").distinct(), "members")
    sizes = members.groupBy("g").agg((F.count("*") - 1).alias("others"))
    weights = members.join(sizes, "g").groupBy("node").agg(F.sum("others").alias("weight"))
    n = weights.count()
    ranks = materialize(weights.withColumn("rank", F.lit(1.0 / max(n, 1))), "ranks")
    share = F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).otherwise(0.0)
    for _ in range(math.ceil(math.log(tol / 4) / math.log(damping)) + 1):
        idle = ranks.where("weight = 0").agg(F.sum("rank")).first()[0] or 0.0
        # Broadcasts would pass the ranks of all nodes through the driver in every round.
        shares = members.join(ranks.select("node", share.alias("share")).hint("merge"), "node")
        passed = shares.groupBy("g").agg(F.sum("share").alias("total"))
        received = (shares.join(passed.hint("merge"), "g").groupBy("node")
                    .agg(F.sum(F.col("total") - F.col("share")).alias("received")))
        base = (1 - damping + damping * idle) / max(n, 1)
        moved = materialize(ranks.join(received.hint("merge"), "node").select(
            "node", "weight", F.col("rank").alias("before"),
            (F.lit(base) + damping * F.col("received")).alias("rank")), "ranks")
        change = moved.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0] or 0.0
        ranks = moved.drop("before")
        if change < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after the last round")
