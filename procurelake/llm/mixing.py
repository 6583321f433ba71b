"""Mixing sources to target weights, with DataFrame functions only.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
natural shares, 0 gives every source the same. The exponent is bisected until
the mixture just meets a repetition limit or a target entropy. Weights turn into
passes over each source: whole ones, and a last one that ends when the source's
budget is spent. Each pass goes through the source in an order of its own, cut
into blocks by hash. Sums over blocks find the block where the budget ends, so
only that block's documents need ordering, however large the source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.session import materialize

BLOCK_BITS = 10
ROUNDS = 8
CUTS = 16
LAST = -1


def order_hash(key: Column, epoch: Column, seed: int) -> Column:
    """Place of a document in a pass, as a number from 0 to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(key, epoch, F.lit(seed)), 1)


def shuffled_place(key: str, seed: int = 11) -> Column:
    """A place for every row of a stored mixture, copies of a document included.

    Places are independent of each other, so any stretch of the rows in their order
    has about the mixture's weights, and copies lie apart.
    """
    return order_hash(F.col(key), F.monotonically_increasing_id(), seed)


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_weights(sizes: DataFrame, max_passes: float | None = None,
                   entropy: float | None = None) -> DataFrame:
    """(source, tokens, passes) for sources of (source, tokens).

    The exponent is the smallest in [0, 1] with which no source is passed over
    more than ``max_passes`` times while each is seen once at least; or, given
    ``entropy`` (in bits), the largest whose weights reach it, or 0 if none does.
    Sources without tokens are passed over once.
    """
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")
    if max_passes is not None and max_passes < 1:
        raise ValueError("every source is passed over once at least")
    full = sizes.where("tokens > 0")
    total, most, least = full.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    share = F.col("tokens") / F.lit(float(total or 1))

    def repeats_enough(exponents: list[float]) -> list[bool]:
        """Whether the smallest source is passed over ``max_passes`` times or less."""
        return [((most or 1) / (least or 1)) ** (1 - x) <= max_passes for x in exponents]

    def varied_enough(exponents: list[float]) -> list[bool]:
        sums = []
        for x in exponents:
            weight = F.pow(share, F.lit(x))
            sums += [F.sum(weight), F.sum(weight * F.log2(weight))]
        row = full.agg(*(c.alias(f"c{i}") for i, c in enumerate(sums))).first()
        return [not z or math.log2(z) - s / z >= entropy for z, s in zip(row[::2], row[1::2], strict=True)]

    if max_passes is not None:
        exponent = bisect(repeats_enough, 1.0, 0.0)
    else:
        exponent = bisect(varied_enough, 0.0, 1.0)
    pull = F.pow(F.col("tokens").cast("double"), F.lit(exponent - 1))
    base = float(most or 1) ** (exponent - 1)
    return sizes.select("source", "tokens", F.when(F.col("tokens") > 0, F.greatest(pull / base, F.lit(1.0)))
                        .otherwise(1.0).alias("passes"))


def bisect(meets, met: float, wanted: float) -> float:
    """The exponent nearest to ``wanted`` that meets a condition which holds from
    ``met`` up to somewhere; ``met`` if it holds nowhere. Each call of ``meets``
    tests several exponents, as each may be a Spark job."""
    if meets([wanted])[0]:
        return wanted
    for _ in range(ROUNDS):
        tried = [met + (wanted - met) * i / CUTS for i in range(1, CUTS)]
        held = meets(tried)
        n = held.index(False) if False in held else len(held)
        met, wanted = ([met, *tried][n], [*tried, wanted][n])
    return met


def plan_passes(members: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """(source, passes, whole, cut): documents with a last-pass place up to ``cut``
    are seen ``whole`` + 1 times, the others ``whole`` times."""
    place = order_hash(F.col("key"), F.lit(LAST), seed)
    placed = members.select("source", "tokens", place.alias("place")).withColumn(
        "block", F.shiftright("place", 63 - BLOCK_BITS))
    budget = weights.select(
        F.col("source").alias("s"), "passes", F.floor("passes").cast("long").alias("whole"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("rest"))
    blocks = placed.groupBy("source", "block").agg(F.sum("tokens").alias("held"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    summed = blocks.withColumn("until", F.sum("held").over(before))
    joined = summed.join(budget, summed["source"].eqNullSafe(budget["s"]))
    last = (joined.where("until - held <= rest and until > rest")
            .select("s", F.col("block").alias("b"), (F.col("rest") - F.col("until") + F.col("held")).alias("room")))
    inside = placed.join(last, placed["source"].eqNullSafe(last["s"]) & (placed["block"] == last["b"]))
    filled = F.sum("tokens").over(Window.partitionBy("s").orderBy("place"))
    ends = (inside.withColumn("filled", filled).groupBy("s").agg(
        F.coalesce(F.max(F.when(F.col("filled") <= F.col("room"), F.col("place"))),
                   F.shiftleft(F.first("b"), 63 - BLOCK_BITS) - 1).alias("cut")))
    ends = ends.withColumnRenamed("s", "e")
    return budget.join(ends, budget["s"].eqNullSafe(ends["e"]), "left").select(
        F.col("s").alias("source"), "passes", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"))


def mix_sources(docs: DataFrame, max_passes: float | None = None, entropy: float | None = None,
                key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 11) -> DataFrame:
    """``docs`` with its rows repeated to the mixture's weights, and two new columns.

    ``mix_pass`` numbers a document's appearances from 0, and ``mix_position`` in
    [0, 1) orders the mixture: any stretch of it has about the target weights. A
    NULL source is a source of its own. Tokens are counted as words. Every row
    appears at least once; rows that repeat a key appear equally often.
    """
    members = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                      word_count(F.col(text)).alias("tokens")), "mixture")
    sizes = materialize(members.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixture")
    plan = materialize(plan_passes(members, source_weights(sizes, max_passes, entropy), seed), "mixture")
    plan = plan.select(F.struct("*").alias("_mix"))

    place = order_hash(F.col(key), F.lit(LAST), seed)
    times = F.col("_mix.whole") + F.when(place <= F.col("_mix.cut"), 1).otherwise(0)
    drawn = docs.join(plan, docs[source].eqNullSafe(plan["_mix"]["source"])).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))))
    whole = F.col("mix_pass") < F.col("_mix.whole")
    within = F.when(whole, order_hash(F.col(key), F.col("mix_pass"), seed) / F.lit(2.0 ** 63)).otherwise(
        place / (F.col("_mix.cut") + 1.0) * (F.col("_mix.passes") - F.col("_mix.whole")))
    return drawn.withColumn("mix_position", (F.col("mix_pass") + within) / F.col("_mix.passes")).drop("_mix")
