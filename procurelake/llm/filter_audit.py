"""How document filters overlap, and what each one removes in every order.

Corpus filters are applied one after another, so what a filter seems to remove
depends on what stood before it. This audit finds once which filters every
document fails, counts the combinations and derives from these few counts what
each filter does at each step of every order.

Repeated texts are found with a left-semi join of the documents with themselves:
on the text's hash, the exact text and a smaller id. The joined side is
aggregated beforehand, so a text crosses the network about once however often
it is repeated. Where it shows that all documents of a hash have the same text,
equal hashes are equal texts; only the others compare their texts again.
"""

from __future__ import annotations

import json
import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.uneven import by_frequency
from procurelake.session import materialize

STEPS = "array<struct<filter_order:string,step:int,own:int,before:int>>"


def text_hash(content: Column) -> Column:
    return F.xxhash64(content)


def rows_with_earlier_copies(measured: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``measured`` (``row``, ``key``, ``hash``) whose text also belongs to
    a smaller key, given all (``row``, ``key``, ``hash``, ``content``) in ``texts``."""
    same = texts.groupBy("hash", "content").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    groups = materialize(
        same.groupBy("hash").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"),
                                 F.count("*").alias("texts")).where("copies > 1"), "repeated-texts")
    found = []
    for rows, firsts in by_frequency(measured, groups.where("texts = 1"), "hash", "copies", measured.count()):
        firsts = firsts.withColumnRenamed("hash", "h")
        found.append(rows.join(firsts, (F.col("hash") == F.col("h")) & (F.col("first") < F.col("key")), "left_semi"))
    shared = texts.join(groups.where("texts > 1").select("hash"), "hash", "left_semi")
    earlier = shared.select(F.col("hash").alias("h"), F.col("content").alias("c"), F.col("key").alias("first")
                            ).groupBy("h", "c").agg(F.min("first").alias("first"))
    found.append(measured.join(shared.join(
        earlier, (F.col("hash") == F.col("h")) & (F.col("content") == F.col("c"))
        & (F.col("first") < F.col("key")), "left_semi").select("row"), "row", "left_semi"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def order_steps(names: list[str]) -> Column:
    """Every step of every order, with the step's filter and those before it as bits."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, own in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step,
                          "own": 1 << own, "before": before})
            before |= 1 << own
    return F.from_json(F.lit(json.dumps(steps)), STEPS)


def audit_filters(docs: DataFrame, failures: dict[str, Column], repeated: str | None = None,
                  labels: DataFrame | None = None, part: str = "lang", key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """What each filter does at every step of every order, for each value of ``part``.

    ``failures`` maps a filter's name to the condition under which a document
    fails it, over the columns of ``docs``; a NULL condition is no failure.
    ``repeated`` names one more filter, failed by documents whose text a smaller
    key has too, removed or not (a NULL text counts as empty; rows without key
    neither repeat nor are repeated). Orders number ``n!``, so audit few filters
    at a time.

    Per part (NULL is the empty string), ``filter_order`` and ``step``: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but
    had gone before), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, with ``quality`` or ``toxic`` 1 in ``labels``),
    and ``shapley``, what its filter removes in all orders together. Every row
    counts, also one that repeats a key; without documents there are no rows.
    """
    names = [*failures, *([repeated] if repeated else [])]
    content = F.coalesce(F.col(text), F.lit(""))
    failed = F.lit(0)
    for i, condition in enumerate(failures.values()):
        failed = failed.bitwiseOR(F.shiftleft(F.coalesce(condition, F.lit(False)).cast("int"), i))
    measured = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_hash(content).alias("hash"), failed.alias("failed")), "filter-audit")

    marks = measured.select("row", "key", "part", "failed")
    if repeated:
        texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                            text_hash(content).alias("hash"), content.alias("content"))
        again = rows_with_earlier_copies(measured, texts)
        marks = marks.unionAll(again.select("row", "key", "part", F.lit(1 << len(failures)).alias("failed")))
    rows = marks.groupBy("row", "key", "part").agg(F.bit_or("failed").alias("failed"))
    if labels is None:
        rows = rows.withColumns({"good": F.lit(0), "toxic": F.lit(0)})
    else:
        known = labels.groupBy(F.col(key).alias("key")).agg(
            F.max((F.col("quality") == 1).cast("int")).alias("good"),
            F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
        rows = rows.join(known, "key", "left")
    combinations = rows.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    own, before = F.col("s.own"), F.col("s.before")
    fails = F.col("failed").bitwiseAND(own) != 0
    gone = F.col("failed").bitwiseAND(before) != 0

    def total(condition: Column, value: str | Column = "n") -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    share = F.col("n") * math.factorial(len(names)) / F.greatest(F.bit_count("failed"), F.lit(1))
    return (combinations.withColumn("s", F.explode(order_steps(names)))
            .groupBy("part", F.col("s.filter_order").alias("filter_order"), F.col("s.step").alias("step"))
            .agg(total(~gone & ~fails).alias("kept"), total(fails & ~gone).alias("removed"),
                 total(fails & gone).alias("redundant"), total(F.col("failed") == own).alias("unique_fails"),
                 total(fails & ~gone, "good").alias("good_lost"),
                 total(fails & ~gone, "toxic").alias("toxic_lost"), total(fails, share).alias("shapley")))
