"""Finding credentials in texts with DataFrame functions only.

Strong patterns are reported wherever they match. Weak ones (a login name, a
random-looking string, a service address) mean nothing alone: they are reported
as parts of a credential. An identifier and a secret make one if they lie within
scope of each other or of the same endpoint; endpoints within scope of either
belong to it. Matches become intervals, and window frames over their positions
join each with its neighbours in scope, so a text with many matches costs no more
than their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200

#: kind: (pattern, group whose length counts, fewest characters in it, part of a credential, weak).
#: Spans are listed in this order where they start together.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6, "secret", False),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier", False),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret", False),
    "login": (r"""(?i:\b(?:user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
              1, 3, "identifier", True),
    "random": (r"\b[A-Za-z0-9+/]{20,}={0,2}", 0, 20, "secret", True),
    "endpoint": (r"\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|amqps?|mongodb)://[^\s\"'<>]+",
                 0, 10, "endpoint", True),
}
#: What a match of a kind must hold too. Such conditions are tested on the matches, not
#: within the pattern, where they would read a long run of characters again at every step.
HOLDS = {"random": ("[0-9]", "[A-Z]", "[a-z]")}


def matches(text: Column, rank: int, pattern: str, group: int, holds: tuple[str, ...] = ()) -> Column:
    """Every match as (rank, at, gap, length, counted): its number, the characters
    since the match before, its own length and that of ``group``, or 0 if the match
    lacks what it must hold."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"))
    listed = F.transform(found, lambda m, at: F.struct(
        F.lit(rank).alias("rank"), at.alias("at"), F.length(m["gap"]).alias("gap"),
        F.length(m["whole"]).alias("length"),
        reduce(lambda n, held: F.when(m["whole"].rlike(held), n).otherwise(0), holds, F.length(m["counted"]))
        .alias("counted")))
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(
        "array<struct<rank:int,at:int,gap:int,length:int,counted:int>>"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """Per row: ``key`` and ``spans``, an array of (start, rank, kind, end, weak) in order.

    Positions count code points, ``end`` is exclusive. Matches of a kind never
    overlap. Weak spans that overlap a strong one are left out. NULL and empty
    texts have no spans; repeated rows are scanned each on its own.
    """
    names, kinds = list(KINDS), list(KINDS.values())
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        F.concat(*(matches(content, i, k[0], k[1], HOLDS.get(names[i], ())) for i, k in enumerate(kinds))).alias("found"))
    each = found.select("row", "key", F.explode_outer("found").alias("m")).select("row", "key", "m.*")

    so_far = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(so_far)
    by_rank = lambda i: F.element_at(F.array(*(F.lit(k[i]) for k in kinds)), F.col("rank") + 1)
    spans = (each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
             .withColumn("valid", F.coalesce(F.col("counted") >= by_rank(2), F.lit(False)))
             .withColumn("part", F.when(F.col("valid"), by_rank(3)))
             .withColumn("weak", by_rank(4)))

    strong = F.col("valid") & ~F.col("weak")
    here = Window.partitionBy("row").orderBy("start")
    covered = F.coalesce(F.max(F.when(strong, F.col("end"))).over(
        here.rangeBetween(Window.unboundedPreceding, 0)) > F.col("start"), F.lit(False))
    next_strong = F.min(F.when(strong, F.col("start"))).over(here.rangeBetween(0, Window.unboundedFollowing))
    clear = ~covered & F.coalesce(next_strong >= F.col("end"), F.lit(True))

    # A secret inside an identifier, or the reverse, is the same text and does not complete it.
    before = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    endpoint = F.col("part") == "endpoint"
    inside = F.coalesce(F.max(F.when(~endpoint, F.col("end"))).over(before) >= F.col("end"), F.lit(False))
    earlier, later = here.rangeBetween(Window.unboundedPreceding, 0), here.rangeBetween(0, Window.unboundedFollowing)
    near = lambda what: (F.coalesce(F.max(F.when(what, F.col("end"))).over(earlier) >= F.col("start") - scope, F.lit(False))
                         | F.coalesce(F.min(F.when(what, F.col("start"))).over(later) <= F.col("end") + scope, F.lit(False)))
    linked = (spans.withColumn("part", F.when(endpoint | ~inside, F.col("part")))
              .withColumn("complete", near(F.col("part") == "identifier") & near(F.col("part") == "secret"))
              .withColumn("linked", F.col("complete") | near(endpoint & F.col("complete")))
              .withColumn("linked", F.when(endpoint, near(~endpoint & F.col("linked")))
                          .otherwise(F.col("part").isNotNull() & F.col("linked"))))
    judged = linked.withColumn("kept", F.col("valid") & (~F.col("weak") | (F.col("linked") & clear)))
    name = F.element_at(F.array(*map(F.lit, names)), F.col("rank") + 1)
    listed = F.struct("start", "rank", name.alias("kind"), "end", "weak")
    return (judged.groupBy("row").agg(
        F.first("key").alias(key), F.array_sort(F.collect_list(F.when(F.col("kept"), listed))).alias("spans"))
        .drop("row"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
