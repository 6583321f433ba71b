"""Heuristic quality rules, applied as a short-circuit cascade.

Every rule is a plain DataFrame condition. A sample shows the share of texts that
each rejects and how many characters it reads; the rules then run in order of
rejections per cost, and a text meets no further rule once one has rejected it. So
rules that read the text again only do so where no cheaper rule has spoken. The
sample depends on the documents alone, and so does the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 2_000

#: Conditions on ``measure_quality``'s columns and ``content`` that reject a text.
RULES: dict[str, str] = {
    "too few words": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "word length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
    "few letters": r"2 * length(regexp_replace(content, '[^\\p{L}]+', '')) < word_chars",
    "bullets": r"10 * size(regexp_extract_all(content, '(?m)^[ \\t]*[-*•]', 0)) > 9 * n_lines",
    "cut lines": r"10 * size(regexp_extract_all(content, '(?m)(?:\\.\\.\\.|…)[ \\t]*$', 0)) > 3 * n_lines",
}
BASE = ("too few words", "repetitive")


def measure_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, the text as ``content``, and the counts that rules use.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur more than once).
    NULL counts as an empty text: one line, no words.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(F.col(key).alias(key), content.alias("content")).select(
        key, "content", F.array_remove(F.split("content", BLANKS), "").alias("words"),
        F.split("content", "\n").alias("lines"))
    window = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("name"), i.alias("at")))
    hashed = parts.select(
        key, "content", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"), F.filter("lines", lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("full"),
        F.sort_array(F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"))
    same = lambda a, i: F.coalesce(a["name"] == F.get("windows", i)["name"], F.lit(False))
    repeated = hashed.withColumn("again", F.array_sort(F.transform(
        F.filter("windows", lambda a, i: ((i > 0) & same(a, F.greatest(i - 1, F.lit(0)))) | same(a, i + 1)),
        lambda a: a["at"])))
    covered = F.aggregate(
        "again", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, at: F.struct((s["n"] + at + 3 - F.greatest(at, s["end"])).alias("n"), (at + 3).alias("end")),
        lambda s: s["n"])
    return repeated.select(
        key, "content", "n_words", "word_chars", "n_lines",
        F.size(F.regexp_extract_all("content", F.lit("[#*$%&|<>]"), F.lit(0))).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"))


def rule_order(docs: DataFrame, rules: dict[str, str], key: str, text: str,
               rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per cost on about ``rows`` texts, drawn by a hash of ``key``.

    Comparing counts costs one; each time a rule reads ``content``, its characters add
    to that.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 1) / F.lit(2.0 ** 63)
    sample = measure_quality(docs.select(key, text).where(place < rows / max(docs.count(), 1)), key, text)
    length, *rejected = sample.agg(F.coalesce(F.avg(F.length("content")), F.lit(0)), *(
        F.count_if(F.expr(rule)) for rule in rules.values())).first()
    worth = {name: (n + 0.5) / (1 + length * rule.count("content"))
             for (name, rule), n in zip(rules.items(), rejected, strict=True)}
    return sorted(rules, key=worth.get, reverse=True)


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  rules: dict[str, str] | None = None) -> DataFrame:
    """``measure_quality``'s counts with ``rejected_by``, the first rule of the
    cascade that rejects the text, or NULL for texts that pass all rules."""
    rules = RULES if rules is None else rules
    measured = measure_quality(docs, key, text)
    verdict = F.lit(None).cast("string")
    for name in reversed(rule_order(docs, rules, key, text)):
        verdict = F.when(F.expr(rules[name]), F.lit(name)).otherwise(verdict)
    return measured.withColumn("rejected_by", verdict).drop("content")
