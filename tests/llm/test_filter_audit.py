"""The filter audit against a brute-force version."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from procurelake.llm import filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def corpus() -> list[tuple]:
    rng = random.Random(4)
    rows = [(i, rng.choice(["x", "X y", "long text here", "", None, "x" * 50_000, "#x"]),
             rng.choice(["aa", "bb", None, ""])) for i in range(60)]
    return [*rows, rows[3], rows[3], (None, "x", "aa"), (None, "only here", "aa"), (7, "two texts, one id", "bb")]


def expected(rows, failing, good, toxic) -> dict:
    fails = []
    for i, text, part in rows:
        own = {name for name, test in failing.items() if test(text or "")}
        if i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in rows):
            own.add("E")
        fails.append((part or "", own, i in good, i in toxic))
    names = [*failing, "E"]
    out = {}
    for part in {f[0] for f in fails}:
        mine = [f for f in fails if f[0] == part]
        shapley = dict.fromkeys(names, 0)
        for order in permutations(names):
            for _, own, _, _ in mine:
                for name in order:
                    if name in own:
                        shapley[name] += 1
                        break
        for order in permutations(names):
            for step, name in enumerate(order, 1):
                before = set(order[:step - 1])
                here = [f for f in mine if name in f[1] and not f[1] & before]
                out[part, "".join(order), step] = (
                    sum(not f[1] & {*before, name} for f in mine), len(here),
                    sum(name in f[1] and bool(f[1] & before) for f in mine),
                    sum(f[1] == {name} for f in mine), sum(f[2] for f in here), sum(f[3] for f in here),
                    shapley[name])
    return out


@pytest.mark.parametrize("colliding", [False, True])
def test_every_step_of_every_order(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(filter_audit, "text_hash", lambda content: F.length(content).cast("long"))
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"hash": F.lit("own"), "failed": F.lit(3), "row": F.lit(1)}).repartition(5)
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 3) for i in range(40)] + [(41, None, None)],
                                   "doc_id long, quality int, toxic int")
    text = F.coalesce("text", F.lit(""))
    found = filter_audit.audit_filters(
        docs, {"A": F.length(text) < 3, "B": F.col("text").contains("x")}, "E", labels)
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in found.collect()} == expected(
        rows, {"A": lambda t: len(t) < 3, "B": lambda t: "x" in t},
        {i for i in range(40) if i % 2 == 1}, {i for i in range(40) if 1 - i % 3 == 1})


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    failures = {"A": F.col("text") == "a"}
    assert filter_audit.audit_filters(docs.limit(0), failures, "E").count() == 0
    assert filter_audit.audit_filters(docs, failures).select("part", *COLUMNS).collect() == [("", 0, 1, 0, 1, 0, 0, 1)]
