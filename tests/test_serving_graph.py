"""Serving reads the saved table, and graph jobs run until they are done."""

import json

import pytest

from procurelake.operators import graph
from procurelake.operators.graph import comembership_pagerank, connected_components
from procurelake.plans import build, serving
from procurelake.session import materialize


def test_lookup_reads_the_saved_summary(spark, sf001):
    summary = build.build_table(spark, sf001, "line_summary", "served")
    expected = summary.where(summary.nro_sicop == serving.DEFAULT_TENDER).count()
    assert serving.lookup_tender(spark, env="served").count() == expected > 0
    assert serving.lookup_tender(spark, "1 OR 1=1", "served").count() == 0
    assert serving.saved_summary(spark, "served").count() == summary.count()
    with pytest.raises(FileNotFoundError):
        serving.lookup_tender(spark, env="never_built")
    row = serving.export_line_summary_json(spark, "served").first()
    record = json.loads(row.record)
    assert list(record) == serving.SUMMARY_COLUMNS and record["nro_sicop"] == row.nro_sicop
    assert record["ofertas"] is None or isinstance(record["ofertas"], list)


def test_long_chain_is_one_component(spark):
    pairs = [(n, g) for g in range(700) for n in (g * 7919 % 701, (g + 1) * 7919 % 701)]
    pairs += [(9000, "x"), (9001, "x"), (9002, "alone"), (None, "x"), (9003, None)]
    frame = spark.createDataFrame([(n, str(g) if g is not None else None) for n, g in pairs], "n long, g string")
    found = {r.n: r.component for r in connected_components(frame, "n", "g").collect()}
    assert {found.pop(n) for n in (9000, 9001)} == {9000} and found.pop(9002) == 9002
    assert len(found) == 701 and set(found.values()) == {0}


def test_pagerank_equals_the_pair_graph(spark):
    groups = {"a": [1, 2, 3], "b": [2, 3], "c": [3, 4], "d": [5]}
    frame = spark.createDataFrame([(n, g) for g, ns in groups.items() for n in ns], "n long, g string")
    weight = {(u, v): sum(u in g and v in g for g in groups.values()) for u in range(1, 6) for v in range(1, 6) if u != v}
    rank = dict.fromkeys(range(1, 6), 0.2)
    for _ in range(300):
        out = {u: sum(weight[u, v] for v in rank if v != u) for u in rank}
        idle = sum(rank[u] for u in rank if not out[u])
        rank = {v: 0.03 + 0.85 * (idle / 5 + sum(rank[u] * weight[u, v] / out[u] for u in rank if u != v and out[u]))
                for v in rank}
    got = {r.node: r["rank"] for r in comembership_pagerank(frame, "n", "g", tol=1e-6).collect()}
    assert got == pytest.approx(rank, abs=1e-5)


def test_pagerank_broadcasts_no_ranks(spark, monkeypatch):
    plans = []

    def written(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(graph, "materialize", written)
    frame = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b")], "n long, g string")
    comembership_pagerank(frame, "n", "g", tol=1e-2)
    assert len(plans) > 2 and not any("BroadcastHashJoin" in plan for plan in plans[2:])


def test_benford_counts_the_digit_of_the_decimal_text(spark):
    from types import SimpleNamespace

    from procurelake.plans.spend import benford_award_amounts

    columns = ["precio_unitario_adjudicado", "cantidad_adjudicada", "descuento", "iva", "otros_impuestos", "acarreos"]
    lines = spark.createDataFrame([(p, 1.0, 0.0, 0.0, 0.0, 0.0) for p in (0.3, 0.6, 0.7, 0.00012, 9e12)],
                                  ", ".join(f"{c} double" for c in columns))
    found = {r.digit: r.lines for r in benford_award_amounts(SimpleNamespace(lineasadjudicadas=lines)).collect()}
    assert {d for d, n in found.items() if n} == {1, 3, 6, 7, 9}
