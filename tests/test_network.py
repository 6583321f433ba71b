"""Network reports against reference SQL or brute force on small rows."""

import random
from itertools import combinations
from types import SimpleNamespace

import pytest
from procurelake.plans import network as N
from procurelake.sources.tables import RawFeeds
from tests.oracle import assert_same, duck

CASES = {
    "co_bidding_pairs": N.CO_BIDDING_PAIRS_SQL,
    "shared_representatives": N.SHARED_REPRESENTATIVES_SQL,
    "official_representative_conflict": N.OFFICIAL_REPRESENTATIVE_CONFLICT_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_network_report(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(getattr(N, name)(RawFeeds(spark, source)), duck(source), CASES[name])


def test_consortium_components(spark):
    rows = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, None), (5, 30)]
    df = spark.createDataFrame(rows, "nro_consorcio long, cedula_proveedor long")
    got = {r.cedula_proveedor: (r.component, r.size, r.consortia)
           for r in N.consortium_components(SimpleNamespace(consorcios=df)).collect()}
    assert got == {10: (10, 3, 2), 11: (10, 3, 2), 12: (10, 3, 2),
                   20: (20, 2, 1), 21: (20, 2, 1), 30: (30, 1, 1)}


def test_pagerank_fixed_point(spark, sf001):
    import numpy as np
    feeds = RawFeeds(spark, sf001)
    ranks = {r.cedula_proveedor: r.rank for r in N.supplier_cobid_rank(feeds).collect()}
    nodes = sorted(ranks)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in N.cobid_counts(feeds).collect():
        w[idx[r.a], idx[r.b]] = w[idx[r.b], idx[r.a]] = r.tenders
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    for _ in range(1000):
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    got = np.array([ranks[x] for x in nodes])
    assert abs(got.sum() - 1) < 1e-9
    assert np.max(np.abs(got - r)) < 1e-9


def test_cobid_similarity_exact_jaccard(spark, sf001):
    import pandas as pd
    feeds = RawFeeds(spark, sf001)
    got = {(r.proveedor_a, r.proveedor_b): r.jaccard
           for r in N.cobid_similarity(feeds).collect()}
    o = pd.read_parquet(f"{sf001}/ofertas.parquet").dropna(subset=["cedula_proveedor"])
    sets = {s: set(g.nro_sicop) for s, g in o.groupby("cedula_proveedor")}
    sets = {s: t for s, t in sets.items() if len(t) >= 5}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert abs(got[(a, b)] - j) < 1e-12
        if j < 0.7:
            assert (a, b) not in got


def test_similar_suppliers_among_planted_sets(spark, tmp_path):
    """Sets of tenders that were made alike, against all pairs compared in plain Python."""
    rng = random.Random(4)
    sets = {}
    for group in range(60):
        core = rng.sample(range(2000), rng.randint(5, 40)) + [5000] * (group % 2)  # one tender that half of them share
        for copy in range(3):
            kept = [t for t in core if rng.random() > 0.05 * copy]
            sets[group * 10 + copy] = set(kept + rng.sample(range(2000), copy))
    rows = [(s, t) for s, own in sets.items() for t in own]
    spark.createDataFrame(rows, "cedula_proveedor long, nro_sicop long").write.parquet(f"{tmp_path}/ofertas.parquet")
    found = N.cobid_similarity(RawFeeds(spark, str(tmp_path))).collect()
    got = {(r.proveedor_a, r.proveedor_b): r.jaccard for r in found}
    wanted = {}
    for a, b in combinations(sorted(s for s in sets if len(sets[s]) >= 5), 2):
        jaccard = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if jaccard >= 0.8:
            wanted[a, b] = jaccard
    assert len(wanted) > 50 and got == wanted
