"""Approximate reports checked against exact answers; audit sample laws."""

import math


from procurelake.plans import sampling as P
from procurelake.sources.tables import RawFeeds
from tests.oracle import duck


def test_approx_distinct_bidders_within_bound(spark, sf01):
    got = {r.cedula_institucion: r.suppliers
           for r in P.approx_distinct_bidders_by_institution(RawFeeds(spark, sf01)).collect()}
    exact = dict(duck(sf01).sql("""
        SELECT p.cedula_institucion, count(DISTINCT o.cedula_proveedor)
        FROM ofertas o LEFT JOIN procedimientos p ON o.nro_sicop = p.nro_sicop
        WHERE o.cedula_proveedor IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 2, (k, got[k], n)


def test_approx_quantiles_rank_bound(spark, sf01):
    got = P.approx_bid_price_quantiles(RawFeeds(spark, sf01)).collect()
    con = duck(sf01)
    prices = {}
    for code, p in con.sql("""SELECT codigo_producto, precio_unitario_ofertado FROM lineasofertadas
                              WHERE tipo_moneda = 'CRC' AND codigo_producto IS NOT NULL
                                AND precio_unitario_ofertado IS NOT NULL""").fetchall():
        prices.setdefault(code, []).append(p)
    assert {r.codigo_producto for r in got} == {c for c, v in prices.items() if len(v) >= 20}
    for r in got:
        v = sorted(prices[r.codigo_producto])
        n = len(v)
        assert r.n == n
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_frequent_products_bounds(spark, sf01):
    got = {r.codigo_producto: r.rows for r in P.frequent_products(RawFeeds(spark, sf01)).collect()}
    con = duck(sf01)
    total = con.sql("SELECT count(*) FROM lineasofertadas").fetchall()[0][0]
    exact = dict(con.sql("""SELECT codigo_producto, count(*) FROM lineasofertadas
                            WHERE codigo_producto IS NOT NULL GROUP BY 1""").fetchall())
    for p, f in exact.items():
        if f >= 0.01 * total:
            assert p in got and abs(got[p] - f) <= 0.001 * total
        if f < 0.009 * total:
            assert p not in got


def test_audit_sample_sizes_membership_and_seed(spark, sf001):
    feeds = RawFeeds(spark, sf001)
    a = P.audit_sample_award_lines(feeds, seed=3).collect()
    b = P.audit_sample_award_lines(feeds, seed=3).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    con = duck(sf001)
    pop = con.sql("""SELECT DISTINCT p.cedula_institucion, a.nro_sicop, a.nro_acto, a.nro_oferta,
                            a.nro_linea
                     FROM lineasadjudicadas a LEFT JOIN procedimientos p
                       ON a.nro_sicop = p.nro_sicop""").fetchall()
    sizes = {}
    for row in pop:
        sizes[row[0]] = sizes.get(row[0], 0) + 1
    drawn = {}
    for r in a:
        drawn[r.cedula_institucion] = drawn.get(r.cedula_institucion, 0) + 1
    assert drawn == {k: math.ceil(0.01 * m) for k, m in sizes.items()}
    assert {tuple(r) for r in a} <= set(pop)
    other = P.audit_sample_award_lines(feeds, seed=4).collect()
    assert {tuple(r) for r in other} != {tuple(r) for r in a}
