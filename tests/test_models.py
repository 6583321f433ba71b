"""Model reports: held-out accuracy bars and clustering laws."""

import numpy as np
import pytest

from procurelake.plans import models as M
from procurelake.sources.tables import RawFeeds


def _auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_award_winner_model_auc(spark, sf01):
    pdf = M.award_winner_model(RawFeeds(spark, sf01)).toPandas()
    assert pdf[["nro_oferta", "nro_sicop", "nro_linea"]].duplicated().sum() == 0
    assert pdf.p.between(0, 1).all()
    h = pdf[pdf.held_out]
    assert _auc(h.label.to_numpy(), h.p.to_numpy()) >= 0.75


def test_award_winner_model_builds_its_features_once(spark, sf001):
    scored = M.award_winner_model(RawFeeds(spark, sf001))
    assert not any("lineas" in file.rsplit("/", 1)[-1] or sf001 in file for file in scored.inputFiles())


def test_bid_price_model_error(spark, sf01):
    pdf = M.bid_price_model(RawFeeds(spark, sf01)).toPandas()
    h = pdf[pdf.held_out]
    assert np.median(np.abs(h.predicted - h.actual)) <= 0.3


@pytest.mark.parametrize("rounds", [1, 100])
def test_supplier_segments_laws(spark, sf001, rounds):
    pdf = M.supplier_segments(RawFeeds(spark, sf001), rounds=rounds).toPandas()
    assert pdf.cedula_proveedor.is_unique
    assert set(pdf.segment) <= set(range(8))
    for c in ("x1", "x2", "x3"):
        assert abs(pdf[c].mean()) < 1e-9
    cents = pdf.groupby("segment")[["x1", "x2", "x3"]].mean()
    for _, r in pdf.iterrows():
        assert np.allclose(cents.loc[r.segment].to_numpy(), [r.c1, r.c2, r.c3])
        d = ((cents.to_numpy() - np.array([r.x1, r.x2, r.x3])) ** 2).sum(axis=1)
        assert d[list(cents.index).index(r.segment)] <= d.min() + 1e-9
