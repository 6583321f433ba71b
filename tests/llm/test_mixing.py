"""Mixtures with a target entropy against a fine search in plain Python."""

import math

import pytest

from procurelake.llm.mixing import source_weights

SIZES = {"web": 90_000, "books": 9_000, "code": 900, None: 100}


def entropy(exponent):
    weights = [n ** exponent for n in SIZES.values()]
    return -sum(w / sum(weights) * math.log2(w / sum(weights)) for w in weights)


@pytest.mark.parametrize("target", [0.1, 1.0, 1.6, 2.5])
def test_mixture_reaches_its_entropy(spark, target):
    sizes = spark.createDataFrame([*SIZES.items(), ("empty", 0)], "source string, tokens long")
    passes = {r.source: r.passes for r in source_weights(sizes, entropy=target).collect()}
    exponent = max((i / 10_000 for i in range(10_001) if entropy(i / 10_000) >= target), default=0.0)
    assert passes.pop("empty") == passes["web"] == 1.0
    for source, n in SIZES.items():
        assert passes[source] == pytest.approx((n / 90_000) ** (exponent - 1), rel=2e-3)
