"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from procurelake.llm.vector_links import near_duplicate_vectors

NAN, INF = float("nan"), float("inf")


def expected(rows: list[tuple], threshold: float) -> list[tuple]:
    """(key, links, smallest reachable key, kept) of every row, by comparing all pairs."""
    near = np.zeros((len(rows), len(rows)), bool)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and len(a) == len(b) and None not in a + b and np.isfinite(a + b).all() and any(a) and any(b):
                a64, b64 = np.array([a, b], np.float32).astype(float)
                near[i, j] = near[j, i] = a64 @ b64 / np.sqrt((a64 @ a64) * (b64 @ b64)) >= threshold
    group, before = np.arange(len(rows)), None
    while before is None or (group != before).any():
        before, group = group, np.where(near | np.eye(len(rows), dtype=bool), group, len(rows)).min(axis=1)
    out = []
    for i, (key, _) in enumerate(rows):
        own = [k for (k, _), g in zip(rows, group, strict=True) if g == group[i] and k is not None]
        smallest = min(own, default=key)
        out.append((key, int(near[i].sum()), smallest, key == smallest))
    return out


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = []
    for size, spread in ((24, 0.3), (24, 0.05), (3, 0.4)):
        for _ in range(12):
            centre = rng.normal(size=size)
            rows += [(centre + spread * rng.normal(size=size)).astype(np.float32).tolist() for _ in range(9)]
    rows += [rows[0], rows[0], rows[5], [2 * x for x in rows[7]], None, [], [0.0] * 24, [None] + [1.0] * 23,
             [NAN] + [1.0] * 23, [INF] + [1.0] * 23, [1e-30] * 24, [1e30] * 24, [1.0], [3.0], [-1.0]]
    keys = rng.permutation(len(rows)).tolist()
    return [(None if i % 50 == 3 else 5 if i % 40 == 2 else key, row)
            for i, (key, row) in enumerate(zip(keys, rows, strict=True))]


@pytest.mark.parametrize(("count", "limit"), [(None, 16_000), (1, 60), (2, 16_000)])
def test_links_and_groups(spark, count, limit):
    rows = made_up_vectors()
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, node string")
    found = near_duplicate_vectors(table.repartition(4), 0.9, count=count, limit=limit).collect()
    wanted = expected(rows, 0.9)
    assert sum(w[1] for w in wanted) > 500

    def ordered(values):
        return sorted(map(tuple, values), key=str)
    got, want = ordered(found), ordered(wanted)
    # Pairs right at the threshold may be missed now and then; nothing else may differ.
    assert sum(r[1] for r in got) >= 0.99 * sum(r[1] for r in want)
    assert sum(a != b for a, b in zip(got, want, strict=True)) <= 4


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(table).count() == 0
