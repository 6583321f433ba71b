"""Suppliers that were made to take turns are found; the same wins in random order are not."""

import datetime
import random

from procurelake.plans.rotation import bid_rotation_detection, rotating_groups
from procurelake.sources.tables import RawFeeds


def test_turn_taking_is_told_from_chance(spark):
    rng = random.Random(5)
    rows, start = [], datetime.datetime(2020, 1, 1)
    for institution in range(40):
        turns = [1, 2, 3] * 12 if institution < 20 else [7, 8] * 14
        others = [rng.randint(10, 15) for _ in range(30)]
        if institution % 2:
            rng.shuffle(turns)
        winners = sorted([(i + 0.5, w) for i, w in enumerate(turns)]
                         + [(rng.uniform(0, 3 * len(turns)), w) for w in others])
        rows += [(institution, w, start + datetime.timedelta(days=n), institution * 1000 + n)
                 for n, (_, w) in enumerate(winners)]
    rng.shuffle(rows)
    wins = spark.createDataFrame(
        rows, "cedula_institucion long, winner long, fecha_publicacion timestamp, nro_sicop long")
    found = {}
    for r in rotating_groups(wins).collect():
        found.setdefault(r.cedula_institucion, set()).add(r.cedula_proveedor)
    planted = {i: {1, 2, 3} if i < 20 else {7, 8} for i in range(0, 40, 2)}
    assert sum(found.get(i, set()) >= group for i, group in planted.items()) >= 16
    assert sum(i % 2 for i in found) <= 1


def test_feeds_without_turn_taking(spark, sf001):
    assert bid_rotation_detection(RawFeeds(spark, sf001)).count() < 20
