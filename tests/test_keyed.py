"""Keyed tables: parts are replaced whole or not at all."""

import pytest
from pyspark.sql import functions as F

from procurelake.sources.keyed import KeyedTable

SCHEMA = "id long, name string, n int"


def test_changes_touch_only_the_parts_of_their_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA, parts=5)
    assert table.read().count() == 0 and table.state() == {}
    rows = spark.createDataFrame([(i, "old", i) for i in range(60)] + [(None, "old", 0)], SCHEMA)
    table.change(rows, lambda stored: stored.unionByName(rows), {"seen": 1})
    before = table.manifest()["parts"]

    keys = spark.createDataFrame([(3,), (1000,)], "id int")
    new = spark.createDataFrame([(1000, "new", 1)], SCHEMA)
    again = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA, parts=77)
    again.change(keys, lambda stored: stored.join(keys, "id", "left_anti").unionByName(new), {"seen": 2})
    assert again.state() == {"seen": 2} and again.parts == 5
    wanted = {(i, "old") for i in range(60) if i != 3} | {(None, "old"), (1000, "new")}
    assert {(r.id, r.name) for r in again.read().collect()} == wanted and again.read().count() == 61
    assert 1 <= sum(before[p] != folder for p, folder in again.manifest()["parts"].items()) <= 2

    with pytest.raises(Exception, match="stops midway"):
        again.change(keys, lambda stored: stored.withColumn("n", F.raise_error(F.lit("stops midway"))), {"seen": 3})
    assert again.state() == {"seen": 2} and again.read().count() == 61
    again.change(rows, lambda stored: stored.where("id = 5"), {})
    assert [r.id for r in again.read().collect()] == [5]
