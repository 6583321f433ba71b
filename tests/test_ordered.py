"""Order-dependent operators against plain Python, over keys that span many chunks."""

import random
import statistics

from procurelake.operators.ordered import median_within, rank_within


def test_medians_and_ranks_of_hot_keys(spark):
    rng = random.Random(2)
    values = {"hot": [rng.randrange(40) / 4 for _ in range(1001)], "even": [float(rng.randrange(9)) for _ in range(50)],
              "two": [1.0, 4.0], "one": [3.0], None: [2.0, 2.0, 7.0]}
    rows = [(k, v) for k, own in values.items() for v in own]
    df = spark.createDataFrame(rows, "key string, value double")
    got = {r["key"]: (r["median"], r["n"]) for r in median_within(df, ["key"], "value").collect()}
    assert got == {k: (statistics.median(own), len(own)) for k, own in values.items()}
    for r in rank_within(df, ["key"], "value", size_col="size").collect():
        own = values[r["key"]]
        assert (r["rank"], r["size"]) == (1 + sum(v < r["value"] for v in own), len(own))
