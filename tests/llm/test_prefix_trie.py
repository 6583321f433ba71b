"""The trie of conversation prefixes against a brute-force version."""

import hashlib
import random

import pytest

from procurelake.llm.prefix_trie import prefix_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    out = set()
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        inner = {x[:-1] for x in below if x}
        leaves = [x for x in below if x not in inner]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(k) for k in sorted(own) if len(conversations[k]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_rows", [500_000, 25])
def test_nodes_and_subtrees(spark, shard_rows):
    rng = random.Random(6)
    # Chat turns made up for the test.
    said = [("user", "héllo"), ("bot", "hi"), ("user", ""), ("", "hi"), ("userh", "i"), ("bot", "x" * 20_000)]
    conversations = {key: [rng.choice(said[:2 + key % 5]) for _ in range(rng.randint(0, 5))] for key in range(0, 90, 2)}
    conversations |= {1000: said * 5, 1001: said * 5 + said[:1], 9: conversations[10], 100: conversations[10]}
    rows = [(key, n, role or None, text or None) for key, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    rows += [(key, None, None, None) for key in conversations] + [(None, 1, "user", "nobody's")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    found = prefix_trie(table.repartition(5), shard_rows=shard_rows).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(conversations)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(table).count() == 0
