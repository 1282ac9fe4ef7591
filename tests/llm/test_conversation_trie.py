"""The tree of shared beginnings against a version that lists every beginning of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from pundi.llm.conversation_trie import collect_turns, prefix_nodes

ROWS = "conv_id long, turn int, role string, text string"


def listed_nodes(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Every node, from a table of all beginnings."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = set()
    for path, ids in members.items():
        below = [other for other in members if other[:len(path)] == path]
        children = [other for other in below if len(other) == len(path) + 1]
        leaves = [leaf for leaf in below if not any(other[:len(leaf)] == leaf and len(other) > len(leaf) for other in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode().split()) for other in below if other)
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        nodes.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return nodes


def made_up(n: int, seed: int) -> dict[int, list[tuple]]:
    """Conversations made up for the test: a third are equal, others share beginnings or have no turns."""
    draw = random.Random(seed)
    out = {}
    for conv_id in range(n):
        length = draw.choice([0, 1, 1, 2, 3, 6])
        out[conv_id] = [(draw.choice(["user", "bot"]), draw.choice(["", "yes", "no thanks", "tell me\tmore"])) for _ in range(length)]
        if conv_id % 3 == 0:
            out[conv_id] = [("user", "hello there"), ("bot", "hi")]
    return out


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_tree_equals_the_list_of_all_beginnings(spark, batch):
    conversations = made_up(240, 1)
    rows = [(c, turn, role, text) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = collect_turns(spark.createDataFrame(rows, ROWS).repartition(5))
        missing = spark.createDataFrame([(c,) for c, turns in conversations.items() if not turns], "conv_id long")
        nodes = prefix_nodes(turns.unionByName(missing, allowMissingColumns=True).repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(nodes) == len(set(map(tuple, nodes)))
    assert set(map(tuple, nodes)) == listed_nodes(conversations)


def test_odd_conversations(spark):
    # Null roles and texts are empty, a null turn comes first, rows without an id are left out, further columns don't matter.
    rows = [(1, 0, "user", None, 5), (1, None, None, "first", 6), (2, 0, "", "first", 7), (2, 3, "user", "", 8),
            (None, 0, "user", "lost", 9)]
    docs = spark.createDataFrame(rows, ROWS + ", digest int")
    nodes = {tuple(row) for row in prefix_nodes(collect_turns(docs)).collect()}
    same = [("", "first"), ("user", "")]
    assert nodes == listed_nodes({1: same, 2: same})
    assert prefix_nodes(collect_turns(docs.limit(0))).collect() == []


def test_a_long_conversation(spark):
    turns = [(1, k, "user", f"turn {k}") for k in range(3000)] + [(2, k, "user", f"turn {k}") for k in range(2999)]
    nodes = prefix_nodes(collect_turns(spark.createDataFrame(turns, ROWS)))
    deepest = nodes.orderBy("depth", ascending=False).first()
    assert nodes.count() == 3001 and (deepest["depth"], deepest["n_convs"], deepest["saved_tokens"]) == (3000, 1, 0)
    assert nodes.filter("depth = 0").first()["saved_tokens"] == 2 * 2999
