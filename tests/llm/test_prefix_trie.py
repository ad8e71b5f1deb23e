"""The trie equals one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from martforge.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """Rows of the trie of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    rows = []
    for node, ids in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        leaves = [x for x in below[node] if len(below[x]) == 1]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below[node] if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed):
    """Chats of few distinct turns, so that many begin alike; some are the same, one is long, two have no turns."""
    draw, out = random.Random(seed), {}
    turns = [(draw.choice(["user", "assistant"]), " ".join("hi" for _ in range(k))) for k in range(3)]
    for i in range(200):
        out[i * 3 + 1] = [draw.choice(turns) for _ in range(draw.randrange(7))]
    out[7] = [turns[1]] * 150
    out.update({1000 + i: [turns[0], turns[2]] for i in range(90)})
    return out


@pytest.mark.parametrize(("block", "batch"), [(1 << 18, 10000), (8, 7)])
def test_nodes_equal_a_plain_trie(spark, block, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    chats = made_up(block)
    rows = [(i, at, *turn) for i, turns in chats.items() for at, turn in enumerate(turns)]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6),
                        spark.createDataFrame([(i,) for i in chats], "conv_id long"), block_turns=block)
    try:
        assert sorted(map(tuple, found.collect()), key=str) == plain_trie(chats)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_nulls_ties_repeats_and_extra_columns(spark):
    rows = [(1, None, None, "hello", "x"), (1, 0, "user", None, "y"), (2, None, "", "hello", "z"), (2, 0, "user", "", None), (None, 0, "user", "lost", ""),
            (3, 1, "b", "same turn", ""), (3, 1, "a", "same turn", ""), (3, 1, "a", "same turn", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    chats = {1: [("", "hello"), ("user", "")], 2: [("", "hello"), ("user", "")], 3: [("a", "same turn")] * 2 + [("b", "same turn")]}
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == plain_trie(chats)
    assert prefix_trie(turns.limit(0)).count() == 0
