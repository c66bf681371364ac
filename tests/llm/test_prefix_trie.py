import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth string"


def plain_trie(rows, silent=()):
    """Every node by its whole sequence of turns."""
    turns = defaultdict(list, {c: [] for c in silent})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, said in turns.items():
        said = tuple(t[2:] for t in sorted(said))
        for depth in range(len(said) + 1):
            members[said[:depth]].append((conv_id, depth == len(said)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = sorted(c for c, _ in members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(ids) - 1) * (len(node[-1][1]) if node else 0)
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        ends = ",".join(str(c) for c in sorted(c for c, last in members[node] if last))
        found.append((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def dialogues(seed, n):
    """Chat turns made up for the tests; few different ones, so that many beginnings are shared."""
    pick = random.Random(seed)
    rows = []
    for conv_id in range(n):
        rows += [(conv_id * 7 - 30, turn, pick.choice(["user", "assistant", None]), pick.choice(["hi", "", None, "漢字", "x" * 9_000]), "a", "b")
                 for turn in range(pick.choice([1, 2, 3, 9]))]
    return rows


@pytest.mark.parametrize("shard_turns, queue_items", [(1_000_000, 500_000), (12, 3)])
def test_trie_equals_a_plain_one(spark, shard_turns, queue_items):
    rows = dialogues(3, 150)
    rows += [(5_000 + i, turn, "user", "same", None, None) for i in range(60) for turn in (None, 0, 1)]
    rows += [(None, 0, "user", "no id", None, None)]
    silent = spark.createDataFrame([(9_999,), (-30,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), silent, shard_turns, queue_items)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_trie(rows, [9_999])


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    assert [tuple(r)[:5] for r in prefix_trie(nothing, spark.createDataFrame([(4,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0)]


def test_queue_keeps_order_when_it_spills():
    pick, queue, seen = random.Random(1), SpillingQueue(limit=10, chunk=3), []
    waiting = [(pick.randrange(50), i) for i in range(400)]
    for item in waiting:
        queue.push(item)
    while queue.peek():
        seen.append(queue.pop())
    assert seen == sorted(waiting)
