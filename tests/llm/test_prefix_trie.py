import hashlib
from collections import defaultdict

import pytest

from touchline.llm import prefix_trie, sequences


def brute_force(rows, others=()):
    """Nodes by walking every conversation: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved, ids that end there."""
    turns = defaultdict(list)
    for conv_id in others:
        turns[conv_id]
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv_id]))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    row = lambda p, c: (c[0], len(p), members[p[:-1]][0] if p else None, len(c), children[p], leaves[p], saved[p], tuple(ends[p]))
    return sorted((row(p, c) for p, c in members.items()), key=str)


def conversations():
    """Made-up turns with common beginnings, one long conversation, a large group of equal ones, and odd rows."""
    rows = [(c, t, ["user", "assistant"][t % 2], f"é{(c % 7) * (t > 1) + t * (c % 3 > t)}") for c in range(60) for t in range(c % 6)]
    rows += [(100, t, "user", str(t % 3)) for t in range(70)]
    rows += [(c, t, "user", "same") for c in range(200, 240) for t in range(3)]
    rows += [(7, None, None, None), (7, None, "user", None), (8, 0, "user", "again"), (8, 0, "user", "again"), (None, 1, "user", "nobody")]
    return rows


@pytest.mark.parametrize("size", [sequences.BLOCK, 16])
def test_against_walking_every_conversation(spark, monkeypatch, size):
    for module, name in ((sequences, "BLOCK"), (prefix_trie, "BLOCK"), (sequences, "SHORT_LIST")):
        monkeypatch.setattr(module, name, size)
    rows, others = conversations(), [3, 0, 500, 500]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, key string").repartition(5)
    nodes, ends = prefix_trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in [*others, None]], "conv_id bigint"))
    ending = defaultdict(list)
    for node, conv_id in ends.collect():
        ending[node].append(conv_id)
    got = [(*tuple(r)[1:], tuple(sorted(ending.get(r.node, [])))) for r in nodes.collect()]
    assert sorted(got, key=str) == brute_force(rows, others)
    hashes = {r.node: r.sha256 for r in prefix_trie.digests(ends, "node", "conv_id").collect()}
    assert hashes == {node: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for node, ids in ending.items()}


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    nodes, ends = prefix_trie.prefix_trie(empty)
    assert nodes.count() == ends.count() == 0
    nodes, ends = prefix_trie.prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id bigint"))
    assert [tuple(r) for r in nodes.collect()] == [(0, 4, 0, None, 1, 0, 1, 0)] and [tuple(r) for r in ends.collect()] == [(0, 4)]
