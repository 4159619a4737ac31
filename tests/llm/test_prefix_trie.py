"""The conversation trie against plain Python; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, k1 int"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    built = {c: [t[1:] for t in sorted(ts)] for c, ts in turns.items()}
    members = defaultdict(list)
    for c, own in built.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(built[c]) == len(node)).encode()).hexdigest()
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest(n)) for n, m in members.items()}


def trie(spark, rows):
    return prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("band, lane, block", [(32, 1024, 4096), (2, 3, 2)])
def test_nodes_equal_those_of_plain_python(spark, monkeypatch, band, lane, block):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "LANE", lane)
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rng = random.Random(3)
    rows = []
    for conv in [0, 1, 2, 3, 5, 7, 11, 12, 13, 20, 21]:
        for turn in range(rng.randrange(1, 14)):
            rows.append((conv, turn, rng.choice(["user", "user", "tool", None]), rng.choice(["", "hello", "éé", None]), 1))
    rows += [(conv + 100, turn, *rest) for conv, turn, *rest in rows if turn < 5 or conv % 2]  # shared beginnings and copies
    rows += [(30, None, "user", "no number", 1), (30, 0, "user", "x" * 70_000, 1), (30, 0, "user", "x" * 70_000, 1)]
    got = trie(spark, rows).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_trie(rows)


def test_no_conversations(spark):
    assert trie(spark, []).count() == 0
