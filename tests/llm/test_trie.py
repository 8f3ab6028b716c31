"""The prefix trie against one built in plain Python, in one shard and in many."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from salescope.llm.trie import conversation_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth int, shard string"


def plain_trie(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for start in members:
        if start:
            children[start[:-1]].add(start)
    for start in sorted(members, key=len, reverse=True):
        below = children[start]
        leaves[start] = sum(leaves[child] for child in below) if below else 1
        own = (len(members[start]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        saved[start] = own + sum(saved[child] for child in below)
    for start, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        yield min(ids), len(start), parent, len(ids), len(children[start]), leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: conversations that begin alike, that begin others, that are equal, that are long, that have no turn."""
    draw = random.Random(3)
    turn = lambda: (draw.choice("ua"), draw.choice(["one two", "three\x1cfour", ""]))
    found = {i - 7: [turn() for _ in range(40 if i % 60 == 0 else draw.choice([0, 1, 2, 3, 3, 5]))] for i in range(200)}
    found |= {1000 + i: [("u", "x y"), ("a", "z")] for i in range(60)}
    return found | {2000 + i: [("u", "q")] * 45 for i in range(3)}


@pytest.mark.parametrize("shard_turns", [1 << 18, 60, 7])
def test_matches_a_plain_trie(spark, conversations, shard_turns):
    rows = [(i, place, role, text or None, 1, "x") for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    nodes = conversation_trie(spark.createDataFrame(rows, TURNS).repartition(4), ids, shard_turns).collect()
    assert sorted(map(tuple, nodes), key=repr) == sorted(plain_trie(conversations), key=repr)


def test_odd_rows(spark):
    rows = [(1, None, "u", "a"), (1, 0, None, None), (None, 0, "u", "a"), (2, 5, "u", "a"), (2, 5, "u", "a")]
    odd = spark.createDataFrame([(*row, 1, "x") for row in rows], TURNS)
    expected = plain_trie({1: [("u", "a"), ("", "")], 2: [("u", "a"), ("u", "a")]})
    assert sorted(map(tuple, conversation_trie(odd).collect()), key=repr) == sorted(expected, key=repr)
    assert conversation_trie(odd.where("conv_id > 5")).collect() == []
