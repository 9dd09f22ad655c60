"""The conversation trie against a brute-force version; all turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pitwall.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    nodes = sorted(members, key=len, reverse=True)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        leaves[node] = leaves[node] or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] += (len(members[node]) - 1) * words
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]),
                   children[n], leaves[n], saved[n], hashlib.sha256(",".join(
                       str(c) for c in sorted(members[n]) if len(conversations[c]) == len(n))
                       .encode()).hexdigest()) for n in nodes)


def _random_conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    r = random.Random(seed)
    turns = [("user", ""), ("", "hello there"), ("user", "one two\tthree"), ("assistant", "hello there"),
             ("user", "x\xa0y")]
    found = {c: [r.choice(turns) for _ in range(r.choice([0, 1, 1, 2, 3, 5]))]
             for c in r.sample(range(9000), n)}
    # Very many repeat one conversation, some go on from it, and one is long.
    repeated = turns[:3]
    found |= {c: repeated + turns[:c % 5 == 0] for c in range(10_000, 10_000 + n)}
    return found | {20_000: repeated * 50}


@pytest.mark.parametrize("shard_turns", [1 << 20, 60, 7])
def test_nodes_equal_brute_force_whatever_the_shards(spark, shard_turns):
    conversations = _random_conversations(shard_turns, 150)
    rows = [(c, i, role or None, text or None, "clash")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_turns).collect()
    got = sorted(tuple(-1 if v is None else v for v in r) for r in nodes)
    assert got == _expected(conversations)


def test_unnumbered_repeated_and_no_turns(spark):
    rows = [(5, 2, "user", "b", ""), (5, None, "user", "a", ""), (5, 2, "user", "b", ""),
            (7, 0, "user", "a", ""), (7, 1, "user", "b", ""), (7, 2, "user", "b", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    nodes = sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens)
                   for r in prefix_trie(turns).collect())
    assert nodes == [(0, 5, 2, 3), (1, 5, 2, 3), (2, 5, 2, 2), (3, 5, 2, 1)]
    assert prefix_trie(turns.limit(0)).count() == 0
