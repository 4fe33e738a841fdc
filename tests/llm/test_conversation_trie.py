"""The prefix trie against one built in plain Python from made-up chat turns."""

from __future__ import annotations

import hashlib
import random

from dnsight.llm import conversation_trie
from dnsight.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth string"


def made_up_turns():
    """Conversations that part at any turn, end early, repeat each other or run long."""
    rng = random.Random(8)
    rows = []
    for conv_id in range(0, 700, 3):
        length = rng.choice([1, 2, 3, 4, 5, 8, 9, 12, 13])
        said = [("user" if i % 2 == 0 else "assistant", "é" * rng.choice([1, 1, 1, 1, 2])) for i in range(length)]
        rows += [(conv_id, i, role, text, "k", None) for i, (role, text) in enumerate(said)]
    rows += [(conv_id, i, "user", f"same {i}", None, None) for conv_id in range(70000, 70040) for i in range(6)]
    rows += [(1, i, "user", "on and on", None, None) for i in range(90)]
    rows += [(2, None, None, None, None, None), (2, 0, "user", "", None, None), (4, 5, None, "b", None, None), (4, 5, "a", None, None, None)]
    rows += [(5, 0, "x", "y", None, None), (5, 0, "x", "y", None, None), (None, 0, "x", "y", None, None)]
    rng.shuffle(rows)
    return rows


def plain_trie(rows, silent=()):
    low = lambda x: (x is not None, x or 0)
    said: dict = {c: [] for c in silent}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((low(turn), (role is not None, role or ""), (text is not None, text or "")))
    members: dict = {}
    for conv_id, turns in said.items():
        path = [(role[1], text[1]) for _, role, text in sorted(turns)]
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append((conv_id, depth == len(path)))
    children: dict = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below: dict = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        found = [below[child] for child in children[node]]
        below[node] = (sum(x for x, _ in found) or 1, saved + sum(x for _, x in found))
    for node, of_node in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, end in of_node if end))
        yield (
            min(of_node)[0], len(node), min(members[node[:-1]])[0] if node else None, len(of_node), len(children[node]),
            *below[node], hashlib.sha256(ends.encode()).hexdigest(),
        )


def test_trie_matches_plain_python(spark):
    rows = made_up_turns()
    silent = spark.createDataFrame([(0,), (71000,), (None,), (71000,)], "conv_id long")
    got = sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), silent).collect()), key=str)
    assert got == sorted(plain_trie(rows, [71000]), key=str)


def test_trie_of_an_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_blocks_hold_a_bounded_number_of_turns():
    blocks = list(conversation_trie.turn_blocks(iter([(1, "user", "a")] * 9 + [(2, "user", "a")] * 4)))
    assert [(b[0], b[3], b[4], len(b[5])) for b in blocks] == [(1, 0, False, 4), (1, 4, False, 4), (1, 8, True, 1), (2, 0, True, 4)]
    assert blocks[0][2] == blocks[3][2] == blocks[1][1]
