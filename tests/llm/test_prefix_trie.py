"""The trie of conversations against a plain dictionary of their beginnings."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tremorlens.llm import prefix_trie

# Made-up chats: shared beginnings, equal chats, one turn only, null fields and ids.
CHATS = {i: [("user", f"hello {i % 3}"), ("assistant", "x" * (i % 4)), (None, f"{i % 7}"), ("user", None)][:i % 5]
         for i in range(1, 60)} | {i: [("user", "the same"), ("user", "again")] for i in range(100, 130)}


def plain(chats: dict) -> set[tuple]:
    members = defaultdict(list)
    for i in sorted(chats):
        turns = tuple((r or "", t or "") for r, t in chats[i])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((i, depth == len(turns)))
    rows = set()
    for node, own in members.items():
        below = [k for k in members if k[:len(node)] == node]
        leaves = [k for k in below if not any(m[:-1] == k for m in members if m)]
        rows.add((own[0][0], len(node), members[node[:-1]][0][0] if node else None, len(own),
                  sum(m[:-1] == node for m in members if m), len(leaves),
                  sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k),
                  tuple(i for i, ends in own if ends)))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 9, 1 << 18])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    rows = [(i, t, role, text, 0) for i, turns in CHATS.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", 0))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path int")
    nodes = prefix_trie.prefix_nodes(prefix_trie.turn_lists(table), shard_turns).collect()
    got = {(*r[:-1], tuple(r.ends)) for r in nodes}
    assert len(got) == len(nodes)
    assert got == plain({i: c for i, c in CHATS.items() if c})


def test_conversations_without_turns_and_no_conversations(spark):
    empty = spark.createDataFrame([(2, []), (1, [])], "conv_id long, turns array<struct<digest:string,size:long>>")
    [root] = prefix_trie.prefix_nodes(empty).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.ends) == (1, 0, 2, 1, [1, 2])
    assert prefix_trie.prefix_nodes(empty.limit(0)).count() == 0


def test_closing_parentheses():
    signs = [1 if c == "(" else -1 for c in "((()())(())(((()))))"]
    opened = np.flatnonzero(np.array(signs) == 1)
    open_now, want = [], {}
    for i, s in enumerate(signs):
        if s == 1:
            open_now.append(i)
        else:
            want[open_now.pop()] = i
    assert prefix_trie.find_close(np.cumsum(signs), opened).tolist() == [want[i] for i in opened]
