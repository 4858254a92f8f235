"""The tree of conversations' beginnings, on made-up turns and against a plain dictionary."""

import hashlib
import random
from collections import defaultdict

import pytest

from sipsentry.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Rows for ``{conversation: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        length = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * length + sum(saved[b] for b in below[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((
            members[node][0], len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def nodes(spark, conversations, keys_per_tree):
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.prefix_nodes(df, ids, keys_per_tree=keys_per_tree).collect()), key=repr)


@pytest.mark.parametrize("keys_per_tree", [3, 200_000])
def test_random_conversations(spark, keys_per_tree):
    rng = random.Random(3)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é"), ("user", ""), ("", "user")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(7))] for c in range(-5, 900)}
    conversations |= {c: turns[:2] for c in range(1000, 1500)} | {2000: turns * 60, 2001: turns * 60 + turns[:1]}
    assert nodes(spark, conversations, keys_per_tree) == expected(conversations)


def keys_of(conversations):
    """Made-up keys with one letter per turn."""
    identity = lambda letter: hashlib.md5(letter.encode()).digest() + (3).to_bytes(prefix_trie.LENGTH_BYTES)
    return sorted((b"".join(map(identity, turns)), c) for c, turns in conversations.items())


def test_tree_finds_every_key():
    rng = random.Random(1)
    keys = keys_of({c: rng.choices([f"{i}" for i in range(400)], k=rng.randrange(1, 4)) for c in range(3000)})
    rng.shuffle(keys)
    tree = prefix_trie.RadixTree()
    for key, member in keys:
        tree.insert(key, member)
    found, above = tree.in_order()
    assert sorted((node.key[: node.end], c) for node in found for c in node.ends or ()) == sorted(keys)
    assert {type(node.branches) for node in found} >= {type(None), prefix_trie.SparseBranches, prefix_trie.FullBranches}
    for i, node in enumerate(found[1:], 1):
        assert found[above[i]].end < node.end and found[above[i]].key[: found[above[i]].end] == node.key[: found[above[i]].end]


def test_layouts_grow_and_keep_their_branches():
    branches, added = prefix_trie.SparseBranches(), {}
    for label in random.Random(0).sample(range(256), 256):
        added[label] = prefix_trie.Node(bytes([label]), 1)
        branches = branches.put(label, added[label])
        expected_type = (
            prefix_trie.SparseBranches if len(added) <= prefix_trie.SPARSE
            else prefix_trie.IndexedBranches if len(added) <= prefix_trie.INDEXED else prefix_trie.FullBranches
        )
        assert type(branches) is expected_type
        assert all(branches.get(known) is node for known, node in added.items()) and len(list(branches)) == len(added)


def test_odd_rows_and_clashing_columns(spark):
    rows = [
        (1, None, "user", "a"), (1, 0, None, "b"), (1, 0, None, "b"), (2, 7, "user", "a"), (2, 9, "", "b"),
        (None, 0, "user", "a"), (3, 0, "user", None), (4, 0, "user", ""),
    ]
    df = spark.createDataFrame([(*row, 9, b"x", 1) for row in rows], f"{SCHEMA}, depth int, key binary, member int")
    conversations = {1: [("user", "a"), ("", "b"), ("", "b")], 2: [("user", "a"), ("", "b")], 3: [("user", "")], 4: [("user", "")]}
    assert sorted((tuple(r) for r in prefix_trie.prefix_nodes(df).collect()), key=repr) == expected(conversations)


def test_empty_table(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []
