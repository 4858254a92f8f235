"""The tree of turns that conversations begin with, built as adaptive radix trees.

A conversation's key is the concatenation of its turns' ids, which have a fixed
width.  Keys are dealt out in order, so each task sees neighbours and builds
trees over stretches of them.  Radix trees branch at any byte, but only depths
at the end of a turn are nodes of the result.  A node can reach into another
stretch only if its stretch's first or last key begins with it; those few are
merged at the end, all others are finished where they are built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.session import stored

# A turn's id: 128 bits of hash, then the length of its text in bytes as a big-endian number.
HASH_BYTES, LENGTH_BYTES = 16, 4
ID_BYTES = HASH_BYTES + LENGTH_BYTES

# A tree is closed when its keys hold this many bytes.
STRETCH_BYTES = 32 << 20

# Most branches of a node that is searched by label, and of one that has an index of slots.
SPARSE, INDEXED = 16, 48

NO_MEMBERS = hashlib.sha256(b"").hexdigest()

PART = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, node binary, parent binary, text_bytes long, stretch long, ends binary"
)
PART_SCHEMA = pa.schema([
    (name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
    for name, kind in (column.split() for column in PART.split(", "))
])


class SparseBranches:
    """Few branches: a label for each, in the order they came."""

    __slots__ = ("labels", "nodes")

    def __init__(self):
        self.labels, self.nodes = bytearray(), []

    def get(self, label: int) -> Node | None:
        at = self.labels.find(label)
        return self.nodes[at] if at >= 0 else None

    def put(self, label: int, node: Node) -> Branches:
        """Set a branch and return the layout that now fits."""
        at = self.labels.find(label)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) < SPARSE:
            self.labels.append(label)
            self.nodes.append(node)
        else:
            larger = IndexedBranches()
            for known, other in zip(self.labels, self.nodes):
                larger.put(known, other)
            return larger.put(label, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class IndexedBranches:
    """A byte for every label tells which of the nodes is its own, counted from 1."""

    __slots__ = ("slots", "nodes")

    def __init__(self):
        self.slots, self.nodes = bytearray(256), []

    def get(self, label: int) -> Node | None:
        slot = self.slots[label]
        return self.nodes[slot - 1] if slot else None

    def put(self, label: int, node: Node) -> Branches:
        if slot := self.slots[label]:
            self.nodes[slot - 1] = node
        elif len(self.nodes) < INDEXED:
            self.nodes.append(node)
            self.slots[label] = len(self.nodes)
        else:
            larger = FullBranches()
            for known, slot in enumerate(self.slots):
                if slot:
                    larger.put(known, self.nodes[slot - 1])
            return larger.put(label, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class FullBranches:
    """A place for every label."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, label: int) -> Node | None:
        return self.nodes[label]

    def put(self, label: int, node: Node) -> Branches:
        self.nodes[label] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


Branches = SparseBranches | IndexedBranches | FullBranches


class Node:
    """The keys that share their first ``end`` bytes with ``key``; bytes since the node above are not stored again."""

    __slots__ = ("key", "end", "branches", "ends")

    def __init__(self, key: bytes, end: int):
        self.key, self.end, self.branches, self.ends = key, end, None, None


def shared_length(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where two keys that agree up to ``start`` first differ, ``end`` at most."""
    a, b = a[start:end], b[start:end]
    if a == b:
        return end
    return end - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class RadixTree:
    def __init__(self):
        self.root = Node(b"", 0)

    def insert(self, key: bytes, member: int) -> None:
        node = self.root
        while node.end < len(key):
            label = key[node.end]
            below = node.branches.get(label) if node.branches else None
            if below is None:
                below = Node(key, len(key))
            else:
                end = shared_length(below.key, key, node.end, min(below.end, len(key)))
                if end == below.end:
                    node = below
                    continue
                middle = Node(key, end)
                middle.branches = SparseBranches().put(below.key[end], below)
                below = middle
            node.branches = (node.branches or SparseBranches()).put(label, below)
            node = below
        if node.ends is None:
            node.ends = []
        node.ends.append(member)

    def in_order(self) -> tuple[list[Node], list[int]]:
        """All nodes, each after the one above it, and the places of those."""
        nodes, above = [self.root], [-1]
        for i, node in enumerate(nodes):
            for below in node.branches or ():
                nodes.append(below)
                above.append(i)
        return nodes, above


def members_digest(members: list[int] | np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()


def prefix_digests(key: bytes) -> list[bytes]:
    """A hash of the key up to the end of each turn, beginning with none."""
    hasher, out = hashlib.blake2b(digest_size=16), []
    out.append(hasher.digest())
    for start in range(0, len(key), ID_BYTES):
        hasher.update(key[start : start + ID_BYTES])
        out.append(hasher.digest())
    return out


def stretch_nodes(tree: RadixTree, first: bytes, last: bytes, stretch: int) -> pa.RecordBatch:
    """Rows of ``PART`` for the nodes of one tree, whose keys run from ``first`` to ``last``.

    A node that ``first`` or ``last`` begins with is open: other stretches may
    have it too.  It gets an id, and its sums leave out what lies below other open nodes.
    """
    nodes, above = tree.in_order()
    n = len(nodes)
    members, least = [0] * n, [1 << 63] * n
    # Below each radix node: turn nodes right under it, leaves and bytes saved.
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    edges = [(key, prefix_digests(key)) for key in (first, last)]
    rows: list[tuple] = []
    spans = [(0, 0)] * n
    for i in range(n - 1, -1, -1):
        node, start = nodes[i], nodes[above[i]].end if i else -1
        if node.ends:
            members[i] += len(node.ends)
            least[i] = min(least[i], node.ends[0])
        under, below, bytes_saved = children[i], leaves[i], saved[i]
        opened = [(shared_length(node.key, key, 0, min(node.end, len(key))), ids) for key, ids in edges]
        begin = len(rows)
        for depth in range(node.end // ID_BYTES, start // ID_BYTES, -1):
            end = depth * ID_BYTES
            length = int.from_bytes(node.key[end - LENGTH_BYTES : end]) if depth else 0
            ends = node.ends if end == node.end and node.ends else None
            digest = next((ids[depth] for shared, ids in opened if shared >= end), None)
            if digest is not None:
                packed = np.array(ends, "<i8").tobytes() if ends else None
                rows.append((least[i], depth, None, members[i], under, below, bytes_saved, None, digest, None, length, stretch, packed))
                under = below = bytes_saved = 0
            else:
                below, bytes_saved = below if under else 1, bytes_saved + (members[i] - 1) * length
                rows.append((
                    least[i], depth, None, members[i], under, below, bytes_saved, members_digest(ends) if ends else NO_MEMBERS,
                    None, None, length, stretch, None,
                ))
                under = 1
        spans[i] = begin, len(rows)
        if i:
            up = above[i]
            members[up] += members[i]
            least[up] = min(least[up], least[i])
            children[up] += under
            leaves[up] += below
            saved[up] += bytes_saved
    parents = parents_of_rows(rows, spans, above)
    columns = list(zip(*rows))
    columns[2], columns[9] = zip(*parents)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PART_SCHEMA)], schema=PART_SCHEMA)


def parents_of_rows(rows: list[tuple], spans: list[tuple[int, int]], above: list[int]) -> list[tuple[int | None, bytes | None]]:
    """For each row the smallest member of the node above it or, if that one is open, its id.

    The rows of a radix node lie together, the deepest first.
    """
    parents: list[tuple[int | None, bytes | None]] = [(None, None)] * len(rows)
    nearest = [(None, None)] * len(spans)
    for i, (begin, end) in enumerate(spans):
        known = nearest[above[i]] if i else (None, None)
        for row in range(end - 1, begin - 1, -1):
            parents[row] = known
            known = (None, rows[row][8]) if rows[row][8] is not None else (rows[row][0], None)
        nearest[i] = known
    return parents


def build_trees(batches: Iterator[pa.RecordBatch], keys_per_tree: int) -> Iterator[pa.RecordBatch]:
    """Trees over stretches of a task's keys, which come in order with the task's number."""
    tree, first, last, size, n, stretch = RadixTree(), None, None, 0, 0, 0
    for batch in batches:
        for task, key, member in zip(*(column.to_pylist() for column in batch.columns)):
            if first is None:
                first, stretch = key, stretch or task << 32
            tree.insert(key, member)
            last, size, n = key, size + len(key), n + 1
            if size >= STRETCH_BYTES or n >= keys_per_tree:
                yield stretch_nodes(tree, first, last, stretch)
                tree, first, size, n, stretch = RadixTree(), None, 0, 0, stretch + 1
    if first is not None:
        yield stretch_nodes(tree, first, last, stretch)


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of all members per node; its rows come together and in order, over any number of batches."""
    current, hasher = None, None
    for batch in batches:
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            members = ",".join(map(str, np.frombuffer(ends, "<i8").tolist())).encode()
            if node == current:
                hasher.update(b"," + members)
                continue
            if current is not None:
                yield pa.RecordBatch.from_pydict({"node": [current], "digest": [hasher.hexdigest()]})
            current, hasher = node, hashlib.sha256(members)
    if current is not None:
        yield pa.RecordBatch.from_pydict({"node": [current], "digest": [hasher.hexdigest()]})


def finish_open_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over the subtrees of open nodes, from the deepest up."""
    frames = list(batches)
    if not frames:
        return
    nodes = pd.concat(frames).sort_values("depth", ascending=False, ignore_index=True)
    place = {node: i for i, node in enumerate(nodes["node"])}
    up = [place.get(parent, -1) for parent in nodes["parent"]]
    children, leaves, saved = (nodes[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    for i, (parent, n, length) in enumerate(zip(up, nodes["n_convs"], nodes["text_bytes"])):
        leaves[i] = leaves[i] if children[i] else 1
        saved[i] += (n - 1) * length
        if parent >= 0:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    conversations = nodes["conv_id"].tolist()
    nodes["n_children"], nodes["n_leaves"], nodes["saved_tokens"] = children, leaves, saved
    nodes["parent_conv_id"] = pd.array([conversations[i] if i >= 0 else None for i in up], "Int64")
    yield nodes


def conversation_keys(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``member`` and ``key``, the ids of its turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    hashed = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    identity = F.concat(hashed, F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0"))
    in_order = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), identity.alias("id"))))
    return turns.groupBy(F.col(conversation).cast("long").alias("member")).agg(F.unhex(F.array_join(in_order["id"], "")).alias("key"))


def prefix_nodes(
    turns: DataFrame,
    members: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    keys_per_tree: int = 200_000,
) -> DataFrame:
    """One row for every distinct beginning of a conversation, that of no turns included.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth`` in
    turns; ``parent_conv_id``, the same for the beginning one turn shorter (null
    for none); ``n_convs`` that begin so; ``n_children`` one turn longer;
    ``n_leaves`` in the subtree, itself included; ``saved_tokens``, the bytes of
    text in the subtree that are there once instead of once for each
    conversation; ``ends_sha256`` over the ids of conversations that are
    complete here, in order and joined by commas.

    ``conversation`` must be an integer.  Turns are taken in order of ``turn``,
    nulls first.  Null roles and texts count as empty ones, turns without a
    conversation are left out, repeated rows are turns of their own, and other
    columns are ignored.  ``members`` may list conversations in a column named
    like ``conversation``: those without turns then count too.  Turns are told
    apart by a 128-bit hash.  Only ids of turns are shuffled, those of one
    conversation into one row.  ``keys_per_tree`` conversations at most are in
    one tree, which bounds a task's memory and doesn't change the result.
    """
    keys = conversation_keys(turns.where(F.col(conversation).isNotNull()), conversation, turn, role, text)
    if members is not None:
        known = members.select(F.col(conversation).cast("long").alias("member")).where("member is not null").distinct()
        keys = known.join(keys, "member", "left").select("member", F.coalesce("key", F.lit(b"")).alias("key"))
    keys = stored(keys, "conversation-keys")
    ordered = keys.repartitionByRange("key", "member").sortWithinPartitions("key", "member")
    parts = stored(
        ordered.select(F.spark_partition_id().cast("long").alias("task"), "key", "member").mapInArrow(
            partial(build_trees, keys_per_tree=keys_per_tree), PART
        ),
        "prefix-nodes",
    )
    opened = parts.where("node is not null")
    digests = (
        opened.where("ends is not null").select("node", "stretch", "ends").repartition("node")
        .sortWithinPartitions("node", "stretch").mapInArrow(joined_digests, "node binary, digest string")
    )
    # At most two beginnings of each length per stretch of keys.
    merged = opened.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("text_bytes").alias("text_bytes"),
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    merged = stored(merged.coalesce(1).mapInPandas(finish_open_nodes, merged.schema), "open-nodes")
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    finished = merged.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_MEMBERS)))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent"))
    closed = parts.where("node is null").join(parents, "parent", "left")
    return closed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).select(out).union(finished.select(out))
