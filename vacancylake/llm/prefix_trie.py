"""Trie of the conversations' common beginnings, built from sorted neighbours.

A node is a distinct sequence of the first d turns of any conversation; the root (d = 0) belongs to all.
Such nodes show how much of a set of conversations can be computed once and shared.

Each conversation becomes a key: for each turn a hash of role and text, and the text's size. Equal
conversations are merged first, and the keys are sorted over all tasks. In a task, neighbours in that order
share some number of turns; these links are taken from the deepest to the shallowest, and each link that
joins two sets (kept by union-find) makes or extends a branching node. Nodes on the path of a task's first or
last key may go on in the next task: they leave the task as partial counts, are merged by the hash of their
prefix, and only they, at most two paths for each task, are summed up once more.

Null roles and texts count as empty, and a null list of turns is empty; a conversation without turns belongs to
the root alone. Conversations without an id are left out. Each input row is a conversation of its own. An empty
table has no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.session import materialize

# Bytes of a turn in a key: 16 of the hash, then 4 with the size of the text.
TURN = 20
# Ids of equal conversations are listed in pieces that cover this many values (as a power of two) each.
ID_BITS = 12
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = (
    "node binary, parent_node binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_bytes bigint, text_bytes bigint, ends_sha256 string"
)


def turn_lists(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from a table with one row per turn; turns without a number come first, and equal
    numbers are ordered by role and text."""
    turn = F.struct(
        F.col("turn").isNotNull(), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    lists = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _turn_key(turn: F.Column) -> F.Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    marked = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(marked, 256), 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def _sorted_pieces(conversations: DataFrame) -> DataFrame:
    """Equal conversations as one row for each range of ids: their key, their ids in order, count and least id."""
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keyed = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, _turn_key), "")).alias("key")
    )
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return keyed.groupBy("key", F.shiftright("conv_id", ID_BITS).alias("piece")).agg(
        ids.alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")
    )


def _shared_turns(a: bytes, b: bytes) -> int:
    depth, most = 0, min(len(a), len(b)) // TURN
    while depth < most and a[depth * TURN : depth * TURN + TURN] == b[depth * TURN : depth * TURN + TURN]:
        depth += 1
    return depth


def _branches(keys: list[bytes], counts: list[int], firsts: list[int]) -> list[list]:
    """The branching nodes above sorted, distinct keys, after one node for each key.

    A node is [depth, parent's place or None, first key, last key, conversations, least id, a key ends here].
    """
    nodes = [[len(key) // TURN, None, i, i, counts[i], firsts[i], True] for i, key in enumerate(keys)]
    links = [(_shared_turns(keys[i - 1], keys[i]), i) for i in range(1, len(keys))]
    links.sort(key=lambda link: (-link[0], link[1]))
    leader, top = list(range(len(keys))), list(range(len(keys)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for depth, i in links:
        left, right = find(i - 1), find(i)
        above, below = top[left], top[right]
        if nodes[above][0] > depth:
            old = nodes[above]
            old[1] = len(nodes)
            nodes.append([depth, None, *old[2:6], False])
            above = len(nodes) - 1
        # the right set was joined by deeper links only, so its top always lies below this depth
        node, child = nodes[above], nodes[below]
        child[1] = above
        node[3], node[4], node[5] = child[3], node[4] + child[4], min(node[5], child[5])
        leader[right], top[left] = left, above
    return nodes


def _prefix_hashes(key: bytes) -> list[bytes]:
    """Hashes of the first 0, 1, 2, ... turns of a key."""
    running, out = hashlib.sha256(), []
    for at in range(0, len(key) + TURN, TURN):
        out.append(running.digest())
        running.update(key[at : at + TURN])
    return out


def _node_rows(keys: list[bytes], counts: list[int], firsts: list[int], ends: list[str]) -> Iterator[tuple]:
    """Every node of one task's keys; those on the outer two paths carry their hashes and partial counts."""
    nodes, last = _branches(keys, counts, firsts), len(keys) - 1
    outer = (_prefix_hashes(keys[0]), _prefix_hashes(keys[-1]))
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    for place in sorted(range(len(nodes)), key=lambda p: -nodes[p][0]):
        depth, parent, low, high, count, first, ending = nodes[place]
        is_open = low == 0 or high == last
        hashes = outer[0] if low == 0 else outer[1]
        end = ends[low] if ending else NO_ENDS
        n_children, total = children[place], saved[place]
        n_leaves = leaves[place] if n_children or is_open else 1
        stop = -1 if parent is None else nodes[parent][0]
        for d in range(depth, stop, -1):
            size = int.from_bytes(keys[low][d * TURN - 4 : d * TURN], "big") if d else 0
            if is_open:
                above = hashes[d - 1] if d else None
                yield hashes[d], above, first, d, None, count, n_children, n_leaves, total, size, end
                n_children = n_leaves = total = 0
            else:
                total += (count - 1) * size
                if d > stop + 1:
                    above, above_id = None, first
                elif nodes[parent][2] == 0 or nodes[parent][3] == last:
                    above, above_id = (outer[0] if nodes[parent][2] == 0 else outer[1])[stop], None
                else:
                    above, above_id = None, nodes[parent][5]
                yield None, above, first, d, above_id, count, n_children, n_leaves, total, size, end
                n_children = 1
            end = NO_ENDS
        if parent is not None and not is_open:
            children[parent] += 1
            leaves[parent] += n_leaves
            saved[parent] += total


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)


NODE_NAMES = [field.split()[0] for field in NODES.split(", ")]
NODE_TYPES = [{"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[field.split()[1]] for field in NODES.split(", ")]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts, firsts, running = [], [], [], []
    for batch in batches:
        for key, _, ids, n, first in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if keys and keys[-1] == key:
                running[-1].update(b"," + ids.encode())
                counts[-1] += n
                firsts[-1] = min(firsts[-1], first)
            else:
                if running:
                    running[-1] = running[-1].hexdigest()
                keys.append(key)
                counts.append(n)
                firsts.append(first)
                running.append(hashlib.sha256(ids.encode()))
    if keys:
        running[-1] = running[-1].hexdigest()
        yield from _batches(_node_rows(keys, counts, firsts, running), NODE_NAMES, NODE_TYPES)


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the merged nodes, which come deepest first."""

    def rows() -> Iterator[tuple]:
        below: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                children, leaves, saved = below.pop(row["node"], (0, 0, 0))
                children, leaves = children + row["n_children"], leaves + row["n_leaves"]
                leaves = leaves if children else 1
                saved += row["saved_bytes"] + (row["n_convs"] - 1) * row["text_bytes"]
                if row["parent_node"] is not None:
                    above = below.setdefault(row["parent_node"], [0, 0, 0])
                    above[0] += 1
                    above[1] += leaves
                    above[2] += saved
                yield *(row[name] for name in NODE_NAMES[:6]), children, leaves, saved, row["text_bytes"], row["ends_sha256"]

    yield from _batches(rows(), NODE_NAMES, NODE_TYPES)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the conversations (``conv_id``, ``turns``: role and text of each).

    ``conv_id`` is the least id among the ``n_convs`` conversations that begin so, and ``parent_conv_id`` that
    of the node one turn shorter. ``n_leaves`` counts the nodes without children at or below this one,
    ``saved_bytes`` the text there that need not be repeated if each node is kept once. ``ends_sha256`` hashes the
    ids, in order, of the conversations that end here.
    """
    pieces = materialize(_sorted_pieces(conversations), "conversation-keys")
    ordered = pieces.repartitionByRange("key").sortWithinPartitions("key", "piece")
    nodes = materialize(ordered.mapInArrow(_forests, NODES), "trie-nodes")
    partial = nodes.where("node IS NOT NULL").groupBy("node").agg(
        *[F.first(name).alias(name) for name in ("parent_node", "depth", "parent_conv_id", "text_bytes")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    deepest_first = partial.repartition(1).sortWithinPartitions(F.desc("depth"))
    merged = materialize(deepest_first.select(NODE_NAMES).mapInArrow(_summed_up, NODES), "trie-paths")
    every = nodes.where("node IS NULL").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("_parent_id"))
    below = every.where("parent_node IS NOT NULL").join(parents, "parent_node").withColumn("parent_conv_id", F.col("_parent_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return every.where("parent_node IS NULL").select(columns).unionByName(below.select(columns))
