"""The trie against a plain dictionary of prefixes. All conversations are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from vacancylake.llm.prefix_trie import prefix_trie, turn_lists

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, depth int, node string"


def plain_trie(conversations: list[tuple[int, list[tuple[str, str]]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children.get(node, [])]
        own = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return {
        (
            min(ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(ids),
            len(children.get(node, [])),
            *totals[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def made_up_conversations(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["a", "b", "ü" * 30, "", None]
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(texts))
    start = [turn() for _ in range(6)]
    rows = []
    for i in range(count):
        turns = start[: draw.randint(0, 6)] + [turn() for _ in range(draw.randint(0, 3))]
        rows.append((i * 700, turns))
    # many equal ones, an empty one, one without a list, one below zero
    rows += [(10**6 + i * 997, start[:4]) for i in range(count)]
    return [*rows, (5, []), (6, None), (-7, start), (10**7, [turn()] * 40)]


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_equals_a_plain_trie(spark, partitions):
    rows = made_up_conversations(60, int(partitions))
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {name: spark.conf.get(name) for name in names}
    try:
        spark.conf.set(names[0], partitions)
        spark.conf.set(names[1], "false")
        table = spark.createDataFrame([(*row, 1, "clash") for row in rows] + [(None, [("user", "x")], 1, "")], SCHEMA)
        got = [tuple(row) for row in prefix_trie(table).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(rows)


def test_no_conversations_and_one_without_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {tuple(row) for row in prefix_trie(spark.createDataFrame([(3, [], 0, "")], SCHEMA)).collect()} == plain_trie([(3, [])])


def test_turns_are_ordered_by_number_role_and_text(spark):
    rows = [(1, 2, "b", "last"), (1, None, None, "first"), (1, 0, "b", "y"), (1, 0, "a", "z"), (1, 0, "a", None)]
    (got,) = turn_lists(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert [tuple(turn) for turn in got.turns] == [("", "first"), ("a", ""), ("a", "z"), ("b", "y"), ("b", "last")]
