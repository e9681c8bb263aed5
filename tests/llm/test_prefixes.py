from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from reefcat.llm.prefixes import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, out = defaultdict(list), defaultdict(list), set()
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def visit(node: tuple) -> tuple[int, int]:
        below = [visit(c) for c in children[node]]
        leaves = sum(n for n, _ in below) or 1
        saved = sum(s for _, s in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    visit(())
    return out


@pytest.mark.parametrize(("rows", "turns"), [(100_000, 1_000_000), (3, 1_000_000), (50, 4), (1, 1)])
def test_nodes_equal_a_plain_tree(spark, rows, turns):
    rng = random.Random(rows)
    convs = {c: [(rng.choice("ua"), rng.choice(["x", "éé"])) for _ in range(rng.choice([0, 0, 1, 3, 6]))] for c in range(-5, 120)}
    convs |= {c: [("u", "same")] * 3 for c in range(200, 260)}  # a conversation that many repeat
    table = spark.createDataFrame([(c, i, *t) for c, ts in convs.items() for i, t in enumerate(ts)], "conv_id int, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id int")
    found = [tuple(r) for r in prefix_tree(table, ids, rows, turns).select(COLUMNS).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(convs)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "a"), (1, 0, "user", "hi", "b"), (1, 0, "user", "hi", "b"), (2, 5, "", "", "c"), (None, 0, "user", "lost", "d")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    expected = _expected({1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", "")]})
    assert {tuple(r) for r in prefix_tree(table).select(COLUMNS).collect()} == expected
    assert prefix_tree(table.limit(0)).count() == 0
    only_ids = prefix_tree(table.limit(0), table.select("conv_id")).select(COLUMNS).collect()
    assert {tuple(r) for r in only_ids} == _expected({1: [], 2: []})
