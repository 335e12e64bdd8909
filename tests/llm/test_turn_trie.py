"""The conversation prefix tree against one built by brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from commitlens.llm import turn_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def by_brute_force(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    prefixes = {tuple(turns[:d]) for turns in convs.values() for d in range(len(turns) + 1)}
    members = {p: [c for c, turns in convs.items() if tuple(turns[: len(p)]) == p] for p in prefixes}
    below = lambda p: [q for q in prefixes if q[: len(p)] == p]
    children = lambda p: [q for q in below(p) if len(q) == len(p) + 1]
    out = []
    for p in prefixes:
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(convs[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        leaves = sum(not children(q) for q in below(p))
        out.append((min(members[p]), len(p), parent, len(members[p]), len(children(p)), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed: int, n: int, texts: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations made up for the test: they share first turns, some are equal, some empty and one is long."""
    draw = random.Random(seed)
    convs = {i - 3: [(draw.choice(["user", ""]), f"é{draw.randrange(texts)}" * draw.randrange(3)) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for i in range(n)}
    return convs | {n: [("user", "again")] * 40, n + 1: [("user", "again")] * 39}


@pytest.mark.parametrize("tree_keys", [1, 7, 20_000])
def test_nodes_equal_a_brute_force_tree(spark, tree_keys):
    """Also when ranges are so short that nearly all nodes go on in the next one."""
    convs = made_up(tree_keys, 120, 3)
    got = turn_trie.prefix_nodes(spark.createDataFrame(list(convs.items()), SCHEMA).repartition(5), tree_keys)
    assert sorted(map(tuple, got.collect()), key=str) == by_brute_force(convs)


def test_many_different_turns_use_every_node_layout():
    keys = sorted(hashlib.sha256(b"%d" % i).digest()[:16] for i in range(3000))
    root = turn_trie.RadixNode(b"", None)
    for at in random.Random(5).sample(range(3000), 3000):
        turn_trie.insert(root, keys[at], at)
    found, stack, sizes = [], [root], set()
    while stack:
        node = stack.pop()
        children = node.children.in_order()
        sizes.add(len(children))
        stack.extend(reversed(children))
        if node.row is not None:
            found.append(node.row)
    assert found == list(range(3000))
    assert max(sizes) == 256 and min(s for s in sizes if s) < 48


def test_odd_rows(spark):
    """Rows without an id are no conversations; null roles and texts are empty; no rows give no nodes."""
    turns = spark.createDataFrame(
        [(1, None, None, None, 0), (1, 0, "user", "b", 0), (1, 0, "user", "a", 0), (None, 0, "user", "x", 0)],
        "conv_id long, turn long, role string, text string, name int",
    )
    convs = turn_trie.conversations(turns)
    assert [tuple(t) for t in convs.where("conv_id = 1").first().turns] == [("", ""), ("user", "a"), ("user", "b")]
    nodes = {r.depth: r for r in turn_trie.prefix_nodes(convs).collect()}
    assert sorted(nodes) == [0, 1, 2, 3] and nodes[0].n_convs == 1
    assert turn_trie.prefix_nodes(convs.limit(0)).count() == 0
