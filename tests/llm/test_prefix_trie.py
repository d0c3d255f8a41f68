"""The trie of conversation beginnings equals one built in memory; all turns are made up."""

import random
from collections import defaultdict

import pytest

from tillpoint.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth long, node string"


def in_memory(turns, conversations):
    ways = {c: [] for c in conversations}
    for conv, turn, role, text, *_ in turns:
        ways.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    ways = {c: [step[2:] for step in sorted(way)] for c, way in ways.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, way in ways.items():
        for depth in range(len(way) + 1):
            members[tuple(way[:depth])].append(conv)
            if depth:
                children[tuple(way[:depth - 1])].add(tuple(way[:depth]))
    below = lambda node: [node, *[n for child in children[node] for n in below(child)]]
    nodes = set()
    for node, convs in list(members.items()):
        tree = below(node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in tree if n)
        nodes.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                   sum(not children[n] for n in tree), saved))
    return nodes, {(c, min(members[tuple(way)]), len(way)) for c, way in ways.items()}


@pytest.mark.parametrize("cells", [8, prefix_trie.MOST_CELLS])  # with eight, most prefixes look shared
def test_equals_a_trie_in_memory(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    chance = random.Random(5)
    turns = [(conv, turn, "user" if turn % 2 == 0 else "assistant", f"line {chance.randrange(1 + 2 * turn)} é", 1, "x")
             for conv in range(60) for turn in range(chance.randrange(6))]
    turns += [(100 + conv, turn, "user", "the same again", 1, "x") for conv in range(40) for turn in range(5)]
    turns += [(200, None, "user", "first", 1, "x"), (200, 0, None, None, 1, "x"), (201, None, "user", "first", 1, "x"),
              (201, 0, "", "", 1, "x"), (202, 3, "user", "y" * 100_000, 1, "x")]
    conversations = [*range(60), 300, 301]
    frame = spark.createDataFrame(turns, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(frame, ids)
    want_nodes, want_ends = in_memory(turns, conversations)
    got = [tuple(r) for r in nodes.collect()]
    assert len(got) == len(want_nodes) and set(got) == want_nodes
    assert {tuple(r) for r in ends.collect()} == want_ends


def test_no_rows(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == []
