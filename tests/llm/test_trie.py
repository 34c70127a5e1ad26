"""The prefix trie against a dictionary of all prefixes, and its parentheses against a stack."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from docshift.llm import trie
from docshift.llm.parentheses import Parentheses


def test_find_close_equals_a_stack():
    rng = random.Random(1)
    for size in (1, 5, 40, 3000):
        for bias in (0.5, 0.9):
            steps, depth, left = [1], 1, size
            while depth:
                up = left and (depth == 1 or rng.random() < bias)
                steps.append(1 if up else -1)
                depth, left = depth + steps[-1], left - bool(up)
            stack, closes = [], {}
            for k, s in enumerate(steps):
                if s > 0:
                    stack.append(k)
                else:
                    closes[stack.pop()] = k
            tree = Parentheses(np.array(steps))
            assert tree.find_close(tree.opens).tolist() == [closes[k] for k in tree.opens.tolist()]


def _brute(conversations):
    """All nodes by their prefix, from (conv_id, turns)."""
    members = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    out = set()
    for p, own in members.items():
        below = [q for q in members if q[: len(p)] == p]
        ends = ",".join(map(str, sorted(c for c, turns in conversations if tuple(turns) == p)))
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        parent = min(members[p[:-1]]) if p else None
        out.add((min(own), len(p), parent, len(own), len(children[p]), sum(not children[q] for q in below), saved, sha256(ends.encode()).hexdigest()))
    return out


def _conversations(rng):
    """Made-up turns, many of them shared."""
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é", "well then", "a"]))
    rows = [(k, [turn() for _ in range(rng.randrange(6))]) for k in range(150)]
    rows += [(k, [("user", "hi")] * (k % 5)) for k in range(150, 190)] + [(500, [("user", "hi")] * 200)]
    return [*rows, rows[3], rows[160]]


def test_trie_equals_all_prefixes(spark):
    rows = _conversations(random.Random(4))
    table = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>")
    odd = spark.createDataFrame([(None, [("user", "x")]), (900, None), (901, [(None, None)])], table.schema)
    found = [tuple(r) for r in trie.prefix_trie(table.union(odd)).collect()]
    expected = _brute([*rows, (900, []), (901, [("", "")])])
    assert len(found) == len(expected) and set(found) == expected
    assert trie.prefix_trie(table.where("conv_id < 0")).count() == 0


def test_shards_add_up_wherever_they_are_cut(spark):
    rows = _conversations(random.Random(9))
    table = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for n in (1, 60):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({tuple(r) for r in trie.prefix_trie(table).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == _brute(rows)


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "b", "x"), (1, None, None, "first"), (1, 10, "c", None), (2, 0, "a", "y")], "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in trie.gathered(turns).collect()}
    assert found == {1: [("", "first"), ("b", "x"), ("c", "")], 2: [("a", "y")]}
