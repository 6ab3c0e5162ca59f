from __future__ import annotations

import hashlib
import random

import pytest

from fraudmart.llm.prefix_trie import conversation_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The expected rows, from every conversation's list of turns."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force(spark):
    draw = random.Random(1)
    said = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", "long " * 9), ("user", "")]
    talks = {i * 1500: draw.choices(said, (9, 1, 3, 1, 1), k=draw.choice([1, 2, 3, 4, 7])) for i in range(60)}
    talks |= {100 + i: talks[0] for i in range(40)} | {7: said[:1] * 45, 8: said[:1] * 40 + said[1:3], 9: []}
    rows = [(c, at, r or None, t or None, 0, "x") for c, turns in talks.items() for at, (r, t) in enumerate(turns)]
    got = conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "a", 0, "x")], SCHEMA), spark.createDataFrame([(9,), (7,)], "conv_id long"))
    assert set(map(tuple, got.collect())) == trie_of(talks) and got.count() == len(trie_of(talks))


def test_turns_without_a_number_come_first_and_ties_by_content(spark):
    rows = [(1, None, "user", "first", 0, ""), (1, 2, "user", "b", 0, ""), (1, 2, "user", "a", 0, ""), (1, 2, "user", "a", 0, "")]
    same = [(2, 1, "user", "first", 0, ""), (2, 2, "user", "a", 0, ""), (2, 3, "user", "a", 0, ""), (2, 4, "user", "b", 0, "")]
    got = conversation_trie(spark.createDataFrame([*same, *rows], SCHEMA)).collect()
    assert len(got) == 5 and all(r.n_convs == 2 for r in got)


@pytest.mark.parametrize("shape", ["chain", "star", "caterpillar", "random"])
def test_subtree_totals(spark, shape):
    draw = random.Random(2)
    n = 60
    parent = {"chain": lambda i: i - 1, "star": lambda i: 0, "caterpillar": lambda i: i - 1 - i % 2, "random": draw.randrange}[shape]
    above = {0: None} | {i: max(0, parent(i)) for i in range(1, n)}
    depth = {0: 0}
    for i in range(1, n):
        depth[i] = depth[above[i]] + 1
    totals = {i: 3 ** (i % 30) for i in range(n)}
    rows = [(i, above[i], depth[i], totals[i]) for i in range(n)]
    for i in range(n - 1, 0, -1):
        totals[above[i]] += totals[i]
    got = subtree_totals(spark.createDataFrame(rows, "node long, parent long, depth long, worth long"), ["worth"])
    assert sorted(map(tuple, got.collect())) == sorted(totals.items())


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
