"""Connected components against plain union-find."""

from __future__ import annotations

import random

from fraudmart.operators.components import connected_components


def groups(rows):
    found = {}
    for node, component in rows:
        found.setdefault(component, set()).add(node)
    return sorted(map(sorted, found.values()))


def union_find(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    return groups((x, root(x)) for x in list(parent))


def test_long_chain_star_and_random_links(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(50)]
    links += [(random.randrange(2000, 2200), random.randrange(2000, 2200)) for _ in range(120)]
    random.shuffle(links)
    got = connected_components(spark.createDataFrame([*links, (None, 1), (5, 5)], "a long, b long"))
    assert groups(map(tuple, got.collect())) == union_find([x for x in links if x[0] != x[1]])


def test_no_links(spark):
    got = connected_components(spark.createDataFrame([], "a string, b string"))
    assert got.columns == ["node", "component"] and got.isEmpty()
