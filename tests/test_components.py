"""Connected components against a union-find on made-up edges, long chains included."""

from __future__ import annotations

import random

from jobtide.operators.graph import bipartite_components


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for item, key in edges:
        find(item)
        by_key.setdefault(key, []).append(item)
    for items in by_key.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    chain = [(f"c{i:03d}", f"k{i}") for i in range(60)] + [(f"c{i + 1:03d}", f"k{i}") for i in range(60)]
    random_edges = [(f"r{rng.randrange(80):02d}", f"q{rng.randrange(50)}") for _ in range(120)]
    lonely = [("z1", "only")]
    edges = chain + random_edges + lonely
    df = spark.createDataFrame(edges, "url string, key string")
    got = {r.url: (r.component, r.size) for r in bipartite_components(df, "url", "key").collect()}
    assert got == union_find(edges)
