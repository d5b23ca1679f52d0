"""Connected components against a plain union-find."""

import random

from termlog.operators.graph import connected_components


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def components(spark, pairs):
    df = spark.createDataFrame(pairs, "src long, dst long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    pairs = list(zip(order, order[1:]))
    assert set(components(spark, pairs).values()) == {0}


def test_random_graph_stars_and_isolated_nodes(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    pairs += [(900, x) for x in range(1000, 1100)] + [(2000, 2000)] + pairs[:5]
    assert components(spark, pairs) == union_find(pairs)


def test_no_edges_and_null_ends(spark):
    assert components(spark, [(None, 1), (2, None)]) == {}
