import random

from flowlex.operators.graph import connected_components, link_components


def _brute_force(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent if root(x) != x}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(1000, n) for n in range(1001, 1200)] + links[:20]
    df = spark.createDataFrame([*links, (None, 3)], "x bigint, y bigint")
    assert {r.node: r.component for r in link_components(df, "x", "y").collect()} == _brute_force(links)


def test_no_links(spark):
    assert link_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_long_chain_of_hosts_is_one_component(spark):
    rows = [(f"10.0.{i // 250}.{i % 250}", f"10.0.{(i + 1) // 250}.{(i + 1) % 250}") for i in range(300)]
    found = connected_components(spark.createDataFrame(rows, "host1 string, host2 string")).collect()
    assert len(found) == 301
    assert {(r.component, r.n_hosts) for r in found} == {("10.0.0.0", 301)}
