"""Importance, clustering, heavy networks and hourly sketches on invented traces and against exact values."""


import itertools
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from conftest import lines_df
from flowlex.operators import graph
from flowlex.operators import traffic as ops
from flowlex.plans import hosts
from flowlex.session import materialize
from flowlex.sources.traces import parse_adus, with_roles
from flowlex.streaming import incremental


def _flows(spark, records):
    return with_roles(parse_adus(lines_df(spark, [f"ADU: 1.0 {s}.1 > {r}.2 {n}" for s, r, n in records])))


def test_importance_solves_the_equations(spark):
    draw = random.Random(5)
    names = [f"h{i}" for i in range(12)]
    records = [(draw.choice(names[:9]), draw.choice(names), draw.randrange(50)) for _ in range(60)]
    records += [("h0", "h0", 10_000), ("h1", "z", 0), *[("long0", "long1", 5), ("long1", "long0", 5)]]
    found = {r.host: r["rank"] for r in graph.importance(_flows(spark, records)).collect()}
    order = sorted({h for s, r, _ in records for h in (s, r)})
    weights = np.zeros((len(order), len(order)))
    for s, r, n in records:
        if s != r:
            weights[order.index(s), order.index(r)] += n
    sums = weights.sum(1, keepdims=True)
    passed = np.where(sums > 0, weights / np.maximum(sums, 1), 1 / len(order)).T
    exact = np.linalg.solve(np.eye(len(order)) - 0.85 * passed, np.full(len(order), 0.15 / len(order)))
    assert sorted(found) == order
    assert np.abs(np.array([found[h] for h in order]) / exact - 1).max() < 1e-3


def test_importance_deals_out_links_once(spark, monkeypatch):
    plans = []

    def store(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return materialize(df, name)

    monkeypatch.setattr(graph, "materialize", store)
    graph.importance(_flows(spark, [("a", "b", 3), ("b", "c", 2), ("c", "a", 1), ("a", "c", 1)]))
    steps = [p for p in plans if any("CoGroups" in line for line in p)]
    assert steps
    for plan in steps:
        begin = next(i for i, line in enumerate(plan) if "CoGroups" in line)
        end = next(i for i, line in enumerate(plan) if i > begin and "InMemoryTableScan" in line)
        assert not any("Exchange" in line or "Sort" in line for line in plan[begin:end])


def test_clustering_of_a_hub_and_a_tight_group(spark):
    group = [("g1", "g2"), ("g2", "g3"), ("g3", "g1"), ("g1", "g4"), ("g4", "g2"), ("g3", "g4")]
    records = [*group, *[(b, a) for a, b in group], *[("hub", f"c{i}") for i in range(40)], ("hub", "g1"), ("me", "me")]
    edges = {frozenset(r) for r in records if r[0] != r[1]}
    found = {r.host: tuple(r)[1:] for r in graph.clustering(_flows(spark, [(a, b, 1) for a, b in records])).collect()}
    for host in {h for r in records for h in r}:
        peers = sorted(h for e in edges if host in e for h in e - {host})
        n = sum(frozenset(pair) in edges for pair in itertools.combinations(peers, 2))
        pairs = len(peers) * (len(peers) - 1) / 2
        assert found[host] == (len(peers), n, n / pairs if pairs else None)


def test_triangles_between_groups_and_in_batches(monkeypatch):
    draw = random.Random(3)
    links = {(a, b) for a, b in itertools.combinations(range(0, 300, 10), 2) if draw.random() < 0.5}
    above = {a: [b for x, b in sorted(links) if x == a] for a, _ in links}
    expected = Counter(x for a, b, c in itertools.combinations(range(0, 300, 10), 3)
                       if {(a, b), (a, c), (b, c)} <= links for x in (a, b, c))

    def lists(ids):
        return pa.table({"id": pa.array(ids, pa.int64()), "above": pa.array([above[i] for i in ids], pa.list_(pa.int64()))})

    for batch in (1, 50, 10_000):
        monkeypatch.setattr(graph, "BATCH", batch)
        found = Counter()
        for low, high in itertools.product(range(3), repeat=2):
            part = graph._triangles(lists([i for i in above if i // 10 % 3 == low]), lists([i for i in above if i // 10 % 3 == high]))
            for corner in part.to_pylist():
                found[corner["id"]] += corner["n"]
        assert found == expected


def test_heavy_networks_leave_out_what_is_listed(spark):
    rows = [("10.1.1.1", 50), ("10.1.1.2", 6), ("10.1.1.3", 6), ("10.1.2.1", 9), ("10.2.0.1", 9), ("odd", 9), ("10.3.3.3", 0),
            ("11.0.0.1", 11)]
    found = ops.heavy_networks(spark.createDataFrame(rows, "host string, bytes bigint"), 0.1)
    assert sorted(map(tuple, found.collect())) == [
        (1, "10", 80, 18), (3, "10.1.1", 62, 12), (4, "10.1.1.1", 50, 50), (4, "11.0.0.1", 11, 11)]
    assert ops.heavy_networks(spark.createDataFrame([("a", 0)], "host string, bytes bigint")).collect() == []


def test_periods_within_five_percent_and_new_files_only(spark, sf001, tmp_dir, monkeypatch):
    table = f"{tmp_dir}/active"
    lines = spark.read.parquet(f"{sf001}/adu_lines.parquet")
    early = lines.where("line_no % 3 = 0")
    incremental.fold_active_hosts(spark, early.selectExpr("concat(file_name, '-a') AS file_name", "line_no", "line"), table)
    incremental.fold_active_hosts(spark, lines.where("line_no % 3 > 0"), table)
    # Both files are applied now: nothing is parsed again.
    monkeypatch.setattr(incremental, "parse_adus", None)
    found = {(r.hour_start, r.hours): r.distinct_hosts
             for r in incremental.distinct_hosts_by_period_job(spark, sf001, table=table).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW adu_lines AS SELECT * FROM '{sf001}/adu_lines.parquet'")
    exact = {(hour, n): count for hour, n, count in con.execute(incremental.EXACT_HOSTS_BY_PERIOD_SQL).fetchall()}
    assert found.keys() == exact.keys() and len(exact) > 24
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
