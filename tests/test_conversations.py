"""Answers, conversations and peaks on invented traces, against plain loops, with few and many slices."""

import random
from collections import defaultdict

import pytest

from conftest import lines_df
from flowlex.operators import conversations as ops
from flowlex.operators import slices
from flowlex.operators.slices import exact_percentiles, running_sums
from flowlex.session import materialize
from flowlex.sources.traces import parse_adus, with_roles

GAP = 1_000_000


@pytest.fixture(scope="module", params=[2, 13], ids=["few slices", "many slices"])
def trace(request, spark):
    """Records of a busy pair, a host that talks to itself, equal times, repeats and lines without a time."""
    draw = random.Random(request.param)
    rows = []
    for _ in range(300):
        a, b = draw.choice([("a", "b")] * 5 + [("a", "c"), ("b", "c"), ("a", "a"), ("d", "c")])
        rows.append((draw.randrange(0, 40_000, 100), *draw.sample([a, b], 2), draw.randrange(9)))
    rows += rows[:20]
    lines = [f"ADU: {ms // 1000}.{ms % 1000:03d} {s}.1 {d} {r}.2 {n}" if d == ">" else
             f"ADU: {ms // 1000}.{ms % 1000:03d} {r}.2 {d} {s}.1 {n}" for ms, s, r, n in rows for d in [draw.choice("<>")]]
    lines += ["ADU: x a.1 > b.2 5", "ADU: 1.5 a.1 > b.2 -5", ""]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield with_roles(parse_adus(lines_df(spark, lines))), [(ms * 1000, s, r, n) for ms, s, r, n in rows]
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _conversations(rows):
    pairs = defaultdict(list)
    for us, sender, receiver, size in rows:
        pairs[tuple(sorted((sender, receiver)))].append((us, sender, size))
    found = []
    for (a, b), own in pairs.items():
        run = []
        for row in sorted(own):
            if run and row[0] - run[-1][0] > GAP:
                found.append((a, b, run))
                run = []
            run.append(row)
        found.append((a, b, run))
    return [(a, b, run[0][0], run[-1][0], len(run), sum(n for _, s, n in run if s == a),
             sum(n for _, s, n in run if s != a)) for a, b, run in found]


def _us(t):
    return round(t.timestamp() * 1_000_000)


def test_conversations(trace):
    flows, rows = trace
    found = [(*r[:2], _us(r[2]), _us(r[3]), *r[4:]) for r in ops.conversations(flows, GAP).collect()]
    assert sorted(found) == sorted(_conversations(rows))


def test_response_times(trace):
    flows, rows = trace
    expected = defaultdict(list)
    for us, sender, receiver, _ in rows:
        if sender != receiver:
            later = [t for t, s, r, _ in rows if (s, r) == (receiver, sender) and t > us]
            expected[receiver].append(min(later) - us if later else None)
    found = {r.host: tuple(r)[1:] for r in ops.response_times(flows).collect()}
    assert found.keys() == expected.keys()
    for host, waits in expected.items():
        known = sorted(w for w in waits if w is not None)
        middle, high = (known[-(-len(known) * p // 100) - 1] if known else None for p in (50, 95))
        assert found[host] == (len(waits), len(known), middle, high)


def test_peaks(trace):
    flows, rows = trace
    own = defaultdict(list)
    for a, b, start, end, *_ in _conversations(rows):
        for host in {a, b}:
            own[host].append((start, end))
    expected = {}
    for host, spans in own.items():
        at = {t: sum(s <= t <= e for s, e in spans) for t, _ in spans}
        peak = max(at.values())
        expected[host] = (len(spans), peak, min(t for t, n in at.items() if n == peak))
    found = {r.host: (r.n_conversations, r.peak, _us(r.peak_at)) for r in ops.peaks(ops.conversations(flows, GAP)).collect()}
    assert found == expected


def test_no_records(spark):
    flows = with_roles(parse_adus(lines_df(spark, ["", "x"])))
    assert ops.conversations(flows).collect() == ops.response_times(flows).collect() == []
    assert ops.peaks(ops.conversations(flows)).collect() == []


def test_a_busy_pair_is_summed_before_it_is_stored(spark, monkeypatch):
    stored = []

    def counted(df, name):
        table = materialize(df, name)
        stored.append(table.count())
        return table

    monkeypatch.setattr(ops, "materialize", counted)
    monkeypatch.setattr(slices, "materialize", counted)
    # Invented records, one a second.
    flows = with_roles(parse_adus(lines_df(spark, [f"ADU: {i}.5 a.1 > b.2 1" for i in range(500)])))
    assert [(_us(r.started_at), _us(r.ended_at), *r[4:]) for r in ops.conversations(flows).collect()] == [
        (500_000, 499_500_000, 500, 500, 0)]
    assert stored == [1]


def test_without_a_pause_each_moment_is_a_conversation(spark):
    flows = with_roles(parse_adus(lines_df(spark, [f"ADU: 1.{us:06d} a.1 > b.2 1" for us in (3, 3, 4, 6)])))
    assert sorted((_us(r.started_at), r.n_records) for r in ops.conversations(flows, 0).collect()) == [
        (1_000_003, 2), (1_000_004, 1), (1_000_006, 1)]


def test_running_sums_and_percentiles_of_a_hot_key(spark):
    rows = [("hot" if i % 10 else f"k{i}", (i * 37) % 1009) for i in range(1000)]
    df = spark.createDataFrame(rows, "key string, v int")
    found = running_sums(df, ["key"], "v", "v", "test").collect()
    assert all(r.running == sum(v for k, v in rows if k == r.key and v <= r.v) for r in found)
    own = sorted(v for k, v in rows if k == "hot")
    hot = exact_percentiles(df, "key", "v", {"p1": 1, "p90": 90}, "test").where("key = 'hot'").first()
    assert hot[1:] == (900, own[8], own[809])


def test_more_rows_make_more_slices(spark, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_ROWS", 50)
    df = spark.createDataFrame([("hot" if i % 10 else f"k{i}", i) for i in range(1000)], "key string, v int")
    found = running_sums(df, ["key"], "v", "v", "test").collect()
    assert all(r.running == sum(i for i in range(r.v + 1) if i % 10) for r in found if r.key == "hot")
    assert len({r.slice for r in found}) > 15


def test_conversations_and_peaks_in_small_slices(trace, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_ROWS", 20)
    test_conversations(trace)
    test_peaks(trace)
    test_response_times(trace)
