"""Reply trees, services, bandwidth, networks and alerts on rows made up for the tests."""

import pytest
from conftest import lines_df, write_table
from pyspark.sql import functions as F

from flowlex.operators import traffic
from flowlex.operators.threads import reply_trees
from flowlex.sources.traces import parse_adus, with_roles
from flowlex.streaming import traffic as streams


def _trees(spark, parents):
    ids = spark.createDataFrame([(i,) for i in parents], "id string")
    answers = spark.createDataFrame([(i, p) for i, p in parents.items() if p], "id string, parent string")
    return {r.id: (r.root_id, r.depth, r.n_below) for r in reply_trees(ids, answers).collect()}


def test_reply_trees_with_branches_and_circles(spark):
    parents = {"a": None, "b": "a", "c": "a", "d": "b", "e": None, "self": "self", "x": "y", "y": "x", "z": "x"}
    none = (None, None, None)
    assert _trees(spark, parents) == {
        "a": ("a", 0, 3), "b": ("a", 1, 1), "c": ("a", 1, 0), "d": ("a", 2, 0), "e": ("e", 0, 0),
        "self": none, "x": none, "y": none, "z": none}


def test_reply_trees_of_any_depth(spark):
    chain = {str(i): str(i - 1) if i else None for i in range(150)} | {"p": "q", "q": "p"}
    got = _trees(spark, chain)
    assert all(got[str(i)] == ("0", i, 149 - i) for i in range(150)) and got["p"] == (None, None, None)


def test_reply_trees_of_nothing(spark):
    assert _trees(spark, {}) == {}


@pytest.fixture(scope="module")
def adus(spark):
    lines = [
        "ADU: 1.0 10.0.0.1.80 > 10.0.0.2.5 7 x", "ADU: 1.0 10.0.0.1.80 < 10.1.0.3.6 5 x",
        "ADU: 1.0 10.0.0.1.80 > 10.0.0.1.80 3 x",           # both ends are one endpoint
        "ADU: 1.0 short.1 > 10.0.0.2.5 2 x", "ADU: 1.0 10.0.0.1.80 > 10.0.0.2.5 bad x"]
    return parse_adus(lines_df(spark, lines), keep_ports=True)


def test_services(adus):
    got = {(r.host, r.port): tuple(r)[2:] for r in traffic.services(adus, 1).collect()}
    assert got == {("10.0.0.1", "80"): (2, 3, 10, 8), ("10.0.0.2", "5"): (2, 2, 0, 9),
                   ("10.1.0.3", "6"): (1, 1, 5, 0), ("short", "1"): (1, 1, 2, 0)}
    assert {r.host for r in traffic.services(adus).collect()} == {"10.0.0.1", "10.0.0.2"}


def test_network_traffic(adus):
    got = {(r.level, r.network): tuple(r)[2:] for r in traffic.network_traffic(with_roles(adus)).collect()}
    assert got == {(1, "10"): (3, 0, 2, 15), (2, "10.0"): (2, 0, 7, 10), (2, "10.1"): (1, 5, 0, 0),
                   (3, "10.0.0"): (2, 0, 7, 10), (3, "10.1.0"): (1, 5, 0, 0)}


def test_daily_bandwidth(spark):
    """Twenty busy intervals of one day: the 14 greatest are ignored."""
    lines = [f"ADU: {86400 + 300 * i}.0 a.1 > b.1 {100 + i} x" for i in range(20)]
    lines += ["ADU: 172799.999999 a.1 > b.1 1 x", "ADU: 172800 a.1 > a.2 9 x", "ADU: never a.1 > b.1 10000 x"]
    got = {(str(r.day), r.host): tuple(r)[2:]
           for r in traffic.daily_bandwidth(with_roles(parse_adus(lines_df(spark, lines)))).collect()}
    assert got == {("1970-01-02", "a"): (105, 0, 119, 0), ("1970-01-02", "b"): (0, 105, 0, 119),
                   ("1970-01-03", "a"): (0, 0, 9, 9)}


def test_alerts_are_raised_once_across_batches_and_runs(spark, tmp_path):
    def add(name, *lines):
        lines_df(spark, lines, name).coalesce(1).write.mode("append").parquet(f"{tmp_path}/adu_lines.parquet")

    write_table(spark, tmp_path, "watch_patterns", spark.createDataFrame(
        [(1, "^bad"), (2, "bad.a"), (3, "other")], "pattern_id bigint, pattern string"))
    work = f"{tmp_path}/work"
    add("t1", "ADU: 5.0 bad.a.1 > ok.1 1 x", "ADU: 9.0 bad.a.1 > bad.a.2 1 x")
    streams.stream_watchlist_alerts(spark, str(tmp_path), work)
    add("t2", "ADU: 3.0 ok.1 > bad.a.1 1 x", "ADU: ? bad.b.1 > ok.1 1 x")
    result = streams.stream_watchlist_alerts(spark, str(tmp_path), work)
    again = streams.stream_watchlist_alerts(spark, str(tmp_path), work)
    seconds = [F.unix_seconds(c) for c in ("first_seen", "last_seen")]
    expected = {(1, "bad.a", 3, 3, 9), (2, "bad.a", 3, 3, 9), (1, "bad.b", 1, None, None)}
    for df in (result, again):
        assert {tuple(r) for r in df.select("pattern_id", "host", "n_lines", *seconds).collect()} == expected
    alerts = spark.read.parquet(f"{work}/alerts").select("pattern_id", "host").collect()
    assert sorted(map(tuple, alerts)) == [(1, "bad.a"), (1, "bad.b"), (2, "bad.a")]


def test_file_totals_feed_host_totals(spark, sf0001, tmp_path):
    by_file = streams.stream_host_traffic_by_file(spark, sf0001, str(tmp_path))
    sums = by_file.groupBy("host").agg(F.sum("bytes_sent"), F.sum("bytes_recv"))
    stored = streams.stored_host_totals(spark, str(tmp_path))
    assert stored.count() > 0 and sorted(map(tuple, sums.collect())) == sorted(map(tuple, stored.collect()))
