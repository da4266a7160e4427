"""Streams that write to people: silent hosts and answered comments, with late lines and restarts. All lines are made up."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from flowlex.streaming.replies import stream_reply_notices
from flowlex.streaming.silence import merged_periods, stream_silent_hosts


@pytest.fixture()
def arrive(spark, tmp_path):
    """Adds a file of lines to a streamed table."""
    def add(table, lines, name="f"):
        lines_df(spark, lines, name).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        time.sleep(1.1)
    return add


def _sent(host, *seconds):
    return [f"ADU: {s}.25 {host}.1 > x.2 5" for s in seconds]


def test_alarms_rise_while_silent_and_late_lines_correct_them(spark, tmp_path, arrive):
    work = str(tmp_path / "w")

    def run():
        rows = stream_silent_hosts(spark, str(tmp_path), work, max_files_per_trigger=1, max_silence=100_000_000).collect()
        return sorted((r.host, r.last_sent.timestamp(), r.resumed_at and r.resumed_at.timestamp()) for r in rows)

    def notices():
        rows = spark.read.parquet(f"{work}/notices").orderBy("batch", "host", "last_sent").collect()
        return [(r.batch, r.host, r.last_sent.timestamp(), r.resumed_at and r.resumed_at.timestamp(), r.withdrawn) for r in rows]

    arrive("adu_lines", _sent("a", 1000, 1050) + _sent("b", 1000))
    assert run() == []
    arrive("adu_lines", _sent("c", 1200))  # the clock moves on: a and b are silent
    expected = [("a", 1050.25, None), ("b", 1000.25, None)]
    assert run() == expected
    told = [(1, *row, False) for row in expected]
    assert notices() == told
    assert run() == expected and notices() == told  # nothing new arrived
    arrive("adu_lines", _sent("b", 1090) + _sent("a", 1400))  # late for b, a is back
    assert run() == [("a", 1050.25, 1400.25), ("b", 1090.25, None), ("c", 1200.25, None)]
    assert notices() == told + [(2, "a", 1050.25, 1400.25, False), (2, "b", 1000.25, None, True),
                                (2, "b", 1090.25, None, False), (2, "c", 1200.25, None, False)]
    arrive("adu_lines", _sent("a", 1150, 1250, 1350) + ["", "ADU: x a.1 > b.1 1"])  # a was never silent
    assert run() == [("b", 1090.25, None), ("c", 1200.25, None)]


def test_periods_of_parts_merge_into_those_of_all_times(spark):
    draw = random.Random(2)
    times = {h: [draw.randrange(2000) for _ in range(60)] for h in "abc"}
    parts = [(h, t, t) for h, own in times.items() for t in own]
    whole = {tuple(r) for r in merged_periods(spark.createDataFrame(parts, "host string, start bigint, end bigint"), 40).collect()}
    cut = [merged_periods(spark.createDataFrame(parts[i::3], "host string, start bigint, end bigint"), 40) for i in range(3)]
    assert {tuple(r) for r in merged_periods(cut[0].union(cut[1]).union(cut[2]), 40).collect()} == whole
    assert len(whole) > 10


def _comment(name, parent, author, created, retrieved=1):
    return json.dumps({"id": name, "parent_id": parent, "author": author, "created_utc": str(created),
                       "retrieved_on": retrieved, "body": "made up"})


def test_replies_and_parents_pair_in_any_order(spark, tmp_path, arrive):
    work = str(tmp_path / "w")

    def run():
        return sorted(map(tuple, stream_reply_notices(spark, str(tmp_path), work, max_files_per_trigger=1).collect()))

    arrive("comment_lines", [_comment("r1", "t1_p1", "ann", 100), _comment("top", "t3_post", "cy", 1), "broken"])
    assert run() == []
    arrive("comment_lines", [_comment("p1", "t3_post", None, 40), _comment("r2", "t1_r1", "bob", 90),
                             _comment("self", "t1_self", "eve", 5), _comment("other", "t1_P1", "dan", 5)])
    expected = [("r1", "p1", "ann", None, 60), ("r2", "r1", "bob", "ann", -10), ("self", "self", "eve", "eve", 0)]
    assert run() == expected
    # A repeated line and a later version bring no further notice; the version's author counts.
    arrive("comment_lines", [_comment("r1", "t1_p1", "ann", 100), _comment("r1", "t1_p1", "[deleted]", 100, 2)], "g")
    assert run() == [("r1", "p1", "[deleted]", None, 60), ("r2", "r1", "bob", "[deleted]", -10), expected[2]]
    told = spark.read.parquet(f"{work}/notices")
    assert told.count() == told.select("reply_id").distinct().count() == 3
    assert told.agg(F.max("batch")).first()[0] >= 1
