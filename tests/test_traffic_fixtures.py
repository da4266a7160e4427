"""Hand-made traces with known per-host counts and byte totals."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from flowlex.operators import audit, ranking
from flowlex.operators import traffic as ops
from flowlex.operators.patterns import pattern_semi_join
from flowlex.sources.traces import adu_rejects, parse_adus, problem_counts, with_roles

# A small trace made up for these tests.
CLEAN_TRACE = [
    "x x 10.0.0.1.5000 > 10.0.0.2.80 100",
    "x x 10.0.0.1.5000 < 10.0.0.2.80 4000",
    "x x 10.0.0.3.6000 > 10.0.0.2.80 100",
    "x x 10.0.0.1.5001 > 10.0.0.2.80 100",
    "x x 10.0.0.30.443 < 10.0.0.3.6001 4294967295",
    "x x 10.0.0.4.1 > 10.0.0.4.2 2000",
    "x x 10.0.0.5.7000 > 10.0.0.1.22 0 extra",
]


@pytest.fixture(scope="module")
def flows(spark):
    return with_roles(parse_adus(lines_df(spark, CLEAN_TRACE))).cache()


def as_dict(df, key="host"):
    return {r[key]: tuple(r[c] for c in df.columns if c != key) for r in df.collect()}


def test_appearances(flows):
    assert as_dict(ops.host_appearances(flows)) == {
        "10.0.0.1": (4,), "10.0.0.2": (4,), "10.0.0.3": (2,), "10.0.0.30": (1,),
        "10.0.0.4": (2,), "10.0.0.5": (1,)}


def test_sender_and_receiver_counts(flows):
    assert as_dict(ops.sender_counts(flows)) == {
        "10.0.0.1": (2,), "10.0.0.2": (1,), "10.0.0.3": (2,), "10.0.0.4": (1,), "10.0.0.5": (1,)}
    assert as_dict(ops.receiver_counts(flows)) == {
        "10.0.0.1": (2,), "10.0.0.2": (3,), "10.0.0.30": (1,), "10.0.0.4": (1,)}


def test_host_traffic_keeps_zero_roles_and_large_sums(flows):
    assert as_dict(ops.host_traffic(flows)) == {
        "10.0.0.1": (200, 4000), "10.0.0.2": (4000, 300), "10.0.0.3": (4294967395, 0),
        "10.0.0.30": (0, 4294967295), "10.0.0.4": (2000, 2000), "10.0.0.5": (0, 0)}


def test_per_role_totals_omit_unused_roles(flows):
    sent = as_dict(ops.bytes_sent(flows))
    assert sent["10.0.0.5"] == (0,) and "10.0.0.30" not in sent
    assert "10.0.0.3" not in as_dict(ops.bytes_received(flows))


def test_record_counts(flows):
    assert as_dict(ops.host_record_counts(flows))["10.0.0.2"] == (1, 3)


def test_range_then_cut(flows):
    recv = ranking.filter_range(ops.bytes_received(flows), "bytes", 2000, 4000)
    assert [r.host for r in ranking.top_k(recv, "bytes", "host", 0).orderBy("rank").collect()] == [
        "10.0.0.1", "10.0.0.4"]
    sent = ranking.filter_range(ops.bytes_sent(flows), "bytes", None, 4000)
    assert [r.host for r in ranking.top_k(sent, "bytes", "host", 1).collect()] == ["10.0.0.2"]


def test_tie_break_by_host(flows):
    assert ranking.top_k(ops.sender_counts(flows), "n", "host", 1).first().host == "10.0.0.1"


def test_lookup_and_detail(flows):
    row = ops.host_lookup(flows, "10.0.0.3").first()
    assert (row.bytes_sent, row.bytes_recv) == (4294967395, None)
    missing = ops.host_lookup(flows, "10.9.9.9").collect()
    assert len(missing) == 1 and missing[0].bytes_sent is None
    detail = sorted((r.role, r.bytes, r.role_total) for r in ops.host_detail(flows, "10.0.0.1").collect())
    ordered = [r.bytes for r in ops.host_detail(flows, "10.0.0.1", order_by="bytes").collect()]
    assert ordered == sorted(ordered)
    assert detail == [("recv", 0, 4000), ("recv", 4000, 4000), ("sent", 100, 200), ("sent", 100, 200)]


# Made up for the test: only the first three lines are clean records of 10.0.0.1.
LINES_NAMING_A_HOST = [
    "x x 10.0.0.1.1 > 10.0.0.1.2 7", "x x 10.0.0.9.1 < 10.0.0.1.2 5", "x x 10.0.0.1.1 > 10.0.0.9.2 3",
    "x x 10.0.0.1.1 x 10.0.0.9.2 3", "x x 10.0.0.1.1 > 10.0.0.9.2 -3", "x x 10.0.0.1.1 > nowhere 3",
    "x x 10.0.0.1.1 > 10.0.0.9.2", "x x 10.0.0.10.1 > 110.0.0.1.2 3", "x x 10.0.0.1.1", "", None]


@pytest.fixture(scope="module")
def naming(spark):
    return with_roles(parse_adus(lines_df(spark, LINES_NAMING_A_HOST)))


def longest_method(df):
    """Bytes of the longest Java method that Spark generates for ``df``."""
    spark, key = df.sparkSession, "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # else the code is generated only as the query runs
    try:
        code = df.select("*")._jdf.queryExecution().debug().codegenToSeq()
        return max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size()))
    finally:
        spark.conf.set(key, before)


# The JVM never compiles methods that are longer.
COMPILED_BYTES = 8000


def test_detail_of_clean_records_only(naming):
    detail = ops.host_detail(naming, "10.0.0.1", store=False)
    assert sorted((r.line_no, r.role, r.bytes, r.role_total) for r in detail.collect()) == [
        (1, "recv", 7, 7), (1, "sent", 7, 15), (2, "sent", 5, 15), (3, "sent", 3, 15)]
    assert ops.host_detail(naming, "10.0.0", store=False).collect() == []
    assert longest_method(detail) < COMPILED_BYTES


def test_lookup_of_clean_records_only(naming):
    found = ops.host_lookup(naming, "10.0.0.1")
    assert [tuple(r) for r in found.collect()] == [("10.0.0.1", 15, 7)]
    assert [tuple(r) for r in ops.host_lookup(naming, "10.0.0").collect()] == [("10.0.0", None, None)]
    assert longest_method(found) < COMPILED_BYTES


def test_overlap_exact_and_by_pattern(flows):
    totals = ops.host_traffic(flows)
    senders = ranking.top_k(totals, "bytes_sent", "host", 3, rank_col=None)
    receivers = ranking.top_k(totals, "bytes_recv", "host", 3, rank_col=None)
    exact = senders.join(receivers.select("host"), "host", "left_semi")
    assert [r.host for r in exact.collect()] == ["10.0.0.4"]
    by_pattern = {r.host for r in pattern_semi_join(receivers, "host", senders, "host").collect()}
    assert by_pattern == {"10.0.0.4", "10.0.0.30"}


def test_recount_agrees(flows):
    recount = audit.recount_by_union(flows, "sender").select("host", "n")
    assert audit.diff_results(ops.sender_counts(flows), recount).count() == 0


# Deliberately corrupted trace lines, made up for this test, with the problem each must get.
MALFORMED = [
    ("", "too_few_fields"),
    ("x x a.1 >", "too_few_fields"),
    ("x x nodot > b.2 5", "bad_endpoint"),
    ("x  x a.1 > b.2 5", "bad_endpoint"),
    ("x x a.1 ? b.2 5", "bad_direction"),
    ("x x a.1 > b.2 -5", "signed_bytes"),
    ("x x a.1 > b.2 +5", "signed_bytes"),
    ("x x a.1 > b.2 abc", "bad_bytes"),
    ("x x a.1 > b.2 99999999999999999999", "bad_bytes"),
    ("x x a.1 > b.2", "bad_bytes"),
    ("x x .1 > b.2 5", "bad_endpoint"),
    ("x x a.1 > b.2 1e6", "bad_bytes"),
    ("x x a.1 <> b.2 5", "bad_direction"),
    ("x x a.1\t> b.2 5", None),
    ("x x a.1 > b.2 5 \r", None),
]


def test_malformed_lines_are_named_not_fatal(spark):
    parsed = parse_adus(lines_df(spark, [line for line, _ in MALFORMED])).orderBy("line_no").collect()
    assert [r.problem for r in parsed] == [p for _, p in MALFORMED]
    counts = {r.problem: r.n for r in problem_counts(parse_adus(lines_df(spark, [l for l, _ in MALFORMED]))).collect()}
    assert counts["bad_bytes"] == 4 and counts["signed_bytes"] == 2
    rejects = adu_rejects(lines_df(spark, [l for l, _ in MALFORMED])).orderBy("line_no").collect()
    assert [r.line for r in rejects][:2] == ["", "x x a.1 >"]


def test_fields_and_timestamp(spark):
    rows = parse_adus(lines_df(spark, ["ADU: 1370304000.5 10.0.0.1.80 > 10.0.0.2.443 007 SEQ 1",
                                       "ADU: 12ab 10.0.0.1.80 > 10.0.0.2.443 7"])).orderBy("line_no")
    first, second = rows.select(F.unix_micros("ts").alias("us"), "host1", "host2", "bytes").collect()
    assert first.us == 1370304000500000 and first.host1 == "10.0.0.1" and first.bytes == 7
    assert second.us is None and second.host2 == "10.0.0.2"


def test_unknown_direction_has_no_roles(spark):
    f = with_roles(parse_adus(lines_df(spark, ["x x a.1 ? b.2 5", "x x a.1 < a.2 5"]))).orderBy("line_no").collect()
    assert (f[0].sender, f[0].receiver) == (None, None)
    assert (f[1].sender, f[1].receiver) == ("a", "a")


def test_watch_list_in_chunks_equals_one_pass(spark, flows, monkeypatch):
    from flowlex.operators import patterns
    from flowlex.operators.patterns import screen_hosts
    # An invented watch list: a repeated pattern under two ids, an anchored one, an invalid one.
    watch = spark.createDataFrame(
        [(1, "10.0.0.1"), (2, "10.0.0.1"), (3, "^10\\.0\\.0\\.3"), (4, "10.0.0.("), (5, "0.4"), (6, None)],
        "pattern_id bigint, pattern string")
    totals = ops.host_traffic(flows)
    one = {r.host: r.n_patterns for r in screen_hosts(totals, "host", watch, "pattern_id", "pattern").collect()}
    monkeypatch.setattr(patterns, "BATCH", 1)
    chunked = {r.host: r.n_patterns for r in screen_hosts(totals, "host", watch, "pattern_id", "pattern").collect()}
    assert one == chunked == {"10.0.0.1": 2, "10.0.0.3": 1, "10.0.0.30": 1, "10.0.0.4": 1}


def test_pattern_join_for_any_list_equals_brute_force(spark):
    import re

    # Invented host names: prefixes of each other, a self-match, regex syntax, an invalid pattern.
    hosts = ["10.250.0.1", "10.250.0.10", "10.250.0.100", "10.25.0.1", "10x250y0z1", "a(b", "1.2", "10.0.0.3",
             "9.9.9.9", "a.b"]
    patterns = ["10.250.0.1", "10.0.0.3", "a(b", "9\\.9", "1.2", "(", "b", "250", "x.y"]
    cands = spark.createDataFrame([(h,) for h in hosts], "host string")
    pats = spark.createDataFrame([(p,) for p in patterns], "p string")

    def matches(p, h):
        try:
            return re.search(p, h) is not None
        except re.error:
            return False

    expected = {h for h in hosts if any(matches(p, h) for p in patterns)}
    got = {r.host for r in pattern_semi_join(cands, "host", pats, "p").collect()}
    assert got == expected


def test_pattern_overlap_of_all_hosts(spark, sf0001):
    import duckdb

    from flowlex.plans import traffic as plans

    con = duckdb.connect()
    con.execute(f"CREATE VIEW adu_lines AS SELECT * FROM '{sf0001}/adu_lines.parquet'")
    expected = {r[0] for r in con.execute(plans.PARSED_ADUS_SQL + """
        SELECT t.host FROM host_traffic t WHERE EXISTS (
          SELECT 1 FROM host_traffic s WHERE regexp_matches(t.host, s.host))""").fetchall()}
    assert {r.host for r in plans.top_overlap_by_pattern(spark, sf0001, k=0).collect()} == expected


def test_long_watch_list_and_syntax_only_the_engine_rejects(spark):
    from flowlex.operators.patterns import screen_hosts
    hosts = spark.createDataFrame([(f"10.{i}.0.1",) for i in range(50)], "host string")
    # An invented list: 20,000 host patterns, of which 50 match, and odd syntax.
    rows = [(i, f"10.{i}.0.1") for i in range(20_000)]
    rows += [(20_001, "a{"), (20_002, "10{,3}"), (20_003, "(?P<n>1)"), (20_004, "^[[:digit:]]+[.]7[.]")]
    found = {r.host: r.n_patterns for r in screen_hosts(
        hosts, "host", spark.createDataFrame(rows, "id bigint, p string"), "id", "p").collect()}
    assert found == {f"10.{i}.0.1": 2 if i == 7 else 1 for i in range(50)}


def test_each_plan_holds_one_batch_of_patterns(spark, monkeypatch):
    """However long a list of expressions is, no plan grows with it."""
    from flowlex.operators import patterns
    monkeypatch.setattr(patterns, "BATCH", 3)
    hosts = spark.createDataFrame([(f"10.{i}.0.1",) for i in range(30)], "host string")
    found = {}
    for n in (6, 24):
        listed = spark.createDataFrame([(i, rf"^10\.{i}\.") for i in range(n)], "id int, p string")
        hits = patterns.matching_patterns(hosts, "host", listed, "id", "p")
        assert {tuple(r) for r in hits.collect()} == {(f"10.{i}.0.1", i) for i in range(n)}
        found[n] = hits._jdf.queryExecution().optimizedPlan().toString().count("\n")
    assert found[6] == found[24]
