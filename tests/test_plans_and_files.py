"""Physical plan shape of key queries, strict parsing, and reading raw text archives."""

import bz2
import contextlib
import io
import os

import pytest

from conftest import lines_df
from flowlex.plans import jobs, text, traffic
from flowlex.sources import comments as src
from flowlex.sources.tables import numbered_text_lines, read_lines
from flowlex.sources.traces import parse_adus


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("query", [traffic.host_traffic, traffic.watchlist_hosts, traffic.top_overlap_exact,
                                   text.lexicon_report, text.lexicon_report_compat, text.comment_word_counts,
                                   text.lexicon_prefix_matches, text.top_words_by_month])
def test_no_python_and_no_nested_loops(spark, sf0001, query):
    p = plan(query(spark, sf0001))
    assert not any(node in p for node in PYTHON_NODES)
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_lexicon_match_is_a_broadcast_hash_join(spark, sf0001):
    assert "BroadcastHashJoin" in plan(text.lexicon_report(spark, sf0001))
    assert "BroadcastHashJoin" in plan(text.lexicon_prefix_matches(spark, sf0001))


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(traffic.top_senders_by_bytes(spark, sf0001))


def test_host_traffic_reads_one_column_and_combines_map_side(spark, sf0001):
    df = traffic.host_traffic(spark, sf0001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    assert "ReadSchema: struct<line:string>" in formatted
    assert "partial_sum" in formatted


def test_top_lists_share_one_aggregation(spark, sf0001):
    df = traffic.top_overlap_exact(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final or final.count("Exchange hashpartitioning") <= 1


def test_strict_parsing_fails_on_a_bad_line(spark):
    good = lines_df(spark, ["x x a.1 > b.2 5"])
    assert parse_adus(good, strict=True).count() == 1
    with pytest.raises(Exception):
        parse_adus(lines_df(spark, ["x x a.1 > b.2 5", "x x a.1 ? b.2 5"]), strict=True).collect()


def test_read_bzip2_and_plain_dumps(spark, tmp_dir):
    # Invented comments, written as one plain and one bzip2 monthly shard.
    os.makedirs(f"{tmp_dir}/RC_2012-12")
    os.makedirs(f"{tmp_dir}/RC_2013-01")
    with open(f"{tmp_dir}/RC_2012-12/part-000", "w", encoding="utf-8") as f:
        f.write('{"id":"a","body":"one two"}\n{"id":"b","body":"three"}\n')
    with bz2.open(f"{tmp_dir}/RC_2013-01/part-000.bz2", "wt", encoding="utf-8") as f:
        f.write('{"id":"c","body":"four"}\nnot json\n')
    corpus = src.read_monthly_corpus(spark, f"{tmp_dir}/RC_*/*").collect()
    got = sorted((r.period, r.line_no, r.id, r.body) for r in corpus)
    assert got == [("2012-12", 1, "a", "one two"), ("2012-12", 2, "b", "three"), ("2013-01", 1, "c", "four")]
    lines = read_lines(spark, f"{tmp_dir}/RC_2013-01/*")
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, '{"id":"c","body":"four"}'), (2, "not json")]


@pytest.mark.parametrize("name,opened", [("part-000", open), ("part-000.bz2", bz2.open)])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_dir, name, opened):
    lines = [("x" * (i % 90)) + str(i) if i % 7 else "" for i in range(60_000)]
    os.makedirs(f"{tmp_dir}/in/RC_2013-01")
    with opened(f"{tmp_dir}/in/RC_2013-01/{name}", "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + ("\n", "\r\n", "\r")[i % 3 if i % 7 and (i + 1) % 7 else 0] for i, line in enumerate(lines)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = numbered_text_lines(spark, {"comments": f"{tmp_dir}/in"}).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_no, r.line) for r in found] == [(i + 1, line) for i, line in enumerate(lines)]
    assert {(r.source, r.file_name) for r in found} == {("comments", f"RC_2013-01/{name}")}


def test_comments_are_exactly_one_object(spark):
    # Invented lines, some corrupted on purpose.
    lines = ['{"id":"a"}', '{"id":"a"}] junk', '{"id":"c"}} junk', '{"id":"d","created_utc":"99999999999999999"}',
             '{"id":"e","body":"x}] y"}', '{"id":"f"},{"id":"g"}', '[{"id":"h"}]', "", None, '{"id":"i"}] {}']
    decoded = {r.line_no: r for r in src.decoded_lines(lines_df(spark, lines)).collect()}
    assert [n for n, r in sorted(decoded.items()) if r.rejected is None] == [1, 4, 5]
    assert decoded[4].created_utc is None and decoded[5].body == "x}] y"
    assert src.comment_rejects(lines_df(spark, lines)).count() == 7


def test_byte_totals_of_text_files(spark, tmp_dir):
    # Invented traffic, once as plain text and once compressed.
    lines = ["ADU: 1.5 10.0.0.1.80 > 10.0.0.2.90 100", "", "ADU: 1.5 10.0.0.2.80 < 10.0.0.1.90 7", "bad"] * 3
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a", "w") as f, bz2.open(f"{tmp_dir}/in/b.bz2", "wt") as g:
        f.write("\n".join(lines) + "\n")
        g.write("\n".join(lines) + "\n")
    found = jobs.host_bytes_from_text_job(spark, f"{tmp_dir}/in", out_dir=f"{tmp_dir}/out")
    assert {tuple(r) for r in found.collect()} == {("10.0.0.1", 642, 0), ("10.0.0.2", 0, 642)}
    assert spark.read.parquet(f"{tmp_dir}/out/quarantine").count() == 12


@pytest.mark.parametrize("query,table", [(traffic.host_traffic, "adu_lines"), (text.lexicon_report, "comment_lines")])
def test_one_scan_of_the_input(spark, sf0001, query, table):
    p = plan(query(spark, sf0001))
    assert p.count(f"{table}.parquet") == 1
