"""Ranks without a single-task sort, result files and their round trips."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlex.operators import ranking
from flowlex.sources import results
from flowlex.plans import jobs
from flowlex.plans import text, traffic
from flowlex.streaming.sinks import read_log


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_distributed_rank_equals_brute_force(spark):
    rows = [(f"h{i % 37:02d}-{i}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "host string, n bigint")
    ranked = ranking.top_k(df, "n", "host", 0).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r.host) for r in ranked) == [(i + 1, h) for i, (h, _) in enumerate(expected)]


def test_ranks_of_many_rows_with_another_column(spark):
    df = spark.range(400_000).select(F.format_string("h%06d", F.col("id")).alias("host"),
                                     (F.col("id") * 7919 % 9973).alias("n"), F.rand(1).alias("other"))
    ranked = ranking.top_k(df, "n", "host", 0).select("rank", "host", "n")
    order = Window.orderBy("rank")
    steps = ranked.select("rank", F.lead("n").over(order).alias("next_n"), "n", "host",
                          F.lead("host").over(order).alias("next"))
    wrong = steps.where((F.col("n") < F.col("next_n")) | ((F.col("n") == F.col("next_n")) & (F.col("host") >= F.col("next"))))
    assert ranked.select("rank").distinct().count() == 400_000
    assert ranked.agg(F.min("rank"), F.max("rank")).first()[:] == (1, 400_000)
    assert wrong.count() == 0


def test_top_k_cut_and_preview_cap(spark):
    df = spark.createDataFrame([(f"h{i:03d}", i % 5) for i in range(300)], "host string, n bigint")
    assert ranking.top_k(df, "n", "host", 3).orderBy("rank").select("host").collect()[0].host == "h004"
    assert ranking.preview(df, "n", "host", 500).count() == 200
    assert ranking.preview(df, "n", "host", 0).count() == 300


def test_sorted_by_value_and_by_key(spark):
    rows = [("Null", 2), ("02", 7), ("Info", 7), ("01", 1), (None, 7), ("é", 2)]
    df = spark.createDataFrame(rows, "key string, n bigint").repartition(4)
    assert [r.key for r in ranking.sort_by_key(df, "key").collect()] == [None, "01", "02", "Info", "Null", "é"]
    assert [r.key for r in ranking.sort_by_value(df, "n", "key").collect()] == [None, "02", "Info", "Null", "é", "01"]
    assert [r.key for r in ranking.sort_by_value(df, "n", "key", ascending=True).collect()] == [
        "01", "Null", "é", None, "02", "Info"]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1)],
                               "period string, word string, n bigint")
    got = sorted(tuple(r) for r in ranking.top_k_per_group(df, ["period"], "n", "word", 2).collect())
    assert got == [("a", "x", 3, 1), ("a", "y", 3, 2), ("b", "x", 1, 1)]


def test_tsv_parts_round_trip(spark, sf0001, tmp_dir):
    totals = traffic.host_traffic(spark, sf0001)
    results.write_tsv(totals, f"{tmp_dir}/parts", "host", parts=4)
    parts = sorted(glob.glob(f"{tmp_dir}/parts/part-*"))
    assert len(parts) == 4
    seen = []
    for p in parts:
        hosts = [line.split("\t")[0] for line in open(p, encoding="utf-8").read().splitlines()]
        assert hosts == sorted(hosts)
        seen += hosts
    assert len(seen) == len(set(seen)) == totals.count()
    back = results.read_tsv(spark, f"{tmp_dir}/parts", jobs.TRAFFIC_SCHEMA)
    assert back.exceptAll(totals).count() == 0 and totals.exceptAll(back).count() == 0


def test_report_is_in_rank_order(spark, sf0001, tmp_dir):
    counts = traffic.receiver_counts(spark, sf0001)
    results.write_report(counts, f"{tmp_dir}/report", "host", "n", [F.col("n").desc(), F.col("host")])
    lines = []
    for p in sorted(glob.glob(f"{tmp_dir}/report/part-*")):
        lines += open(p, encoding="utf-8").read().splitlines()
    pairs = [(int(line.rsplit(": ", 1)[1]), line.rsplit(": ", 1)[0]) for line in lines]
    assert pairs == sorted(pairs, key=lambda p: (-p[0], p[1]))
    back = results.read_report(spark, f"{tmp_dir}/report", "host", "n")
    assert back.exceptAll(counts).count() == 0 and back.count() == counts.count()


def test_merge_gives_one_file(spark, sf0001, tmp_dir):
    merged = jobs.merge_parts(spark, sf0001, out_dir=tmp_dir)
    files = [f for f in os.listdir(f"{tmp_dir}/merged") if f.startswith("part-")]
    assert len(files) == 1
    assert merged.count() == traffic.host_traffic(spark, sf0001).count()


def test_host_bytes_job_outputs(spark, sf0001, tmp_dir):
    totals = jobs.host_bytes_job(spark, sf0001, out_dir=tmp_dir)
    assert totals.exceptAll(traffic.host_traffic(spark, sf0001)).count() == 0
    top = open(glob.glob(f"{tmp_dir}/top_senders/part-*")[0], encoding="utf-8").read().splitlines()
    expected = [r.host for r in traffic.top_senders_with_received(spark, sf0001).orderBy("rank").collect()]
    assert [line.split("\t")[0] for line in top] == expected
    rejects = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert rejects.count() == traffic.adu_rejects(spark, sf0001).count()


def test_audit_reports_planted_change(spark, sf0001, tmp_dir):
    jobs.sender_count_job(spark, sf0001, out_dir=f"{tmp_dir}/job")
    stored = spark.read.text(f"{tmp_dir}/job/merged").collect()
    first_host = stored[0].value.split("\t")[0]
    planted = [r.value for r in stored[1:]] + [f"{first_host}\t999999"]
    spark.createDataFrame([(v,) for v in planted], "value string").write.text(f"{tmp_dir}/planted")
    diff = jobs.sender_count_audit_job(spark, sf0001, stored=f"{tmp_dir}/planted", out_dir=f"{tmp_dir}/audit")
    sides = sorted((r.side, r.host) for r in diff.collect())
    assert sides == [("recount", first_host), ("stored", first_host)]


def test_monthly_job_rerun_replaces_one_month(spark, sf001, tmp_dir):
    full = jobs.monthly_lexicon_job(spark, sf001, out_dir=tmp_dir).collect()
    months = sorted({r.period for r in full})
    rejects = text.comment_rejects(spark, sf001)
    again = jobs.monthly_lexicon_job(spark, sf001, months=[months[0]], out_dir=tmp_dir).collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r) for r in full if r.period == months[0])
    assert sorted(r for r in os.listdir(tmp_dir) if r.startswith("Out_RC_")) == [f"Out_RC_{m}" for m in months]
    report = spark.read.text(f"{tmp_dir}/Out_RC_{months[0]}").collect()
    assert [r.value for r in report] == [f"{r.key}: {r.n}" for r in sorted(again, key=lambda r: r.key)]
    assert _same(spark.read.parquet(f"{tmp_dir}/quarantine").select("file_name", "line_no", "line"), rejects)


def test_read_results_dispatch(spark, sf0001, tmp_dir):
    counts = traffic.receiver_counts(spark, sf0001)
    results.write_tsv(counts, f"{tmp_dir}/tsv", "host", parts=2)
    results.write_report(counts, f"{tmp_dir}/rep", "host", "n", [F.col("n").desc(), F.col("host")])
    back_tsv = results.read_results(spark, f"{tmp_dir}/tsv", "tsv", jobs.COUNT_SCHEMA)
    back_rep = results.read_results(spark, f"{tmp_dir}/rep", "report", jobs.COUNT_SCHEMA)
    assert back_tsv.exceptAll(counts).count() == 0 and back_rep.exceptAll(counts).count() == 0
    assert back_tsv.count() == back_rep.count() == counts.count()


def test_a_log_that_cannot_be_read_is_an_error_not_an_empty_log(spark, tmp_dir):
    assert read_log(spark, f"{tmp_dir}/none", "host string").count() == 0
    spark.range(1).write.parquet(f"{tmp_dir}/log/batch=0")
    with pytest.raises(AnalysisException, match="COLUMN_ALREADY_EXISTS"):
        read_log(spark, f"{tmp_dir}/log", "host string, host string")
