"""Streaming jobs, restarts, incremental tables, components and estimates."""

import time

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlex.operators import graph
from flowlex.plans import text, traffic
from flowlex.sources import comments
from flowlex.sources.traces import parse_adus
from conftest import lines_df
from flowlex.streaming import incremental
from flowlex.streaming import text as text_streams
from flowlex.streaming import traffic as traffic_streams


def _split_table(spark, src_dir, name, dst_dir, pieces):
    """Copy a table as ``pieces`` files in a folder named like the table, written in line order
    one after another, as files would arrive."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("file_name", "line_no")))
    for piece in range(1, pieces + 1):
        (ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1)
         .write.mode("append").parquet(f"{dst_dir}/{name}.parquet"))
        time.sleep(1.1)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def trace_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trace"))
    _split_table(spark, sf0001, "adu_lines", folder, 4)
    return folder


def test_stream_host_traffic_resumes_after_stop(spark, sf0001, trace_dir, tmp_path):
    work = str(tmp_path / "work")
    staged = str(tmp_path / "staged")
    files = sorted(p for p in __import__("os").listdir(f"{trace_dir}/adu_lines.parquet") if p.endswith(".parquet"))
    import shutil
    import os
    os.makedirs(f"{staged}/adu_lines.parquet")
    for f in files[:2]:
        shutil.copy(f"{trace_dir}/adu_lines.parquet/{f}", f"{staged}/adu_lines.parquet/{f}")
    traffic_streams.stream_host_traffic(spark, staged, work=work, max_files_per_trigger=1).count()
    for f in files[2:]:
        shutil.copy(f"{trace_dir}/adu_lines.parquet/{f}", f"{staged}/adu_lines.parquet/{f}")
    final = traffic_streams.stream_host_traffic(spark, staged, work=work, max_files_per_trigger=1)
    assert _same(final, traffic.host_traffic(spark, sf0001))
    # The quarantine keeps one folder per micro-batch; its rows are the rejected lines.
    rejects = spark.read.parquet(f"{work}/quarantine").drop("batch")
    assert _same(rejects, traffic.adu_rejects(spark, sf0001))


def test_stream_problem_counts(spark, sf0001, trace_dir, tmp_path):
    got = traffic_streams.stream_adu_problem_counts(spark, trace_dir, work=str(tmp_path), max_files_per_trigger=2)
    assert _same(got, traffic.adu_problem_counts(spark, sf0001))


def test_a_far_future_line_drops_nothing(spark, tmp_path):
    # Invented lines; the first file's clock is a century ahead.
    for i, seconds in enumerate((4_500_000_000, 1_370_000_000, 1_370_050_000, 1_370_000_100)):
        (lines_df(spark, [f"ADU: {seconds}.5 10.0.0.1.80 > 10.0.0.2.90 78"]).coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/in/adu_lines.parquet"))
        time.sleep(1.1)
    hourly = traffic_streams.stream_hourly_host_bytes(spark, f"{tmp_path}/in", str(tmp_path / "w"), 1).collect()
    assert sum(r.bytes_sent for r in hourly) == sum(r.bytes_recv for r in hourly) == 4 * 78
    assert len({r.window_start for r in hourly}) == 3


def test_stream_hourly_sums_to_host_traffic(spark, sf0001, trace_dir, tmp_path):
    hourly = traffic_streams.stream_hourly_host_bytes(spark, trace_dir, work=str(tmp_path), max_files_per_trigger=1)
    summed = hourly.groupBy("host").agg(F.sum("bytes_sent").alias("bytes_sent"),
                                        F.sum("bytes_recv").alias("bytes_recv"))
    timed = parse_adus(spark.read.parquet(f"{sf0001}/adu_lines.parquet")).where(F.col("ts").isNotNull())
    from flowlex.operators import traffic as ops
    from flowlex.sources.traces import with_roles
    assert _same(summed, ops.host_traffic(with_roles(timed)))
    assert hourly.where(F.minute("window_start") != 0).count() == 0


def test_stream_lexicon_report_and_words(spark, sf001, tmp_path):
    folder = str(tmp_path / "data")
    _split_table(spark, sf001, "comment_lines", folder, 3)
    _split_table(spark, sf001, "page_lines", folder, 3)
    spark.read.parquet(f"{sf001}/lexicon_lines.parquet").write.parquet(f"{folder}/lexicon_lines.parquet")
    report = text_streams.stream_monthly_lexicon_report(spark, folder, work=str(tmp_path / "w1"),
                                                        max_files_per_trigger=1)
    assert _same(report, text.monthly_lexicon_report(spark, sf001))
    words = text_streams.stream_word_counts(spark, folder, work=str(tmp_path / "w2"), max_files_per_trigger=1)
    from flowlex.plans import jobs
    assert _same(words, jobs.word_count_job(spark, sf001, out_dir=str(tmp_path / "wc")))


def test_incremental_merge_never_applies_twice(spark, sf0001, trace_dir, tmp_path):
    table = str(tmp_path / "totals")
    lines = spark.read.parquet(f"{trace_dir}/adu_lines.parquet")
    lines = lines.withColumn("file_name", F.concat("file_name", F.lit("#"), (F.col("line_no") % 3).cast("string")))
    first = incremental.fold_trace_files(spark, lines.where(~F.col("file_name").endswith("#2")), table)
    assert first.count() > 0
    # Totals that a stopped run left without its list of files are replaced, not counted.
    first.write.parquet(f"{table}/totals/batch=2")
    again = incremental.fold_trace_files(spark, lines, table)
    rerun = incremental.fold_trace_files(spark, lines, table)
    expected = traffic.host_traffic(spark, sf0001)
    assert _same(again, expected) and _same(rerun, expected)


def test_latest_versions_upsert_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "versions")
    once = incremental.latest_comment_versions(spark, sf001, table)
    twice = incremental.latest_comment_versions(spark, sf001, table)
    assert _same(once, twice)
    records = text.comment_records(spark, sf001).where(F.col("id").isNotNull())
    assert once.count() == records.select("id").distinct().count()


def test_versions_of_each_step_hold_new_dumps_only(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "SUMMARY_STEPS", 2)
    table = str(tmp_path / "versions")
    lines = spark.read.parquet(f"{sf0001}/comment_lines.parquet")
    lines = lines.withColumn("file_name", F.concat("file_name", F.lit("#"), (F.crc32("line") % 3).cast("string")))
    for step in range(1, 4):
        known = lines.where(F.substring_index("file_name", "#", -1).cast("int") < step)
        if step == 3:
            # A run that stopped ahead of its list of files left some of its data.
            incremental.latest_versions(text.comment_records(spark, sf0001)).limit(3).withColumn(
                "file_name", F.concat("file_name", F.lit("#2"))).write.parquet(f"{table}/versions/batch=3")
        found = incremental.upsert_dumps(spark, known, table)
        assert _same(found, incremental.latest_versions(comments.comment_records(known)))
        stored = spark.read.parquet(f"{table}/versions/batch={step}").select("file_name").distinct().collect()
        assert stored and all(r.file_name.endswith(f"#{step - 1}") for r in stored)
    assert (tmp_path / "versions" / "versions.snapshots" / "upto=2").exists()


def test_latest_version_order(spark):
    rows = [("a", "RC_1/p", 1, None, 1), ("a", "RC_1/p", 2, 5, 2), ("a", "RC_2/p", 1, 5, 3),
            ("b", "RC_1/p", 3, None, 4), ("b", "RC_1/p", 4, None, 5)]
    df = spark.createDataFrame(rows, "id string, file_name string, line_no bigint, retrieved_on bigint, score bigint")
    df = df.select("*", F.lit(None).cast("string").alias("period"), F.lit(None).cast("boolean").alias("edited"),
                   F.lit("x").alias("body"))
    got = {r.id: r.score for r in incremental.latest_versions(df).collect()}
    assert got == {"a": 3, "b": 5}


def test_components_equal_union_find(spark):
    lines = ["x x a.1 > b.1 1", "x x b.1 < c.1 1", "x x d.1 > e.1 1", "x x f.1 > f.2 1", "x x g.1 ? a.1 1",
             "x x h.1 > i.1 abc", "x x j"]
    df = spark.createDataFrame([("t", i, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.host: (r.component, r.n_hosts) for r in graph.connected_components(parse_adus(df)).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "g": ("a", 4), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1), "h": ("h", 2), "i": ("h", 2)}


def test_estimates_within_bounds(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW adu_lines AS SELECT * FROM '{sf001}/adu_lines.parquet'")
    sizes = [r[0] for r in con.execute(traffic.PARSED_ADUS_SQL + " SELECT bytes FROM parsed WHERE problem IS NULL").fetchall()]
    n = len(sizes)
    for row in traffic.approx_adu_size_quantiles(spark, sf001).collect():
        below = sum(1 for s in sizes if s < row.bytes)
        at_most = sum(1 for s in sizes if s <= row.bytes)
        assert below <= (row.q + 0.001) * n and at_most >= (row.q - 0.001) * n
    counts = {r.host: r.n for r in traffic.receiver_counts(spark, sf001).collect()}
    total = sum(counts.values())
    heavy = {r.host: r.n_est for r in traffic.approx_top_receivers(spark, sf001).collect()}
    assert {h for h, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[h] >= 0.005 * total and abs(heavy[h] - counts[h]) <= 0.005 * total for h in heavy)
    words = {r.period: r.n for r in text.monthly_word_counts(spark, sf001).groupBy("period").count()
             .withColumnRenamed("count", "n").collect()}
    for r in text.approx_distinct_words_by_month(spark, sf001).collect():
        assert abs(r.distinct_words - words[r.period]) <= 0.05 * words[r.period]
