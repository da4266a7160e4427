"""Laws that tie the queries to each other, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from flowlex.operators import traffic as ops
from flowlex.plans import jobs, text, traffic
from flowlex.sources.traces import with_roles


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_appearances_are_sends_plus_receives(spark, sf001):
    # The law holds for records whose direction is known.
    adus = traffic.adus(spark, sf001).where(F.coalesce(F.col("problem"), F.lit("")) != "bad_direction")
    flows = with_roles(adus)
    both = (ops.sender_counts(flows).withColumnRenamed("n", "s")
            .join(ops.receiver_counts(flows).withColumnRenamed("n", "r"), "host", "full")
            .select("host", (F.coalesce("s", F.lit(0)) + F.coalesce("r", F.lit(0))).alias("n")))
    assert _rows(both) == _rows(ops.host_appearances(adus))


def test_appearance_total_is_twice_the_usable_rows(spark, sf001):
    usable = traffic.adus(spark, sf001).where(F.col("host1").isNotNull() & F.col("host2").isNotNull()).count()
    assert traffic.host_appearances(spark, sf001).agg(F.sum("n")).first()[0] == 2 * usable


def test_bytes_sent_equal_bytes_received(spark, sf001):
    row = traffic.host_traffic(spark, sf001).agg(F.sum("bytes_sent"), F.sum("bytes_recv")).first()
    assert row[0] == row[1]


def test_rejects_match_problem_counts(spark, sf001):
    by_problem = traffic.adu_rejects(spark, sf001).groupBy("problem").agg(F.count(F.lit(1)).alias("n"))
    assert _rows(by_problem) == _rows(traffic.adu_problem_counts(spark, sf001))


def test_record_counts_agree_with_separate_counts(spark, sf001):
    assert jobs.byte_weight_check_job(spark, sf001).count() == 0
    recount = traffic.recount_by_union(spark, sf001)
    assert _rows(recount.where("role = 'receiver'").select("host", "n")) == _rows(traffic.receiver_counts(spark, sf001))


def test_overlap_by_pattern_contains_exact_overlap(spark, sf001):
    exact = {r.host for r in traffic.top_overlap_exact(spark, sf001).collect()}
    assert exact <= {r.host for r in traffic.top_overlap_by_pattern(spark, sf001).collect()}


def test_records_plus_rejects_are_all_lines(spark, sf001):
    total = spark.read.parquet(f"{sf001}/comment_lines.parquet").count()
    assert text.comment_records(spark, sf001).count() + text.comment_rejects(spark, sf001).count() == total


def test_report_laws(spark, sf001):
    report = {r.key: r.n for r in text.lexicon_report(spark, sf001).collect()}
    assert report["Info"] + report["Null"] == text.comment_bodies(spark, sf001).count()
    monthly = text.monthly_lexicon_report(spark, sf001).groupBy("key").agg(F.sum("n").alias("n"))
    assert {r.key: r.n for r in monthly.collect()} == report
    by_community = text.lexicon_report_by_subreddit(spark, sf001).groupBy("key").agg(F.sum("n").alias("n"))
    assert {r.key: r.n for r in by_community.collect()} == report
    scores = text.comment_category_scores(spark, sf001).groupBy("category").agg(F.sum("n").alias("n"))
    assert _rows(scores) == _rows(text.category_counts(spark, sf001))
    compat = {r.key: r.n for r in text.lexicon_report_compat(spark, sf001).collect()}
    assert compat["Info"] + compat["Null"] == spark.read.parquet(f"{sf001}/comment_lines.parquet").count()


def test_top_words_are_the_head_of_monthly_counts(spark, sf001):
    counts = text.monthly_word_counts(spark, sf001).collect()
    top = text.top_words_by_month(spark, sf001).collect()
    by_period = {}
    for r in counts:
        by_period.setdefault(r.period, []).append((-r.n, r.word))
    expected = sorted((p, i + 1, w, -n) for p, rows in by_period.items() for i, (n, w) in enumerate(sorted(rows)[:10]))
    assert sorted(map(tuple, top)) == expected
