"""Batch jobs: from raw input tables to result files.

Each job reads all its raw lines, bad ones included, and never fails on a bad
line. Traffic jobs first stage the parsed trace once as Parquet in the job's
folder (raw text kept only for rejected lines); every output is then derived
from that table, so the raw trace is scanned and parsed once however many
files the job writes, and a lost executor re-reads a table, not the lineage.

Outputs go to ``out_dir``; by default a new folder under the session's shared
checkpoint folder. Existing outputs are replaced only when ``overwrite``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlex.operators import audit, ranking
from flowlex.operators import lexicon as match
from flowlex.operators import text as words
from flowlex.functions.text import token_array
from flowlex.operators import traffic as ops
from flowlex.plans import text as text_sql
from flowlex.plans import traffic as traffic_sql
from flowlex.session import materialize, run_dir
from flowlex.sources import comments as src
from flowlex.sources import results
from flowlex.sources.lexicon import DEFAULT_FILE, Lexicon, load_lexicon
from flowlex.sources.tables import read_lines, read_table
from flowlex.sources.traces import parse_adus, problem_counts, with_roles

TOP_K = 100
COUNT_SCHEMA = T.StructType([T.StructField("host", T.StringType()), T.StructField("n", T.LongType())])
TRAFFIC_SCHEMA = T.StructType([T.StructField("host", T.StringType()),
                               T.StructField("bytes_sent", T.LongType()),
                               T.StructField("bytes_recv", T.LongType())])


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def stage_trace(spark: SparkSession, lines: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Parse and validate the trace once and store it as Parquet; returns the stored table."""
    parsed = with_roles(parse_adus(lines, keep_line=True))
    staged = parsed.withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
    staged.write.mode(_mode(overwrite)).parquet(path)
    return spark.read.parquet(path)


def _quarantine(staged: DataFrame, out: str, overwrite: bool) -> None:
    (staged.where(F.col("problem").isNotNull()).select("file_name", "line_no", "line", "problem")
     .write.mode(_mode(overwrite)).parquet(f"{out}/quarantine"))


def _stage(spark: SparkSession, data_dir: str, out: str, overwrite: bool) -> DataFrame:
    return _stage_lines(spark, read_table(spark, data_dir, "adu_lines"), out, overwrite)


def _stage_lines(spark: SparkSession, lines: DataFrame, out: str, overwrite: bool) -> DataFrame:
    """Stage the trace, quarantine rejected lines and write the count of each problem."""
    staged = stage_trace(spark, lines, f"{out}/parsed", overwrite)
    _quarantine(staged, out, overwrite)
    (problem_counts(staged).coalesce(1).write.mode(_mode(overwrite))
     .option("sep", "\t").csv(f"{out}/problems"))
    return staged


def _top_tsv(df: DataFrame, path: str, value: str, k: int, cols: list[str], overwrite: bool) -> None:
    top = ranking.top_k(df, value, "host", k).repartition(1).sortWithinPartitions("rank")
    results.tsv_lines(top, cols).write.mode(_mode(overwrite)).text(path)


def host_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 10,
                   overwrite: bool = False) -> DataFrame:
    """Appearances per host, written as ``host<TAB>n`` part files and one merged file."""
    out = out_dir or run_dir(spark, "host_count_job")
    staged = _stage(spark, data_dir, out, overwrite)
    results.write_tsv(ops.host_appearances(staged), f"{out}/parts", "host", parts, overwrite)
    results.merge_parts(spark, f"{out}/parts", f"{out}/merged", overwrite)
    return results.read_tsv(spark, f"{out}/parts", COUNT_SCHEMA)


def sender_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 10,
                     overwrite: bool = False) -> DataFrame:
    """Records sent per host as part files, a merged file and the top-100 list."""
    out = out_dir or run_dir(spark, "sender_count_job")
    staged = _stage(spark, data_dir, out, overwrite)
    results.write_tsv(ops.sender_counts(staged), f"{out}/parts", "host", parts, overwrite)
    results.merge_parts(spark, f"{out}/parts", f"{out}/merged", overwrite)
    counts = results.read_tsv(spark, f"{out}/parts", COUNT_SCHEMA)
    _top_tsv(counts, f"{out}/top", "n", TOP_K, ["host", "n"], overwrite)
    return counts


def receiver_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Records received per host as a ranked ``host: n`` report and a top-100 report."""
    out = out_dir or run_dir(spark, "receiver_count_job")
    staged = _stage(spark, data_dir, out, overwrite)
    counts_path = f"{out}/counts"
    ops.receiver_counts(staged).write.mode(_mode(overwrite)).parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    order = [F.col("n").desc(), F.col("host").asc()]
    results.write_report(counts, f"{out}/report", "host", "n", order, overwrite=overwrite)
    results.write_report(ranking.top_k(counts, "n", "host", TOP_K), f"{out}/top", "host", "n", order,
                         single_file=True, overwrite=overwrite)
    return counts


def host_bytes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 10,
                   overwrite: bool = False) -> DataFrame:
    """Bytes sent and received per host: part files, merged file, top lists, overlap, problem counts."""
    return _host_bytes(spark, read_table(spark, data_dir, "adu_lines"),
                       out_dir or run_dir(spark, "host_bytes_job"), parts, overwrite)


def host_bytes_from_text_job(spark: SparkSession, path: str, out_dir: str | None = None, parts: int = 10,
                             overwrite: bool = False) -> DataFrame:
    """:func:`host_bytes_job` on trace text files below ``path``, plain or compressed."""
    return _host_bytes(spark, read_lines(spark, path), out_dir or run_dir(spark, "host_bytes_from_text_job"),
                       parts, overwrite)


def _host_bytes(spark: SparkSession, lines: DataFrame, out: str, parts: int, overwrite: bool) -> DataFrame:
    staged = _stage_lines(spark, lines, out, overwrite)
    results.write_tsv(ops.host_traffic(staged), f"{out}/parts", "host", parts, overwrite)
    results.merge_parts(spark, f"{out}/parts", f"{out}/merged", overwrite)
    totals = results.read_tsv(spark, f"{out}/parts", TRAFFIC_SCHEMA)
    cols = ["host", "bytes_sent", "bytes_recv"]
    _top_tsv(totals, f"{out}/top_senders", "bytes_sent", TOP_K, cols, overwrite)
    _top_tsv(totals, f"{out}/top_receivers", "bytes_recv", TOP_K, cols, overwrite)
    senders = ranking.top_k(totals, "bytes_sent", "host", TOP_K, rank_col=None)
    receivers = ranking.top_k(totals, "bytes_recv", "host", TOP_K, rank_col=None).select("host")
    overlap = senders.join(receivers, "host", "left_semi").repartition(1).sortWithinPartitions("host")
    results.tsv_lines(overlap, cols).write.mode(_mode(overwrite)).text(f"{out}/overlap")
    return totals


def sender_count_audit_job(spark: SparkSession, data_dir: str, stored: str | None = None,
                           out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Recount senders from the raw trace and diff against a stored ``host<TAB>n`` file.

    Without ``stored``, the sender count job runs first and its merged file is audited.
    """
    out = out_dir or run_dir(spark, "sender_count_audit_job")
    if stored is None:
        sender_count_job(spark, data_dir, f"{out}/job", overwrite=overwrite)
        stored = f"{out}/job/merged"
    stored_counts = results.read_tsv(spark, stored, COUNT_SCHEMA)
    flows = traffic_sql.stored_roles(spark, data_dir)
    recount = audit.recount_by_union(flows, "sender").select("host", "n")
    diff = audit.diff_results(stored_counts, recount, "stored", "recount")
    diff.write.mode(_mode(overwrite)).parquet(f"{out}/diff")
    return spark.read.parquet(f"{out}/diff")


def receiver_count_audit_job(spark: SparkSession, data_dir: str, stored: str | None = None,
                             out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Recount receivers from the raw trace and diff against a stored ``host: n`` report."""
    out = out_dir or run_dir(spark, "receiver_count_audit_job")
    if stored is None:
        receiver_count_job(spark, data_dir, f"{out}/job", overwrite=overwrite)
        stored = f"{out}/job/report"
    stored_counts = results.read_report(spark, stored, "host", "n")
    flows = traffic_sql.stored_roles(spark, data_dir)
    recount = audit.recount_by_union(flows, "receiver").select("host", "n")
    diff = audit.diff_results(stored_counts, recount, "stored", "recount")
    diff.write.mode(_mode(overwrite)).parquet(f"{out}/diff")
    return spark.read.parquet(f"{out}/diff")


def byte_weight_check(flows: DataFrame) -> DataFrame:
    """Differences between the two-role record counts and the separate sender/receiver counts."""
    combined = ops.host_record_counts(flows)
    parts = []
    for role, col, separate in (("sender", "n_sent", ops.sender_counts(flows)),
                                ("receiver", "n_recv", ops.receiver_counts(flows))):
        mine = combined.where(F.col(col) > 0).select("host", F.col(col).alias("n"))
        diff = audit.diff_results(mine, separate, "combined", "separate")
        parts.append(diff.select(F.lit(role).alias("role"), "side", "host", "n"))
    return parts[0].unionByName(parts[1])


def byte_weight_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-role count with weight 1 must equal the sender and receiver counts; rows are differences."""
    return byte_weight_check(traffic_sql.stored_roles(spark, data_dir))


def tsv_round_trip(spark: SparkSession, data_dir: str, parts: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write host byte totals as tab-separated parts and read them back."""
    out = out_dir or run_dir(spark, "tsv_round_trip")
    flows = with_roles(parse_adus(read_table(spark, data_dir, "adu_lines")))
    results.write_tsv(ops.host_traffic(flows), f"{out}/parts", "host", parts)
    return results.read_tsv(spark, f"{out}/parts", TRAFFIC_SCHEMA)


def report_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write receiver counts as a ranked ``host: n`` report and read it back."""
    out = out_dir or run_dir(spark, "report_round_trip")
    flows = with_roles(parse_adus(read_table(spark, data_dir, "adu_lines")))
    order = [F.col("n").desc(), F.col("host").asc()]
    results.write_report(ops.receiver_counts(flows), f"{out}/report", "host", "n", order)
    return results.read_report(spark, f"{out}/report", "host", "n")


def merge_parts(spark: SparkSession, data_dir: str, parts: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write host byte totals as part files, then compact them into exactly one file."""
    out = out_dir or run_dir(spark, "merge_parts")
    tsv_round_trip(spark, data_dir, parts, out)
    return results.merge_parts(spark, f"{out}/parts", f"{out}/merged")


# ---------------------------------------------------------------- text jobs

def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """Word frequencies over wiki page lines, written as ``word: n`` lines, highest first."""
    out = out_dir or run_dir(spark, "word_count_job")
    pages = read_table(spark, data_dir, "page_lines")
    counts = words.doc_word_counts(pages, "line")
    counts.write.mode(_mode(overwrite)).parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    results.write_report(counts, f"{out}/report", "word", "n",
                         [F.col("n").desc(), F.col("word").asc()], overwrite=overwrite)
    return counts


def _comment_docs(decoded: DataFrame) -> DataFrame:
    bodies = decoded.where(F.col("rejected").isNull()).select("period", "body")
    return bodies.withColumn("tokens", token_array(F.col("body"), "text"))


def single_month_lexicon_job(spark: SparkSession, data_dir: str, month: str = "2013-06",
                             file: str = DEFAULT_FILE, out_dir: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """The lexicon report of one dump month, written as ``Out_RC_<month>`` sorted by key."""
    out = out_dir or run_dir(spark, "single_month_lexicon_job")
    lex = load_lexicon(spark, read_table(spark, data_dir, "lexicon_lines"), file)
    # The substring test is pushed to the Parquet scan; the exact month test follows.
    lines = (read_table(spark, data_dir, "comment_lines")
             .where(F.col("file_name").contains(f"RC_{month}"))
             .where(src.period_of(F.col("file_name")) == month))
    decoded = materialize(src.decoded_lines(lines, ["body"]), "comment-bodies")
    src.rejects_of(decoded).write.mode(_mode(overwrite)).parquet(f"{out}/quarantine")
    report = match.lexicon_report(_comment_docs(decoded), "tokens", lex)
    report.write.mode(_mode(overwrite)).parquet(f"{out}/rows")
    report = spark.read.parquet(f"{out}/rows")
    results.write_report(report, f"{out}/Out_RC_{month}", "key", "n", [F.col("key").asc()],
                         single_file=True, overwrite=overwrite)
    return ranking.sort_by_key(report, "key")


def monthly_lexicon_job(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE,
                        months: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """The lexicon report of every dump month in one run, one ``Out_RC_<period>`` report per month.

    Lines that are no comments go to the quarantine. Re-running some ``months``
    replaces only their reports and their part of the quarantine.
    """
    lines = read_table(spark, data_dir, "comment_lines")
    if months:
        lines = lines.where(src.period_of(F.col("file_name")).isin(*months))
    lex = load_lexicon(spark, read_table(spark, data_dir, "lexicon_lines"), file)
    return _monthly_reports(spark, lines, lex, out_dir or run_dir(spark, "monthly_lexicon_job"))


def monthly_lexicon_from_text_job(spark: SparkSession, dumps: str, lexicon: str,
                                  out_dir: str | None = None) -> DataFrame:
    """:func:`monthly_lexicon_job` on dump files below ``dumps`` and one lexicon file, plain or compressed."""
    entries = read_lines(spark, lexicon).withColumn("file_name", F.lit(lexicon))
    lex = load_lexicon(spark, entries, lexicon)
    return _monthly_reports(spark, read_lines(spark, dumps), lex,
                            out_dir or run_dir(spark, "monthly_lexicon_from_text_job"))


def _monthly_reports(spark: SparkSession, lines: DataFrame, lex: Lexicon, out: str) -> DataFrame:
    decoded = materialize(src.decoded_lines(lines, ["body"]), "comment-bodies")

    def replace_months(rows: DataFrame, path: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(path))

    replace_months(decoded.where(F.col("rejected").isNotNull()).select(
        "file_name", "line_no", F.col("rejected").alias("line"), "period"), f"{out}/quarantine")
    report = materialize(match.lexicon_report(_comment_docs(decoded), "tokens", lex, ["period"]), "monthly-report")
    replace_months(report, f"{out}/rows")

    def write_month(period: str) -> None:
        results.write_report(report.where(F.col("period") == period), f"{out}/Out_RC_{period}", "key", "n",
                             [F.col("key").asc()], single_file=True, overwrite=True)

    periods = [r.period for r in report.select("period").distinct().collect()]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write_month, periods))
    return report.select("period", "key", "n")


# ---------------------------------------------------------------- reference SQL

HOST_COUNT_JOB_SQL = traffic_sql.HOST_APPEARANCES_SQL
SENDER_COUNT_JOB_SQL = traffic_sql.SENDER_COUNTS_SQL
RECEIVER_COUNT_JOB_SQL = traffic_sql.RECEIVER_COUNTS_SQL
HOST_BYTES_JOB_SQL = traffic_sql.HOST_TRAFFIC_SQL
TSV_ROUND_TRIP_SQL = traffic_sql.HOST_TRAFFIC_SQL
REPORT_ROUND_TRIP_SQL = traffic_sql.RECEIVER_COUNTS_SQL
MERGE_PARTS_SQL = traffic_sql.PARSED_ADUS_SQL + """
SELECT host || chr(9) || CAST(bytes_sent AS VARCHAR) || chr(9) || CAST(bytes_recv AS VARCHAR) AS line FROM host_traffic"""
SENDER_COUNT_AUDIT_JOB_SQL = "SELECT 'stored' AS side, 'none' AS host, CAST(0 AS BIGINT) AS n WHERE false"
RECEIVER_COUNT_AUDIT_JOB_SQL = SENDER_COUNT_AUDIT_JOB_SQL
BYTE_WEIGHT_CHECK_JOB_SQL = "SELECT 'sender' AS role, 'combined' AS side, 'none' AS host, CAST(0 AS BIGINT) AS n WHERE false"
WORD_COUNT_JOB_SQL = text_sql.PAGE_WORD_COUNTS_SQL
SINGLE_MONTH_LEXICON_JOB_SQL = text_sql.SINGLE_MONTH_REPORT_SQL
MONTHLY_LEXICON_JOB_SQL = text_sql.MONTHLY_LEXICON_REPORT_SQL
