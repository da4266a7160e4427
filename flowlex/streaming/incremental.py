"""Tables maintained incrementally across runs: host totals, hourly activity, current comment versions.

Each run applies the input files that no earlier run has applied, so its cost depends
on what is new. Below the table's folder on the shared file system lie::

    applied/v=7/          the files that step 7 applied
    totals/batch=7/       host totals of those files, by file (the table adds up all steps)
    versions/batch=7/     the newest version of each comment in those files (the table takes the newest of all steps)
    hours/batch=7/        sketches of the hosts active in each hour of those files

A step writes its data first and its list of files last; Spark's job commit makes
each list appear whole. A run that stops between the two leaves data that the next
run, which applies the same files, replaces. A re-run or restart thus never applies a
file twice and never loses one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.operators.sketches import distinct_by_period, hourly_hosts
from flowlex.operators.traffic import traffic_legs
from flowlex.plans import text as text_sql
from flowlex.plans import traffic as traffic_sql
from flowlex.session import materialize, run_dir
from flowlex.sources import comments as src
from flowlex.sources.tables import read_table
from flowlex.sources.traces import parse_adus, with_roles
from flowlex.streaming.sinks import compact, current, stored, summed

TOTALS_SCHEMA = "host string, bytes_sent bigint, bytes_recv bigint"
#: Steps between summaries of the host totals and of the comment versions.
SUMMARY_STEPS = 8


def _applied(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The files applied so far and the last step."""
    schema = "file_name string, v int"
    log = stored(spark, f"{table}/applied", schema)
    return log, log.agg(F.max("v")).first()[0] or 0


def _pending(lines: DataFrame, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of files that are not applied yet, and the names of those files."""
    known = applied.select(F.col("file_name").alias("_known"))
    fresh = lines.join(known, F.col("file_name").eqNullSafe(F.col("_known")), "left_anti")
    return fresh, materialize(fresh.select("file_name").distinct(), "new-files")


def _commit(files: DataFrame, table: str, step: int) -> None:
    files.coalesce(1).write.mode("overwrite").parquet(f"{table}/applied/v={step}")


def fold_trace_files(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Add the clean-row host totals of each trace file not yet applied to ``table``.

    The new files' totals are appended. Reading adds them up per host, from a
    summary that is renewed every ``SUMMARY_STEPS`` steps.
    """
    applied, step = _applied(spark, table)
    fresh, files = _pending(lines, applied)
    log = (f"{table}/totals", TOTALS_SCHEMA, summed(["host"], ["bytes_sent", "bytes_recv"]))
    if not files.isEmpty():
        step += 1
        legs = traffic_legs(with_roles(parse_adus(fresh)))
        (legs.groupBy("file_name", "host").agg(F.sum("bytes_sent").alias("bytes_sent"),
                                               F.sum("bytes_recv").alias("bytes_recv"))
         .write.mode("overwrite").parquet(f"{table}/totals/batch={step}"))
        _commit(files, table, step)
        if step % SUMMARY_STEPS == 0:
            compact(spark, *log)
    return current(spark, *log)


def host_traffic_incremental_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Fold each new trace file into a persistent per-host totals table."""
    table = table or run_dir(spark, "host_traffic_table")
    return fold_trace_files(spark, read_table(spark, data_dir, "adu_lines"), table)


HOURS_SCHEMA = "hour_start timestamp, hosts binary"


def fold_active_hosts(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Add hourly sketches of the hosts in each trace file not yet applied; returns all stored sketches.

    Late lines add another sketch to their hour; sketches of one hour are merged when read.
    """
    applied, step = _applied(spark, table)
    fresh, files = _pending(lines, applied)
    if not files.isEmpty():
        step += 1
        hourly_hosts(parse_adus(fresh)).write.mode("overwrite").parquet(f"{table}/hours/batch={step}")
        _commit(files, table, step)
    return stored(spark, f"{table}/hours", HOURS_SCHEMA)


def distinct_hosts_by_period_job(spark: SparkSession, data_dir: str, hours: Sequence[int] = (1, 6, 24),
                                 table: str | None = None) -> DataFrame:
    """How many hosts were active in the last hours before each hour's end, from stored hourly summaries."""
    table = table or run_dir(spark, "active_hosts")
    return distinct_by_period(fold_active_hosts(spark, read_table(spark, data_dir, "adu_lines"), table), hours)


VERSION_COLUMNS = ["file_name", "line_no", "period", "retrieved_on", "score", "edited", "body"]
VERSIONS_SCHEMA = ("id string, file_name string, line_no bigint, period string, retrieved_on bigint, "
                   "score bigint, edited boolean, body string")


def latest_versions(records: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One row per id: the greatest retrieved_on (NULL lowest), then greatest file_name, line_no.

    ``more`` names columns to return beside those of the table.
    ``max`` over a struct compares its fields in order with NULL lowest; as an
    aggregate it is combined map-side, so an id repeated many times costs
    one row per task.
    """
    ordered = F.struct(F.col("retrieved_on"), F.col("file_name"), F.col("line_no"),
                       *[F.col(c) for c in VERSION_COLUMNS if c not in ("retrieved_on", "file_name", "line_no")],
                       *more)
    best = records.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(ordered).alias("_v"))
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in [*VERSION_COLUMNS, *more]])


def upsert_dumps(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge the comments of dumps not yet applied into ``table``, keyed by id.

    A step appends the new dumps' comments only. Reading takes the newest version per
    id, from a summary that is renewed every ``SUMMARY_STEPS`` steps. A version that is
    stored twice changes nothing, so the table can be read whenever a run stopped.
    """
    applied, step = _applied(spark, table)
    fresh, files = _pending(lines, applied)
    log = (f"{table}/versions", VERSIONS_SCHEMA, latest_versions)
    if not files.isEmpty():
        step += 1
        latest_versions(src.comment_records(fresh)).write.mode("overwrite").parquet(f"{table}/versions/batch={step}")
        _commit(files, table, step)
        if step % SUMMARY_STEPS == 0:
            compact(spark, *log)
    return current(spark, *log)


def latest_comment_versions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current version of every comment id across all dumps, upserted into a table."""
    table = table or run_dir(spark, "comment_versions")
    return upsert_dumps(spark, read_table(spark, data_dir, "comment_lines"), table)


# ---------------------------------------------------------------- reference SQL

#: Exact numbers to hold the estimates against.
EXACT_HOSTS_BY_PERIOD_SQL = traffic_sql.PARSED_ADUS_SQL + """
, active AS (
  SELECT DISTINCT date_trunc('hour', ts) AS hour, unnest([host1, host2]) AS host FROM parsed
  WHERE ts IS NOT NULL AND host1 IS NOT NULL AND host2 IS NOT NULL
), periods AS (SELECT DISTINCT hour AS hour_start, unnest([1, 6, 24]) AS hours FROM active)
SELECT p.hour_start, p.hours, count(DISTINCT a.host) AS distinct_hosts
FROM periods p JOIN active a ON a.hour <= p.hour_start AND a.hour > p.hour_start - to_hours(p.hours)
GROUP BY ALL"""

HOST_TRAFFIC_INCREMENTAL_MERGE_SQL = traffic_sql.HOST_TRAFFIC_SQL
LATEST_COMMENT_VERSIONS_SQL = f"""
SELECT id, file_name, line_no, period, retrieved_on, score, edited, body FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, file_name DESC,
                                                        line_no DESC) AS pick
  FROM ({text_sql.COMMENT_RECORDS_SQL}) records WHERE id IS NOT NULL) ranked
WHERE pick = 1"""
