"""Streaming traffic jobs: trace lines arrive as new files in a folder.

Parsing and validation are the batch expressions, applied per micro-batch.
Running totals parse each micro-batch once and store its rejected lines and
its partial sums under the batch id; windowed jobs keep their state in
Spark's checkpointed state store and write exactly-once update logs
(:mod:`flowlex.streaming.sinks`). Re-running a job with
the same ``work`` folder resumes from its checkpoints: no line is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.operators.patterns import matching_patterns
from flowlex.plans import traffic as traffic_sql
from flowlex.session import materialize, run_dir
from flowlex.sources.tables import LINES_SCHEMA, read_table, stream_table
from flowlex.sources.traces import parse_adus, with_roles
from flowlex.streaming.sinks import SUMMARY_BATCHES, compact, current, run_to_end, summed


def _lines(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, data_dir, "adu_lines", LINES_SCHEMA, max_files)


def _legs(flows: DataFrame) -> DataFrame:
    clean = flows.where(F.col("problem").isNull())
    return clean.select("file_name", "ts", F.inline(F.array(
        F.struct(F.col("sender").alias("host"), F.col("bytes").alias("bytes_sent"),
                 F.lit(0).cast("bigint").alias("bytes_recv")),
        F.struct(F.col("receiver").alias("host"), F.lit(0).cast("bigint").alias("bytes_sent"),
                 F.col("bytes").alias("bytes_recv")))))


def _scored_batches(lines: DataFrame, work: str, name: str, **tables) -> None:
    """Run ``lines`` to the end, parsing each micro-batch once.

    Per batch id, the rejected lines go to ``quarantine/batch=<id>`` and the batch's partial
    totals, ``tables[t](parsed)``, to ``<t>/batch=<id>``; a replayed batch overwrites its own
    folders, so nothing counts twice.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(with_roles(parse_adus(batch, keep_line=True)), f"{name}-batch")
        (parsed.where(F.col("problem").isNotNull()).select("file_name", "line_no", "line", "problem")
         .write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}"))
        for table, increments in tables.items():
            increments(parsed).write.mode("overwrite").parquet(f"{work}/{table}/batch={batch_id}")

    query = (lines.writeStream.foreachBatch(score)
             .option("checkpointLocation", f"{work}/checkpoints/{name}")
             .trigger(availableNow=True).start())
    run_to_end(query)


TOTALS = ["bytes_sent", "bytes_recv"]


def _summed_legs(*keys: str):
    return lambda parsed: _legs(parsed).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTALS])


def stream_host_traffic(spark: SparkSession, data_dir: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running bytes sent and received per host; bad lines go to quarantine as they arrive.

    Each micro-batch adds its own per-host sums; the result sums them over
    batches (compacted into a snapshot after each run).
    """
    work = work or run_dir(spark, "stream_host_traffic")

    def totals(parsed: DataFrame) -> DataFrame:
        return _legs(parsed).groupBy("host").agg(F.sum("bytes_sent").alias("bytes_sent"),
                                                 F.sum("bytes_recv").alias("bytes_recv"))

    _scored_batches(_lines(spark, data_dir, max_files_per_trigger), work, "host_traffic", host_traffic=totals)
    log = (f"{work}/host_traffic", "host string, bytes_sent bigint, bytes_recv bigint",
           summed(["host"], ["bytes_sent", "bytes_recv"]))
    compact(spark, *log)
    return current(spark, *log)


def stream_host_traffic_by_file(spark: SparkSession, data_dir: str, work: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running bytes sent and received per trace file and host, which also feed a table of totals per host.

    A file's lines may arrive in any number of micro-batches. Each adds its sums to both
    tables; :func:`stored_host_totals` reads the second.
    """
    work = work or run_dir(spark, "stream_host_traffic_by_file")
    _scored_batches(_lines(spark, data_dir, max_files_per_trigger), work, "file_traffic",
                    file_traffic=_summed_legs("file_name", "host"), host_totals=_summed_legs("host"))
    log = (f"{work}/file_traffic", "file_name string, host string, bytes_sent bigint, bytes_recv bigint",
           summed(["file_name", "host"], TOTALS))
    compact(spark, *log)
    compact(spark, *_host_totals(work))
    return current(spark, *log)


def _host_totals(work: str) -> tuple:
    return f"{work}/host_totals", "host string, bytes_sent bigint, bytes_recv bigint", summed(["host"], TOTALS)


def stored_host_totals(spark: SparkSession, work: str) -> DataFrame:
    """The totals per host that :func:`stream_host_traffic_by_file` keeps below ``work``; readable at any time."""
    return current(spark, *_host_totals(work))


def stream_watchlist_alerts(spark: SparkSession, data_dir: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Sightings of watched hosts per pattern, with one alert at each first sighting.

    Every micro-batch stores its sightings, and under ``alerts`` the pairs of pattern
    and host that have had no alert yet. A replayed batch replaces its own rows.
    """
    work = work or run_dir(spark, "stream_watchlist_alerts")
    patterns = read_table(spark, data_dir, "watch_patterns")
    pair = ["pattern_id", "host"]
    sightings_log = (
        f"{work}/sightings", "pattern_id bigint, host string, n_lines bigint, first_seen timestamp, last_seen timestamp",
        lambda log: log.groupBy(*pair).agg(F.sum("n_lines").alias("n_lines"), F.min("first_seen").alias("first_seen"),
                                           F.max("last_seen").alias("last_seen")))
    alerts = (f"{work}/alerts", "pattern_id bigint, host string", lambda log: log.select(*pair))

    def watch(batch: DataFrame, batch_id: int) -> None:
        flows = with_roles(parse_adus(batch)).where(F.col("problem").isNull())
        hosts = materialize(
            flows.select("ts", F.explode(F.array_distinct(F.array("sender", "receiver"))).alias("host"))
            .groupBy("host").agg(F.count(F.lit(1)).alias("n_lines"), F.min("ts").alias("first_seen"),
                                 F.max("ts").alias("last_seen")), "seen-hosts")
        hits = matching_patterns(hosts, "host", patterns, "pattern_id", "pattern")
        sightings = materialize(hits.withColumnRenamed("id", "pattern_id").join(hosts, "host").select(
            F.col("pattern_id").cast("bigint").alias("pattern_id"), "host", "n_lines", "first_seen", "last_seen"),
            "sightings")
        known = current(batch.sparkSession, *alerts, before=batch_id)
        (sightings.select(*pair).join(known, pair, "left_anti")
         .write.mode("overwrite").parquet(f"{work}/alerts/batch={batch_id}"))
        sightings.write.mode("overwrite").parquet(f"{work}/sightings/batch={batch_id}")
        if batch_id % SUMMARY_BATCHES == 0:
            compact(batch.sparkSession, *alerts, before=batch_id)

    query = (_lines(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(watch)
             .option("checkpointLocation", f"{work}/checkpoints/watch").trigger(availableNow=True).start())
    run_to_end(query)
    compact(spark, *sightings_log)
    return current(spark, *sightings_log)


def stream_adu_problem_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of rejected lines per problem, with a quarantine sink."""
    work = work or run_dir(spark, "stream_adu_problem_counts")

    def counts(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("problem").isNotNull()).groupBy("problem").agg(F.count(F.lit(1)).alias("n"))

    _scored_batches(_lines(spark, data_dir, max_files_per_trigger), work, "problem_counts", problem_counts=counts)
    log = (f"{work}/problem_counts", "problem string, n bigint",
           summed(["problem"], ["n"]))
    compact(spark, *log)
    return current(spark, *log)


def stream_hourly_host_bytes(spark: SparkSession, data_dir: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Bytes per host per UTC hour of event time; a line counts in its own hour however late it is.

    Each micro-batch stores its own sums per hour, so no hour has to be held open.
    """
    work = work or run_dir(spark, "stream_hourly_host_bytes")

    def hourly(parsed: DataFrame) -> DataFrame:
        hour = F.date_trunc("hour", "ts").alias("window_start")
        return (_legs(parsed.where(F.col("ts").isNotNull())).groupBy(hour, "host")
                .agg(F.sum("bytes_sent").alias("bytes_sent"), F.sum("bytes_recv").alias("bytes_recv")))

    _scored_batches(_lines(spark, data_dir, max_files_per_trigger), work, "hourly", hourly=hourly)
    log = (f"{work}/hourly", "window_start timestamp, host string, bytes_sent bigint, bytes_recv bigint",
           summed(["window_start", "host"], ["bytes_sent", "bytes_recv"]))
    compact(spark, *log)
    return current(spark, *log)


def stream_windowed_bytes_with_watermark(spark: SparkSession, data_dir: str, work: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-host bytes in 5-minute event-time windows; lines later than a 10-minute watermark are dropped.

    Append mode: a window is written once, when the watermark passes its end,
    so windows still open when the input ends are not in the result.
    """
    work = work or run_dir(spark, "stream_windowed_bytes")
    flows = with_roles(parse_adus(_lines(spark, data_dir, max_files_per_trigger)))
    legs = _legs(flows.where(F.col("ts").isNotNull())).withWatermark("ts", "10 minutes")
    windows = (legs.groupBy(F.window("ts", "5 minutes").alias("w"), "host")
               .agg(F.sum("bytes_sent").alias("bytes_sent"), F.sum("bytes_recv").alias("bytes_recv"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "host", "bytes_sent", "bytes_recv"))
    query = (windows.writeStream.outputMode("append").format("parquet").option("path", f"{work}/windows")
             .option("checkpointLocation", f"{work}/checkpoints/windows")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema("window_start timestamp, window_end timestamp, host string, "
                             "bytes_sent bigint, bytes_recv bigint").parquet(f"{work}/windows")


# ---------------------------------------------------------------- reference SQL (final results)

STREAM_HOST_TRAFFIC_SQL = traffic_sql.HOST_TRAFFIC_SQL
STREAM_ADU_PROBLEM_COUNTS_SQL = traffic_sql.ADU_PROBLEM_COUNTS_SQL
STREAM_HOURLY_HOST_BYTES_SQL = traffic_sql.PARSED_ADUS_SQL + """
SELECT date_trunc('hour', ts) AS window_start, host, CAST(sum(s) AS BIGINT) AS bytes_sent,
       CAST(sum(r) AS BIGINT) AS bytes_recv FROM (
  SELECT ts, sender AS host, bytes AS s, 0 AS r FROM flows WHERE problem IS NULL AND ts IS NOT NULL
  UNION ALL
  SELECT ts, receiver AS host, 0 AS s, bytes AS r FROM flows WHERE problem IS NULL AND ts IS NOT NULL) legs
GROUP BY 1, 2"""


STREAM_HOST_TRAFFIC_BY_FILE_SQL = traffic_sql.PARSED_ADUS_SQL + """
SELECT file_name, host, CAST(sum(s) AS BIGINT) AS bytes_sent, CAST(sum(r) AS BIGINT) AS bytes_recv FROM (
  SELECT file_name, sender AS host, bytes AS s, 0 AS r FROM flows WHERE problem IS NULL
  UNION ALL
  SELECT file_name, receiver AS host, 0 AS s, bytes AS r FROM flows WHERE problem IS NULL) legs
GROUP BY file_name, host"""
STREAM_WATCHLIST_ALERTS_SQL = traffic_sql.PARSED_ADUS_SQL + """
, sightings AS (
  SELECT sender AS host, ts FROM flows WHERE problem IS NULL
  UNION ALL
  SELECT receiver AS host, ts FROM flows WHERE problem IS NULL AND receiver <> sender
), seen AS (SELECT host, count(*) AS n_lines, min(ts) AS first_seen, max(ts) AS last_seen FROM sightings GROUP BY host)
SELECT DISTINCT w.pattern_id, s.host, s.n_lines, s.first_seen, s.last_seen
FROM seen s JOIN watch_patterns w ON regexp_matches(s.host, w.pattern)"""
