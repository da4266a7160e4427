"""Streaming alarm for hosts that stop sending.

What a host sent is kept as periods of activity: times with no pause over the limit. The
periods of each micro-batch are stored by themselves, and periods of several batches
merge into those of all their records, in whatever order lines arrive. The gaps between a
host's periods are its silences. A micro-batch writes only what changed: alarms raised, hosts
that came back, and alarms that late lines disproved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlex.plans import traffic as traffic_sql
from flowlex.session import materialize, run_dir
from flowlex.sources.tables import LINES_SCHEMA, stream_table
from flowlex.sources.traces import parse_adus, with_roles
from flowlex.streaming.sinks import SUMMARY_BATCHES, compact, current, run_to_end

#: Longest pause that is no silence, in microseconds.
MAX_SILENCE = 3600 * 1_000_000
ACTIVITY = "host string, start bigint, end bigint"
NOTICES = "host string, last_sent timestamp, resumed_at timestamp, withdrawn boolean"


def merged_periods(periods: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """``(host, start, end)`` with periods joined that no longer pause separates.

    A host has few periods: one more than it was silent, for each batch at most.
    """
    own = Window.partitionBy("host").orderBy("start", "end")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("start") - reached > max_silence), F.col("start"))
    return (periods.select("host", "start", "end", begins.alias("_begins"))
            .withColumn("_start", F.max("_begins").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("host", F.col("_start").alias("start")).agg(F.max("end").alias("end")))


def activity(flows: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """Periods in which each host sent; the row without a host holds the time of the newest record.

    Records are first reduced to the earliest and latest per host and stretch of ``max_silence``,
    between which no silence fits. So a busy host costs a few rows.
    """
    timed = flows.where(F.col("problem").isNull() & F.col("ts").isNotNull()).select(
        "sender", F.unix_micros("ts").alias("us"))
    stretches = timed.groupBy(F.col("sender").alias("host"), F.floor(F.col("us") / max(max_silence, 1))).agg(
        F.min("us").alias("start"), F.max("us").alias("end")).select("host", "start", "end")
    stored = materialize(merged_periods(stretches, max_silence), "activity")
    newest = stored.agg(F.max("end").alias("end")).where("end IS NOT NULL")
    return stored.union(newest.select(F.lit(None).cast("string"), "end", "end"))


def silences(periods: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """``(host, last_sent, resumed_at)`` from merged periods; a host that is still silent has no ``resumed_at``."""
    newest = periods.where("host IS NULL").agg(F.max("end")).first()[0]
    following = F.lead("start").over(Window.partitionBy("host").orderBy("start"))
    ends = periods.where("host IS NOT NULL").select("host", "end", following.alias("next"))
    return ends.where(F.col("next").isNotNull() | (F.lit(newest) - F.col("end") > max_silence)).select(
        "host", F.timestamp_micros("end").alias("last_sent"), F.timestamp_micros("next").alias("resumed_at"))


def stream_silent_hosts(spark: SparkSession, data_dir: str, work: str | None = None,
                        max_files_per_trigger: int | None = None, max_silence: int = MAX_SILENCE) -> DataFrame:
    """Silences of hosts that used to send, with alarms below ``work`` as lines arrive.

    Each micro-batch stores its ``activity`` and, as ``notices``, every silence that is
    new or changed; ``withdrawn`` marks alarms that late lines disproved. A replayed batch
    replaces its own rows.
    """
    work = work or run_dir(spark, "stream_silent_hosts")
    periods = (f"{work}/activity", ACTIVITY, lambda log: merged_periods(log, max_silence))
    told = (f"{work}/notices", NOTICES, lambda log: log.groupBy("host", "last_sent").agg(
        F.max_by(F.struct("resumed_at", "withdrawn"), "batch").alias("_v")).select("host", "last_sent", "_v.*"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        activity(with_roles(parse_adus(batch)), max_silence).write.mode("overwrite").parquet(
            f"{work}/activity/batch={batch_id}")
        now = materialize(silences(materialize(current(session, *periods, before=batch_id + 1), "activity"), max_silence),
                          "silences")
        known = current(session, *told, before=batch_id).where("NOT withdrawn").select("host", "last_sent", "resumed_at")
        changed = now.exceptAll(known).withColumn("withdrawn", F.lit(False))
        disproved = known.join(now, ["host", "last_sent"], "left_anti").withColumn("withdrawn", F.lit(True))
        changed.unionByName(disproved).write.mode("overwrite").parquet(f"{work}/notices/batch={batch_id}")
        if batch_id % SUMMARY_BATCHES == 0:
            for log in (periods, told):
                compact(session, *log, before=batch_id)

    lines = stream_table(spark, data_dir, "adu_lines", LINES_SCHEMA, max_files_per_trigger)
    run_to_end(lines.writeStream.foreachBatch(watch).option("checkpointLocation", f"{work}/checkpoints/silence")
               .trigger(availableNow=True).start())
    return silences(materialize(current(spark, *periods), "activity"), max_silence)


# ---------------------------------------------------------------- reference SQL (final result)

STREAM_SILENT_HOSTS_SQL = traffic_sql.PARSED_ADUS_SQL + """
, sent AS (SELECT DISTINCT sender AS host, ts FROM flows WHERE problem IS NULL AND ts IS NOT NULL),
steps AS (SELECT host, ts AS last_sent, lead(ts) OVER (PARTITION BY host ORDER BY ts) AS resumed_at FROM sent)
SELECT host, last_sent, resumed_at FROM steps
WHERE coalesce(resumed_at, (SELECT max(ts) FROM sent)) - last_sent > INTERVAL 1 HOUR"""
