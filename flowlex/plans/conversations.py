"""Queries on who talks with whom: response times, conversations and their peaks.

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlex.operators import conversations as ops
from flowlex.plans.traffic import PARSED_ADUS_SQL, flows


def response_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long others wait until a host answers them: median and 95th percentile, in microseconds."""
    return ops.response_times(flows(spark, data_dir))


def trace_conversations_job(spark: SparkSession, data_dir: str, max_gap: int = ops.MAX_GAP) -> DataFrame:
    """Records between two hosts joined into conversations, with their bytes in each direction.

    ``max_gap`` is the longest pause within a conversation, in microseconds.
    """
    return ops.conversations(flows(spark, data_dir), max_gap)


def peak_conversations_job(spark: SparkSession, data_dir: str, max_gap: int = ops.MAX_GAP) -> DataFrame:
    """The greatest number of conversations that each host had open at once, and when."""
    return ops.peaks(ops.conversations(flows(spark, data_dir), max_gap))


# ---------------------------------------------------------------- reference SQL

RESPONSE_TIMES_JOB_SQL = PARSED_ADUS_SQL + """
, r AS (
  SELECT sender, receiver, epoch_us(ts) AS us FROM flows WHERE problem IS NULL AND ts IS NOT NULL AND sender <> receiver
), waits AS (
  SELECT r.receiver AS host, a.us - r.us AS wait
  FROM r ASOF LEFT JOIN r a ON a.sender = r.receiver AND a.receiver = r.sender AND r.us < a.us
), ranked AS (
  SELECT host, wait, count(wait) OVER (PARTITION BY host) AS n,
         row_number() OVER (PARTITION BY host ORDER BY wait NULLS LAST) AS i FROM waits)
SELECT host, count(*) AS n_received, count(wait) AS n_answered,
       min(wait) FILTER (i * 100 >= n * 50) AS median_wait, min(wait) FILTER (i * 100 >= n * 95) AS p95_wait
FROM ranked GROUP BY host"""

CONVERSATIONS_SQL = PARSED_ADUS_SQL + """
, r AS (
  SELECT least(sender, receiver) AS host_a, greatest(sender, receiver) AS host_b, ts, bytes, sender <= receiver AS by_a
  FROM flows WHERE problem IS NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY host_a, host_b ORDER BY ts) <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM r
), numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY host_a, host_b ORDER BY ts) AS i FROM marked
), conversations AS (
  SELECT host_a, host_b, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_records,
         CAST(coalesce(sum(bytes) FILTER (by_a), 0) AS BIGINT) AS bytes_a,
         CAST(coalesce(sum(bytes) FILTER (NOT by_a), 0) AS BIGINT) AS bytes_b
  FROM numbered GROUP BY host_a, host_b, i)"""

TRACE_CONVERSATIONS_JOB_SQL = CONVERSATIONS_SQL + """
SELECT * FROM conversations"""

PEAK_CONVERSATIONS_JOB_SQL = CONVERSATIONS_SQL + """
, own AS (
  SELECT host_a AS host, started_at, ended_at FROM conversations
  UNION ALL
  SELECT host_b, started_at, ended_at FROM conversations WHERE host_b <> host_a
), moments AS (
  SELECT m.host, m.started_at, count(*) AS open
  FROM (SELECT DISTINCT host, started_at FROM own) m
  JOIN own o ON o.host = m.host AND o.started_at <= m.started_at AND m.started_at <= o.ended_at
  GROUP BY m.host, m.started_at
), best AS (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY open DESC, started_at) AS i FROM moments)
SELECT b.host, n.n AS n_conversations, b.open AS peak, b.started_at AS peak_at
FROM best b JOIN (SELECT host, count(*) AS n FROM own GROUP BY host) n USING (host) WHERE i = 1"""
