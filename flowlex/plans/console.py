"""The four console commands as batch entry points.

``send`` and ``recv`` rank hosts by bytes within an inclusive range and cut to
the top k; ``tar`` looks up both totals of one host; ``tar-ext`` lists every
record size of one host per role with the role's total. The ranked commands
always write their full result as ``host: bytes`` lines in rank order and can
print a preview of the first rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.operators import ranking
from flowlex.operators import traffic as ops
from flowlex.plans import traffic as traffic_sql
from flowlex.session import run_dir
from flowlex.sources import results
from flowlex.sources.tables import read_table
from flowlex.sources.traces import parse_adus, with_roles

DEFAULT_HOST = "10.250.0.1"


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_roles(parse_adus(read_table(spark, data_dir, "adu_lines")))


def _none_if_unset(v):
    return None if v is None or v == -1 else v


def print_preview(df: DataFrame, show: int | None) -> None:
    """Print the first ``min(show, 200)`` ranked rows, or all rows when ``show <= 0``.

    Rows stream to the driver one partition at a time, never all at once.
    """
    if show is None:
        return
    limit = None if show <= 0 else min(show, ranking.PREVIEW_CAP)
    ordered = df.orderBy("rank")
    rows = ordered.limit(limit).collect() if limit else ordered.toLocalIterator()
    for row in rows:
        print(f"{row['host']}: {row['bytes']}")


def ranked_query(totals: DataFrame, low=None, high=None, top=None, show=None,
                 out: str | None = None) -> DataFrame:
    """Range filter (inclusive, before the cut), rank by bytes then host, cut to ``top``."""
    kept = ranking.filter_range(totals, "bytes", _none_if_unset(low), _none_if_unset(high))
    top = _none_if_unset(top)
    ranked = ranking.top_k(kept, "bytes", "host", top if top and top > 0 else 0).select("rank", "host", "bytes")
    if out is not None:
        ranked.write.parquet(f"{out}/result")
        ranked = ranked.sparkSession.read.parquet(f"{out}/result")
        results.write_report(ranked, f"{out}/report", "host", "bytes", [F.col("rank").asc()])
    print_preview(ranked, show)
    return ranked


def console_send_query(spark: SparkSession, data_dir: str, min: int | None = None, max: int | None = None,
                       top: int | None = None, show: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Senders by bytes within ``[min, max]``, ranked and cut to ``top``; the report is always written."""
    out = out_dir or run_dir(spark, "send")
    return ranked_query(ops.bytes_sent(_flows(spark, data_dir)), min, max, top, show, out)


def console_recv_query(spark: SparkSession, data_dir: str, min: int | None = None, max: int | None = None,
                       top: int | None = None, show: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Receivers by bytes within ``[min, max]``, ranked and cut to ``top``; the report is always written."""
    out = out_dir or run_dir(spark, "recv")
    return ranked_query(ops.bytes_received(_flows(spark, data_dir)), min, max, top, show, out)


def console_tar_lookup(spark: SparkSession, data_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Both byte totals of one host, always one row (NULL for a role it never had)."""
    return ops.host_lookup(_flows(spark, data_dir), host)


def console_tar_ext_detail(spark: SparkSession, data_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Every clean record of one host per role, with the role's byte total."""
    return ops.host_detail(_flows(spark, data_dir), host)


# ---------------------------------------------------------------- reference SQL (default parameters)

CONSOLE_SEND_QUERY_SQL = traffic_sql.PARSED_ADUS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, host) AS INTEGER) AS rank, host, bytes FROM bytes_sent"""
CONSOLE_RECV_QUERY_SQL = traffic_sql.PARSED_ADUS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, host) AS INTEGER) AS rank, host, bytes FROM bytes_received"""
CONSOLE_TAR_LOOKUP_SQL = traffic_sql.PARSED_ADUS_SQL + f"""
SELECT '{DEFAULT_HOST}' AS host,
  CAST(sum(CASE WHEN sender = '{DEFAULT_HOST}' THEN bytes END) AS BIGINT) AS bytes_sent,
  CAST(sum(CASE WHEN receiver = '{DEFAULT_HOST}' THEN bytes END) AS BIGINT) AS bytes_recv
FROM flows WHERE problem IS NULL"""
CONSOLE_TAR_EXT_DETAIL_SQL = traffic_sql.PARSED_ADUS_SQL + f"""
, detail AS (
  SELECT file_name, line_no, 'sent' AS role, bytes FROM flows WHERE problem IS NULL AND sender = '{DEFAULT_HOST}'
  UNION ALL
  SELECT file_name, line_no, 'recv' AS role, bytes FROM flows WHERE problem IS NULL AND receiver = '{DEFAULT_HOST}')
SELECT file_name, line_no, role, bytes, CAST(sum(bytes) OVER (PARTITION BY role) AS BIGINT) AS role_total FROM detail"""
