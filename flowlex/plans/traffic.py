"""Traffic queries over a data folder holding ``adu_lines`` (and ``watch_patterns``).

Each function takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.operators import audit, graph, ranking, sketches
from flowlex.operators import traffic as ops
from flowlex.operators.patterns import pattern_semi_join, screen_hosts
from flowlex.session import materialize
from flowlex.sources.tables import read_table
from flowlex.sources.traces import parse_adus as parse_lines
from flowlex.sources.traces import problem_counts, with_roles
from flowlex.sources.traces import adu_rejects as reject_lines

DEFAULT_K = 100


def adus(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "adu_lines"))


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_roles(adus(spark, data_dir))


def stored_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with known roles, narrowed to the role columns and stored once.

    Audits count the same records several ways; reading this small stored
    table instead of re-parsing the raw trace for every count keeps them at
    one trace scan.
    """
    roles = flows(spark, data_dir).where(F.col("sender").isNotNull()).select(
        "direction", "host1", "host2", "sender", "receiver", "bytes", "problem")
    return materialize(roles, "trace-roles")


# ---------------------------------------------------------------- parsing

def parse_adus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, validated record per trace line."""
    return adus(spark, data_dir)


def adu_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lines that fail validation, raw text kept, with the problem, as a stored quarantine table."""
    return materialize(reject_lines(read_table(spark, data_dir, "adu_lines")), "trace-quarantine")


def adu_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rejected trace lines per problem."""
    return problem_counts(adus(spark, data_dir))


def adu_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records with sending and receiving host."""
    return flows(spark, data_dir)


def endpoint_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both endpoint hosts of every record whose endpoints parsed."""
    return ops.endpoint_hosts(adus(spark, data_dir))


def traffic_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sending and receiving leg of every clean record."""
    return ops.traffic_legs(flows(spark, data_dir))


# ---------------------------------------------------------------- aggregates

def host_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances of each host at either end of a usable record."""
    return ops.host_appearances(adus(spark, data_dir))


def sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records sent per host."""
    return ops.sender_counts(flows(spark, data_dir))


def receiver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received per host."""
    return ops.receiver_counts(flows(spark, data_dir))


def host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes sent and received per host over clean records."""
    return ops.host_traffic(flows(spark, data_dir))


def bytes_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte total of every host that sent a clean record."""
    return ops.bytes_sent(flows(spark, data_dir))


def bytes_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte total of every host that received a clean record."""
    return ops.bytes_received(flows(spark, data_dir))


def host_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records sent and received per host in one result."""
    return ops.host_record_counts(flows(spark, data_dir))


# ---------------------------------------------------------------- rankings

def top_senders_by_bytes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k hosts that sent the most bytes."""
    return ranking.top_k(bytes_sent(spark, data_dir), "bytes", "host", k).select("rank", "host", "bytes")


def top_receivers_by_bytes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k hosts that received the most bytes."""
    return ranking.top_k(bytes_received(spark, data_dir), "bytes", "host", k).select("rank", "host", "bytes")


def top_senders_by_count(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k hosts that sent the most records."""
    return ranking.top_k(sender_counts(spark, data_dir), "n", "host", k).select("rank", "host", "n")


def top_receivers_by_count(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k hosts that received the most records."""
    return ranking.top_k(receiver_counts(spark, data_dir), "n", "host", k).select("rank", "host", "n")


def top_senders_with_received(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k hosts that sent the most bytes, with what each received."""
    return ranking.top_k(host_traffic(spark, data_dir), "bytes_sent", "host", k).select(
        "rank", "host", "bytes_sent", "bytes_recv")


def top_receivers_with_sent(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k hosts that received the most bytes, with what each sent."""
    return ranking.top_k(host_traffic(spark, data_dir), "bytes_recv", "host", k).select(
        "rank", "host", "bytes_sent", "bytes_recv")


def top_overlap_exact(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Hosts in both the top-k senders and the top-k receivers, compared as exact strings.

    The totals are stored once, and both cuts read them.
    """
    totals = materialize(host_traffic(spark, data_dir), "host-totals")
    senders = ranking.top_k(totals, "bytes_sent", "host", k, rank_col=None)
    receivers = ranking.top_k(totals, "bytes_recv", "host", k, rank_col=None).select("host")
    return senders.join(receivers, "host", "left_semi").select("host", "bytes_sent", "bytes_recv")


def top_overlap_by_pattern(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top-k receivers that contain a match of any top-k sender read as an unanchored regex.

    This is how a ``grep -f`` intersection of two host lists behaves: sender
    ``10.250.0.1`` also selects receiver ``10.250.0.10``.
    """
    # Stored once: both cuts read the totals.
    totals = materialize(host_traffic(spark, data_dir), "host-totals")
    senders = ranking.top_k(totals, "bytes_sent", "host", k, rank_col=None)
    receivers = ranking.top_k(totals, "bytes_recv", "host", k, rank_col=None)
    return pattern_semi_join(receivers, "host", senders, "host").select("host", "bytes_sent", "bytes_recv")


def watchlist_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with clean traffic that match watch-list patterns, with how many entries match."""
    watch = read_table(spark, data_dir, "watch_patterns")
    return screen_hosts(host_traffic(spark, data_dir), "host", watch, "pattern_id", "pattern").select(
        "host", "bytes_sent", "bytes_recv", "n_patterns")


# ---------------------------------------------------------------- audits

def recount_by_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per host and role, recounted from each direction separately."""
    f = stored_roles(spark, data_dir)
    return audit.recount_by_union(f, "sender").unionByName(audit.recount_by_union(f, "receiver"))


def diff_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset difference between the sender counts and their recount; empty when they agree."""
    f = stored_roles(spark, data_dir)
    recount = audit.recount_by_union(f, "sender").select("host", "n")
    return audit.diff_results(ops.sender_counts(f), recount)


# ---------------------------------------------------------------- reference SQL

PARSED_ADUS_SQL = r"""
WITH split_lines AS (
  SELECT file_name, line_no, line,
         regexp_split_to_array(line, '[ \t\n\x0B\f\r]') AS p
  FROM adu_lines
), fields AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_full_match(p[2], '[0-9]+(\.[0-9]{1,6})?') THEN
      make_timestamp(TRY_CAST(split_part(p[2], '.', 1) AS BIGINT) * 1000000
        + CAST(rpad(CASE WHEN strpos(p[2], '.') > 0 THEN split_part(p[2], '.', 2) ELSE '0' END, 6, '0') AS BIGINT))
    END AS ts,
    CASE WHEN strpos(p[3], '.') > 0 THEN nullif(regexp_extract(p[3], '^(.*)\.[^.]*$', 1), '') END AS host1,
    CASE WHEN p[4] IN ('>', '<') THEN p[4] END AS direction,
    CASE WHEN strpos(p[5], '.') > 0 THEN nullif(regexp_extract(p[5], '^(.*)\.[^.]*$', 1), '') END AS host2,
    CASE WHEN regexp_full_match(p[6], '[0-9]+') THEN TRY_CAST(p[6] AS BIGINT) END AS bytes,
    coalesce(len(p), 0) AS nf,
    coalesce(regexp_full_match(p[6], '[+-][0-9]+'), false) AS signed
  FROM split_lines
), parsed AS (
  SELECT file_name, line_no, line, ts, host1, direction, host2, bytes,
    CASE WHEN nf < 5 THEN 'too_few_fields'
         WHEN host1 IS NULL OR host2 IS NULL THEN 'bad_endpoint'
         WHEN direction IS NULL THEN 'bad_direction'
         WHEN signed THEN 'signed_bytes'
         WHEN bytes IS NULL THEN 'bad_bytes' END AS problem
  FROM fields
), flows AS (
  SELECT *,
    CASE WHEN host1 IS NULL OR host2 IS NULL THEN NULL
         WHEN direction = '>' THEN host1 WHEN direction = '<' THEN host2 END AS sender,
    CASE WHEN host1 IS NULL OR host2 IS NULL THEN NULL
         WHEN direction = '>' THEN host2 WHEN direction = '<' THEN host1 END AS receiver
  FROM parsed
), host_traffic AS (
  SELECT host, CAST(sum(s) AS BIGINT) AS bytes_sent, CAST(sum(r) AS BIGINT) AS bytes_recv FROM (
    SELECT sender AS host, bytes AS s, 0 AS r FROM flows WHERE problem IS NULL
    UNION ALL
    SELECT receiver AS host, 0 AS s, bytes AS r FROM flows WHERE problem IS NULL) legs
  GROUP BY host
), bytes_sent AS (
  SELECT sender AS host, CAST(sum(bytes) AS BIGINT) AS bytes FROM flows WHERE problem IS NULL GROUP BY sender
), bytes_received AS (
  SELECT receiver AS host, CAST(sum(bytes) AS BIGINT) AS bytes FROM flows WHERE problem IS NULL GROUP BY receiver
), sender_counts AS (
  SELECT sender AS host, count(*) AS n FROM flows WHERE sender IS NOT NULL GROUP BY sender
), receiver_counts AS (
  SELECT receiver AS host, count(*) AS n FROM flows WHERE receiver IS NOT NULL GROUP BY receiver
)
"""

PARSE_ADUS_SQL = PARSED_ADUS_SQL + """
SELECT file_name, line_no, ts, host1, direction, host2, bytes, problem FROM parsed"""

ADU_REJECTS_SQL = PARSED_ADUS_SQL + """
SELECT file_name, line_no, line, problem FROM parsed WHERE problem IS NOT NULL"""

ADU_PROBLEM_COUNTS_SQL = PARSED_ADUS_SQL + """
SELECT problem, count(*) AS n FROM parsed WHERE problem IS NOT NULL GROUP BY problem"""

ADU_FLOWS_SQL = PARSED_ADUS_SQL + """
SELECT file_name, line_no, ts, host1, direction, host2, bytes, problem, sender, receiver FROM flows"""

ENDPOINT_HOSTS_SQL = PARSED_ADUS_SQL + """
SELECT file_name, line_no, 1 AS side, host1 AS host FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL
UNION ALL
SELECT file_name, line_no, 2 AS side, host2 AS host FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL"""

TRAFFIC_LEGS_SQL = PARSED_ADUS_SQL + """
SELECT file_name, line_no, 'sent' AS leg, sender AS host, bytes AS bytes_sent, CAST(0 AS BIGINT) AS bytes_recv
FROM flows WHERE problem IS NULL
UNION ALL
SELECT file_name, line_no, 'recv' AS leg, receiver AS host, CAST(0 AS BIGINT) AS bytes_sent, bytes AS bytes_recv
FROM flows WHERE problem IS NULL"""

HOST_APPEARANCES_SQL = PARSED_ADUS_SQL + """
SELECT host, count(*) AS n FROM (
  SELECT host1 AS host FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL
  UNION ALL
  SELECT host2 AS host FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL) h
GROUP BY host"""

SENDER_COUNTS_SQL = PARSED_ADUS_SQL + "SELECT host, n FROM sender_counts"
RECEIVER_COUNTS_SQL = PARSED_ADUS_SQL + "SELECT host, n FROM receiver_counts"
HOST_TRAFFIC_SQL = PARSED_ADUS_SQL + "SELECT host, bytes_sent, bytes_recv FROM host_traffic"
BYTES_SENT_SQL = PARSED_ADUS_SQL + "SELECT host, bytes FROM bytes_sent"
BYTES_RECEIVED_SQL = PARSED_ADUS_SQL + "SELECT host, bytes FROM bytes_received"

HOST_RECORD_COUNTS_SQL = PARSED_ADUS_SQL + """
SELECT host, CAST(sum(s) AS BIGINT) AS n_sent, CAST(sum(r) AS BIGINT) AS n_recv FROM (
  SELECT sender AS host, 1 AS s, 0 AS r FROM flows WHERE sender IS NOT NULL AND receiver IS NOT NULL
  UNION ALL
  SELECT receiver AS host, 0 AS s, 1 AS r FROM flows WHERE sender IS NOT NULL AND receiver IS NOT NULL) legs
GROUP BY host"""


def _top_sql(source: str, value: str, columns: str, k: int = DEFAULT_K) -> str:
    return PARSED_ADUS_SQL + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {value} DESC, host ASC) AS INTEGER) AS rank, {columns}
  FROM {source}) ranked
WHERE rank <= {k}"""


TOP_SENDERS_BY_BYTES_SQL = _top_sql("bytes_sent", "bytes", "host, bytes")
TOP_RECEIVERS_BY_BYTES_SQL = _top_sql("bytes_received", "bytes", "host, bytes")
TOP_SENDERS_BY_COUNT_SQL = _top_sql("sender_counts", "n", "host, n")
TOP_RECEIVERS_BY_COUNT_SQL = _top_sql("receiver_counts", "n", "host, n")
TOP_SENDERS_WITH_RECEIVED_SQL = _top_sql("host_traffic", "bytes_sent", "host, bytes_sent, bytes_recv")
TOP_RECEIVERS_WITH_SENT_SQL = _top_sql("host_traffic", "bytes_recv", "host, bytes_sent, bytes_recv")

_TOP_LISTS_SQL = f"""
, top_senders AS (
  SELECT host FROM host_traffic ORDER BY bytes_sent DESC, host ASC LIMIT {DEFAULT_K}
), top_receivers AS (
  SELECT host FROM host_traffic ORDER BY bytes_recv DESC, host ASC LIMIT {DEFAULT_K}
)"""

TOP_OVERLAP_EXACT_SQL = PARSED_ADUS_SQL + _TOP_LISTS_SQL + """
SELECT t.host, t.bytes_sent, t.bytes_recv FROM host_traffic t
WHERE t.host IN (SELECT host FROM top_senders) AND t.host IN (SELECT host FROM top_receivers)"""

TOP_OVERLAP_BY_PATTERN_SQL = PARSED_ADUS_SQL + _TOP_LISTS_SQL + """
SELECT t.host, t.bytes_sent, t.bytes_recv FROM host_traffic t
WHERE t.host IN (SELECT host FROM top_receivers)
  AND EXISTS (SELECT 1 FROM top_senders s WHERE regexp_matches(t.host, s.host))"""

WATCHLIST_HOSTS_SQL = PARSED_ADUS_SQL + """
SELECT t.host, t.bytes_sent, t.bytes_recv, count(DISTINCT w.pattern_id) AS n_patterns
FROM host_traffic t JOIN watch_patterns w ON regexp_matches(t.host, w.pattern)
GROUP BY t.host, t.bytes_sent, t.bytes_recv"""

RECOUNT_BY_UNION_SQL = PARSED_ADUS_SQL + """
SELECT role, host, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT 'sender' AS role, host1 AS host, count(*) AS n FROM flows WHERE sender IS NOT NULL AND direction = '>' GROUP BY host1
  UNION ALL
  SELECT 'sender', host2, count(*) FROM flows WHERE sender IS NOT NULL AND direction = '<' GROUP BY host2
  UNION ALL
  SELECT 'receiver', host2, count(*) FROM flows WHERE sender IS NOT NULL AND direction = '>' GROUP BY host2
  UNION ALL
  SELECT 'receiver', host1, count(*) FROM flows WHERE sender IS NOT NULL AND direction = '<' GROUP BY host1) parts
GROUP BY role, host"""

DIFF_RESULTS_SQL = PARSED_ADUS_SQL + """
SELECT 'left' AS side, host, n FROM sender_counts WHERE false"""

DISTINCT_HOSTS_SQL = PARSED_ADUS_SQL + """
SELECT CAST(count(DISTINCT host) AS DOUBLE) AS distinct_hosts FROM (
  SELECT host1 AS host FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL
  UNION ALL
  SELECT host2 FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL) h"""


# ---------------------------------------------------------------- estimates and graph

def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct hosts at either end of usable records (HyperLogLog++)."""
    return sketches.approx_distinct(ops.endpoint_hosts(adus(spark, data_dir)), "host", out="distinct_hosts")


def approx_adu_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 0.5, 0.9, 0.99 and 0.999 quantiles of clean record sizes."""
    clean = adus(spark, data_dir).where(F.col("problem").isNull())
    return sketches.approx_quantiles(clean, "bytes").select(F.col("q").cast("double"), "bytes")


def approx_top_receivers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts receiving at least ``share`` of all records, with their record count."""
    counts = materialize(receiver_counts(spark, data_dir), "receiver-counts")
    return sketches.heavy_hitters(counts, "host", "n", share).select("host", F.col("n").alias("n_est"))


def host_components_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the host graph ranked by size, each with its busiest host.

    The busiest host has the largest bytes sent plus received over clean
    records (0 for a host without any), ties by host. ``min_by`` over
    ``(-bytes, host)`` picks it in the aggregation, with no sort per component.
    Ranks: largest component first, ties by component name.
    """
    parts = graph.connected_components(adus(spark, data_dir))
    totals = host_traffic(spark, data_dir).select(
        "host", (F.col("bytes_sent") + F.col("bytes_recv")).alias("bytes"))
    joined = parts.join(totals, "host", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0).cast("bigint")))
    order = F.struct((-F.col("bytes")).alias("b"), F.col("host").alias("h"))
    summary = joined.groupBy("component").agg(
        F.first("n_hosts").alias("n_hosts"),
        F.min_by("host", order).alias("busiest_host"),
        F.max("bytes").alias("busiest_bytes"))
    ranked = ranking.with_rank(summary, [F.col("n_hosts").desc(), F.col("component").asc()])
    return ranked.select("rank", "component", "n_hosts", "busiest_host", "busiest_bytes")


def host_bandwidth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's daily 95th percentile and peak of bytes per five minutes, as bandwidth is billed."""
    return ops.daily_bandwidth(flows(spark, data_dir))


def service_inventory_job(spark: SparkSession, data_dir: str, min_peers: int = 2) -> DataFrame:
    """The hosts and ports that several other hosts talk to, with their peers and traffic."""
    return ops.services(parse_lines(read_table(spark, data_dir, "adu_lines"), keep_ports=True), min_peers)


def subnet_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that leave, enter and stay inside every network of one, two or three leading address parts."""
    return ops.network_traffic(flows(spark, data_dir))


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected host graph, named by their smallest host."""
    return graph.connected_components(adus(spark, data_dir))

# Reachability closure; quadratic in component size, meant for test-sized tables.
HOST_COMPONENTS_SQL = PARSED_ADUS_SQL.replace("WITH split_lines", "WITH RECURSIVE split_lines", 1) + """
, edges AS (
  SELECT host1 AS a, host2 AS b FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL
  UNION SELECT host2, host1 FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL
), reach(host, peer) AS (
  SELECT a, a FROM edges
  UNION
  SELECT r.host, e.b FROM reach r JOIN edges e ON r.peer = e.a
)
SELECT host, min(peer) AS component, count(*) AS n_hosts FROM reach GROUP BY host"""

HOST_COMPONENTS_BY_SIZE_SQL = f"""
WITH comp AS ({HOST_COMPONENTS_SQL}),
traffic AS ({PARSED_ADUS_SQL} SELECT host, bytes_sent + bytes_recv AS bytes FROM host_traffic),
joined AS (SELECT c.host, c.component, c.n_hosts, coalesce(t.bytes, 0) AS bytes
           FROM comp c LEFT JOIN traffic t USING (host)),
best AS (SELECT component, n_hosts, host, bytes,
                row_number() OVER (PARTITION BY component ORDER BY bytes DESC, host) AS pick FROM joined)
SELECT CAST(row_number() OVER (ORDER BY n_hosts DESC, component) AS INTEGER) AS rank, component, n_hosts,
       host AS busiest_host, CAST(bytes AS BIGINT) AS busiest_bytes
FROM best WHERE pick = 1"""


HOST_BANDWIDTH_JOB_SQL = PARSED_ADUS_SQL + """
, sums AS (
  SELECT CAST(ts AS DATE) AS day, host, time_bucket(INTERVAL 5 MINUTE, ts) AS slot,
         CAST(sum(s) AS BIGINT) AS s, CAST(sum(r) AS BIGINT) AS r
  FROM (SELECT ts, sender AS host, bytes AS s, 0 AS r FROM flows WHERE problem IS NULL AND ts IS NOT NULL
        UNION ALL
        SELECT ts, receiver, 0, bytes FROM flows WHERE problem IS NULL AND ts IS NOT NULL) legs
  GROUP BY ALL)
SELECT day, host, coalesce(list_reverse_sort(list(s))[15], 0) AS p95_sent,
       coalesce(list_reverse_sort(list(r))[15], 0) AS p95_recv, max(s) AS peak_sent, max(r) AS peak_recv
FROM sums GROUP BY day, host"""

SERVICE_INVENTORY_JOB_SQL = PARSED_ADUS_SQL + r"""
, ends AS (
  SELECT row_number() OVER () AS rid, host1, host2, bytes, direction,
         regexp_extract(regexp_split_to_array(line, '[ \t\n\x0b\f\r]')[3], '[^.]*$') AS port1,
         regexp_extract(regexp_split_to_array(line, '[ \t\n\x0b\f\r]')[5], '[^.]*$') AS port2
  FROM parsed WHERE problem IS NULL
), sides AS (
  SELECT rid, host1 AS host, port1 AS port, host2 AS peer, CASE WHEN direction = '>' THEN bytes ELSE 0 END AS s,
         CASE WHEN direction = '<' THEN bytes ELSE 0 END AS r FROM ends
  UNION ALL
  SELECT rid, host2, port2, host1, CASE WHEN direction = '<' THEN bytes ELSE 0 END,
         CASE WHEN direction = '>' THEN bytes ELSE 0 END FROM ends)
SELECT host, port, count(DISTINCT peer) FILTER (peer <> host) AS n_peers, count(DISTINCT rid) AS n_records,
       CAST(sum(s) AS BIGINT) AS bytes_sent, CAST(sum(r) AS BIGINT) AS bytes_recv
FROM sides GROUP BY host, port HAVING count(DISTINCT peer) FILTER (peer <> host) >= 2"""

SUBNET_TRAFFIC_JOB_SQL = PARSED_ADUS_SQL + """
, placed AS (
  SELECT level, sender, receiver, bytes,
    CASE WHEN len(string_split(sender, '.')) > level THEN array_to_string(string_split(sender, '.')[1:level], '.') END AS a,
    CASE WHEN len(string_split(receiver, '.')) > level THEN array_to_string(string_split(receiver, '.')[1:level], '.') END AS b
  FROM flows, (SELECT unnest([1, 2, 3]) AS level) levels WHERE problem IS NULL
), sides AS (
  SELECT level, a AS network, sender AS host, CASE WHEN a IS DISTINCT FROM b THEN bytes ELSE 0 END AS o, 0 AS i,
         CASE WHEN a = b THEN bytes ELSE 0 END AS inside FROM placed WHERE a IS NOT NULL
  UNION ALL
  SELECT level, b, receiver, 0, CASE WHEN a IS DISTINCT FROM b THEN bytes ELSE 0 END, 0 FROM placed WHERE b IS NOT NULL)
SELECT CAST(level AS INTEGER) AS level, network, count(DISTINCT host) AS n_hosts, CAST(sum(o) AS BIGINT) AS bytes_out,
       CAST(sum(i) AS BIGINT) AS bytes_in, CAST(sum(inside) AS BIGINT) AS bytes_inside
FROM sides GROUP BY level, network"""
