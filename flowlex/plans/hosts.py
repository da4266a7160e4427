"""Queries on the weight of hosts and networks: where traffic is, who matters, who forms a group.

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.operators import graph
from flowlex.operators import traffic as ops
from flowlex.plans.traffic import PARSED_ADUS_SQL, adus, flows


def heavy_networks_job(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """The smallest networks and single hosts that account for at least 1% of all bytes by themselves."""
    totals = ops.host_traffic(flows(spark, data_dir))
    return ops.heavy_networks(totals.select("host", (F.col("bytes_sent") + F.col("bytes_recv")).alias("bytes")), min_share)


def host_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts by importance: a host matters if hosts that matter send it much of their traffic."""
    return graph.importance(flows(spark, data_dir))


def host_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a host's peers also talk to each other: tight groups against clients of one server."""
    return graph.clustering(adus(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

HEAVY_NETWORKS_JOB_SQL = PARSED_ADUS_SQL + """
, sizes AS (
  SELECT host, bytes_sent + bytes_recv AS bytes, string_split(host, '.') AS p FROM host_traffic
), nets AS (
  SELECT host, bytes, host AS n4, CASE WHEN len(p) > 3 THEN array_to_string(p[:3], '.') END AS n3,
         CASE WHEN len(p) > 2 THEN array_to_string(p[:2], '.') END AS n2, CASE WHEN len(p) > 1 THEN p[1] END AS n1 FROM sizes
), least_bytes AS (SELECT greatest(1, sum(bytes) / 100) AS m FROM sizes),
l4 AS (SELECT n4 AS network, sum(bytes) AS b FROM nets GROUP BY 1 HAVING sum(bytes) >= (SELECT m FROM least_bytes)),
r3 AS (SELECT * FROM nets WHERE n4 NOT IN (SELECT network FROM l4)),
l3 AS (SELECT n3 AS network, sum(bytes) AS b FROM r3 WHERE n3 IS NOT NULL GROUP BY 1
       HAVING sum(bytes) >= (SELECT m FROM least_bytes)),
r2 AS (SELECT * FROM r3 WHERE coalesce(n3 NOT IN (SELECT network FROM l3), true)),
l2 AS (SELECT n2 AS network, sum(bytes) AS b FROM r2 WHERE n2 IS NOT NULL GROUP BY 1
       HAVING sum(bytes) >= (SELECT m FROM least_bytes)),
r1 AS (SELECT * FROM r2 WHERE coalesce(n2 NOT IN (SELECT network FROM l2), true)),
l1 AS (SELECT n1 AS network, sum(bytes) AS b FROM r1 WHERE n1 IS NOT NULL GROUP BY 1
       HAVING sum(bytes) >= (SELECT m FROM least_bytes))
SELECT level, network, CAST((SELECT sum(bytes) FROM nets
         WHERE CASE level WHEN 4 THEN n4 WHEN 3 THEN n3 WHEN 2 THEN n2 ELSE n1 END = network) AS BIGINT) AS bytes,
       CAST(b AS BIGINT) AS bytes_left
FROM (SELECT 4 AS level, * FROM l4 UNION ALL SELECT 3, * FROM l3 UNION ALL SELECT 2, * FROM l2 UNION ALL SELECT 1, * FROM l1)"""

HOST_CLUSTERING_JOB_SQL = PARSED_ADUS_SQL + """
, ends AS (
  SELECT host1 AS a, host2 AS b FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL
  UNION SELECT host2, host1 FROM parsed WHERE host1 IS NOT NULL AND host2 IS NOT NULL
), edges AS (SELECT * FROM ends WHERE a <> b),
peers AS (SELECT a AS host, count(*) AS n FROM edges GROUP BY a),
triangles AS (
  SELECT x.a AS host, count(*) AS n
  FROM edges x JOIN edges y ON y.a = x.a AND x.b < y.b JOIN edges z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT host, coalesce(p.n, 0) AS n_peers, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN p.n >= 2 THEN coalesce(t.n, 0) / (p.n * (p.n - 1) / 2) END AS clustering
FROM (SELECT DISTINCT a AS host FROM ends) LEFT JOIN peers p USING (host) LEFT JOIN triangles t USING (host)"""
