"""Per-host traffic aggregates over parsed trace records.

All aggregates are sums or counts keyed by host. Spark combines them map-side
(partial ``HashAggregate``), so a host that is an endpoint of a large share of
all lines costs one row per map task in the shuffle, not one row per line.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlex.functions.traffic import network_of
from flowlex.session import materialize


def clean() -> F.Column:
    """Records that passed every validation check."""
    return F.col("problem").isNull()


def _count() -> F.Column:
    return F.count(F.lit(1))


def endpoint_hosts(adus: DataFrame) -> DataFrame:
    """Both hosts of every record whose endpoints parsed: side 1 is host1, side 2 host2."""
    usable = adus.where(F.col("host1").isNotNull() & F.col("host2").isNotNull())
    return usable.select(
        "file_name", "line_no",
        F.inline(F.array(
            F.struct(F.lit(1).alias("side"), F.col("host1").alias("host")),
            F.struct(F.lit(2).alias("side"), F.col("host2").alias("host")),
        )))


def host_appearances(adus: DataFrame) -> DataFrame:
    """How often each host appears at either end of a usable record (self-talk counts twice)."""
    return endpoint_hosts(adus).groupBy("host").agg(_count().alias("n"))


def traffic_legs(flows: DataFrame) -> DataFrame:
    """A 'sent' leg and a 'recv' leg per clean record, each with both byte columns."""
    kept = flows.where(clean())
    return kept.select(
        "file_name", "line_no",
        F.inline(F.array(
            F.struct(F.lit("sent").alias("leg"), F.col("sender").alias("host"),
                     F.col("bytes").alias("bytes_sent"), F.lit(0).cast("bigint").alias("bytes_recv")),
            F.struct(F.lit("recv").alias("leg"), F.col("receiver").alias("host"),
                     F.lit(0).cast("bigint").alias("bytes_sent"), F.col("bytes").alias("bytes_recv")),
        )))


def sender_counts(flows: DataFrame) -> DataFrame:
    """Records sent per host; the size field is not read, so bad sizes still count."""
    return (flows.where(F.col("sender").isNotNull())
            .groupBy(F.col("sender").alias("host")).agg(_count().alias("n")))


def receiver_counts(flows: DataFrame) -> DataFrame:
    """Records received per host; the size field is not read, so bad sizes still count."""
    return (flows.where(F.col("receiver").isNotNull())
            .groupBy(F.col("receiver").alias("host")).agg(_count().alias("n")))


def host_traffic(flows: DataFrame) -> DataFrame:
    """Bytes sent and received per host over clean records, in one pass; an unused role is 0."""
    legs = traffic_legs(flows)
    return legs.groupBy("host").agg(F.sum("bytes_sent").alias("bytes_sent"),
                                    F.sum("bytes_recv").alias("bytes_recv"))


def bytes_sent(flows: DataFrame) -> DataFrame:
    """Byte total of every host that sent at least one clean record (0-byte senders included)."""
    return (flows.where(clean()).groupBy(F.col("sender").alias("host"))
            .agg(F.sum("bytes").alias("bytes")))


def bytes_received(flows: DataFrame) -> DataFrame:
    """Byte total of every host that received at least one clean record."""
    return (flows.where(clean()).groupBy(F.col("receiver").alias("host"))
            .agg(F.sum("bytes").alias("bytes")))


def host_record_counts(flows: DataFrame) -> DataFrame:
    """Records sent and received per host in one result; an unused role is 0."""
    roles = flows.where(F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    legs = roles.select(F.inline(F.array(
        F.struct(F.col("sender").alias("host"), F.lit(1).alias("s"), F.lit(0).alias("r")),
        F.struct(F.col("receiver").alias("host"), F.lit(0).alias("s"), F.lit(1).alias("r")),
    )))
    return legs.groupBy("host").agg(F.sum("s").cast("bigint").alias("n_sent"),
                                    F.sum("r").cast("bigint").alias("n_recv"))


def _records_of(flows: DataFrame, host: str) -> DataFrame:
    """Clean records with ``host`` at either end, found by host1 and host2.

    A clean record's sender and receiver are its two hosts. Spark moves the filter down to the split
    line and writes the parsing out for every column in it; with the roles, that code gets too long
    for the JVM to compile. Most records fail the test on hosts, so it comes before validation.
    """
    return flows.where(((F.col("host1") == host) | (F.col("host2") == host)) & clean())


def host_lookup(flows: DataFrame, host: str) -> DataFrame:
    """Both byte totals of one host as exactly one row; NULL for a role it never had.

    A global aggregate over the records that name the host: the filter runs
    before any shuffle and the result is a single row.
    """
    return _records_of(flows, host).agg(
        F.sum(F.when(F.col("sender") == host, F.col("bytes"))).alias("bytes_sent"),
        F.sum(F.when(F.col("receiver") == host, F.col("bytes"))).alias("bytes_recv"),
    ).select(F.lit(host).alias("host"), "bytes_sent", "bytes_recv")


def host_detail(flows: DataFrame, host: str, store: bool = True, order_by: str | None = None) -> DataFrame:
    """Every clean record size of one host, per role, with that role's total.

    The selected legs are first written as a table in the shared work folder,
    so the trace is scanned once; the two role totals are then a global
    aggregate of at most two rows, broadcast back. No window or collect over
    the host is used: a busy host may own a tenth of all records.
    """
    legs = _records_of(flows, host).select(
        "file_name", "line_no",
        F.inline(F.array(
            F.struct(F.lit("sent").alias("role"), (F.col("sender") == host).alias("_hit"),
                     F.col("bytes").alias("bytes")),
            F.struct(F.lit("recv").alias("role"), (F.col("receiver") == host).alias("_hit"),
                     F.col("bytes").alias("bytes")),
        ))).where("_hit").drop("_hit")
    if store:
        legs = materialize(legs, "host-detail")
    totals = legs.groupBy("role").agg(F.sum("bytes").alias("role_total"))
    detail = legs.join(F.broadcast(totals), "role").select(
        "file_name", "line_no", "role", "bytes", "role_total")
    # The rows are a multiset; a caller may ask for them in one column's order.
    return detail.orderBy(order_by, "file_name", "line_no", "role") if order_by else detail


INTERVAL_SECONDS = 300
INTERVALS_PER_DAY = 288
NETWORK_LEVELS = (1, 2, 3)


def daily_bandwidth(flows: DataFrame, percentile: float = 0.95) -> DataFrame:
    """Per UTC day and host, a percentile and the peak of its bytes per five minutes, sent and received.

    Intervals without traffic count as 0. A host has at most 288 sums a day, so
    sorting them inside one row is bounded.
    """
    def leg(host: str, sent: F.Column, recv: F.Column) -> F.Column:
        return F.struct(F.col(host).alias("host"), sent.alias("sent"), recv.alias("recv"))

    none = F.lit(0).cast("bigint")
    seconds = F.unix_seconds("ts")
    legs = flows.where(clean() & F.col("ts").isNotNull()).select(
        F.floor(seconds / INTERVAL_SECONDS).alias("interval"),
        F.inline(F.array(leg("sender", F.col("bytes"), none), leg("receiver", none, F.col("bytes")))))
    sums = legs.groupBy("host", "interval").agg(F.sum("sent").alias("sent"), F.sum("recv").alias("recv"))
    day = F.date_from_unix_date(F.floor(F.col("interval") / INTERVALS_PER_DAY).cast("int"))
    days = sums.groupBy(day.alias("day"), "host").agg(
        *[F.sort_array(F.collect_list(c), asc=False).alias(c) for c in ("sent", "recv")])
    ignored = INTERVALS_PER_DAY - math.ceil(INTERVALS_PER_DAY * percentile)
    return days.select("day", "host", *[F.coalesce(F.get(c, F.lit(ignored)), none).alias(f"p95_{c}")
                                        for c in ("sent", "recv")],
                       *[F.get(c, F.lit(0)).alias(f"peak_{c}") for c in ("sent", "recv")])


def services(adus: DataFrame, min_peers: int = 2) -> DataFrame:
    """Endpoints (host and port) that at least ``min_peers`` other hosts exchange records with.

    ``adus`` needs the ports. Sums per endpoint and peer come first, so that peers
    are counted without a distinct over all records.
    """
    none = F.lit(0).cast("bigint")
    out = F.col("direction") == ">"
    same = (F.col("host1") == F.col("host2")) & (F.col("port1") == F.col("port2"))

    def end(own: int, peer: int, sends: F.Column, n: F.Column) -> F.Column:
        return F.struct(
            F.col(f"host{own}").alias("host"), F.col(f"port{own}").alias("port"), F.col(f"host{peer}").alias("peer"),
            n.alias("n"), F.when(sends, F.col("bytes")).otherwise(none).alias("sent"),
            F.when(sends, none).otherwise(F.col("bytes")).alias("recv"))

    ends = adus.where(clean()).select(F.inline(F.array(
        end(1, 2, out, F.lit(1)), end(2, 1, ~out, F.when(same, 0).otherwise(1)))))
    peers = ends.groupBy("host", "port", "peer").agg(*[F.sum(c).alias(c) for c in ("n", "sent", "recv")])
    found = peers.groupBy("host", "port").agg(
        F.count_if(F.col("peer") != F.col("host")).alias("n_peers"), F.sum("n").alias("n_records"),
        F.sum("sent").alias("bytes_sent"), F.sum("recv").alias("bytes_recv"))
    return found.where(F.col("n_peers") >= min_peers)


def network_traffic(flows: DataFrame) -> DataFrame:
    """Bytes that leave, enter and stay inside each network, for networks of one to three leading parts.

    Records are summed per host first, apart for traffic inside and outside its
    network of each level; networks then add up hosts, not records.
    """
    inside = [F.coalesce(network_of(F.col("sender"), n) == network_of(F.col("receiver"), n), F.lit(False)).alias(f"in{n}")
              for n in NETWORK_LEVELS]
    none = F.lit(0).cast("bigint")
    legs = flows.where(clean()).select("sender", "receiver", "bytes", *inside).select(
        *[f"in{n}" for n in NETWORK_LEVELS], F.inline(F.array(
            F.struct(F.col("sender").alias("host"), F.col("bytes").alias("sent"), none.alias("recv")),
            F.struct(F.col("receiver").alias("host"), none.alias("sent"), F.col("bytes").alias("recv")))))

    def total(column: str, when: F.Column) -> F.Column:
        return F.sum(F.when(when, F.col(column)).otherwise(none))

    hosts = legs.groupBy("host").agg(*[F.struct(
        total("sent", ~F.col(f"in{n}")).alias("bytes_out"), total("recv", ~F.col(f"in{n}")).alias("bytes_in"),
        total("sent", F.col(f"in{n}")).alias("bytes_inside")).alias(f"at{n}") for n in NETWORK_LEVELS])
    levels = hosts.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("level"), network_of(F.col("host"), n).alias("network"), F.col(f"at{n}").alias("t"))
        for n in NETWORK_LEVELS]))).where("network IS NOT NULL")
    return levels.groupBy("level", "network").agg(
        _count().alias("n_hosts"), *[F.sum(f"t.{c}").alias(c) for c in ("bytes_out", "bytes_in", "bytes_inside")])


def heavy_networks(totals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``(level, network, bytes, bytes_left)``: the smallest networks with ``min_share`` of all bytes by themselves.

    ``totals`` has ``host`` and ``bytes``. Level 4 holds single hosts, levels 3 to 1 networks.
    What a listed host or network accounts for no longer counts in the networks around it.
    At most ``1 / min_share`` rows are listed, so leaving their hosts out takes no shuffle.
    """
    totals = materialize(totals.select("host", "bytes"), "host-sizes")
    limit = max(1, math.ceil(Decimal(str(min_share)) * (totals.agg(F.sum("bytes")).first()[0] or 0)))
    left, listed = totals, []
    for level in (4, *reversed(NETWORK_LEVELS)):
        name = F.col("host") if level == 4 else network_of(F.col("host"), level)
        found = materialize(left.groupBy(name.alias("network")).agg(F.sum("bytes").alias("bytes_left")).where(
            F.col("network").isNotNull() & (F.col("bytes_left") >= limit)), "heavy-networks")
        whole = totals.withColumn("network", name).join(found, "network").groupBy("network", "bytes_left").agg(
            F.sum("bytes").alias("bytes"))
        listed.append(whole.select(F.lit(level).alias("level"), "network", "bytes", "bytes_left"))
        left = left.withColumn("network", name).join(found, "network", "left_anti").select("host", "bytes")
    return reduce(DataFrame.unionByName, listed)
