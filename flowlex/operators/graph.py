"""The graph of hosts that talk to each other: components, clustering and importance.

``link_components`` alternates two steps over a table of links between 64-bit
ids. The first hangs every larger neighbour of a node on the node's smallest
neighbour, the second does the same for the smaller neighbours. Both keep
components intact and shorten all paths, so a chain of n nodes needs about
log n rounds; rounds repeat until the set of links stops changing, when every
component is a star around its smallest id.

A hub costs no more than its links: minima are combined map-side and the join
that hands them back is an ordinary equi-join, whose skewed partitions adaptive
execution splits. Each round is written to the shared work folder, so a lost
executor costs one round at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlex.session import materialize, shuffle_partitions


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` become ``(v, m)``, where m is the smallest of u and its listed neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over distinct links ``(a, b)`` with ``a > b``."""
    both = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("l")).select("l.*")
    large = (_hang_on_smallest(both).where(F.col("v") > F.col("u"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    small = _hang_on_smallest(large).select(F.explode(F.array(
        F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
        F.struct(F.col("u").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
    return small.where(F.col("a") > F.col("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` of every id that a link joins to a smaller one.

    ``a`` and ``b`` name two BIGINT columns; direction, repeats and self-links
    do not matter, and links with a null end are ignored. ``component`` is the
    smallest id reachable. Ids that are the smallest of their component, or have
    no link, do not appear: their component is themselves.
    """
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                        (F.col(a) != F.col(b)).alias("differ"))
    current = materialize(ends.where("differ").select("a", "b").distinct(), "component-links")
    before = _fingerprint(current)
    while before[0]:
        current = materialize(_round(current), "component-links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def host_pairs(adus: DataFrame) -> DataFrame:
    """Distinct host pairs ``(a, b)`` with ``a <= b`` of records whose endpoints parsed, self-talk included."""
    usable = adus.where(F.col("host1").isNotNull() & F.col("host2").isNotNull())
    return usable.select(F.least("host1", "host2").alias("a"), F.greatest("host1", "host2").alias("b")).distinct()


def identified_links(adus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(host, id)`` of every host, self-talkers included, and ``(id_a, id_b)`` of every linked pair, once."""
    pairs = materialize(host_pairs(adus), "host-pairs")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("host")).distinct()
                      .select("host", F.monotonically_increasing_id().alias("id")), "host-ids")
    links = (pairs.where(F.col("a") != F.col("b"))
             .join(ids.select(F.col("host").alias("a"), F.col("id").alias("id_a")), "a")
             .join(ids.select(F.col("host").alias("b"), F.col("id").alias("id_b")), "b"))
    return ids, links.select("id_a", "id_b")


def connected_components(adus: DataFrame) -> DataFrame:
    """``(host, component, n_hosts)``: component is the smallest host of the component.

    Hosts get 64-bit ids for the contraction; names come back once, at the end.
    """
    ids, links = identified_links(adus)
    roots = link_components(links, "id_a", "id_b")
    members = materialize(ids.join(roots, ids.id == roots.node, "left")
                          .select("host", F.coalesce("component", "id").alias("root")), "component-members")
    names = members.groupBy("root").agg(F.min("host").alias("component"), F.count(F.lit(1)).alias("n_hosts"))
    return members.join(names, "root").select("host", "component", "n_hosts")


#: The least number of groups that hosts are dealt into, for tasks that hold one pair of groups.
GROUPS = 6


def _group(host: F.Column, groups: int) -> F.Column:
    return F.pmod(F.xxhash64(host), F.lit(groups)).cast("int")


#: Links whose lists one group holds, at most.
GROUP_LINKS = 8_000_000
#: Hosts in the lists that are compared at a time.
BATCH = 4_000_000


def _flat(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, lengths and the joined content of the lists."""
    above = lists["above"].combine_chunks()
    return (lists["id"].to_numpy(), pc.list_value_length(above).to_numpy(zero_copy_only=False).astype(np.int64),
            above.flatten().to_numpy())


def _triangles(lows: pa.Table, highs: pa.Table) -> pa.Table:
    """``(id, n)``: triangles per corner, where a list of ``lows`` names an id of ``highs`` and both name a third one."""
    low, n_low, named = _flat(lows)
    high, n_high, thirds = _flat(highs)
    if not len(named) or not len(thirds):
        return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    order = np.argsort(high)
    start = (np.cumsum(n_high) - n_high)[order]
    high, n_high = high[order], n_high[order]
    ids, place = np.unique(named, return_inverse=True)
    owner = np.repeat(np.arange(len(low)), n_low)
    links = np.sort(owner * len(ids) + place)
    at = np.minimum(np.searchsorted(high, named), len(high) - 1)
    met = np.flatnonzero(high[at] == named)
    owner, at = owner[met], at[met]
    spot = np.minimum(np.searchsorted(ids, thirds), len(ids) - 1)
    spot = np.where(ids[spot] == thirds, spot, -1)
    of_low, of_high, of_third = (np.zeros(len(x), np.int64) for x in (low, high, ids))
    ends = np.cumsum(n_high[at])
    begin = 0
    while begin < len(at):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + BATCH, "right")))
        n = n_high[at[begin:end]]
        link = np.repeat(np.arange(begin, end), n)
        third = spot[np.arange(len(link)) + np.repeat(start[at[begin:end]] - (np.cumsum(n) - n), n)]
        link, third = link[third >= 0], third[third >= 0]
        wanted = owner[link] * len(ids) + third
        closed = links[np.minimum(np.searchsorted(links, wanted), len(links) - 1)] == wanted
        link, third = link[closed], third[closed]
        for total, corner in ((of_low, owner[link]), (of_high, at[link]), (of_third, third)):
            total += np.bincount(corner, minlength=len(total))
        begin = end
    corners, n = np.concatenate([low, high, ids]), np.concatenate([of_low, of_high, of_third])
    return pa.table({"id": corners[n > 0], "n": n[n > 0]})


def clustering(adus: DataFrame) -> DataFrame:
    """``(host, n_peers, n_triangles, clustering)``: how many of a host's peers are peers of each other.

    Ids ascend with the number of peers and each link belongs to its lower end, so even a hub keeps a
    list of at most the root of twice the number of links. A triangle is found once, where the lists
    at both ends of a link share a host. Hosts are dealt into groups, and each pair of groups compares
    its lists in one task: a list travels once per group, not once per link.
    """
    pairs = materialize(host_pairs(adus), "host-pairs")
    peers = pairs.select(F.explode(F.array("a", "b")).alias("host"), (F.col("a") != F.col("b")).cast("bigint").alias("other"))
    ids = materialize(peers.groupBy("host").agg(F.sum("other").alias("n_peers")).orderBy("n_peers", "host")
                      .select("host", "n_peers", F.monotonically_increasing_id().alias("id")), "host-ids")
    links = (pairs.where(F.col("a") != F.col("b"))
             .join(ids.select(F.col("host").alias("a"), F.col("id").alias("id_a")), "a")
             .join(ids.select(F.col("host").alias("b"), F.col("id").alias("id_b")), "b"))
    lists = materialize(links.groupBy(F.least("id_a", "id_b").alias("id")).agg(
        F.collect_list(F.greatest("id_a", "id_b")).alias("above")), "higher-peers")
    n_links = lists.agg(F.sum(F.size("above"))).first()[0] or 0
    groups = max(GROUPS, math.ceil(n_links / GROUP_LINKS))

    def group(host: F.Column) -> F.Column:
        return _group(host, groups)

    lows = lists.where(F.size("above") > 1).select(
        "id", "above", group(F.col("id")).alias("low"), F.explode(F.array_distinct(F.transform("above", group))).alias("high"))
    highs = lists.select("id", "above", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("low"),
                         group(F.col("id")).alias("high"))
    triangles = lows.groupBy("low", "high").cogroup(highs.groupBy("low", "high")).applyInArrow(
        _triangles, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n_triangles"))
    n = F.col("n_peers")
    return ids.join(triangles, "id", "left").select(
        "host", "n_peers", F.coalesce("n_triangles", F.lit(0).cast("bigint")).alias("n_triangles")).withColumn(
        "clustering", F.when(n >= 2, F.col("n_triangles") * 2.0 / (n.cast("double") * (n - 1))))


DAMPING = 0.85
#: Greatest relative change of a rank in the last round; what is left to come is about as much again.
TOLERANCE = 3e-4
#: Steps per round.
STEPS = 4
#: Links that one task holds at a time.
CELL_LINKS = 4_000_000


def _received(links: pa.Table, ranks: pa.Table) -> pa.Table:
    """``(to, got)``: what the receivers of these links get of their senders' ranks."""
    order = np.argsort(ranks["id"].to_numpy())
    at = np.searchsorted(ranks["id"].to_numpy()[order], links["sender"].to_numpy())
    to, place = np.unique(links["receiver"].to_numpy(), return_inverse=True)
    given = links["share"].to_numpy() * ranks["rank"].to_numpy()[order[at]]
    return pa.table({"to": to, "got": np.bincount(place, given, len(to))})


def importance(flows: DataFrame) -> DataFrame:
    """``(host, rank)``: PageRank weighted by the bytes that hosts send each other, over clean records.

    A host that sends others nothing passes its rank on to all hosts alike. That only scales
    all ranks, so it is left out of the steps and made good by dividing by the sum at the end.
    Between clients and servers ranks swing to and fro, so each round ends with the mean of
    its last two steps. Ranks start at the mean that steps lead to in a closed group.

    Links, by far the largest table, are dealt out once into cells, one per group of senders and
    group of receivers, and stay on the executors' disks. A step moves each rank to the cells of
    its host's links, and one sum per receiver and cell back.
    """
    clean = flows.where(F.col("problem").isNull())
    sums = materialize(clean.groupBy("sender", "receiver").agg(F.sum("bytes").alias("bytes")), "host-bytes")
    ids = materialize(sums.select(F.explode(F.array("sender", "receiver")).alias("host")).distinct()
                      .select("host", F.monotonically_increasing_id().alias("id")), "host-ids")
    links = sums.where((F.col("sender") != F.col("receiver")) & (F.col("bytes") > 0))
    groups = max(GROUPS, math.ceil(math.sqrt(links.count() / CELL_LINKS)))
    sent = links.groupBy("sender").agg(F.sum("bytes").alias("sent")).join(ids.withColumnRenamed("host", "sender"), "sender")
    cell = _group(F.col("id"), groups) * groups + _group(F.col("_to"), groups)
    shares = (links.join(sent, "sender").join(ids.select(F.col("host").alias("receiver"), F.col("id").alias("_to")), "receiver")
              .select(cell.alias("cell"), F.col("id").alias("sender"), F.col("_to").alias("receiver"),
                      (F.col("bytes") / F.col("sent")).alias("share"))
              .repartition(max(groups * groups, shuffle_partitions(flows.sparkSession)), "cell")
              .sortWithinPartitions("cell", "sender").persist(StorageLevel.DISK_ONLY))
    cells = shares.groupBy(F.col("sender").alias("id")).agg(F.collect_set("cell").alias("cells"))
    ranks = materialize(ids.join(cells, "id", "left").select("host", "id", "cells", F.lit(1 / (1 - DAMPING)).alias("rank"),
                                                             F.lit(0.0).alias("before")), "host-ranks")
    while (ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] or 0) > TOLERANCE:
        ranks = ranks.withColumn("before", F.col("rank"))
        for step in range(1, STEPS + 1):
            given = ranks.select(F.explode("cells").alias("cell"), "id", "rank")
            got = shares.groupBy("cell").cogroup(given.groupBy("cell")).applyInArrow(
                _received, "to bigint, got double").groupBy("to").agg(F.sum("got").alias("got"))
            new = 1 + DAMPING * F.coalesce("got", F.lit(0.0))
            ranks = materialize(ranks.join(got, F.col("id") == F.col("to"), "left").select(
                "host", "id", "cells", ((new + F.col("rank")) / 2 if step == STEPS else new).alias("rank"), "before"), "host-ranks")
    shares.unpersist()
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("host", (F.col("rank") / F.lit(total).cast("double")).alias("rank"))
