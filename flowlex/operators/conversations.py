"""Who talks with whom, and when: answers, conversations and how many are open at once.

Records need ``problem``, ``ts``, ``sender``, ``receiver`` and ``bytes``. Only clean
records with a time count, repeated ones each time. Pairs of hosts are unordered:
``host_a`` is the smaller name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlex.operators.slices import earlier, even_width, exact_percentiles, inside, later, running_sums, sliced, spread
from flowlex.session import materialize

#: Greatest pause within a conversation, in microseconds.
MAX_GAP = 30 * 60 * 1_000_000
PAIR = ["host_a", "host_b"]


def _between_pairs(flows: DataFrame) -> DataFrame:
    """``(host_a, host_b, us, by_a, bytes)`` per record; ``by_a`` tells whether host_a sent it."""
    timed = flows.where(F.col("problem").isNull() & F.col("ts").isNotNull())
    return timed.select(F.least("sender", "receiver").alias("host_a"), F.greatest("sender", "receiver").alias("host_b"),
                        F.unix_micros("ts").alias("us"), (F.col("sender") <= F.col("receiver")).alias("by_a"), "bytes")


def answers(flows: DataFrame) -> DataFrame:
    """``(host, wait)`` per record that ``host`` received from another: microseconds until it next sent one back.

    The answer is the pair's next later record the other way; one may answer several. ``wait`` is null without one.
    """
    records = sliced(_between_pairs(flows).drop("bytes"), PAIR, "us", "pair-records").where("host_a <> host_b")

    def first(by_a: bool) -> F.Column:
        return F.min(F.when(F.col("by_a") == by_a, F.col("us")))

    # Newest first, so that a running minimum over later records needs one pass.
    after = inside(PAIR).orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, -1)
    in_slice = spread(records, ["slice", *PAIR]).withColumns({"_a": first(True).over(after), "_b": first(False).over(after)})
    beyond = records.groupBy("slice", *PAIR).agg(first(True).alias("_a"), first(False).alias("_b")).select(
        "slice", *PAIR, F.min("_a").over(later(PAIR)).alias("_later_a"), F.min("_b").over(later(PAIR)).alias("_later_b"))
    answer = F.when(F.col("by_a"), F.coalesce("_b", "_later_b")).otherwise(F.coalesce("_a", "_later_a"))
    return in_slice.join(beyond, ["slice", *PAIR]).select(
        F.when(F.col("by_a"), F.col("host_b")).otherwise(F.col("host_a")).alias("host"), (answer - F.col("us")).alias("wait"))


def response_times(flows: DataFrame) -> DataFrame:
    """Per receiving host, how many records it received and answered, and the median and 95th percentile of its waits."""
    waits = materialize(answers(flows), "waits")
    received = waits.groupBy("host").agg(F.count(F.lit(1)).alias("n_received"))
    found = exact_percentiles(waits, "host", "wait", {"median_wait": 50, "p95_wait": 95}, "wait-counts")
    return received.join(found, "host", "left").select(
        "host", "n_received", F.coalesce("n", F.lit(0)).alias("n_answered"), "median_wait", "p95_wait")


def conversations(flows: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """One row per run of records between two hosts without a pause over ``max_gap`` microseconds.

    A pair's records within one stretch of ``max_gap`` always belong together. They are summed first,
    before any shuffle, so a busy pair has one row per stretch when its pauses are looked for.
    """
    records = sliced(_between_pairs(flows), PAIR, "us", "pair-records", width=max(max_gap, 1))
    parts = materialize(records.groupBy("slice", *PAIR).agg(
        F.min("us").alias("start"), F.max("us").alias("end"), F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(F.col("by_a"), F.col("bytes")).otherwise(0)).alias("bytes_a"),
        F.sum(F.when(F.col("by_a"), 0).otherwise(F.col("bytes"))).alias("bytes_b")), "conversation-parts")
    before = earlier(PAIR)
    pause = F.col("start") - F.max("end").over(before)
    begins = F.when(pause.isNull() | (pause > max_gap), F.col("start"))
    return spread(parts, PAIR).withColumn("_begins", begins).withColumn(
        "start", F.coalesce("_begins", F.max("_begins").over(before))).groupBy(*PAIR, "start").agg(
        F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("n_records", "bytes_a", "bytes_b")]).select(
        *PAIR, F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
        "n_records", "bytes_a", "bytes_b")


def peaks(talks: DataFrame) -> DataFrame:
    """Per host, its number of conversations, how many were open at once at most, and when that was first so.

    A conversation is open from its start to its end, both included, and counts once for a host that talks to itself.
    Each slice of time finds its own peak first; what was open before it is added to that.
    """
    def moment(us: str, opened: int, closed: int) -> F.Column:
        return F.struct(F.col(us).alias("us"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))

    hosts = F.explode(F.array_distinct(F.array(*PAIR))).alias("host")
    moments = F.when(F.col("start") == F.col("end"), F.array(moment("start", 1, 1))).otherwise(
        F.array(moment("start", 1, 0), moment("end", 0, 1)))
    ends = materialize(talks.select(F.unix_micros("started_at").alias("start"), F.unix_micros("ended_at").alias("end"),
                                    hosts).select("host", F.inline(moments)), "conversation-ends")
    rows = sliced(ends, ["host"], "us", "conversation-ends", width=even_width(ends, "us"))
    now = inside(["host"]).orderBy("us")
    # What closes at a moment is still open then.
    closed = F.sum("closed").over(now.rangeBetween(Window.unboundedPreceding, -1))
    own = F.sum("opened").over(now.rangeBetween(Window.unboundedPreceding, Window.currentRow)) - F.coalesce(closed, F.lit(0))
    in_slices = spread(rows, ["slice", "host"], ends).withColumn("_open", own).groupBy("slice", "host").agg(
        F.sum("opened").alias("_n"), F.sum(F.col("opened") - F.col("closed")).alias("_change"),
        F.max(F.struct("_open", (-F.col("us")).alias("_us"))).alias("_best")).withColumnRenamed("slice", "_since")
    after = running_sums(in_slices, ["host"], "_since", "_change", "open-conversations")
    peak = F.col("running") - F.col("_change") + F.col("_best._open")
    return after.groupBy("host").agg(F.sum("_n").alias("n_conversations"), F.max(
        F.struct(peak.alias("peak"), F.col("_best._us").alias("_us"))).alias("_best")).select(
        "host", "n_conversations", "_best.peak", F.timestamp_micros(-F.col("_best._us")).alias("peak_at"))
